"""DuckDB SQL reference queries for the deliveries jobs."""

_NUMERIC_COLUMNS = (
    "units_sold",
    "production_units",
    "avg_price_usd",
    "battery_kwh",
    "range_km",
)
_COLUMNS = (
    "report_date",
    "dealer",
    "territory",
    "model",
    *_NUMERIC_COLUMNS,
    "source_type",
    "trim_code",
)


def parse_number_sql(expr: str) -> str:
    cleaned = f"trim(replace(replace({expr}, ',', ''), '$', ''), ' ')"
    return f"""CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST({cleaned} AS DOUBLE)) THEN TRY_CAST({cleaned} AS DOUBLE) END"""


SCHEMA_DETECTION = f"""
SELECT column_name, list_position({list(_COLUMNS)}, column_name)::INT AS ordinal,
       CASE column_name WHEN 'report_date' THEN 'date' WHEN 'units_sold' THEN 'target'
                        WHEN 'avg_price_usd' THEN 'price' END AS role,
       count({parse_number_sql("cell")}) AS number_rows, number_rows / count(*) AS number_share,
       CASE WHEN role = 'date' THEN 'date' WHEN role = 'target' OR number_share >= 0.7 THEN 'number'
            ELSE 'text' END AS inferred_type
FROM vehicle_deliveries UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(_COLUMNS)})) GROUP BY column_name
"""

CLEAN = f"""
SELECT min(line_no) AS line_no, * EXCLUDE (line_no)
FROM (SELECT * REPLACE (
          CASE WHEN regexp_full_match(trim(report_date, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
               THEN TRY_CAST(report_date AS DATE) END AS report_date,
          {", ".join(f"{parse_number_sql(name)} AS {name}" for name in _NUMERIC_COLUMNS)})
      FROM vehicle_deliveries)
WHERE report_date IS NOT NULL AND units_sold IS NOT NULL GROUP BY ALL
"""

CATEGORICAL_PROFILE = f"""
WITH counts AS (
    SELECT column_name, cell, count(*) AS copies FROM ({CLEAN})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (dealer, territory, model, source_type, trim_code)) GROUP BY ALL)
SELECT column_name, sum(if(cell IS NULL, 0, copies))::BIGINT AS n, (sum(copies) - n)::BIGINT AS n_missing,
       n_missing / sum(copies) AS missing_rate, count(cell) AS n_distinct,
       first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(if(cell IS NULL, 0, copies)) AS top_count
FROM counts GROUP BY column_name
"""

CORRELATION_MATRIX = f"""
WITH cells AS (FROM ({CLEAN}) UNPIVOT INCLUDE NULLS (x FOR name IN ({", ".join(_NUMERIC_COLUMNS)})))
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS r
FROM cells a JOIN cells b USING (line_no) GROUP BY ALL
"""

TARGET_CORRELATIONS = f"""
SELECT column_a AS column_name, n, r, row_number() OVER (ORDER BY r DESC NULLS LAST, column_a)::INT AS place
FROM ({CORRELATION_MATRIX}) WHERE column_b = 'units_sold'
"""

PRICE_TREND = f"""
SELECT date_trunc('month', report_date)::DATE AS month_start, count(*) AS n_reports, sum(units_sold) AS units,
       avg(avg_price_usd) AS mean_price
FROM ({CLEAN}) GROUP BY ALL
"""

FEATURES = f"""
SELECT line_no, report_date, dealer, model, units_sold, row_number() OVER w - 1 AS time_index,
       year(report_date)::INT AS year, quarter(report_date)::INT AS quarter, month(report_date)::INT AS month,
       lag(units_sold, 1) OVER w AS lag_1, lag(units_sold, 2) OVER w AS lag_2, lag(units_sold, 4) OVER w AS lag_4,
       (lag_1 + lag_2) / 2 AS roll_mean_2, (lag_1 + lag_2 + lag(units_sold, 3) OVER w + lag_4) / 4 AS roll_mean_4,
       (lag_1 - lag_2) / nullif(lag_2, 0) AS pct_change
FROM ({CLEAN}) WINDOW w AS (PARTITION BY dealer, model ORDER BY report_date, line_no)
QUALIFY lag_4 IS NOT NULL AND pct_change IS NOT NULL
"""

_TIME_ORDERED_ROWS = f"""
SELECT *, row_number() OVER (ORDER BY report_date, line_no) - 1 AS row_index,
       greatest(1, count(*) OVER () * 4 // 5) AS n_train, if(row_index < n_train, 'train', 'test') AS subset
FROM ({FEATURES}) JOIN (SELECT * EXCLUDE (report_date, dealer, model, units_sold) FROM ({CLEAN})) USING (line_no)
"""

_NUMERIC_FEATURE_PATTERN = "^(production_units|avg_price_usd|battery_kwh|range_km|time_index|year|quarter|month|lag_|roll_|pct_)"

DESIGN_MATRIX = f"""
WITH ordered AS ({_TIME_ORDERED_ROWS}),
numbers AS (FROM (SELECT line_no, subset, COLUMNS('{_NUMERIC_FEATURE_PATTERN}')::DOUBLE FROM ordered)
            UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (line_no, subset))))),
medians AS (SELECT feature, median(x) AS fill FROM numbers WHERE subset = 'train' AND x IS NOT NULL GROUP BY ALL),
filled AS (SELECT line_no, subset, feature, coalesce(x, fill) AS x FROM numbers JOIN medians USING (feature)),
scales AS (SELECT feature, avg(x) AS centre, if(min(x) < max(x), stddev_pop(x), 1) AS spread
           FROM filled WHERE subset = 'train' GROUP BY ALL),
texts AS (SELECT line_no, subset, name, cell FROM ordered
          UNPIVOT INCLUDE NULLS (cell FOR name IN (territory, model, source_type, trim_code))),
seen AS (SELECT name, cell, count(*) AS copies FROM texts WHERE subset = 'train' AND cell IS NOT NULL GROUP BY ALL),
modes AS (SELECT name, first(cell ORDER BY copies DESC, cell) AS fill FROM seen GROUP BY name)
SELECT line_no, subset, feature, (x - centre) / spread AS value FROM filled JOIN scales USING (feature)
UNION ALL
SELECT line_no, subset, name || '=' || cell, 1
FROM (SELECT line_no, subset, name, coalesce(cell, fill) AS cell FROM texts JOIN modes USING (name))
SEMI JOIN seen USING (name, cell)
"""

EXPANDING_FOLDS = f"""
SELECT fold::INT AS fold, line_no, row_index, if(row_index < n_train - (k - fold) * t, 'train', 'test') AS role
FROM (SELECT *, least(3, greatest(2, n_train // 5)) AS k, n_train // (k + 1) AS t FROM ({_TIME_ORDERED_ROWS})),
     range(3) folds(fold)
WHERE fold < k AND t > 0 AND row_index < n_train - (k - fold - 1) * t
"""
