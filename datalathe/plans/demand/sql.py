"""DuckDB reference queries for the demand jobs."""

CURRENT_ROWS = """
SELECT store, item, sale_date, sales, loaded_at FROM demand_history
WHERE store IS NOT NULL AND item IS NOT NULL AND sale_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store, item, sale_date ORDER BY loaded_at DESC, sales DESC NULLS LAST) = 1
"""

_NON_NULL_SALES = f"SELECT * FROM ({CURRENT_ROWS}) WHERE sales IS NOT NULL"
_INITIAL_ROWS = CURRENT_ROWS.replace("WHERE", "WHERE loaded_at < '2017-12-01' AND")

HISTORY_UPSERT = f"""
SELECT f.*, CASE WHEN s.store IS NULL THEN 'inserted' WHEN f.sales IS DISTINCT FROM s.sales THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM ({CURRENT_ROWS}) f LEFT JOIN ({_INITIAL_ROWS}) s USING (store, item, sale_date)
"""


def _dense_panel_sql(days_ahead: int) -> str:
    return f"""
    WITH cur AS ({CURRENT_ROWS}),
    days AS (SELECT unnest(generate_series(min(sale_date), max(sale_date) + {days_ahead}, INTERVAL 1 DAY))::DATE
                    AS sale_date FROM cur)
    SELECT store, item, sale_date, sales, loaded_at IS NOT NULL AS observed
    FROM (SELECT * FROM (SELECT DISTINCT store, item FROM cur), days) LEFT JOIN cur USING (store, item, sale_date)
    """


def _rolling_features_sql(agg_func: str, stat_name: str) -> str:
    frames = {
        width: f"(w ROWS BETWEEN {width} PRECEDING AND 1 PRECEDING)"
        for width in (7, 14, 28, 90, 365)
    }
    return ", ".join(
        f"CASE WHEN count(sales) OVER {frame} >= {max(3, width // 4)} THEN {agg_func}(sales) OVER {frame} END"
        f" AS roll_{stat_name}_{width}"
        for width, frame in frames.items()
    )


DENSE_PANEL = _dense_panel_sql(90)

_LAGS = ", ".join(
    f"lag(sales, {days}) OVER w AS lag_{days}"
    for days in (7, 14, 21, 28, 35, 60, 90, 364)
)

PANEL_FEATURES = f"""
SELECT store, item, sale_date, sales, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       day(sale_date)::INT AS day, (isodow(sale_date) - 1)::INT AS dayofweek, dayofyear(sale_date)::INT AS dayofyear,
       week(sale_date)::INT AS weekofyear, quarter(sale_date)::INT AS quarter,
       (isodow(sale_date) >= 6)::INT AS is_weekend, (day(sale_date) = 1)::INT AS is_month_start,
       (sale_date = last_day(sale_date))::INT AS is_month_end,
       sin(2 * pi() * month(sale_date) / 12) AS month_sin, cos(2 * pi() * month(sale_date) / 12) AS month_cos,
       sin(2 * pi() * (isodow(sale_date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(sale_date) - 1) / 7) AS dow_cos,
       roll_mean_7 / nullif(roll_mean_28, 0) AS trend_ratio, COLUMNS('^(lag|roll)_')
FROM (SELECT *, {_LAGS}, {_rolling_features_sql("avg", "mean")}, {_rolling_features_sql("stddev_samp", "std")}
      FROM ({_dense_panel_sql(0)}) WINDOW w AS (PARTITION BY store, item ORDER BY sale_date))
WHERE sale_date >= '2014-01-01'
"""

FEATURES_REFRESH = f"""
WITH start AS ({_INITIAL_ROWS})
SELECT store, item, sale_date, sales, lag_7, lag_364, roll_mean_28, roll_std_28, roll_mean_365,
       CASE WHEN NOT EXISTS (FROM start s WHERE s.store = f.store AND s.item = f.item)
                 OR sale_date NOT BETWEEN (SELECT min(sale_date) FROM start) AND (SELECT max(sale_date) FROM start)
            THEN 'new'
            WHEN EXISTS (FROM demand_history h WHERE h.loaded_at >= '2017-12-01' AND h.store = f.store
                         AND h.item = f.item AND f.sale_date - h.sale_date BETWEEN 0 AND 365) THEN 'affected'
            ELSE 'untouched' END AS outcome
FROM ({PANEL_FEATURES}) f
"""

EDA_REPORT = f"""
WITH cur AS ({CURRENT_ROWS}),
figures AS (
    SELECT count(*) AS "rows", count(DISTINCT store) AS stores, count(DISTINCT item) AS items,
           count(DISTINCT (store, item)) AS series, strftime(min(sale_date), '%Y%m%d') AS first_date,
           strftime(max(sale_date), '%Y%m%d') AS last_date, count(*) - count(sales) AS missing_sales,
           avg(sales) AS mean, stddev_samp(sales) AS std, min(sales) AS min, quantile_cont(sales, 0.25) AS q1,
           quantile_cont(sales, 0.5) AS median, quantile_cont(sales, 0.75) AS q3, max(sales) AS max
    FROM cur)
SELECT 'summary' AS section, label, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'daily_total', sale_date::VARCHAR, coalesce(sum(sales), 0) FROM cur GROUP BY ALL
UNION ALL SELECT 'weekday_mean', (isodow(sale_date) - 1)::VARCHAR, avg(sales) FROM cur GROUP BY ALL
UNION ALL SELECT 'month_mean', month(sale_date)::VARCHAR, avg(sales) FROM cur GROUP BY ALL
UNION ALL SELECT 'series_mean', store || '/' || item, avg(sales) FROM cur GROUP BY ALL
"""

_WEEKDAY_COLUMNS = ", ".join(
    f"max(sales) FILTER (isodow(sale_date) = {iso_weekday}) AS {name}"
    for iso_weekday, name in enumerate(
        ("mon", "tue", "wed", "thu", "fri", "sat", "sun"), start=1
    )
)

WEEKLY_WIDE = f"""
SELECT store, item, date_trunc('week', sale_date)::DATE AS week_start, {_WEEKDAY_COLUMNS}
FROM ({CURRENT_ROWS}) GROUP BY ALL
"""

REQUEST_RECONCILIATION = f"""
WITH cur AS ({CURRENT_ROWS}),
expected AS (SELECT store, item, (SELECT max(sale_date) FROM cur) + unnest(range(1, 91))::INT AS sale_date
             FROM (SELECT DISTINCT store, item FROM cur))
SELECT 'missing' AS issue, *, NULL::BIGINT AS id FROM expected ANTI JOIN demand_requests USING (store, item, sale_date)
UNION ALL
SELECT 'unexpected', store, item, sale_date, id FROM demand_requests ANTI JOIN expected USING (store, item, sale_date)
UNION ALL
SELECT 'repeated', store, item, sale_date, id FROM demand_requests SEMI JOIN expected USING (store, item, sale_date)
QUALIFY id > min(id) OVER (PARTITION BY store, item, sale_date)
"""

DAILY_CHANGE = f"""
WITH known AS ({_NON_NULL_SALES})
SELECT a.store, a.item, a.sale_date, a.sales, a.sales - b.sales AS difference,
       difference / nullif(b.sales, 0) AS pct_change,
       CASE WHEN difference < 0 THEN 'negative' WHEN difference = 0 THEN 'zero'
            WHEN difference <= 10 THEN 'small positive' ELSE 'large positive' END AS band
FROM known a JOIN known b ON a.store = b.store AND a.item = b.item AND a.sale_date = b.sale_date + 1
"""

TOP_ITEMS = f"""
SELECT store, row_number() OVER (PARTITION BY store ORDER BY sum(sales) DESC, item)::INT AS place, item,
       sum(sales)::BIGINT AS total_sales, avg(sales) AS mean_sales,
       sum(sales) / nullif(sum(sum(sales)) OVER (PARTITION BY store), 0) AS store_share
FROM ({_NON_NULL_SALES}) GROUP BY store, item QUALIFY place <= 10
"""

STORE_MATRIX_PRODUCT = f"""
WITH entries AS (
    SELECT store, item, sum(sales)::DOUBLE AS v, sqrt(sum(sum(sales) ** 2) OVER (PARTITION BY store)) AS length
    FROM ({_NON_NULL_SALES}) GROUP BY store, item)
SELECT a.store AS store_a, b.store AS store_b, count(*) AS shared_items, sum(a.v * b.v) AS product,
       sum(a.v * b.v) / nullif(max(a.length * b.length), 0) AS cosine
FROM entries a JOIN entries b USING (item) GROUP BY ALL
"""

_MEAN_28 = "CASE WHEN list_count(days[1:28]) >= 7 THEN list_avg(days[1:28]) END"

RECURSIVE_BASELINE = f"""
WITH RECURSIVE dense AS ({_dense_panel_sql(0)}),
rollout AS (
    SELECT store, item, max(sale_date) AS sale_date, 0 AS step,
           list(sales::DOUBLE ORDER BY sale_date DESC)[1:364] AS days
    FROM dense GROUP BY store, item
    UNION ALL
    SELECT store, item, sale_date + 1, step + 1, list_prepend(greatest(0,
               0.4 * coalesce(days[364], {_MEAN_28}, 0)
             + 0.4 * coalesce(CASE WHEN list_count(days[1:7]) >= 3 THEN list_avg(days[1:7]) END, {_MEAN_28}, 0)
             + 0.2 * coalesce(days[7], {_MEAN_28}, 0)), days)
    FROM rollout WHERE step < 90)
SELECT store, item, sale_date, step, days[1] AS forecast FROM rollout WHERE step > 0
"""

BASELINE_ACCURACY = f"""
WITH forecasts AS (
    SELECT store, sales AS a, method, f
    FROM (SELECT store, sales, lag_7::DOUBLE AS lag_7, lag_364::DOUBLE AS lag_364, roll_mean_28 FROM ({PANEL_FEATURES}))
    UNPIVOT (f FOR method IN (lag_7, lag_364, roll_mean_28)) WHERE sales IS NOT NULL),
scores AS (
    SELECT store, method, count(*) AS n, avg(abs(a - f)) AS mae, avg((a - f) ** 2) AS mse, sqrt(mse) AS rmse,
           CASE WHEN min(a) < max(a) THEN 1 - mse / var_pop(a) END AS r2,
           CASE WHEN n > 2 THEN 1 - (1 - r2) * (n - 1) / (n - 2) END AS adj_r2,
           100 * avg(CASE WHEN a = f THEN 0 ELSE 2 * abs(a - f) / (abs(a) + abs(f)) END) AS smape
    FROM forecasts GROUP BY store, method)
SELECT *, row_number() OVER (PARTITION BY store ORDER BY rmse, method) = 1 AS is_best FROM scores
"""


def psi_sql(expected: str, actual: str) -> str:
    """Build a PSI query comparing ``actual`` rows ``(key, period, x)`` to deciles of ``expected`` rows ``(key, x)``."""
    return f"""
    WITH expected AS ({expected}), actual AS ({actual}),
    sorted AS (SELECT key, list(x::DOUBLE ORDER BY x) AS xs, count(*) AS n_expected FROM expected GROUP BY key),
    cuts AS (SELECT key, n_expected, [xs[p // 10 + 1] + (xs[(p + 9) // 10 + 1] - xs[p // 10 + 1]) * (p % 10) / 10
                                      FOR p IN [i * (n_expected - 1) FOR i IN range(11)]] AS edges FROM sorted),
    bins AS (SELECT key, n_expected, b, edges[b] AS lo, edges[b + 1] AS hi FROM cuts, range(1, 11) t(b)),
    e AS (SELECT key, b, count_if(x >= lo AND (x < hi OR b = 10 AND x = hi)) / count(*) + 1e-10 AS e
          FROM bins JOIN expected USING (key) GROUP BY ALL),
    a AS (SELECT key, period, n_expected, b, count(*) AS n_actual,
                 count_if(x >= lo AND (x < hi OR b = 10 AND x = hi)) AS inside, inside / count(*) + 1e-10 AS a
          FROM bins JOIN actual USING (key) GROUP BY key, period, n_expected, b)
    SELECT key, period, n_expected, n_actual, (n_actual - sum(inside))::BIGINT AS n_outside,
           sum((a.a - e.e) * ln(a.a / e.e)) AS psi,
           CASE WHEN psi < 0.1 THEN 'none' WHEN psi > 0.2 THEN 'major' ELSE 'minor' END AS shift
    FROM a JOIN e USING (key, b) GROUP BY key, period, n_expected, n_actual
    """


_SALES_BEFORE_2017 = f"SELECT store AS key, sales AS x FROM ({_NON_NULL_SALES}) WHERE sale_date < '2017-01-01'"
_SALES_SINCE_2017 = f"SELECT store AS key, 0 AS period, sales AS x FROM ({_NON_NULL_SALES}) WHERE year(sale_date) >= 2017"

DRIFT_PSI = f"""
SELECT key AS store, n_expected, n_actual, n_outside, psi, shift
FROM ({psi_sql(_SALES_BEFORE_2017, _SALES_SINCE_2017)})
"""

DRIFT_HISTOGRAM = f"""
WITH known AS (SELECT if(sale_date < '2017-01-01', 'training', 'production') AS period, sales FROM ({_NON_NULL_SALES})),
span AS (SELECT min(sales) - if(min(sales) = max(sales), 0.5, 0)::DOUBLE AS lo,
                greatest(max(sales) - min(sales), 1) / 30 AS width FROM known),
bins AS (SELECT b::INT AS bin, lo + b * width AS lower_edge, lo + (b + 1) * width AS upper_edge, width
         FROM span, range(30) t(b))
SELECT period, bin, lower_edge, upper_edge,
       count(*) FILTER (sales >= lower_edge AND (sales < upper_edge OR bin = 29)) AS n_rows,
       n_rows / (count(*) * width) AS density
FROM bins, known GROUP BY period, bin, lower_edge, upper_edge, width
"""

DISTRIBUTION_FIT = f"""
WITH counted AS (SELECT store, item, sales AS k FROM ({CURRENT_ROWS}) WHERE sales >= 0),
laws AS (SELECT store, item, count(*) AS n, avg(k) AS m, stddev_pop(k) AS s, max(k) AS top, min(k) AS bottom
         FROM counted GROUP BY ALL)
SELECT store, item, k AS sales, observed,
       n * CASE WHEN m = 0 THEN 1 ELSE exp(k * ln(m) - m - lgamma(k + 1)) END AS poisson_expected,
       n * CASE WHEN top = 0 THEN NULL WHEN bottom = top THEN 1
                ELSE exp(lgamma(top + 1) - lgamma(k + 1) - lgamma(top - k + 1) + k * ln(m / top)
                         + (top - k) * ln(1 - m / top)) END AS binomial_expected,
       CASE WHEN bottom < top THEN n * exp(-0.5 * ((k - m) / s) ** 2) / (s * sqrt(2 * pi())) END AS normal_expected
FROM (SELECT *, count(*) AS observed FROM counted GROUP BY ALL) JOIN laws USING (store, item)
"""

STORE_ITEM_MEANS = f"""
WITH means AS (SELECT store, item, avg(sales) AS mean FROM ({_NON_NULL_SALES}) GROUP BY ALL)
SELECT store, count(mean) AS n_items, list(mean ORDER BY item) AS mean_sales
FROM (SELECT DISTINCT store FROM means) CROSS JOIN (SELECT DISTINCT item FROM means) LEFT JOIN means USING (store, item)
GROUP BY store
"""
