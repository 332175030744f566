"""DuckDB reference queries for the country jobs."""


def _unpivot_sql(relation: str) -> str:
    return f"""
    SELECT country, indicator, CASE WHEN isfinite(x) THEN x END AS value
    FROM (SELECT country, COLUMNS(* EXCLUDE (country))::DOUBLE FROM {relation})
    UNPIVOT INCLUDE NULLS (x FOR indicator IN (COLUMNS(* EXCLUDE (country))))
    """


_DISTINCT_INDICATOR_VALUES = _unpivot_sql("(SELECT DISTINCT * FROM country_indicators)")

QUALITY_PROFILE = f"""
SELECT indicator, count(value) AS n, count(*) - n AS n_missing, n_missing / count(*) AS missing_rate,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value, q3 - q1 AS iqr,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM country_indicators)) AS duplicate_rows
FROM ({_unpivot_sql("country_indicators")}) GROUP BY indicator
"""

CORRELATION_MATRIX = f"""
WITH cells AS ({_DISTINCT_INDICATOR_VALUES})
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(a.value + b.value) AS n,
       CASE WHEN isfinite(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS r
FROM cells a JOIN cells b USING (country) GROUP BY ALL
"""

SCALED_LONG = f"""
WITH cells AS ({_DISTINCT_INDICATOR_VALUES}),
scales AS (SELECT indicator, avg(value) AS mean, stddev_pop(value) AS std, median(value) AS middle,
                  quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM cells GROUP BY ALL)
SELECT country, indicator, value, (value - mean) / if(std = 0, 1, std) AS standard,
       (value - middle) / if(iqr = 0, 1, iqr) AS robust
FROM cells JOIN scales USING (indicator)
"""

PRIORITY_TIERS = f"""
WITH scores AS (
    SELECT country, CASE WHEN count(robust) = 6 THEN
               sum(if(indicator IN ('income', 'life_expec', 'gdpp'), -robust, robust) ORDER BY indicator) / 6
           END AS priority_score
    FROM ({SCALED_LONG}) WHERE indicator NOT IN ('exports', 'health', 'imports') GROUP BY country),
ranked AS (SELECT *, rank() OVER (ORDER BY priority_score) - 1 AS below, count(priority_score) OVER () AS n FROM scores)
SELECT country, priority_score,
       CASE WHEN priority_score IS NULL THEN NULL WHEN 3 * below <= n - 1 THEN 'Low Priority'
            WHEN 3 * below <= 2 * (n - 1) THEN 'Medium Priority' ELSE 'High Priority' END AS priority_tier,
       CASE WHEN priority_score IS NOT NULL
            THEN row_number() OVER (ORDER BY priority_score DESC NULLS LAST, country) END AS place
FROM ranked
"""

TIER_SUMMARY = f"""
SELECT priority_tier, count(*) AS n, row_number() OVER (ORDER BY priority_tier) - 1 AS code,
       arg_min(country, place) AS neediest_country, max(priority_score) AS top_score
FROM ({PRIORITY_TIERS}) WHERE priority_tier IS NOT NULL GROUP BY priority_tier
"""

_DISTANCES = f"""
WITH complete AS (FROM ({_DISTINCT_INDICATOR_VALUES}) QUALIFY count(value) OVER (PARTITION BY country) = 9),
scales AS (SELECT indicator, avg(value) AS mean, stddev_pop(value) AS std FROM complete GROUP BY ALL),
points AS (SELECT country, list((value - mean) / if(std = 0, 1, std) ORDER BY indicator) AS v
           FROM complete JOIN scales USING (indicator) GROUP BY country)
SELECT a.country, b.country AS other, list_distance(a.v, b.v) AS distance FROM points a, points b
"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE near AS (SELECT country, other FROM ({_DISTANCES}) WHERE distance <= 1.5),
cores AS (SELECT country FROM near GROUP BY country HAVING count(*) >= 5),
links AS (FROM near WHERE country IN (FROM cores) AND other IN (FROM cores)),
reached(origin, country) AS (
    SELECT country, country FROM links GROUP BY country HAVING min(other) = country
    UNION SELECT origin, other FROM reached JOIN links USING (country)),
numbered AS (SELECT country AS other, dense_rank() OVER (ORDER BY min(origin)) - 1 AS number
             FROM reached GROUP BY country)
SELECT country, coalesce(min(number), -1)::INT AS cluster,
       CASE WHEN count(*) >= 5 THEN 'core' WHEN cluster >= 0 THEN 'border' ELSE 'noise' END AS point_type
FROM near LEFT JOIN numbered USING (other) GROUP BY country
"""

TIER_SILHOUETTE = f"""
WITH tiers AS ({PRIORITY_TIERS}),
means AS (SELECT d.country, mine.priority_tier AS tier, theirs.priority_tier = mine.priority_tier AS is_own,
                 sum(distance) / nullif(count(*) FILTER (d.country <> other), 0) AS distance
          FROM ({_DISTANCES}) d JOIN tiers mine USING (country) JOIN tiers theirs ON theirs.country = other
          GROUP BY d.country, mine.priority_tier, theirs.priority_tier),
sides AS (SELECT tier, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
          FROM means GROUP BY country, tier)
SELECT coalesce(tier, 'all') AS tier, count(*) AS n,
       avg(CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END) AS silhouette
FROM sides GROUP BY ROLLUP (sides.tier) HAVING n > 0
"""
