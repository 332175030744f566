"""DuckDB batch queries that reproduce the final output of the streaming jobs."""

from datalathe.plans.assistant.sql import REQUEST_ROUTING
from datalathe.plans.demand.sql import CURRENT_ROWS, psi_sql
from datalathe.plans.evaluation.sql import COMPLETE_PREDICTIONS, SCORED_PREDICTIONS

HOURLY_ROUTES = f"""
SELECT date_trunc('hour', received_at) AS hour_start, response_type, count(*) AS n_requests,
       coalesce(sum(len(keywords)), 0)::BIGINT AS n_keywords
FROM ({REQUEST_ROUTING}) JOIN (SELECT DISTINCT request_id, received_at FROM agent_requests) USING (request_id)
GROUP BY ALL
"""

SESSIONS = """
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY received_at, request_id) AS place,
           lower(query_text) = 'exit' AS is_exit
    FROM (SELECT DISTINCT * FROM agent_requests WHERE session_id IS NOT NULL))
SELECT session_id, min(received_at) AS started_at, min(received_at) FILTER (is_exit) AS closed_at,
       coalesce(min(place) FILTER (is_exit) - 1, count(*)) AS n_answered,
       coalesce(count(*) - min(place) FILTER (is_exit), 0) AS n_ignored
FROM ordered GROUP BY session_id
"""

DAILY_TOTALS = f"""
SELECT store, sale_date, count(*) AS n_items, count(*) - count(sales) AS n_missing,
       coalesce(sum(sales), 0)::BIGINT AS total_sales
FROM ({CURRENT_ROWS}) GROUP BY ALL
"""


def _trailing_aggregate_sql(agg_func: str, days: int) -> str:
    window_filter = f"FILTER (age <= {days})"
    return f"CASE WHEN count(sales) {window_filter} >= {max(3, days // 4)} THEN {agg_func}(sales) {window_filter} END"


NEXT_DAY_FEATURES = f"""
SELECT store, item, feature_date, max(sales) FILTER (age = 7) AS lag_7, max(sales) FILTER (age = 364) AS lag_364,
       {_trailing_aggregate_sql("avg", 7)} AS roll_mean_7, {_trailing_aggregate_sql("avg", 28)} AS roll_mean_28, {_trailing_aggregate_sql("avg", 365)} AS roll_mean_365,
       {_trailing_aggregate_sql("stddev_samp", 28)} AS roll_std_28, roll_mean_7 / nullif(roll_mean_28, 0) AS trend_ratio
FROM (SELECT *, max(sale_date) OVER (PARTITION BY store, item) + 1 AS feature_date, feature_date - sale_date AS age
      FROM ({CURRENT_ROWS}))
GROUP BY store, item, feature_date
"""

_CONFIDENCES = f"SELECT model AS key, scored_at::DATE AS period, list_max(probs) AS x FROM ({COMPLETE_PREDICTIONS})"
_FIRST_WEEK = f"{_CONFIDENCES} WHERE scored_at < '2024-03-08'"
_LATER_DAYS = f"{_CONFIDENCES} WHERE scored_at >= '2024-03-08'"

CONFIDENCE_DRIFT = f"""
SELECT key AS model, period AS day, n_actual AS n, psi, shift FROM ({psi_sql(_FIRST_WEEK, _LATER_DAYS)})
"""

SLIDING_ACCURACY = f"""
SELECT model, scored_at::DATE - back::INT AS window_start, count(*) AS n, avg((label = predicted)::INT) AS accuracy,
       avg(loss) AS log_loss
FROM ({SCORED_PREDICTIONS}), range(7) t(back) GROUP BY ALL
"""
