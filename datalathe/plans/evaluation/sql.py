"""DuckDB reference queries for the evaluation jobs."""

COMPLETE_PREDICTIONS = """
SELECT DISTINCT * FROM prediction_log WHERE len(probs) = 10 AND len([p FOR p IN probs IF isfinite(p)]) = 10
"""

SCORED_PREDICTIONS = f"""
SELECT *, list_position(probs, list_max(probs)) - 1 AS predicted,
       -ln(least(greatest(probs[label + 1], 1e-7), 1 - 1e-7)) AS loss
FROM ({COMPLETE_PREDICTIONS}) WHERE label BETWEEN 0 AND 9
"""

CLASS_REPORT = f"""
WITH classes AS (
    SELECT model, c::VARCHAR AS class_label,
           count_if(label = c AND predicted = c) / greatest(count_if(predicted = c), 1) AS precision,
           count_if(label = c AND predicted = c) / greatest(count_if(label = c), 1) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (label = c) AS support
    FROM ({SCORED_PREDICTIONS}), range(10) t(c) WHERE c IN (label, predicted) GROUP BY model, c)
FROM classes
UNION ALL SELECT model, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support),
                 weighted_avg(f1, support), sum(support)::BIGINT FROM classes GROUP BY model
"""

CONFUSION_MATRIX = f"""
SELECT model, a::INT AS actual, p::INT AS predicted, count(*) FILTER (label = a AND s.predicted = p) AS n,
       n / nullif(count(*) FILTER (label = a), 0) AS row_share
FROM ({SCORED_PREDICTIONS}) s, range(10) actuals(a), range(10) guesses(p) GROUP BY model, a, p
"""

LEADERBOARD = f"""
SELECT model, count(predicted) AS n, count(*) - n AS n_skipped, avg((label = predicted)::INT) AS accuracy,
       avg(loss) AS log_loss, row_number() OVER (ORDER BY accuracy DESC NULLS LAST, model)::INT AS place
FROM (SELECT DISTINCT prediction_id, model FROM prediction_log)
LEFT JOIN ({SCORED_PREDICTIONS}) USING (prediction_id, model) GROUP BY model
"""

EARLY_STOPPING = """
WITH walked AS (
    SELECT *, row_number() OVER w AS step, isfinite(val_loss) AND val_loss < coalesce(min(val_loss)
               FILTER (isfinite(val_loss)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf') AS improves
    FROM (SELECT DISTINCT run_id, epoch, val_loss FROM training_curves WHERE val_loss IS NOT NULL)
    WINDOW w AS (PARTITION BY run_id ORDER BY epoch)),
waiting AS (SELECT *, step - max(if(improves, step, 0)) OVER (PARTITION BY run_id ORDER BY epoch) AS waited
            FROM walked),
stops AS (
    SELECT run_id, patience, count(*) FILTER (waited >= patience) > 0 AS stopped,
           coalesce(min(epoch) FILTER (waited >= patience), max(epoch)) AS stop_epoch
    FROM (SELECT DISTINCT run_id, unnest([3, 100]) AS patience FROM training_curves) LEFT JOIN waiting USING (run_id)
    GROUP BY run_id, patience)
SELECT s.*, max(epoch) AS best_epoch, min(val_loss) AS best_val_loss
FROM stops s LEFT JOIN walked w ON w.run_id = s.run_id AND improves AND epoch <= stop_epoch GROUP BY ALL
"""

CURVE_COMPARISON = """
SELECT model, epoch, count(*) AS n_runs, avg(loss) FILTER (isfinite(loss)) AS mean_loss,
       avg(val_loss) FILTER (isfinite(val_loss)) AS mean_val_loss,
       avg(val_accuracy) FILTER (isfinite(val_accuracy)) AS mean_val_accuracy
FROM (SELECT DISTINCT * FROM training_curves) GROUP BY ALL
"""
