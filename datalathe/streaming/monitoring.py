"""Monitor the accuracy and confidence of deployed models as their predictions arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
)

from datalathe.functions.calendar import year_month
from datalathe.operators.drift import fit_baseline, measure_drift, snap_to_bins
from datalathe.operators.reshape import get_latest_records
from datalathe.plans.evaluation.jobs import (
    has_probabilities,
    is_scorable,
    with_outcomes,
)
from datalathe.runtime import new_scratch_path
from datalathe.sources.commits import list_commits
from datalathe.sources.readers import read_table
from datalathe.sources.table import Table
from datalathe.sources.writers import read_published, write_parquet
from datalathe.streaming.runner import (
    CATCH_UP,
    Pace,
    append_batch_totals,
    sum_by_key,
    read_stream,
    append_new_events,
    run_stream,
)

WINDOW_DAYS = 7
# Predictions before this date form each model's baseline.
MONITOR_START_DATE = dt.date(2024, 3, 8)


def stream_prediction_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain each model's accuracy and log loss over seven-day sliding windows that start daily at midnight."""
    folder = output_dir or new_scratch_path(spark, "prediction-accuracy")
    schema = (
        "prediction_id bigint, model string, day date, is_right boolean, loss double"
    )
    event_log = Table(spark, f"{folder}/predictions", schema, col("day"))
    schema = (
        "model string, window_start date, n bigint, n_right bigint, total_loss double"
    )
    windows = Table(spark, f"{folder}/windows", schema, year_month("window_start"))

    def process_batch(batch: DataFrame, tag: str) -> None:
        aggs = (
            count("*").alias("n"),
            count_if("is_right").alias("n_right"),
            F.sum("loss").alias("total_loss"),
        )
        daily = (
            append_new_events(event_log, batch.distinct(), "prediction_id", tag)
            .groupBy("model", "day")
            .agg(*aggs)
        )
        # Explode daily aggregates, rather than individual predictions, into the windows that contain them.
        window_starts = sequence(date_sub("day", WINDOW_DAYS - 1), col("day"))
        append_batch_totals(
            windows,
            daily.withColumn("window_start", explode(window_starts)),
            ["model", "window_start"],
            tag,
        )

    scored = with_outcomes(
        read_stream(spark, data_dir, "prediction_log", pace).filter(is_scorable())
    )
    derived_columns = {
        "day": col("scored_at").cast("date"),
        "is_right": col("label") == col("predicted"),
    }
    run_stream(
        scored.withColumns(derived_columns).select(*event_log.schema.names),
        process_batch,
        folder,
        pace,
    )
    metrics = {
        "accuracy": col("n_right") / col("n"),
        "log_loss": col("total_loss") / col("n"),
    }
    return (
        sum_by_key(windows.read(), ["model", "window_start"])
        .withColumns(metrics)
        .drop("n_right", "total_loss")
    )


def _extract_confidences(predictions: DataFrame) -> DataFrame:
    day = col("scored_at").cast("date").alias("day")
    confidence = array_max("probs").alias("confidence")
    return predictions.filter(has_probabilities()).select(
        "prediction_id", "model", day, confidence
    )


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitor_from: dt.date = MONITOR_START_DATE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track each model's daily confidence drift against its baseline. No labels are required.

    The baseline is fitted and saved on the first run, using rows before ``monitor_from``. If there are
    no such rows, the job fails without writing any output.
    """
    folder = output_dir or new_scratch_path(spark, "drift-monitor")
    is_monitored = col("scored_at") >= lit(monitor_from).cast("timestamp_ntz")
    if not list_commits(spark, f"{folder}/baseline"):
        reference_df = _extract_confidences(
            read_table(spark, data_dir, "prediction_log").filter(~is_monitored)
        ).distinct()
        if reference_df.isEmpty():
            raise ValueError(
                f"There are no predictions before {monitor_from} to take the baseline from."
            )
        write_parquet(
            fit_baseline(reference_df, "confidence", ["model"]), f"{folder}/baseline"
        )
    baseline = read_published(spark, f"{folder}/baseline")
    month = year_month("day")
    keys = ["model", "day"]
    schema = "prediction_id bigint, model string, day date, confidence double"
    event_log = Table(spark, f"{folder}/predictions", schema, col("day"))
    bins = Table(
        spark,
        f"{folder}/bin_counts",
        "model string, day date, confidence double, n bigint",
        month,
    )
    drift = Table(
        spark,
        f"{folder}/drift",
        "model string, day date, n bigint, psi double, shift string",
        month,
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        new_events = append_new_events(
            event_log, batch.distinct(), "prediction_id", tag
        )
        binned = snap_to_bins(new_events, "confidence", baseline, ["model"]).withColumn(
            "n", lit(1)
        )
        append_batch_totals(bins, binned, [*keys, "confidence"], tag)
        affected_bins = bins.read(bins.partitions_of(new_events)).join(
            new_events.select(*keys).distinct(), keys, "left_semi"
        )
        counts = sum_by_key(affected_bins, [*keys, "confidence"])
        metrics = measure_drift(
            counts, "confidence", baseline, ["model"], ["day"], weight="n"
        )
        drift.append(metrics.withColumnRenamed("n_actual", "n"), tag)

    stream = read_stream(spark, data_dir, "prediction_log", pace).filter(is_monitored)
    run_stream(_extract_confidences(stream), process_batch, folder, pace)
    return get_latest_records(drift.versions(), keys)
