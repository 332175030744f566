"""Incrementally update demand totals and next-day features as new, late and restated sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest

from datalathe.functions.calendar import year_month
from datalathe.operators.reshape import get_latest_records
from datalathe.operators.seasonality import daily_totals
from datalathe.plans.demand.features import stored_features_on
from datalathe.plans.demand.history import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    HistoryStore,
    has_key,
)
from datalathe.runtime import checkpoint, new_scratch_path
from datalathe.sources.table import Table
from datalathe.streaming.runner import CATCH_UP, Pace, read_stream, run_stream


def stream_demand_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain daily sales totals per store. A restatement replaces the previous value instead of adding to it."""
    folder = output_dir or new_scratch_path(spark, "daily-totals")
    history = HistoryStore(spark, f"{folder}/history")
    schema = "store bigint, sale_date date, n_items bigint, n_missing bigint, total_sales bigint"
    totals = Table(spark, f"{folder}/totals", schema, year_month("sale_date"))
    keys = ["store", "sale_date"]

    def process_batch(batch: DataFrame, tag: str) -> None:
        months = history.merge(batch, tag)
        affected_sales = history.read(
            months, batch.filter(has_key()).select(*keys).distinct()
        )
        daily = daily_totals(affected_sales, "sale_date", "sales", ["store"])
        updated_totals = daily.withColumn("n_missing", col("n_rows") - col("n_values"))
        totals.append(
            updated_totals.withColumnsRenamed(
                {"n_rows": "n_items", "total": "total_sales"}
            ),
            tag,
        )

    run_stream(
        read_stream(spark, data_dir, "demand_history", pace),
        process_batch,
        folder,
        pace,
    )
    return get_latest_records(totals.versions(), keys)


def stream_demand_next_day_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain lag and rolling features for scoring the day after each series' latest date."""
    folder = output_dir or new_scratch_path(spark, "next-day-features")
    history = HistoryStore(spark, f"{folder}/history")
    schema = (
        "store bigint, item bigint, feature_date date, lag_7 bigint, lag_364 bigint, roll_mean_7 double, "
        "roll_mean_28 double, roll_mean_365 double, roll_std_28 double, trend_ratio double"
    )
    features = Table(spark, f"{folder}/features", schema)

    def process_batch(batch: DataFrame, tag: str) -> None:
        history.merge(batch, tag)
        batch_series = (
            batch.filter(has_key())
            .groupBy(*SERIES_KEYS)
            .agg(date_add(F.max("sale_date"), 1).alias("day_after"))
        )
        next_day = greatest("day_after", "feature_date").alias("sale_date")
        existing = get_latest_records(
            features.versions(), SERIES_KEYS, batch_series.select(*SERIES_KEYS)
        )
        target_dates = checkpoint(
            batch_series.join(existing, SERIES_KEYS, "left").select(
                *SERIES_KEYS, next_day
            )
        )
        updates = stored_features_on(
            history, target_dates.select(*SERIES_DAY_KEYS)
        ).withColumnRenamed("sale_date", "feature_date")
        features.append(updates, tag)

    run_stream(
        read_stream(spark, data_dir, "demand_history", pace),
        process_batch,
        folder,
        pace,
    )
    return get_latest_records(features.versions(), SERIES_KEYS)
