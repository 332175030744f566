"""Reports and statistical checks on the demand history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    date_add,
    date_format,
    desc,
    element_at,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    trunc,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from datalathe.functions.calendar import week_start
from datalathe.functions.columns import constant_array
from datalathe.functions.numeric import safe_divide, bucket_by_sign
from datalathe.operators import seasonality, windows
from datalathe.operators.drift import psi
from datalathe.operators.encoding import fit_label_codes, label_encode
from datalathe.operators.joins import LookupTable
from datalathe.operators.linalg import matmul
from datalathe.operators.ordering import top_k
from datalathe.operators.probability import expected_frequencies
from datalathe.operators.profiling import describe_numeric, histogram, missing_profile
from datalathe.operators.reshape import union_by_name, to_long, to_wide
from datalathe.operators.significance import adf_test
from datalathe.plans.demand.history import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    get_current_sales,
    has_key,
    read_history,
)
from datalathe.runtime import (
    cached,
    checkpoint,
    run_concurrently,
    new_scratch_path,
    get_shuffle_partitions,
)
from datalathe.sources.commits import commit
from datalathe.sources.writers import write_csv

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
# Sales before this date are the baseline against which drift is measured.
DRIFT_START_DATE = dt.date(2017, 1, 1)
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 2000


def _read_non_null_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_sales(read_history(spark, data_dir)).dropna(subset=["sales"])


def _build_section(
    name: str, rows: DataFrame, label: Column, value_col: str
) -> DataFrame:
    columns = lit(name), label.cast("string"), col(value_col).cast("double")
    return rows.select(*columns).toDF("section", "label", "value")


def _build_summary_section(
    summary_df: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    metrics_df = summary_df.select(
        *(value.cast("double").alias(label) for label, value in metrics.items())
    )
    return _build_section(
        "summary", to_long(metrics_df, [], list(metrics)), col("column_name"), "value"
    )


def demand_eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the history as ``(section, label, value)`` rows: a summary, daily totals, seasonal and series means.

    The report is written partitioned by section, along with a CSV of missing values per input column.
    """
    report_dir = output_dir or new_scratch_path(spark, "demand-report")
    history_df = read_history(spark, data_dir)
    with cached(get_current_sales(history_df)) as sales_df:
        daily_df, series_df, stats_df, _ = run_concurrently(
            spark,
            [
                lambda: checkpoint(
                    seasonality.daily_totals(sales_df, "sale_date", "sales")
                ),
                lambda: checkpoint(
                    seasonality.series_profile(
                        sales_df, SERIES_KEYS, "sale_date", "sales"
                    )
                ),
                lambda: describe_numeric(sales_df, ["sales"]),
                lambda: write_csv(
                    missing_profile(history_df), f"{report_dir}/missing_values"
                ),
            ],
        )
    count_cols = {
        "rows": "n_rows",
        "stores": "n_store",
        "items": "n_item",
        "series": "n_series",
    }
    panel_metrics = {label: col(name) for label, name in count_cols.items()} | {
        "missing_sales": col("n_missing")
    }
    panel_metrics |= {
        name: date_format(name, "yyyyMMdd") for name in ("first_date", "last_date")
    }
    stat_cols = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")
    sections = [
        _build_summary_section(
            seasonality.panel_summary(series_df, SERIES_KEYS), panel_metrics
        ),
        _build_summary_section(
            stats_df, {name.removesuffix("_value"): col(name) for name in stat_cols}
        ),
        _build_section("daily_total", daily_df, col("sale_date"), "total"),
        _build_section(
            "weekday_mean",
            seasonality.weekday_profile(daily_df, "sale_date"),
            col("weekday"),
            "mean",
        ),
        _build_section(
            "month_mean",
            seasonality.month_profile(daily_df, "sale_date"),
            col("month"),
            "mean",
        ),
        _build_section("series_mean", series_df, concat_ws("/", *SERIES_KEYS), "mean"),
    ]
    report_df = checkpoint(union_by_name(sections))
    commit(
        spark, f"{report_dir}/sections", report_df.write.partitionBy("section").parquet
    )
    return report_df


def _to_dense_array(entries: Column, length: int) -> Column:
    """Build a dense array with each sorted entry's ``mean`` at index ``code``, null-padding gaps without lookups."""
    null_value = lit(None).cast("double")

    def pad_entry(entry: Column, index: Column) -> Column:
        gap_start = coalesce(get(entries, index - 1)["code"] + 1, lit(0))
        return concat(
            array_repeat(null_value, entry["code"] - gap_start), array(entry["mean"])
        )

    trailing_nulls = array_repeat(
        null_value, length - 1 - element_at(entries, -1)["code"]
    )
    return concat(flatten(transform(entries, pad_entry)), trailing_nulls)


def demand_store_item_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    items_per_sheet: int = 1000,
) -> DataFrame:
    """Return each store's mean daily sales as an array ordered by item ID, with null for items without sales data.

    Also exports a pivot table with one column per item, split into CSV sheets of up to ``items_per_sheet`` items.
    """
    means_df = checkpoint(
        _read_non_null_sales(spark, data_dir)
        .groupBy(*SERIES_KEYS)
        .agg(avg("sales").alias("mean"))
    )
    item_codes_df = fit_label_codes(means_df, "item")
    export_dir = output_dir or new_scratch_path(spark, "store-item-means")
    encoded_df = label_encode(means_df, "item", item_codes_df)
    n_items = item_codes_df.count()
    for sheet_number, first_code in enumerate(
        range(0, n_items, items_per_sheet), start=1
    ):
        sheet_df = encoded_df.filter(
            col("item_code").between(first_code, first_code + items_per_sheet - 1)
        )
        write_csv(
            seasonality.pivot_mean(sheet_df, *SERIES_KEYS, "mean"),
            f"{export_dir}/sheet_{sheet_number}",
            ["store"],
        )

    entries = sort_array(
        collect_list(struct(col("item_code").cast("int").alias("code"), "mean"))
    )
    # Set the partition count explicitly, because the dense output rows are much larger than the sparse input.
    by_store = encoded_df.repartition(
        get_shuffle_partitions(encoded_df), "store"
    ).groupBy("store")
    entries_df = by_store.agg(count("*").alias("n_items"), entries.alias("entries"))
    return entries_df.select(
        "store", "n_items", _to_dense_array(col("entries"), n_items).alias("mean_sales")
    )


def demand_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed per month and overall in a single scan, using fixed-size HLL and KLL sketches."""
    valid_df = read_history(spark, data_dir).filter(
        has_key() & col("sales").isNotNull()
    )
    distinct_exprs = {
        "n_stores": col("store"),
        "n_items": col("item"),
        "n_series": xxhash64(*SERIES_KEYS),
    }
    monthly_df = valid_df.groupBy(trunc("sale_date", "month").alias("month")).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(value, _DISTINCT_SKETCH_BITS).alias(name)
            for name, value in distinct_exprs.items()
        ),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
        F.sum(col("sales").cast("double")).alias("total"),
        kll_sketch_agg_bigint("sales", _QUANTILE_SKETCH_SIZE).alias("sales"),
    )
    merged_sketch = kll_merge_agg_bigint("sales", _QUANTILE_SKETCH_SIZE)
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    profile_df = monthly_df.rollup("month").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_exprs
        ),
        F.min("min_sales").alias("min_sales"),
        F.max("max_sales").alias("max_sales"),
        (F.sum("total") / F.sum("n_rows")).alias("mean_sales"),
        *(
            kll_sketch_get_quantile_bigint(merged_sketch, lit(p))
            .cast("double")
            .alias(q)
            for q, p in quartiles.items()
        ),
    )
    period = coalesce(date_format("month", "yyyy-MM"), lit("all"))
    return profile_df.withColumn("month", period).withColumnRenamed("month", "period")


def demand_weekly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales to one row per series and week and one column per weekday, without summing or imputing."""
    sales_df = get_current_sales(read_history(spark, data_dir)).withColumn(
        "week_start", week_start("sale_date")
    )
    return to_wide(
        sales_df,
        [*SERIES_KEYS, "week_start"],
        weekday("sale_date"),
        "sales",
        dict(enumerate(WEEKDAYS)),
    )


def weekly_wide_to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot the output of ``demand_weekly_wide`` to seven daily rows per week, keeping nulls."""
    long_df = to_long(
        wide_df, [*SERIES_KEYS, "week_start"], WEEKDAYS, "weekday", "sales"
    )
    offset = (
        array_position(constant_array(WEEKDAYS, "string"), col("weekday")).cast("int")
        - 1
    )
    return long_df.select(
        *SERIES_KEYS, date_add("week_start", offset).alias("sale_date"), "sales"
    )


def demand_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and relative day-over-day change and its band, where both days' sales are known."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("sale_date")
    changes_df = _read_non_null_sales(spark, data_dir).withColumns(
        {
            "gap": windows.difference(unix_date("sale_date"), series_window),
            "difference": windows.difference("sales", series_window),
            "pct_change": windows.pct_change("sales", series_window),
        }
    )
    return (
        changes_df.filter(col("gap") == 1)
        .drop("gap")
        .withColumn("band", bucket_by_sign("difference"))
    )


def _compute_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    by_series = _read_non_null_sales(spark, data_dir).groupBy(*SERIES_KEYS)
    return checkpoint(
        by_series.agg(
            F.sum("sales").alias("total_sales"), avg("sales").alias("mean_sales")
        )
    )


def demand_top_items(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each store's best-selling items with their share of the store's total sales."""
    series_totals_df = _compute_series_totals(spark, data_dir)
    store_totals_df = series_totals_df.groupBy("store").agg(
        F.sum("total_sales").alias("store_sales")
    )
    top_items_df = top_k(
        series_totals_df, [desc("total_sales"), "item"], top, ["store"]
    ).join(store_totals_df, "store")
    share = safe_divide("total_sales", "store_sales").alias("store_share")
    return top_items_df.select(
        "store", "place", "item", "total_sales", "mean_sales", share
    )


def store_demand_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the store-by-item sales matrix by its transpose and compute the cosine similarity between stores."""
    sales_df = _compute_series_totals(spark, data_dir).select(
        *SERIES_KEYS, col("total_sales").cast("double")
    )
    norm_lookup = LookupTable(
        sales_df.groupBy("store").agg(
            sqrt(F.sum(F.pow("total_sales", 2))).alias("length")
        ),
        ["store"],
    )
    products_df = matmul(sales_df.toDF("i", "j", "v"), sales_df.toDF("j", "i", "v"))
    for index_col, suffix in (("i", "a"), ("j", "b")):
        products_df = norm_lookup.attach(
            products_df.withColumnRenamed(index_col, "store")
        )
        products_df = products_df.withColumnsRenamed(
            {"store": f"store_{suffix}", "length": f"length_{suffix}"}
        )
    cosine = safe_divide("product", col("length_a") * col("length_b")).alias("cosine")
    renamed_df = products_df.withColumnsRenamed(
        {"terms": "shared_items", "v": "product"}
    )
    return renamed_df.select("store_a", "store_b", "shared_items", "product", cosine)


def demand_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller stationarity test on each series and its first difference."""
    return adf_test(
        _read_non_null_sales(spark, data_dir), "sales", "sale_date", SERIES_KEYS
    )


def demand_drift_psi(
    spark: SparkSession, data_dir: str, drift_from: dt.date = DRIFT_START_DATE
) -> DataFrame:
    """Compute the population stability index (PSI) of each store's daily sales against the training period."""
    is_baseline = (col("sale_date") < lit(drift_from)).alias("is_baseline")
    counts_df = checkpoint(
        _read_non_null_sales(spark, data_dir)
        .groupBy("store", "sales", is_baseline)
        .count()
    )
    return psi(
        counts_df.filter("is_baseline"),
        counts_df.filter("not is_baseline"),
        "sales",
        ["store"],
        weight="count",
    )


def demand_drift_histogram(
    spark: SparkSession,
    data_dir: str,
    drift_from: dt.date = DRIFT_START_DATE,
    bins: int = 30,
) -> DataFrame:
    """Build histograms of daily sales for the training and production periods on shared bins, to locate drift."""
    period = when(col("sale_date") < lit(drift_from), "training").otherwise(
        "production"
    )
    return histogram(
        _read_non_null_sales(spark, data_dir).withColumn("period", period),
        "sales",
        bins,
        ["period"],
    )


def demand_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' observed sales frequencies with those expected under Poisson, binomial and normal fits."""
    return expected_frequencies(
        _read_non_null_sales(spark, data_dir).select(*SERIES_DAY_KEYS, "sales"),
        "sales",
        SERIES_KEYS,
    )
