"""Clean and profile the deliveries export, and prepare model features from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, trunc

from datalathe.functions.calendar import calendar_features
from datalathe.operators import cleaning, windows
from datalathe.operators.cleaning import SalesTable
from datalathe.operators.encoding import encode_long, fit_preprocessor
from datalathe.operators.joins import join_group_values
from datalathe.operators.ordering import add_running_aggregates
from datalathe.operators.profiling import (
    correlation_matrix,
    describe_categorical,
    target_correlations,
)
from datalathe.operators.splits import (
    SplitBounds,
    expanding_folds,
    expanding_split_bounds,
    ordered_split,
)
from datalathe.runtime import new_scratch_path, create_local_df
from datalathe.sources.readers import (
    find_first_existing_path,
    add_line_numbers,
    read_csv,
    resolve_table_path,
)
from datalathe.sources.writers import publish

LINE_NUMBER_COLUMN = "line_no"
SERIES_KEYS = ("dealer", "model")
# Known columns have fixed types regardless of data quality; other columns' types are inferred from their values.
NUMERIC_COLUMNS = (
    "units_sold",
    "production_units",
    "avg_price_usd",
    "battery_kwh",
    "range_km",
)
TEXT_COLUMNS = ("dealer", "territory", "model", "source_type", "trim_code")
# Dealer is an identifier, and one-hot encoding it would add one feature per dealer.
NON_FEATURE_COLUMNS = ("dealer",)
LAG_ROWS = (1, 2, 4)
ROLLING_WINDOW_SIZES = (2, 4)
CALENDAR_FEATURES = ("year", "quarter", "month")
TRAILING_FEATURES = (
    *(f"lag_{lag}" for lag in LAG_ROWS),
    *(f"roll_mean_{size}" for size in ROLLING_WINDOW_SIZES),
    "pct_change",
)


def read_export(
    spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read the first export in ``paths`` that exists, without enforcing a schema. Add line numbers if missing."""
    path = find_first_existing_path(spark, paths)
    export_df = (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else read_csv(spark, path, multi_line=multi_line)
    )
    return (
        export_df
        if LINE_NUMBER_COLUMN in cleaning.normalize_names(export_df).columns
        else add_line_numbers(export_df, LINE_NUMBER_COLUMN)
    )


def _read_deliveries_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, resolve_table_path(spark, data_dir, "vehicle_deliveries"))


def clean_export(export_df: DataFrame, date_forms: Sequence[str] = ()) -> SalesTable:
    """Cast the export's columns and drop duplicate and invalid rows."""
    return cleaning.clean_sales_table(
        export_df, LINE_NUMBER_COLUMN, NUMERIC_COLUMNS, TEXT_COLUMNS, date_forms
    )


def column_types(export_df: DataFrame) -> DataFrame:
    """Return each string column's share of numeric values and whether its inferred type contradicts ``fixed_type``."""
    normalized_df = cleaning.normalize_names(export_df).drop(LINE_NUMBER_COLUMN)
    row_count, numeric_counts = cleaning.count_numeric_values(
        normalized_df,
        [name for name, dtype in normalized_df.dtypes if dtype == "string"],
    )
    rows = []
    for name, count in numeric_counts.items():
        numeric_share = count / row_count if row_count else None
        inferred_type = (
            "number" if (numeric_share or 0) >= cleaning.NUMERIC_THRESHOLD else "text"
        )
        fixed_type = (
            "number"
            if name in NUMERIC_COLUMNS
            else "text" if name in TEXT_COLUMNS else None
        )
        rows.append(
            (name, numeric_share, fixed_type, fixed_type not in (None, inferred_type))
        )
    schema = "column_name string, number_share double, fixed_type string, share_disagrees boolean"
    return create_local_df(export_df.sparkSession, rows, schema)


def read_clean_deliveries(spark: SparkSession, data_dir: str) -> SalesTable:
    """Read and clean the deliveries export in ``data_dir``."""
    return clean_export(_read_deliveries_export(spark, data_dir))


def get_series_keys(table: SalesTable) -> list[str]:
    """Return the series key columns present in the table. A table with none is treated as a single series."""
    return [name for name in SERIES_KEYS if name in table.rows.columns]


def _add_trailing_features(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], target: str
) -> DataFrame:
    """Add ``time_index`` and the ``TRAILING_FEATURES``, none of which uses the current row's target."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        rolling_means = {
            f"roll_mean_{size}": windows.rolling_mean(target, size, window)
            for size in ROLLING_WINDOW_SIZES
        }
        # Use the previous report's growth rate, because the current one would leak the target.
        growth = {"pct_change": windows.pct_change(target, window, shift=1)}
        return windows.lags(target, LAG_ROWS, window) | rolling_means | growth

    return windows.add_trailing_columns(
        rows,
        keys,
        order_by,
        max(*LAG_ROWS, *ROLLING_WINDOW_SIZES),
        build_features,
        "time_index",
    )


def add_report_features(table: SalesTable) -> DataFrame:
    """Add trailing and calendar features to each series, and drop rows with any null trailing feature."""
    features_df = _add_trailing_features(
        table.rows, get_series_keys(table), [table.date, table.position], table.target
    )
    return features_df.withColumns(
        calendar_features(table.date, CALENDAR_FEATURES)
    ).dropna(subset=list(TRAILING_FEATURES))


def add_scoring_features(table: SalesTable) -> DataFrame:
    """Add the training features to every row, with nulls where they cannot be computed.

    Rows with a null target are excluded from the history of later rows. Rows in a series with the same number of
    prior reports share the same history, so their features are computed once and joined back.
    """
    keys = get_series_keys(table)
    report_count_agg = {"_reports": ("sum", col(table.target).isNotNull().cast("int"))}
    indexed_df = add_running_aggregates(
        table.rows, [table.date, table.position], keys, before=report_count_agg
    ).fillna(0, ["_reports"])
    history_df = indexed_df.groupBy(*keys, "_reports").agg(
        F.max(table.target).alias("_target")
    )
    features_df = _add_trailing_features(
        history_df, keys, ["_reports"], "_target"
    ).drop("_target")
    joined_df = join_group_values(indexed_df, features_df, [*keys, "_reports"]).drop(
        "_reports"
    )
    return joined_df.withColumns(calendar_features(table.date, CALENDAR_FEATURES))


@dataclass(frozen=True)
class ModelTable:
    """Time-ordered feature rows with ``row_index``, ``subset`` and ``label``, plus the feature column names."""

    rows: DataFrame
    holdout: SplitBounds
    numeric: list[str]
    categorical: list[str]

    @classmethod
    def of(cls, table: SalesTable) -> ModelTable:
        """Build the features and hold out the last 20% of rows as the test set."""
        features_df = add_report_features(table)
        inputs_df = cleaning.select_columns(
            features_df,
            drop=[table.position, table.date, table.target, *NON_FEATURE_COLUMNS],
        )
        split_df, holdout = ordered_split(features_df, [table.date, table.position])
        numeric_cols, categorical_cols = (
            cleaning.select_columns(inputs_df, kind=kind).columns
            for kind in ("numeric", "other")
        )
        return cls(
            split_df.withColumn("label", col(table.target)),
            holdout,
            numeric_cols,
            categorical_cols,
        )


def deliveries_schema_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the export's date, target and price columns, and infer the type of each column."""
    export_df = cleaning.normalize_names(_read_deliveries_export(spark, data_dir)).drop(
        LINE_NUMBER_COLUMN
    )
    roles = cleaning.detect_roles(export_df.columns)
    row_count, numeric_counts = cleaning.count_numeric_values(
        export_df, export_df.columns
    )
    rows = []
    for ordinal, name in enumerate(export_df.columns, start=1):
        role = next((role for role, column in roles.items() if column == name), None)
        numeric_share = numeric_counts[name] / row_count if row_count else None
        is_numeric = (
            role == "target" or (numeric_share or 0) >= cleaning.NUMERIC_THRESHOLD
        )
        inferred_type = "date" if role == "date" else "number" if is_numeric else "text"
        rows.append(
            (name, ordinal, role, numeric_counts[name], numeric_share, inferred_type)
        )
    schema = "column_name string, ordinal int, role string, number_rows bigint, number_share double, inferred_type string"
    return create_local_df(spark, rows, schema)


def deliveries_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export as a typed, deduplicated table without invalid dates or missing targets."""
    return read_clean_deliveries(spark, data_dir).rows


def deliveries_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and mode of each text column in the cleaned deliveries."""
    return describe_categorical(deliveries_clean(spark, data_dir), TEXT_COLUMNS)


def deliveries_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns of the cleaned deliveries by their correlation with units sold."""
    table = read_clean_deliveries(spark, data_dir)
    return target_correlations(table.rows, NUMERIC_COLUMNS, table.target)


def deliveries_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the cleaned deliveries' numeric columns to identify redundant features."""
    return correlation_matrix(deliveries_clean(spark, data_dir), NUMERIC_COLUMNS)


def deliveries_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and mean price by month to compare volume and price trends."""
    table = read_clean_deliveries(spark, data_dir)
    mean_price = avg(table.price) if table.price else lit(None).cast("double")
    by_month = table.rows.groupBy(trunc(table.date, "month").alias("month_start"))
    return by_month.agg(
        F.count("*").alias("n_reports"),
        F.sum(table.target).alias("units"),
        mean_price.alias("mean_price"),
    )


def deliveries_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar, lag, rolling-mean and growth features per dealer and model, using only earlier reports."""
    table = read_clean_deliveries(spark, data_dir)
    base_cols = table.position, table.date, *get_series_keys(table), table.target
    return add_report_features(table).select(
        *base_cols, "time_index", *CALENDAR_FEATURES, *TRAILING_FEATURES
    )


def deliveries_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the model inputs as sparse ``(feature, value)`` rows, using statistics fitted on the training set only.

    The statistics are written to ``output_dir`` so that ``encode_long`` can apply the same encoding to new rows.
    """
    table = ModelTable.of(read_clean_deliveries(spark, data_dir))
    fitted_stats = fit_preprocessor(
        table.rows.filter(col("subset") == "train"), table.numeric, table.categorical
    )
    published_stats = publish(
        fitted_stats, output_dir or new_scratch_path(spark, "deliveries-encoding")
    )
    return encode_long(table.rows, published_stats, [LINE_NUMBER_COLUMN, "subset"])


def deliveries_expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training set into expanding-window cross-validation folds, each testing on later rows only."""
    table = ModelTable.of(read_clean_deliveries(spark, data_dir))
    folds_df = expanding_folds(
        table.rows, expanding_split_bounds(table.holdout.train_end)
    )
    return folds_df.select("fold", LINE_NUMBER_COLUMN, "row_index", "role")
