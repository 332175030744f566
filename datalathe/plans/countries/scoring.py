"""Profile and scale the indicators, and score each country's need for support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc_nulls_last, inline, lit, struct, when

from datalathe.functions.numeric import finite_or_null, safe_divide
from datalathe.operators import encoding, profiling
from datalathe.operators.linalg import pca_project
from datalathe.operators.ordering import best_row_per_group, row_index
from datalathe.runtime import checkpoint, map_concurrently, run_concurrently
from datalathe.sources.readers import read_table

INDICATORS = (
    "child_mort",
    "exports",
    "health",
    "imports",
    "income",
    "inflation",
    "life_expec",
    "total_fer",
    "gdpp",
)
# Sign of each indicator in the priority score: +1 if a higher value means more need, -1 if it means less.
NEED_DIRECTIONS = {
    "child_mort": 1,
    "total_fer": 1,
    "inflation": 1,
    "income": -1,
    "life_expec": -1,
    "gdpp": -1,
}
TIERS = ("Low Priority", "Medium Priority", "High Priority")


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw indicator table, including duplicates."""
    return read_table(spark, data_dir, "country_indicators")


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the indicators as doubles, replace non-finite values with null and deduplicate by country."""
    indicator_cols = (
        finite_or_null(name).cast("double").alias(name) for name in INDICATORS
    )
    return checkpoint(
        read_indicators(spark, data_dir)
        .select("country", *indicator_cols)
        .dropDuplicates(["country"])
    )


def add_priority(countries: DataFrame) -> DataFrame:
    """Add ``priority_score`` and ``priority_tier``. Both are null if any indicator used in the score is missing."""
    scored_df = encoding.composite_score(countries, NEED_DIRECTIONS, "priority_score")
    return encoding.quantile_tiers(
        scored_df, "priority_score", TIERS, "priority_tier", allow_empty=True
    )


def standardized_points(countries: DataFrame) -> DataFrame:
    """Drop countries with missing indicators and add the standardized values as a ``vector`` column."""
    complete_df = countries.dropna(subset=list(INDICATORS))
    scalers = encoding.fit_standard_scales(complete_df, INDICATORS)
    return checkpoint(
        complete_df.withColumn(
            "vector", array(*(scalers[name].apply(name) for name in INDICATORS))
        )
    )


def quality_profile(raw_df: DataFrame) -> DataFrame:
    """Return missing-value counts and descriptive statistics per ``indicator``, plus the duplicate row count."""
    tasks = [
        lambda: profiling.describe_numeric(raw_df, INDICATORS),
        raw_df.count,
        profiling.duplicate_count(raw_df).first,
    ]
    stats_df, n_rows, (n_duplicates,) = run_concurrently(raw_df.sparkSession, tasks)
    n_missing = n_rows - col("n")
    return stats_df.select(
        col("column_name").alias("indicator"),
        "n",
        n_missing.alias("n_missing"),
        safe_divide(n_missing, lit(n_rows)).alias("missing_rate"),
        *stats_df.columns[2:],
        lit(n_duplicates).cast("long").alias("duplicate_rows"),
    )


def country_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw indicator table before cleaning and deduplication."""
    return quality_profile(read_indicators(spark, data_dir))


def country_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each indicator pair over the countries where both are non-null."""
    correlations_df = profiling.correlation_matrix(
        read_countries(spark, data_dir), INDICATORS
    )
    return correlations_df.toDF("indicator_a", "indicator_b", "n", "r")


def country_scaled_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country and indicator with the raw, standard-scaled and robust-scaled values."""
    countries = read_countries(spark, data_dir)
    fit_fns = (encoding.fit_standard_scales, encoding.fit_robust_scales)
    standard_scalers, robust_scalers = map_concurrently(
        spark, lambda fit_fn: fit_fn(countries, INDICATORS), fit_fns
    )
    indicator_structs = (
        struct(
            lit(name).alias("indicator"),
            col(name).alias("value"),
            standard_scalers[name].apply(name).alias("standard"),
            robust_scalers[name].apply(name).alias("robust"),
        )
        for name in INDICATORS
    )
    return countries.select("country", inline(array(*indicator_structs)))


def country_priority_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's priority score, tertile tier and rank by descending score."""
    scored_df = add_priority(read_countries(spark, data_dir)).select(
        "country", "priority_score", "priority_tier"
    )
    ranked_df = row_index(
        scored_df, [desc_nulls_last("priority_score"), "country"], name="place"
    )
    return ranked_df.withColumn(
        "place", when(col("priority_score").isNotNull(), col("place") + 1)
    )


def country_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's size, label code (in sorted label order) and top-scoring country, to check the binning."""
    tier_col = "priority_tier"
    code_col = "priority_tier_code"
    scored_df = add_priority(read_countries(spark, data_dir)).select(
        tier_col, "country", "priority_score"
    )
    label_codes = encoding.fit_label_codes(scored_df, tier_col)
    encoded_df = encoding.label_encode(scored_df, tier_col, label_codes).drop(tier_col)
    top_countries_df = best_row_per_group(
        encoded_df, ["priority_score", "country"], [False, True], [code_col]
    )
    summary_df = (
        profiling.value_counts(encoded_df, code_col)
        .join(top_countries_df, code_col)
        .toDF(code_col, "n", "neediest_country", "top_score")
    )
    decoded_df = encoding.label_decode(summary_df, tier_col, label_codes)
    return decoded_df.select(
        tier_col, "n", col(code_col).alias("code"), "neediest_country", "top_score"
    )


def country_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each country onto the first two principal components for visualization."""
    return pca_project(
        standardized_points(read_countries(spark, data_dir)).select(
            "country", "vector"
        ),
        "vector",
    )
