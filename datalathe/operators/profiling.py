"""Profile DataFrame columns: counts, missing values, moments, quantiles, correlations and densities."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from datalathe.functions.columns import ColumnLike, as_column, constant_array
from datalathe.functions.distributions import NORMAL_MAX_Z, normal_pdf
from datalathe.functions.numeric import clip, finite_or_null, safe_divide
from datalathe.operators.cleaning import drop_missing, missing_to_null
from datalathe.operators.joins import join_null_safe
from datalathe.operators.ordering import sort_order, top_k
from datalathe.operators.quantiles import count_finite_values, summarize_distribution
from datalathe.operators.reshape import to_long
from datalathe.runtime import checkpoint, create_local_df, spread


def is_non_constant(column: ColumnLike) -> Column:
    """Return an aggregate expression that is true if the column is not constant.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    return F.min(column) < F.max(column)


def pearson_r(x: str, y: str) -> Column:
    """Return an aggregate expression for the Pearson correlation, or null if either column is constant.

    Both values must be non-null in every input row.
    """
    r = safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    identical = bool_and(col(x) == col(y))
    return when(
        is_non_constant(x) & is_non_constant(y),
        when(identical, 1.0).otherwise(clip(r, -1.0, 1.0)),
    )


def _restore_missing_columns(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of null statistics for each column absent from ``summary``, which has at most one row per column."""
    names_df = create_local_df(
        summary.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(broadcast(summary), "column_name", "left")


def value_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-missing value as ``n``."""
    return drop_missing(df, [column]).groupBy(*keys, column).agg(count("*").alias("n"))


def group_means(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's row count ``n`` and ``mean_<column>``, ignoring missing values.

    Rows with a missing key are dropped.
    """
    means = [avg(missing_to_null(df, name)).alias(f"mean_{name}") for name in columns]
    return drop_missing(df, keys).groupBy(*keys).agg(count("*").alias("n"), *means)


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``n_missing`` and ``missing_rate`` per column in one scan, sorted by ``n_missing`` descending."""
    names = list(columns or df.columns)
    counts = array(*(count_if(missing_to_null(df, name).isNull()) for name in names))
    totals = df.agg(count("*").alias("rows"), counts.alias("counts"))
    counts_by_name = map_from_arrays(constant_array(names, "string"), "counts")
    exploded = totals.select(
        "rows", explode(counts_by_name).alias("column_name", "n_missing")
    )
    profile = exploded.select(
        "column_name",
        "n_missing",
        safe_divide("n_missing", "rows").alias("missing_rate"),
    )
    return profile.orderBy(desc("n_missing"), "column_name")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with ``duplicate_rows``, the number of rows that deduplication would remove."""
    row_counts = df.groupBy(*map(as_column, df.columns)).agg(
        count("*").alias("_copies")
    )
    return row_counts.agg(
        coalesce(F.sum(col("_copies") - 1), lit(0)).alias("duplicate_rows")
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    parts: int = 4,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Run ``summarize_distribution`` on several numeric columns in one job, keyed by ``column_name``."""
    id_columns = [*keys, weight] if weight else list(keys)
    numeric_df = df.select(
        *id_columns, *(as_column(name).cast("double").alias(name) for name in columns)
    )
    long_df = to_long(numeric_df, id_columns, columns)
    return summarize_distribution(
        long_df, "value", parts, [*keys, "column_name"], weight
    )


def describe_numeric(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, exact quartiles and IQR of each column's finite values."""
    edges = col("edges")
    quantile_names = ("min_value", "q1", "median", "q3", "max_value")
    return _restore_missing_columns(
        summarize_columns(df, columns, weight=weight), columns
    ).select(
        "column_name",
        coalesce("n", lit(0)).alias("n"),
        "mean",
        sqrt(safe_divide("sum_of_squares", col("n") - 1)).alias("std"),
        *(edges[index].alias(name) for index, name in enumerate(quantile_names)),
        (edges[3] - edges[1]).alias("iqr"),
    )


def category_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per ``column_name`` and ``value`` as ``copies``. Values are cast to string and nulls are included."""
    string_df = df.select(
        *keys, *(as_column(name).cast("string").alias(name) for name in columns)
    )
    return (
        to_long(string_df, keys, columns)
        .groupBy(*keys, "column_name", "value")
        .agg(count("*").alias("copies"))
    )


def most_frequent_value() -> Column:
    """Return an aggregate expression for the non-null mode of ``category_counts``; ties go to the smallest value."""
    return F.min(when(col("value").isNotNull(), struct(-col("copies"), "value")))[
        "value"
    ]


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null, null and exact distinct counts, and its most frequent value."""
    non_null_count = when(col("value").isNotNull(), col("copies")).otherwise(0)
    n_missing = F.sum(col("copies") - non_null_count)
    summary = (
        category_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum(non_null_count).alias("n"),
            n_missing.alias("n_missing"),
            (n_missing / F.sum("copies")).alias("missing_rate"),
            count("value").alias("n_distinct"),
            most_frequent_value().alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )
    return _restore_missing_columns(summary, columns).fillna(
        0, ["n", "n_missing", "n_distinct", "top_count"]
    )


def _correlations(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute ``n`` and ``r`` for each pair of column indices, using the rows where both values are finite."""
    values = array(*(finite_or_null(name).cast("double") for name in columns))
    index_pairs = constant_array(
        ({"a": a, "b": b} for a, b in pairs), "struct<a: int, b: int>"
    )
    exploded = df.select(values.alias("values")).select("values", inline(index_pairs))
    valid_df = exploded.select(
        "a", "b", get("values", "a").alias("x"), get("values", "b").alias("y")
    ).dropna()
    corr_df = valid_df.groupBy("a", "b").agg(
        count("*").alias("n"), pearson_r("x", "y").alias("r")
    )
    pair_rows = [(a, b, columns[a], columns[b]) for a, b in pairs]
    pairs_df = create_local_df(
        df.sparkSession, pair_rows, "a int, b int, column_a string, column_b string"
    )
    return (
        pairs_df.join(broadcast(corr_df), ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["n"])
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ``(column_a, column_b)`` over its ``n`` pairwise-complete rows, in one scan."""
    upper_triangle = _correlations(
        df, columns, list(combinations_with_replacement(range(len(columns)), 2))
    )
    symmetric_pairs = array_distinct(
        array(array("column_a", "column_b"), array("column_b", "column_a"))
    )
    full_matrix = upper_triangle.withColumn("names", explode(symmetric_pairs))
    return full_matrix.select(
        get("names", 0).alias("column_a"), get("names", 1).alias("column_b"), "n", "r"
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank ``columns`` by their signed correlation with ``target``, which must be one of them."""
    pairs = [(index, list(columns).index(target)) for index in range(len(columns))]
    corr_df = _correlations(df, columns, pairs).select(
        col("column_a").alias("column_name"), "n", "r"
    )
    return top_k(corr_df, sort_order(["r", "column_name"], [False, True]), len(columns))


def histogram(
    df: DataFrame, column: str, bins: int = 10, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and densities in equal-width bins, including empty bins.

    All groups use the same edges so their histograms are comparable. Bins include their lower edge, and the
    last bin also includes the maximum. The range of a constant column is extended by 0.5 on each side.
    """
    counts = checkpoint(count_finite_values(df, column, keys))
    low, high = (
        bound or 0.0 for bound in counts.agg(F.min("value"), F.max("value")).first()
    )
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins

    def bin_edge(index: Column) -> Column:
        return low + index * width

    # Floating-point division can put a value in an adjacent bin, so correct the index against the reported edges.
    value = col("value")
    raw_bin = floor((col("value") - low) / width)
    bin_index = (
        raw_bin
        - (value < bin_edge(raw_bin)).cast("int")
        + (value >= bin_edge(raw_bin + 1)).cast("int")
    )
    binned = counts.groupBy(*keys, least(bin_index, lit(bins - 1)).alias("bin")).agg(
        F.sum("copies").alias("n")
    )
    totals = (
        counts.groupBy(*keys)
        .agg(F.sum("copies").alias("total"))
        .filter(col("total") > 0)
    )
    all_bins = totals.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    n_rows = coalesce("n", lit(0))
    return join_null_safe(all_bins, binned, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        bin_edge(col("bin")).alias("lower_edge"),
        bin_edge(col("bin") + 1).alias("upper_edge"),
        n_rows.alias("n_rows"),
        (n_rows / (col("total") * width)).alias("density"),
    )


def kde(df: DataFrame, column: str, points: int = 1000) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth.

    The grid extends half the data range beyond the minimum and maximum. Each distinct value's kernel is
    evaluated only at grid points where it does not underflow, and sums are partially aggregated before
    the shuffle. Returns no rows if the column has fewer than two distinct values.
    """
    spark = df.sparkSession
    counts = checkpoint(count_finite_values(df, column))
    value, freq = col("value"), col("copies")
    n, total, low, high = counts.agg(
        F.sum(freq), F.sum(freq * value), F.min(value), F.max(value)
    ).first()
    if low == high:
        return create_local_df(spark, [], "point int, value double, density double")
    sum_of_squares = counts.agg(F.sum(freq * F.pow(value - total / n, 2))).first()[0]
    bandwidth = (sum_of_squares / (n - 1)) ** 0.5 * n**-0.2
    origin = low - (high - low) / 2
    step = 2 * (high - low) / (points - 1)

    grid_value = origin + col("point") * step
    center = F.round((value - origin) / step).cast("int")
    radius = min(points, int(NORMAL_MAX_Z * bandwidth / step) + 1)
    support = sequence(
        greatest(center - radius, lit(0)), least(center + radius, lit(points - 1))
    )
    kernels = spread(counts).withColumn("point", explode(support))
    masses = kernels.select(
        "point", (freq * normal_pdf(grid_value, value, bandwidth)).alias("mass")
    )
    zero_grid = spark.range(points, numPartitions=1).select(
        col("id").cast("int"), lit(0.0)
    )
    densities = (
        masses.union(zero_grid)
        .groupBy("point")
        .agg((F.sum("mass") / n).alias("density"))
    )
    return densities.select("point", grid_value.alias("value"), "density")
