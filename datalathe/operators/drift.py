"""Measure distribution drift from a baseline with the population stability index (PSI)."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, log, size, when

from datalathe.functions.tensors import elementwise, vector_sum
from datalathe.operators.joins import join_group_values
from datalathe.operators.quantiles import count_finite_values, summarize_distribution
from datalathe.runtime import checkpoint

BINS = 10
# Added to every bin proportion so that the logarithm is defined for empty bins.
PSI_EPSILON = 1e-10
# PSI thresholds: no shift below MINOR_SHIFT, a major shift above MAJOR_SHIFT, and a minor shift in between.
MINOR_SHIFT, MAJOR_SHIFT = 0.1, 0.2


def _bin_index(value: Column, bins: int) -> Column:
    """Return the value's bin index, or -1 outside ``edges``. Bins are left-closed; the last is also right-closed."""
    edges = col("edges")
    index = size(F.filter(F.slice(edges, 2, bins - 1), lambda edge: edge <= value))
    return when(value.between(edges[0], edges[bins]), index).otherwise(-1)


def _bin_proportions(counts: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Return each group's total count ``n``, out-of-range count ``n_outside`` and bin proportions ``shares``."""
    binned = counts.withColumn("bin", _bin_index(col("value"), bins))

    def count_in_bin(index: int) -> Column:
        return F.sum(when(col("bin") == index, col("copies")).otherwise(0))

    return binned.groupBy(*keys).agg(
        F.sum("copies").alias("n"),
        count_in_bin(-1).alias("n_outside"),
        array(*(count_in_bin(index) / F.sum("copies") for index in range(bins))).alias(
            "shares"
        ),
    )


def fit_baseline(
    expected: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    bins: int = BINS,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's exact quantile ``edges``, count ``n_expected`` and bin proportions ``expected_shares``."""
    counts = checkpoint(count_finite_values(expected, column, keys, weight))
    edges = summarize_distribution(counts, "value", bins, keys, "copies").select(
        *keys, "edges"
    )
    proportions = _bin_proportions(
        join_group_values(counts, edges, keys), [*keys, "edges"], bins
    )
    return proportions.select(
        *keys,
        "edges",
        col("n").alias("n_expected"),
        col("shares").alias("expected_shares"),
    )


def snap_to_bins(
    df: DataFrame,
    column: str,
    baseline: DataFrame,
    keys: Sequence[str],
    bins: int = BINS,
) -> DataFrame:
    """Replace each value with its bin's lower edge (a sentinel if out of range), to keep running-count state small.

    ``measure_drift`` gives the same result for the snapped values. Rows without a baseline are dropped.
    """
    matched = join_group_values(df, baseline.select(*keys, "edges"), keys).dropna(
        subset=["edges"]
    )
    lower_edge = get("edges", _bin_index(col(column), bins))
    return matched.withColumn(
        column, coalesce(lower_edge, lit(-sys.float_info.max))
    ).drop("edges")


def _psi_term(actual: Column, expected: Column) -> Column:
    return (actual - expected) * log((actual + PSI_EPSILON) / (expected + PSI_EPSILON))


def measure_drift(
    actual: DataFrame,
    column: str,
    baseline: DataFrame,
    keys: Sequence[str] = (),
    periods: Sequence[str] = (),
    bins: int = BINS,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``psi`` and its severity label ``shift`` for each group with a baseline, per value of ``periods``.

    Values outside the baseline's range are not assigned to a bin but still count towards ``n_actual``.
    """
    counts = join_group_values(
        count_finite_values(actual, column, [*keys, *periods], weight), baseline, keys
    )
    proportions = _bin_proportions(
        counts.dropna(subset=["edges"]),
        [*keys, *periods, "n_expected", "expected_shares"],
        bins,
    )
    psi_score = vector_sum(elementwise("shares", "expected_shares", _psi_term)).alias(
        "psi"
    )
    scored = proportions.select(
        *keys,
        *periods,
        "n_expected",
        col("n").alias("n_actual"),
        "n_outside",
        psi_score,
    )
    shift = (
        when(col("psi") < MINOR_SHIFT, "none")
        .when(col("psi") > MAJOR_SHIFT, "major")
        .otherwise("minor")
    )
    return scored.withColumn("shift", shift)


def psi(
    expected: DataFrame,
    actual: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    bins: int = BINS,
    weight: str | None = None,
) -> DataFrame:
    """Compute the PSI between the ``expected`` and ``actual`` samples of a column for each group."""
    baseline = fit_baseline(expected, column, keys, bins, weight)
    return measure_drift(actual, column, baseline, keys, bins=bins, weight=weight)
