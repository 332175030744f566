"""Empirical probability estimates from DataFrame rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from datalathe.functions.columns import ColumnLike, as_column
from datalathe.functions.distributions import binomial_pmf, normal_pdf, poisson_pmf
from datalathe.functions.numeric import safe_divide, seeded_hash
from datalathe.operators.cleaning import drop_missing
from datalathe.operators.joins import join_group_values
from datalathe.operators.ordering import number_rows
from datalathe.operators.profiling import value_counts
from datalathe.runtime import checkpoint

CLASSES_PER_BLOCK = 1024


def draw_probabilities(
    df: DataFrame, column: str, block_size: int = CLASSES_PER_BLOCK
) -> DataFrame:
    """Compute the probability of each ``(first, second)`` outcome when two rows are drawn without replacement.

    Rows are first aggregated to class counts. The output is inherently quadratic in the number of classes, so it
    is built in tiles of about ``block_size`` classes per side, and no task has to hold all classes.
    """
    counts = checkpoint(value_counts(df, column).toDF("value", "n"))
    n_classes, total = counts.agg(count("*"), coalesce(F.sum("n"), lit(0))).first()
    n_blocks = max(1, math.ceil(n_classes / block_size))
    block_id = pmod(xxhash64("value"), lit(n_blocks))
    all_block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
    blocks = counts.groupBy(block_id.alias("block")).agg(
        collect_list(struct("value", "n")).alias("classes")
    )
    first_blocks = blocks.select("block", all_block_ids, "classes").toDF(
        "row", "column", "firsts"
    )
    second_blocks = blocks.select(all_block_ids, "block", "classes").toDF(
        "row", "column", "seconds"
    )
    tiles = (
        first_blocks.join(second_blocks, ["row", "column"])
        .repartition(n_blocks)
        .filter(lit(total >= 2))
    )
    first_draws = tiles.select(inline("firsts").alias("first", "a"), "seconds")
    outcomes = first_draws.select("first", "a", inline("seconds").alias("second", "b"))

    n_remaining = col("b") - (col("first") == col("second")).cast("long")
    p_first = col("a") / total
    p_conditional = n_remaining / (total - 1)
    is_independent = n_remaining.cast("decimal(19,0)") * total == col("b").cast(
        "decimal(19,0)"
    ) * (total - 1)
    return outcomes.select(
        "first",
        "second",
        p_first.alias("p_first"),
        (col("b") / total).alias("p_second"),
        p_conditional.alias("p_conditional"),
        (p_first * p_conditional).alias("p_joint"),
        is_independent.alias("independent"),
    )


def bayes_posterior(
    prior: ColumnLike, likelihood_if_true: ColumnLike, likelihood_if_false: ColumnLike
) -> Column:
    """Return the posterior probability of a binary hypothesis using Bayes' theorem."""
    p_joint = as_column(prior) * as_column(likelihood_if_true)
    return safe_divide(
        p_joint, p_joint + (1 - as_column(prior)) * as_column(likelihood_if_false)
    )


def token_posteriors(
    df: DataFrame, tokens: ColumnLike, flagged: ColumnLike
) -> DataFrame:
    """For each token, compute the unsmoothed probability that a document containing it is flagged."""
    is_flagged = as_column(flagged)
    class_counts = (
        count_if("flagged").alias("n_flagged"),
        count_if(~col("flagged")).alias("n_other"),
    )
    total_flagged, total_other = (
        df.select(is_flagged.alias("flagged")).agg(*class_counts).first()
    )
    document_tokens = df.select(
        explode(array_distinct(tokens)).alias("token"), is_flagged.alias("flagged")
    )
    estimates = {
        "prior": lit(total_flagged / max(total_flagged + total_other, 1)),
        "p_given_flagged": col("n_flagged") / max(total_flagged, 1),
        "p_given_other": col("n_other") / max(total_other, 1),
    }
    token_stats = (
        document_tokens.groupBy("token").agg(*class_counts).withColumns(estimates)
    )
    return token_stats.withColumn("posterior", bayes_posterior(*estimates))


def expected_frequencies(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return observed and expected frequencies of each non-negative count under three distributions fitted per group.

    The Poisson and normal distributions are fitted from the group's mean and population standard deviation.
    The binomial distribution uses the group's maximum as the number of trials.
    """
    counts = checkpoint(
        value_counts(df.filter(col(column) >= 0), column, keys).withColumnRenamed(
            "n", "observed"
        )
    )
    k = col(column).cast("decimal(19,0)")
    observed = col("observed")
    n = F.sum(observed)
    total = F.sum(observed * k)
    sum_of_squares = F.sum(observed * k * k)
    fitted_params = counts.groupBy(*keys).agg(
        n.alias("_n"),
        (total.cast("double") / n).alias("_mean"),
        when(
            count("*") > 1,
            sqrt((n * sum_of_squares - total * total).cast("double")) / n,
        ).alias("_std"),
        F.max(column).alias("_trials"),
    )
    size = col("_n")
    mean = col("_mean")
    trials = col("_trials")
    return join_group_values(counts, fitted_params, keys).select(
        *keys,
        column,
        "observed",
        (size * poisson_pmf(column, mean)).alias("poisson_expected"),
        (size * binomial_pmf(column, trials, safe_divide(mean, trials))).alias(
            "binomial_expected"
        ),
        (size * normal_pdf(column, mean, col("_std"))).alias("normal_expected"),
    )


def bootstrap_means(
    df: DataFrame,
    column: str,
    id_column: str,
    size: int = 30,
    replicates: int = 5000,
    seed: int = 7,
) -> DataFrame:
    """Return the means of ``replicates`` bootstrap samples and the standard error from the central limit theorem.

    Rows are indexed in id order and drawn with replacement by a seeded hash, so the draws do not depend on
    partitioning or storage order.
    """
    population, n = number_rows(
        drop_missing(df.select(id_column, column), [column]), [id_column], "_position"
    )
    mean, std = population.agg(avg(column), stddev_pop(column)).first()
    draws = df.sparkSession.range(replicates * size).select(
        floor(col("id") / size).cast("int").alias("replicate"),
        col("id").alias("_draw"),
        pmod(seeded_hash(seed, "id"), lit(max(n, 1))).alias("_position"),
    )
    sampled_ids = sort_array(collect_list(struct("_draw", id_column)))[id_column]
    samples = draws.join(population, "_position").groupBy("replicate")
    return samples.agg(
        sampled_ids.alias("ids"), avg(column).alias("sample_mean")
    ).withColumns(
        {
            "population_mean": lit(mean).cast("double"),
            "expected_std": lit(std).cast("double") / math.sqrt(size),
        }
    )
