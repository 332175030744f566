"""Regression and classification metrics, computed per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    var_pop,
    when,
)

from datalathe.functions.columns import ColumnLike, as_column, constant_array
from datalathe.functions.numeric import clip, finite_or_null, safe_divide
from datalathe.functions.tensors import elementwise, vector_sum
from datalathe.operators.ordering import add_running_aggregates
from datalathe.operators.profiling import is_non_constant

# Probabilities are clipped to [epsilon, 1 - epsilon] to avoid log(0).
PROBABILITY_EPSILON = 1e-7


def _ratio_or_zero(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    return coalesce(safe_divide(dividend, divisor), lit(0.0))


def rmse(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = as_column(actual).cast("double") - as_column(predicted)
    return sqrt(avg(error * error))


def smape(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return an aggregate expression for the symmetric mean absolute percentage error.

    Rows where both values are 0 are included in the mean with an error of 0.
    """
    y_true = as_column(actual).cast("double")
    y_pred = as_column(predicted).cast("double")
    return 100 * avg(
        when(y_true == y_pred, 0.0).otherwise(
            safe_divide(F.abs(y_true - y_pred), (F.abs(y_true) + F.abs(y_pred)) / 2)
        )
    )


def regression_metrics(
    df: DataFrame,
    actual: str,
    predicted: str,
    keys: Sequence[str] = (),
    n_features: int = 1,
) -> DataFrame:
    """Compute ``n``, ``mae``, ``mse``, ``rmse``, ``r2``, ``adj_r2`` and ``smape``, skipping rows missing either value."""
    error = col(actual).cast("double") - col(predicted)
    stats = (
        df.dropna(subset=[actual, predicted])
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            avg(F.abs(error)).alias("mae"),
            avg(error * error).alias("mse"),
            when(is_non_constant(actual), var_pop(actual)).alias("_variance"),
            smape(actual, predicted).alias("smape"),
        )
    )
    n = col("n")
    r2 = 1 - safe_divide("mse", "_variance")
    adj_r2 = when(
        n > n_features + 1, 1 - (1 - r2) * safe_divide(n - 1, n - n_features - 1)
    )
    scores = [sqrt("mse").alias("rmse"), r2.alias("r2"), adj_r2.alias("adj_r2")]
    return stats.select(*keys, "n", "mae", "mse", *scores, "smape")


def _clip_probability(probability: Column) -> Column:
    return clip(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)


def cross_entropy(label: ColumnLike, probabilities: ColumnLike) -> Column:
    """Return the per-row log loss: the negative log of the probability predicted for the true label."""
    return -log(_clip_probability(get(probabilities, as_column(label))))


def binary_cross_entropy(targets: ColumnLike, probabilities: ColumnLike) -> Column:
    """Return the per-row mean of the element-wise log loss between two arrays with values in [0, 1]."""
    clipped = transform(probabilities, lambda p: _clip_probability(p.cast("double")))
    losses = elementwise(
        targets, clipped, lambda target, p: -target * log(p) - (1 - target) * log(1 - p)
    )
    return vector_sum(losses) / size(targets)


def _outcome_counts(
    df: DataFrame, label: str, predicted: str, keys: Sequence[str]
) -> DataFrame:
    outcomes = df.select(
        *keys, col(label).alias("actual"), col(predicted).alias("predicted")
    )
    return outcomes.groupBy(*keys, "actual", "predicted").agg(count("*").alias("n"))


def confusion_matrix(
    df: DataFrame,
    label: str,
    predicted: str,
    classes: Sequence,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` and ``row_share`` of each ``(actual, predicted)`` pair of ``classes``, including zeros."""
    class_array = constant_array(classes, df.schema[label].dataType.simpleString())
    filtered = df.filter(
        array_contains(class_array, col(label))
        & array_contains(class_array, col(predicted))
    )
    cells = map_from_entries(collect_list(struct(struct("actual", "predicted"), "n")))
    matrices = (
        _outcome_counts(filtered, label, predicted, keys)
        .groupBy(*keys)
        .agg(cells.alias("cells"))
    )

    def get_count(prediction: Column) -> Column:
        return coalesce(
            try_element_at("cells", struct("actual", prediction.alias("predicted"))),
            lit(0),
        )

    rows = matrices.filter(size("cells") > 0).withColumn("actual", explode(class_array))
    rows = rows.select(
        *keys, "actual", transform(class_array, get_count).alias("counts")
    )
    rows = rows.withColumn("total", vector_sum("counts"))
    exploded = rows.select(
        "*", explode(map_from_arrays(class_array, "counts")).alias("predicted", "n")
    )
    return exploded.select(
        *keys, "actual", "predicted", "n", safe_divide("n", "total").alias("row_share")
    )


def class_scores(
    df: DataFrame, label: str, predicted: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``precision``, ``recall``, ``f1``, ``support`` and ``correct`` per class. Undefined ratios are 0."""
    n, zero = col("n"), lit(0).cast("long")

    def build_counts(
        class_column: str, support: Column, n_predicted: Column, correct: Column
    ) -> Column:
        counts = {
            "class_label": col(class_column),
            "support": support,
            "called": n_predicted,
            "correct": correct,
        }
        return struct(*(value.alias(field) for field, value in counts.items()))

    correct = when(col("actual") == col("predicted"), n).otherwise(zero)
    class_counts = array(
        build_counts("actual", n, zero, correct),
        build_counts("predicted", zero, n, zero),
    )
    totals = (
        _outcome_counts(df, label, predicted, keys)
        .select(*keys, inline(class_counts))
        .groupBy(*keys, "class_label")
        .agg(*(F.sum(name).alias(name) for name in ("support", "called", "correct")))
    )
    return totals.select(
        *keys,
        "class_label",
        _ratio_or_zero("correct", "called").alias("precision"),
        _ratio_or_zero("correct", "support").alias("recall"),
        _ratio_or_zero(2 * col("correct"), col("called") + col("support")).alias("f1"),
        "support",
        "correct",
    )


def classification_report(
    df: DataFrame, label: str, predicted: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return per-class scores with their unweighted (``macro``) and support-weighted (``weighted``) averages."""

    def build_line(name: Column, is_mean: bool, weight: Column) -> Column:
        return struct(
            name.alias("line"),
            lit(is_mean).alias("is_mean"),
            weight.cast("double").alias("weight"),
        )

    lines = array(
        build_line(col("class_label").cast("string"), False, lit(1)),
        build_line(lit("macro"), True, lit(1)),
        build_line(lit("weighted"), True, col("support")),
    )
    means = [
        _ratio_or_zero(F.sum(col("weight") * col(score)), F.sum("weight")).alias(score)
        for score in ("precision", "recall", "f1")
    ]
    exploded = class_scores(df, label, predicted, keys).select("*", inline(lines))
    report = exploded.groupBy(*keys, "line", "is_mean").agg(
        *means, F.sum("support").alias("support")
    )
    return report.drop("is_mean").withColumnRenamed("line", "class_label")


def classification_metrics(
    df: DataFrame, label: str, predicted: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``accuracy`` and ``macro_f1`` for each group."""
    return (
        class_scores(df, label, predicted, keys)
        .groupBy(*keys)
        .agg(
            F.sum("support").alias("n"),
            safe_divide(F.sum("correct"), F.sum("support")).alias("accuracy"),
            avg("f1").alias("macro_f1"),
        )
    )


def best_round(
    curves: DataFrame,
    step: str,
    loss: str,
    patiences: Sequence[int],
    keys: Sequence[str],
) -> DataFrame:
    """Simulate early stopping for each patience value on learning curves with one row per curve and step.

    A step is an improvement if its loss is finite and below all earlier losses. Steps with a null loss are skipped.
    Returns whether the curve ``stopped``, the ``stop_step``, and the ``best_step`` and ``best_loss`` up to that step.
    """
    points = curves.select(
        *keys, step, finite_or_null(loss), col(loss).isNotNull()
    ).toDF(*keys, "_step", "_loss", "_walked")
    has_loss = col("_walked")
    point = when(col("_loss").isNotNull(), struct("_loss", "_step"))
    with_best = add_running_aggregates(
        points,
        ["_step"],
        keys,
        before={"_best": ("min", point), "_seen": ("sum", has_loss.cast("long"))},
    )
    with_best = with_best.select(
        *keys,
        col("_step").alias("_order"),
        least("_best", point).alias("_best"),
        when(has_loss, col("_step")).alias("_step"),
        when(has_loss, coalesce("_seen", lit(0))).alias("_position"),
    )
    improved_at = when(col("_best._step") == col("_step"), col("_position"))
    with_last_improvement = add_running_aggregates(
        with_best, ["_order"], keys, before={"_improved": ("max", improved_at)}
    )
    steps_since_improvement = col("_position") - coalesce(
        improved_at, "_improved", lit(-1)
    )

    state = struct("_step", "_best")
    end_states = (
        with_last_improvement.withColumn(
            "patience", explode(constant_array(patiences, "int"))
        )
        .groupBy(*keys, "patience")
        .agg(
            F.min(when(steps_since_improvement >= col("patience"), state)).alias(
                "_stop"
            ),
            F.max(state).alias("_last"),
        )
    )
    final_state = coalesce("_stop", "_last")
    return end_states.select(
        *keys,
        "patience",
        col("_stop").isNotNull().alias("stopped"),
        final_state["_step"].alias("stop_step"),
        final_state["_best"]["_step"].alias("best_step"),
        final_state["_best"]["_loss"].alias("best_loss"),
    )
