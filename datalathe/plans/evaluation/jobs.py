"""Compute metrics from logged predictions and learning curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, desc_nulls_last, when

from datalathe.functions.tensors import arg_max, is_finite_vector
from datalathe.operators.metrics import (
    best_round,
    classification_report,
    confusion_matrix,
    cross_entropy,
)
from datalathe.operators.ordering import add_rank
from datalathe.operators.profiling import group_means
from datalathe.sources.readers import read_table

N_CLASSES = 10
# Typical early-stopping patience for a neural network and a boosted model, respectively.
PATIENCE_VALUES = (3, 100)


def has_probabilities() -> Column:
    """Check that a logged prediction has a finite probability for every class."""
    return is_finite_vector("probs", N_CLASSES)


def is_scorable() -> Column:
    """Check that a logged prediction has a valid label and a finite probability for every class."""
    return col("label").between(0, N_CLASSES - 1) & has_probabilities()


def with_outcomes(predictions: DataFrame) -> DataFrame:
    """Replace ``probs`` with the ``predicted`` class and the ``loss``, both null for rows that cannot be scored."""
    outcome_cols = {
        "predicted": arg_max("probs"),
        "loss": cross_entropy("label", "probs"),
    }
    masked_cols = {
        name: when(is_scorable(), expr) for name, expr in outcome_cols.items()
    }
    return predictions.withColumns(masked_cols).drop("probs")


def _read_distinct_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated prediction outcomes. Probabilities are reduced first to keep the shuffled rows narrow."""
    return with_outcomes(
        read_table(spark, data_dir, "prediction_log").drop("scored_at")
    ).distinct()


def prediction_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each deployed model, with macro and weighted averages."""
    scored = _read_distinct_outcomes(spark, data_dir).dropna(subset=["predicted"])
    return classification_report(scored, "label", "predicted", ["model"])


def prediction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each deployed model, including zero-count cells."""
    return confusion_matrix(
        _read_distinct_outcomes(spark, data_dir),
        "label",
        "predicted",
        range(N_CLASSES),
        ["model"],
    )


def prediction_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deployed models by accuracy, and report their log loss and number of unscorable predictions."""
    by_model = _read_distinct_outcomes(spark, data_dir).groupBy("model")
    metrics = by_model.agg(
        count("predicted").alias("n"),
        count_if(col("predicted").isNull()).alias("n_skipped"),
        avg((col("predicted") == col("label")).cast("double")).alias("accuracy"),
        avg("loss").alias("log_loss"),
    )
    return add_rank(metrics, [desc_nulls_last("accuracy"), "model"])


def training_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on each logged run and return the stop epoch and best epoch per patience value."""
    curves = (
        read_table(spark, data_dir, "training_curves")
        .select("run_id", "epoch", "val_loss")
        .distinct()
    )
    results = best_round(curves, "epoch", "val_loss", PATIENCE_VALUES, ["run_id"])
    return results.toDF(
        "run_id", "patience", "stopped", "stop_epoch", "best_epoch", "best_val_loss"
    )


def training_curve_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean learning curve per model type, to compare convergence speed and final loss."""
    curves = read_table(spark, data_dir, "training_curves").distinct()
    means = group_means(
        curves, ["model", "epoch"], ["loss", "val_loss", "val_accuracy"]
    )
    return means.withColumnRenamed("n", "n_runs")
