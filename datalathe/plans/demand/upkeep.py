"""Batch inference and incremental training for the saved demand model between full retrains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from datalathe.models.residual_trees import BoostingSettings
from datalathe.operators.metrics import rmse, smape
from datalathe.operators.reshape import union_by_name
from datalathe.plans.demand.forecasting import (
    SETTINGS,
    DemandLearner,
    DemandModel,
    answer_requests,
    labelled_features,
)
from datalathe.plans.demand.history import read_history
from datalathe.sources.readers import read_table


def forecast_by_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast every request using the latest final model and the current history, without retraining."""
    history = read_history(spark, data_dir)
    requests = read_table(spark, data_dir, "demand_requests")
    return answer_requests(
        DemandModel.load(spark, f"{model_dir}/final"), history, requests, output_dir
    )


def update_demand_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    rounds: int = 100,
    settings: BoostingSettings = SETTINGS,
    progress_dir: str | None = None,
) -> DataFrame:
    """Train the final demand model for more boosting rounds on the current history and save it as a new version.

    Existing trees and category encodings are preserved, and new stores and items are assigned new codes. Returns
    the one-step-ahead errors of the ``saved`` and ``updated`` models. The new rounds are trained on those same rows,
    so the errors are in-sample: they show what the saved model missed, but measuring accuracy needs a full retrain.
    """
    if rounds < 1:
        raise ValueError("An update must add at least one round.")
    saved_model = DemandModel.load(spark, f"{model_dir}/final")
    features = labelled_features(read_history(spark, data_dir))
    updated_model = DemandLearner(features, settings, progress_dir, saved_model).model(
        saved_model.trees.rounds + rounds
    )
    updated_model.save(spark, f"{model_dir}/final")
    return union_by_name(
        model.score(features).agg(
            lit(name).alias("model"),
            lit(model.trees.rounds).alias("rounds"),
            count("*").alias("n"),
            smape("sales", "forecast").alias("smape"),
            rmse("sales", "forecast").alias("rmse"),
        )
        for name, model in (("saved", saved_model), ("updated", updated_model))
    )
