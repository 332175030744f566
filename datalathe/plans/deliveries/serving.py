"""Persist a self-contained deliveries model and use it to batch score new exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exists, isnull, lit, struct, when

from datalathe.operators.cleaning import clean_sales_table, normalize_names
from datalathe.plans.deliveries.preparation import (
    LINE_NUMBER_COLUMN,
    TRAILING_FEATURES,
    add_scoring_features,
    read_export,
)
from datalathe.runtime import checkpoint, new_scratch_path
from datalathe.sources.writers import load_model, publish, save_model


@dataclass(frozen=True)
class SalesModel:
    """A fitted ``pipeline`` (imputation, scaling, categorical encoding, regression) and its input parsing metadata.

    ``columns`` holds the training export's normalised column names, and ``numeric`` the subset parsed as numbers.
    ``trained_until`` is the date and line number of the last training row.
    """

    pipeline: PipelineModel
    name: str
    columns: Sequence[str]
    numeric: Sequence[str]
    date_forms: Sequence[str]
    trained_until: tuple[str, int]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline and its metadata together as a new version under ``path``."""
        save_model(
            spark,
            self.pipeline,
            path,
            {field.name: getattr(self, field.name) for field in fields(self)[1:]},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SalesModel:
        """Load the latest model version under ``path``."""
        pipeline, metadata = load_model(spark, path)
        return cls(pipeline, **metadata)

    def score(self, export_df: DataFrame) -> DataFrame:
        """Return the ``status`` and the ``actual`` and ``predicted`` target of each distinct row with a valid date.

        Nothing is refitted. Columns are cast to their training types instead of being inferred from this export,
        and extra columns are ignored.
        """
        normalized_df = normalize_names(export_df)
        if missing_cols := [
            name for name in self.columns if name not in normalized_df.columns
        ]:
            raise ValueError(
                f"The export lacks columns that the model needs: {', '.join(missing_cols)}."
            )
        text_cols = [name for name in self.columns if name not in self.numeric]
        table = clean_sales_table(
            normalized_df.select(*self.columns),
            LINE_NUMBER_COLUMN,
            self.numeric,
            text_cols,
            self.date_forms,
            False,
        )

        cutoff_date, cutoff_line = self.trained_until
        is_training = struct(table.date, LINE_NUMBER_COLUMN) <= struct(
            lit(cutoff_date).cast("date").alias(table.date),
            lit(cutoff_line).cast("long").alias(LINE_NUMBER_COLUMN),
        )
        status = (
            when(exists(array(*TRAILING_FEATURES), isnull), "no_features")
            .when(col(table.target).isNull(), "unreported")
            .when(is_training, "train")
            .otherwise("test")
        )
        features_df = checkpoint(
            add_scoring_features(table).withColumn("_status", status)
        )
        is_missing_features = col("_status") == "no_features"
        scored_df = self.pipeline.transform(features_df.filter(~is_missing_features))
        return scored_df.unionByName(
            features_df.filter(is_missing_features), allowMissingColumns=True
        ).select(
            LINE_NUMBER_COLUMN,
            lit(self.name).alias("model_name"),
            col("_status").alias("status"),
            col(table.target).alias("actual"),
            col("prediction").alias("predicted"),
        )


def score_sales_export(
    spark: SparkSession,
    model_dir: str,
    paths: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Score the first export in ``paths`` that exists with a saved model, and write the results as a table.

    Rows with a null target are also scored and are marked ``unreported``. Rows with insufficient history are
    marked ``no_features`` and get no prediction. The job fails if the model or a required column is missing.
    """
    scored_df = SalesModel.load(spark, model_dir).score(read_export(spark, paths))
    return publish(
        scored_df, output_dir or new_scratch_path(spark, "deliveries-scores")
    )
