"""Ingest a deliveries export, quarantining invalid and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from datalathe.functions.calendar import DATE_FORMATS, detect_date_format, parse_date
from datalathe.functions.numeric import parse_number
from datalathe.operators.joins import join_group_values
from datalathe.plans.deliveries.preparation import (
    NUMERIC_COLUMNS,
    LINE_NUMBER_COLUMN,
    read_export,
)
from datalathe.runtime import checkpoint
from datalathe.sources.readers import conform_to_schema
from datalathe.sources.schemas import SCHEMAS
from datalathe.sources.writers import write_parquet

DATE, TARGET = "report_date", "units_sold"


def validate_export_rows(export_df: DataFrame, date_forms: Sequence[str]) -> DataFrame:
    """Parse each row and add ``date_form``, ``status``, ``repeat_of`` and the raw values as ``original``.

    The status is the first match among ``bad_date``, ``bad_target``, ``repeated`` and ``kept``. A row is a
    duplicate (``repeated``) if, after parsing, it equals an earlier row in every column except the line number.
    """
    parsed_cols = {name: parse_number(name) for name in NUMERIC_COLUMNS} | {
        DATE: parse_date(DATE, *date_forms)
    }
    audit_cols = {
        "original": struct(*export_df.columns),
        "date_form": detect_date_format(DATE, *date_forms),
    }
    parsed_df = checkpoint(export_df.withColumns(audit_cols).withColumns(parsed_cols))
    dedup_keys = export_df.drop(LINE_NUMBER_COLUMN).columns
    grouped = parsed_df.dropna(subset=[DATE, TARGET]).groupBy(*dedup_keys)
    first_occurrences_df = (
        grouped.agg(F.min(LINE_NUMBER_COLUMN).alias("first"), count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    duplicate_of = when(col("first") < col(LINE_NUMBER_COLUMN), col("first"))
    status = (
        when(col(DATE).isNull(), "bad_date")
        .when(col(TARGET).isNull(), "bad_target")
        .when(duplicate_of.isNotNull(), "repeated")
        .otherwise("kept")
    )
    validated_df = join_group_values(
        parsed_df, first_occurrences_df, dedup_keys
    ).withColumns({"status": status, "repeat_of": duplicate_of})
    return validated_df.drop("first")


def ingest_deliveries_export(
    spark: SparkSession,
    path: str,
    output_dir: str,
    date_forms: Sequence[str] = tuple(DATE_FORMATS),
) -> DataFrame:
    """Ingest a CSV export with mixed date formats and return the validation status of every row.

    Valid rows are written as a typed table. Invalid and duplicate rows are quarantined with their raw values.
    """
    export_df = conform_to_schema(
        read_export(spark, path, multi_line=True), SCHEMAS["vehicle_deliveries"], path
    )
    validated_df = validate_export_rows(export_df, date_forms)
    is_valid = col("status") == "kept"
    write_parquet(
        validated_df.filter(is_valid).select(*export_df.columns),
        f"{output_dir}/deliveries",
    )
    write_parquet(
        validated_df.filter(~is_valid).select("original.*", "status", "repeat_of"),
        f"{output_dir}/quarantine",
    )
    return validated_df.select(
        LINE_NUMBER_COLUMN, DATE, "date_form", TARGET, "status", "repeat_of"
    )
