"""Save and load fitted language, toxicity, quality and whitening models, so later data is scored by the same model.

A model is stored as a Parquet table with one row per field: arrays in NumPy format, everything else as JSON.
Nothing is pickled, so loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Row, SparkSession

from datalathe.operators.batches import serialize_arrays, deserialize_arrays
from datalathe.runtime import create_local_df
from datalathe.sources.commits import commit, get_latest_output_path

_SCHEMA = "kind string, field string, plain string, array binary"


def _serialize_field(value: object) -> tuple[str | None, bytes | None]:
    if isinstance(value, np.ndarray):
        return None, serialize_arrays([value])
    return json.dumps(value, default=np.generic.item), None


def _deserialize_field(row: Row) -> object:
    if row.plain is None:
        return deserialize_arrays(row.array)[0]
    value = json.loads(row.plain)
    return tuple(value) if isinstance(value, list) else value


def save_model(spark: SparkSession, model: object, path: str) -> str:
    """Write a model as a new version under ``path`` and return its directory. Earlier versions are retained."""
    fields = [
        (type(model).__name__, name, *_serialize_field(value))
        for name, value in vars(model).items()
    ]
    return commit(spark, path, create_local_df(spark, fields, _SCHEMA).write.parquet)


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load the latest committed model under ``path``. Raises if there is none or it is not a ``model_class``."""
    fields = (
        spark.read.schema(_SCHEMA)
        .parquet(get_latest_output_path(spark, path))
        .collect()
    )
    if {row.kind for row in fields} != {model_class.__name__}:
        raise ValueError(
            f"The newest output under {path} is no {model_class.__name__}."
        )
    return model_class(**{row.field: _deserialize_field(row) for row in fields})
