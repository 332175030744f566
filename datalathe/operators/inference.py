"""Run batch inference on a column with a pretrained model, such as an image network or a language model."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from datalathe.functions.columns import ColumnLike

ModelLoader = Callable[[], Callable[[list], Sequence]]

INFERENCE_BATCH_SIZE = 128


def apply_model(
    column: ColumnLike,
    load_model: ModelLoader,
    result_type: str,
    batch_size: int = INFERENCE_BATCH_SIZE,
) -> Column:
    """Return the model's prediction for each value. The model is loaded once per task and called with lists of values.

    The UDF is marked nondeterministic so that the optimiser never evaluates an expensive model twice for a row.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for batch in batches:
            mini_batches = (
                batch.iloc[start : start + batch_size].tolist()
                for start in range(0, len(batch), batch_size)
            )
            yield pd.Series(
                [prediction for inputs in mini_batches for prediction in model(inputs)],
                dtype=object,
            )

    return pandas_udf(run, result_type).asNondeterministic()(column)
