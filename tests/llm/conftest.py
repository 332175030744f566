"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql.functions import lit

# Intermediate and output column names used by the operators.
INTERNAL_COLUMN_NAMES = (
    "id key Owner row node class group size count copy copies content digest salt rest rank label weight score "
    "verdict host path rule hash start tokens chars edits page payload kept keep_id target taken spans _share _group"
).split()


@pytest.fixture
def cluttered(frame):
    """Like ``frame``, with extra columns whose names collide with the operators' internal columns."""

    def build_df(schema, rows):
        df = frame(schema, rows)
        return df.withColumns(
            {
                name: lit("extra")
                for name in INTERNAL_COLUMN_NAMES
                if name not in df.columns
            }
        )

    return build_df
