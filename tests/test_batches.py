import numpy as np
import pytest

from datalathe.operators.batches import FAN_IN_BYTES, sum_over_tasks


@pytest.mark.parametrize(
    ("n_bytes", "received"), [(16, 9), (FAN_IN_BYTES // 3, 3), (2 * FAN_IN_BYTES, 2)]
)
def test_driver_collects_fewer_partial_sums_as_their_size_grows(
    spark, monkeypatch, n_bytes, received
):
    df = spark.range(90, numPartitions=9)
    collected = []
    original_to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: collected.append(original_to_arrow(self)) or collected[-1],
    )

    def compute_counts_and_sums(batches):
        return (
            [np.array([len(batch), batch["id"].to_numpy().sum()])] for batch in batches
        )

    (total,) = sum_over_tasks(df, compute_counts_and_sums, n_bytes)
    assert total.tolist() == [90, sum(range(90))]
    assert [table.num_rows for table in collected] == [received]
