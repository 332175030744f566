from datalathe.operators.components import connected_components
from tests.helpers import values


def test_plan_size_estimate_stays_bounded_across_contractions(frame, as_if_large):
    components_df = connected_components(
        frame("graph int, a long, b long", [(0, node, node + 1) for node in range(200)])
    )
    assert (
        len(
            str(
                components_df._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        < 60
    )
    assert values(components_df.groupBy("component").count(), "count") == [201]
