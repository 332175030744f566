"""Random forest regression of ``label`` on ``features``, considering every feature at each split.

MLlib trains depth-limited trees, and each tree group (``Grove``) scores the test rows while it is still in memory.
Fully grown trees are delegated to ``deep_forests``, and shallow trees on large tables to ``shallow_forests``. A smaller
forest is a prefix of a larger one, so settings that differ only in their number of trees share tree groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from datalathe.functions.columns import constant_array
from datalathe.models.binning import BINS, fit_edges
from datalathe.models.deep_forests import (
    DeepForest,
    binned,
    grow_deep_groves,
    mean_votes,
)
from datalathe.models.groves import (
    NODE_BUDGET,
    Forest,
    Grove,
    GroveModel,
    grow_groves,
    laid_out_for_trees,
    save_grove,
)
from datalathe.models.shallow_forests import MAX_SHALLOW_DEPTH, fit_shallow_tree_groups
from datalathe.operators.reshape import union_by_name
from datalathe.runtime import checkpoint, map_concurrently

# At or above this row count, building histograms for every tree and feature dominates MLlib's training time.
HISTOGRAM_ROWS = 30_000


class ForestSetting(NamedTuple):
    """Forest size hyperparameters. A ``max_depth`` of 0 means the maximum depth MLlib supports."""

    n_trees: int = 150
    max_depth: int = 0
    min_leaf: int = 1


class FittedForests(NamedTuple):
    """Test predictions (``setting`` index, ``row_id``, ``label``, ``prediction``) and the forests, if retained."""

    predictions: DataFrame
    forests: list[Forest]


def _shared_tree_ranges(
    settings: Sequence[ForestSetting],
) -> Iterator[tuple[range, list[int]]]:
    """Yield ranges of tree ids, each with the indices of the settings that share it."""
    for tree_params in sorted({setting[1:] for setting in settings}):
        tree_counts = {
            i: setting.n_trees
            for i, setting in enumerate(settings)
            if setting[1:] == tree_params
        }
        for start, stop in pairwise(sorted({0, *tree_counts.values()})):
            yield range(start, stop), [
                i for i, n_trees in tree_counts.items() if n_trees >= stop
            ]


def fit_forest_regressors(
    train: DataFrame,
    test: DataFrame,
    settings: Sequence[ForestSetting],
    seed: int = 42,
    node_budget: int = NODE_BUDGET,
    keep: bool = True,
) -> FittedForests:
    """Fit one forest per setting and score ``test``. Both inputs need a unique ``row_id``, ``features`` and ``label``."""
    spark, train = train.sparkSession, laid_out_for_trees(
        train.select("row_id", "features", "label")
    )
    max_binned_depth = MAX_SHALLOW_DEPTH if train.count() >= HISTOGRAM_ROWS else 0
    if any(setting.max_depth <= max_binned_depth for setting in settings):
        edges = fit_edges(train)
        binned_train = binned(train, edges, "label")
        binned_test = binned(test, edges, "row_id")

    def fit_tree_range(
        shared_range: tuple[range, list[int]],
    ) -> list[tuple[DataFrame, list[int], list[Grove]]]:
        tree_ids, setting_ids = shared_range
        _, depth, min_leaf = settings[setting_ids[0]]

        def add_tags(scored_df: DataFrame, n_trees: int) -> DataFrame:
            tags = {
                "setting": explode(constant_array(setting_ids, "int")),
                "trees": lit(n_trees),
            }
            return checkpoint(
                scored_df.select("row_id", "label", "prediction")
            ).withColumns(tags)

        def score_group(model: GroveModel) -> tuple[DataFrame, list[int], list[Grove]]:
            return (
                add_tags(model.transform(test), model.getNumTrees),
                setting_ids,
                [save_grove(spark, model)] if keep else [],
            )

        if depth <= max_binned_depth:
            if depth:
                groups = fit_shallow_tree_groups(
                    binned_train, edges, tree_ids, depth, min_leaf, seed
                )
            else:
                groups = grow_deep_groves(
                    binned_train, tree_ids, min_leaf, seed, node_budget
                )
            return [
                (
                    add_tags(
                        test.join(mean_votes(binned_test, groups), "row_id"),
                        len(tree_ids),
                    ),
                    setting_ids,
                    groups,
                )
            ]
        tree_params = {
            "maxDepth": depth,
            "minInstancesPerNode": min_leaf,
            "maxBins": BINS,
        }
        estimator = RandomForestRegressor(
            featureSubsetStrategy="all", seed=seed, **tree_params
        )
        return grow_groves(train, estimator, tree_ids, score_group, node_budget)

    def build_forest(setting_id: int) -> Forest:
        tree_groups = [
            group
            for _, setting_ids, groups in results
            if setting_id in setting_ids
            for group in groups
        ]
        return (
            Forest(tree_groups)
            if settings[setting_id].max_depth > max_binned_depth
            else DeepForest(tree_groups, edges)
        )

    results = [
        item
        for items in map_concurrently(
            spark, fit_tree_range, _shared_tree_ranges(settings)
        )
        for item in items
    ]
    weighted_mean = (F.sum(col("prediction") * col("trees")) / F.sum("trees")).alias(
        "prediction"
    )
    predictions = (
        union_by_name(df for df, _, _ in results)
        .groupBy("setting", "row_id", "label")
        .agg(weighted_mean)
    )
    return FittedForests(
        predictions, [build_forest(i) for i in range(len(settings) if keep else 0)]
    )


def forest_predictions(
    train: DataFrame, test: DataFrame, settings: Sequence[ForestSetting]
) -> DataFrame:
    """Return only the predictions of ``fit_forest_regressors``, for hyperparameter searches that discard the models."""
    return fit_forest_regressors(train, test, settings, keep=False).predictions
