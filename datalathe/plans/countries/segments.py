"""Cluster countries on all nine indicators, label the segments and build the final report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit

from datalathe.models.dbscan import dbscan
from datalathe.models.kmeans import kmeans
from datalathe.models.segmentation import (
    Segment,
    SegmentNames,
    choose_k,
    cluster_profile,
    dbscan_search,
    name_segments,
)
from datalathe.models.selection import Learner
from datalathe.models.silhouette import TOLERANCE, silhouette
from datalathe.operators.joins import join_lookup
from datalathe.plans.countries.classification import LEARNERS, compare_tier_classifiers
from datalathe.plans.countries.scoring import (
    INDICATORS,
    add_priority,
    quality_profile,
    read_countries,
    read_indicators,
    standardized_points,
)
from datalathe.runtime import checkpoint, run_concurrently, new_scratch_path
from datalathe.sources.writers import write_reports

N_SEGMENTS = 4
CANDIDATE_KS = range(2, 9)
# DBSCAN parameter grid, and the fallback parameters used when no combination yields at least two clusters.
RADII = tuple(tenths / 10 for tenths in range(8, 31, 2))
MIN_SAMPLES = (3, 4, 5, 6)
DEFAULT_EPS, DEFAULT_MIN_SAMPLES = 1.5, 5
# Segment names and recommended actions, ordered from highest to lowest need.
SEGMENT_NAMES = SegmentNames(
    first=Segment(
        "High-Need / Immediate Support",
        "Prioritize health, child-survival, income, and infrastructure programs.",
    ),
    middle=Segment(
        "Developing / Targeted Support",
        "Use targeted investment, trade enablement, and preventive-health initiatives.",
    ),
    last=Segment(
        "Prosperous / Partnership Opportunity",
        "Focus on strategic partnerships, innovation, and knowledge transfer.",
    ),
    second_of_two=Segment(
        "Stable / Growth Opportunity",
        "Focus on sustainable growth partnerships and targeted development support.",
    ),
)


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized_points(read_countries(spark, data_dir)).select(
        "country", "vector"
    )


def _fit_segments(points_df: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the scored points and return the cluster assignments and named cluster profiles."""
    clusters_df = kmeans(points_df, "country", k).drop("distance")
    profile_df = cluster_profile(
        points_df.join(clusters_df, "country"), "cluster", INDICATORS, "priority_score"
    )
    return clusters_df, name_segments(
        profile_df.withColumnRenamed("n", "country_count"), "cluster", SEGMENT_NAMES
    )


def country_kmeans_segments(
    spark: SparkSession, data_dir: str, k: int = N_SEGMENTS
) -> DataFrame:
    """Return each country's k-means cluster (best of 30 initializations) and its distance to the centroid."""
    return kmeans(_read_points(spark, data_dir), "country", k)


def country_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cost and silhouette score for k from 2 to 8, flagging the k with the best silhouette."""
    return choose_k(
        _read_points(spark, data_dir), "country", CANDIDATE_KS
    ).withColumnRenamed("n", "n_countries")


def country_segment_profiles(
    spark: SparkSession, data_dir: str, k: int = N_SEGMENTS
) -> DataFrame:
    """Return each segment's unscaled indicator means, rank by need, name and recommended action."""
    points_df = standardized_points(add_priority(read_countries(spark, data_dir)))
    _, profile_df = _fit_segments(points_df, k)
    total_countries = lit(points_df.count()).cast("long").alias("total_countries")
    return profile_df.select(
        *profile_df.columns[:2], total_countries, *profile_df.columns[2:]
    )


def country_tier_silhouette(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the mean silhouette score in indicator space for each priority tier and overall (``all``)."""
    points_df = standardized_points(add_priority(read_countries(spark, data_dir)))
    tiers_df = points_df.select(lit(0), "country", "priority_tier", "vector").toDF(
        "run", "id", "cluster", "vector"
    )
    tier_scores_df = silhouette(tiers_df, ["run", "cluster"], tolerance)
    rollup_df = tier_scores_df.rollup("cluster").agg(
        F.sum("n"), F.sum(col("n") * col("silhouette")) / F.sum("n")
    )
    return rollup_df.toDF("tier", "n", "silhouette").fillna({"tier": "all"})


def country_dbscan(
    spark: SparkSession,
    data_dir: str,
    eps: float = DEFAULT_EPS,
    min_samples: int = DEFAULT_MIN_SAMPLES,
) -> DataFrame:
    """Cluster countries with DBSCAN. Outliers are assigned cluster -1 and should be reviewed individually."""
    return dbscan(_read_points(spark, data_dir), "country", eps, min_samples).drop(
        "vector"
    )


def country_dbscan_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters, noise and silhouette score for 48 DBSCAN parameter combinations, flagging the best one."""
    return dbscan_search(
        _read_points(spark, data_dir), "country", RADII, MIN_SAMPLES
    ).report


def build_segment_report(
    countries: DataFrame, learners: Mapping[str, Learner] = LEARNERS
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Score, classify and cluster deduplicated countries. Return the results and the model diagnostics."""
    scored_df = checkpoint(add_priority(countries))
    points_df = standardized_points(scored_df)
    vectors_df = points_df.select("country", "vector")

    def run_kmeans() -> tuple[DataFrame, DataFrame]:
        best_k_row = (
            choose_k(vectors_df, "country", CANDIDATE_KS).filter("chosen").first()
        )
        return _fit_segments(
            points_df, best_k_row.k if best_k_row else min(CANDIDATE_KS)
        )

    def run_dbscan() -> tuple[DataFrame, DataFrame]:
        search_result = dbscan_search(vectors_df, "country", RADII, MIN_SAMPLES)
        labels_df = (
            search_result.labels
            if search_result.chosen
            else dbscan(vectors_df, "country", DEFAULT_EPS, DEFAULT_MIN_SAMPLES)
        )
        return (
            labels_df.select("country", col("cluster").alias("dbscan_cluster")),
            search_result.report,
        )

    tasks = [
        run_kmeans,
        run_dbscan,
        lambda: compare_tier_classifiers(scored_df, learners),
    ]
    (kmeans_df, profile_df), (dbscan_df, dbscan_report_df), classifiers = (
        run_concurrently(scored_df.sparkSession, tasks)
    )
    segments_df = join_lookup(
        kmeans_df, profile_df.select("cluster", *Segment._fields), ["cluster"]
    )
    joined_df = (
        classifiers.predict(scored_df)
        .join(segments_df, "country", "left")
        .join(dbscan_df, "country", "left")
    )
    priority_cols = ("priority_tier", "predicted_priority_tier", "priority_score")
    cluster_cols = (
        col("cluster").alias("kmeans_cluster"),
        "segment_name",
        "dbscan_cluster",
        "recommended_action",
    )
    diagnostics = {
        "cluster_profiles": profile_df,
        "density_search": dbscan_report_df,
        **classifiers.reports(),
    }
    return (
        checkpoint(joined_df.select("country", *priority_cols, *cluster_cols)),
        diagnostics,
    )


def country_intelligence_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Return each country's score, tier, predicted tier, k-means and DBSCAN clusters, segment and recommended action.

    The result is also written as CSV in descending score order, with the data quality profile and model diagnostics.
    """
    result_df, diagnostics = build_segment_report(
        read_countries(spark, data_dir), learners
    )
    reports = {
        "countries": result_df.orderBy(desc_nulls_last("priority_score"), "country"),
        "data_quality": quality_profile(read_indicators(spark, data_dir)),
    }
    write_reports(
        spark,
        output_dir or new_scratch_path(spark, "country-report"),
        reports | diagnostics,
    )
    return result_df
