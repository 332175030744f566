"""Route stored assistant requests and compute keyword frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    parse_json,
    posexplode_outer,
    sort_array,
)

from datalathe.functions.text import extract_keywords
from datalathe.operators.routing import route_requests
from datalathe.runtime import checkpoint, new_scratch_path
from datalathe.sources.readers import read_table
from datalathe.sources.writers import write_json


def _distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "agent_requests")
        .select("request_id", "query_text")
        .distinct()
    )


def agent_request_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each request to the calculator, the keyword tool or a general reply, and write the responses as JSON."""
    routed_df = route_requests(_distinct_requests(spark, data_dir), "query_text")
    responses_df = checkpoint(
        routed_df.select(
            "request_id", "response_type", "payload", "keywords", "response"
        )
    )
    output_df = responses_df.select(
        "request_id", parse_json("response").alias("response")
    )
    write_json(output_df, output_dir or new_scratch_path(spark, "responses"))
    return responses_df


def request_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's total occurrences and the number of requests that contain it."""
    # Sort each request's keywords so that a first occurrence is one that differs from the previous element.
    keywords_df = _distinct_requests(spark, data_dir).select(
        sort_array(extract_keywords("query_text")).alias("all")
    )
    exploded_df = keywords_df.select(
        "all", posexplode_outer("all").alias("offset", "keyword")
    )
    is_first = ~col("keyword").eqNullSafe(get("all", col("offset") - 1))
    by_keyword = exploded_df.dropna(subset=["keyword"]).groupBy("keyword")
    return by_keyword.agg(count("*").alias("n"), count_if(is_first).alias("n_requests"))
