"""Answer assistant requests as they arrive and track their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    least,
    lit,
    lower,
    struct,
    timestamp_add,
    when,
)

from datalathe.operators.joins import LookupTable
from datalathe.operators.reshape import get_latest_records
from datalathe.operators.routing import route_requests
from datalathe.runtime import new_scratch_path
from datalathe.sources.table import Table
from datalathe.streaming.runner import (
    CATCH_UP,
    Pace,
    append_batch_totals,
    sum_by_key,
    read_stream,
    append_new_events,
    run_stream,
)

# The request that closes a session.
EXIT_COMMAND = "exit"

_REQUEST_ORDER_SCHEMA = "struct<received_at: timestamp_ntz, request_id: bigint>"


def stream_request_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Store each request's JSON response exactly once, and maintain hourly counts per response type."""
    folder = output_dir or new_scratch_path(spark, "request-routing")
    schema = "request_id bigint, received_at timestamp_ntz, response_type string, n_keywords bigint, response string"
    responses = Table(
        spark, f"{folder}/responses", schema, col("received_at").cast("date")
    )
    schema = "hour_start timestamp_ntz, response_type string, n_requests bigint, n_keywords bigint"
    hourly_counts = Table(spark, f"{folder}/hourly_counts", schema)
    keys = ["hour_start", "response_type"]

    def process_batch(batch: DataFrame, tag: str) -> None:
        routed = route_requests(
            batch.select("request_id", "received_at", "query_text").distinct(),
            "query_text",
        )
        routed = routed.withColumn(
            "n_keywords", coalesce(array_size("keywords"), lit(0)).cast("long")
        )
        day_start = col("received_at").cast("date").cast("timestamp_ntz")
        count_columns = {
            "hour_start": timestamp_add("HOUR", hour("received_at"), day_start),
            "n_requests": lit(1),
        }
        new_responses = append_new_events(responses, routed, "request_id", tag)
        append_batch_totals(
            hourly_counts, new_responses.withColumns(count_columns), keys, tag
        )

    run_stream(
        read_stream(spark, data_dir, "agent_requests", pace),
        process_batch,
        folder,
        pace,
    )
    return sum_by_key(hourly_counts.read(), keys)


def _update_session_state(
    new_requests: DataFrame, sessions: Table, requests: Table
) -> DataFrame:
    """Return the updated state of each session in ``new_requests``.

    Counts are updated incrementally. A session's stored requests are reread only when a late-arriving
    exit precedes requests that were already counted.
    """
    order_key = struct("received_at", "request_id")
    batch_state = new_requests.groupBy("session_id").agg(
        F.min("received_at").alias("started_at"),
        F.min(when(col("is_exit"), order_key)).alias("close"),
        F.max(order_key).alias("latest"),
        count("*").alias("n_requests"),
    )
    previous_state = get_latest_records(
        sessions.versions(), ["session_id"], batch_state.select("session_id")
    )
    previous_state = previous_state.select("session_id", struct("*").alias("old"))
    first_exit = least("close", "old.close")
    needs_recount = (
        ~first_exit.eqNullSafe(col("old.close")) & (first_exit < col("old.latest"))
    ).eqNullSafe(True)
    merged = batch_state.join(previous_state, "session_id", "left").select(
        "session_id",
        least("started_at", "old.started_at").alias("started_at"),
        first_exit.alias("close"),
        greatest("latest", "old.latest").alias("latest"),
        (col("n_requests") + coalesce("old.n_requests", lit(0))).alias("n_requests"),
        coalesce(when(~needs_recount, col("old.n_answered")), lit(0)).alias("carried"),
        needs_recount.alias("recount"),
    )
    states = LookupTable(merged, ["session_id"])

    start_date = (
        states.table.filter("recount")
        .agg(F.min("started_at").cast("date").cast("string"))
        .first()[0]
    )
    history = requests.read(
        [
            day
            for day in requests.partitions()
            if start_date is not None and day >= start_date
        ]
    )
    to_count = (
        states.attach(new_requests)
        .filter("not recount")
        .unionByName(states.attach(history).filter("recount"))
    )
    is_answered = col("close").isNull() | (order_key < col("close"))
    counts = to_count.groupBy("session_id").agg(count_if(is_answered).alias("counted"))
    return states.table.join(counts, "session_id").withColumn(
        "n_answered", col("carried") + col("counted")
    )


def stream_agent_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain each session's start and close times, and its request counts before and after the exit command."""
    folder = output_dir or new_scratch_path(spark, "agent-sessions")
    schema = "request_id bigint, session_id bigint, received_at timestamp_ntz, is_exit boolean"
    requests = Table(
        spark, f"{folder}/requests", schema, col("received_at").cast("date")
    )
    schema = (
        f"session_id bigint, started_at timestamp_ntz, close {_REQUEST_ORDER_SCHEMA}, latest {_REQUEST_ORDER_SCHEMA}, "
        "n_requests bigint, n_answered bigint"
    )
    sessions = Table(spark, f"{folder}/sessions", schema)

    def process_batch(batch: DataFrame, tag: str) -> None:
        new_requests = append_new_events(requests, batch.distinct(), "request_id", tag)
        if not sessions.has_commit(tag):
            sessions.append(
                _update_session_state(new_requests, sessions, requests), tag
            )

    stream = read_stream(spark, data_dir, "agent_requests", pace).dropna(
        subset=["session_id"]
    )
    flagged = stream.withColumn(
        "is_exit", lower("query_text").eqNullSafe(EXIT_COMMAND)
    ).drop("query_text")
    run_stream(flagged, process_batch, folder, pace)
    n_ignored = (
        col("n_requests") - col("n_answered") - col("close").isNotNull().cast("int")
    )
    closed_at = col("close.received_at").alias("closed_at")
    states = get_latest_records(sessions.versions(), ["session_id"])
    return states.select(
        "session_id",
        "started_at",
        closed_at,
        "n_answered",
        n_ignored.alias("n_ignored"),
    )
