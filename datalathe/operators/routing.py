"""Route free-text requests to tools by trigger words. Row text is never evaluated as code."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, replace, when

from datalathe.functions.text import extract_keywords, response_json, strip_whitespace

# Fallback replies for unmatched and failed requests.
GENERAL_REPLY = "Sorry, I can only perform calculations and keyword extraction."
ERROR_REPLY = "The request has no text, or its tool gave no result."


class Route(NamedTuple):
    """A routing rule that maps a trigger word to a tool.

    ``handler`` maps the payload to a result, or to null on failure. If ``column`` is set, the typed result
    is also kept in that output column.
    """

    name: str
    trigger: str
    handler: Callable[[Column], Column]
    column: str | None = None


ROUTES = (
    Route("calculation", "calculate", lambda expression: expression),
    Route("keywords", "keywords", extract_keywords, column="keywords"),
)


def route_requests(
    requests: DataFrame, text: str, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Add ``response_type``, ``payload``, the routes' typed results and a JSON ``response``.

    Each request goes to the first route whose trigger occurs in the lowercased text. The payload is that
    text with the trigger removed and surrounding whitespace stripped. Supports streaming DataFrames.
    """
    lowered = col("_lowered")
    matched = col("_route")

    def dispatch(build_expr: Callable[[Route], Column]) -> Column:
        return coalesce(
            *(when(matched == route.name, build_expr(route)) for route in routes)
        )

    def result_col(route: Route) -> str:
        return route.column or f"_{route.name}"

    first_match = coalesce(
        *(when(lowered.contains(route.trigger), route.name) for route in routes)
    )
    routed = (
        requests.withColumn("_lowered", lower(text))
        .withColumn("_route", first_match)
        .withColumn(
            "payload",
            strip_whitespace(
                replace(lowered, dispatch(lambda route: lit(route.trigger)))
            ),
        )
        .withColumns(
            {
                result_col(r): when(matched == r.name, r.handler(col("payload")))
                for r in routes
            }
        )
    )
    failed = lowered.isNull() | dispatch(lambda route: col(result_col(route)).isNull())
    response = (
        when(failed, response_json(lit("error"), lit(ERROR_REPLY)))
        .when(matched.isNull(), response_json(lit("general"), lit(GENERAL_REPLY)))
        .otherwise(dispatch(lambda route: response_json(matched, result_col(route))))
    )
    response_type = when(failed, "error").otherwise(coalesce(matched, lit("general")))
    responses = routed.withColumns(
        {"response_type": response_type, "response": response}
    )
    return responses.drop(
        "_lowered",
        "_route",
        *(result_col(route) for route in routes if route.column is None),
    )
