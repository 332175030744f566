"""SparkSession factory with the configuration that the library is tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def get_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session using the ``spark-submit`` master, or in local mode when ``cores`` is given."""
    builder = SparkSession.builder.appName("datalathe").config(map=_SETTINGS)
    if cores is not None:
        local_settings = {**_LOCAL_SETTINGS, "spark.sql.shuffle.partitions": str(cores)}
        builder = builder.master(f"local[{cores}]").config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()
