"""SparkSession factory with recommended settings. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tablelens.workspace import LISTING_TASKS_SETTING

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    LISTING_TASKS_SETTING: "64",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds on wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid repeatedly compiling the same generated code in multi-step and streaming jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every Column makes plans for wide tables several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tablelens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
