"""SparkSession setup for the command-line interface."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets a sort-merge join read a persisted index's sorted buckets without re-sorting them.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A single job generates several hundred classes, which streaming and iterative jobs reuse.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library's results do not depend on using this session."""
    builder = SparkSession.builder.appName("celltally").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
