"""Spark session configuration for these jobs. The library also works with any existing session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The code generated for a scan of a thousand day columns is slow to compile; cache it across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "shelfcast") -> SparkSession.Builder:
    """Return a session builder. Master, memory and shuffle partitions are left to the caller or ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
