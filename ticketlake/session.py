"""Spark session configuration used by the CLI.

Results are the same with any session, but a custom session needs the adaptive query execution (AQE)
settings below to avoid processing all rows of a hot key in a single task.
"""

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, is slower to write and has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins on pre-aggregated inputs rely on AQE to handle skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Landing files are selected by glob, and by default Spark launches one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A job generates far more classes than the default limit of 100, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own artifacts, so all sessions can share one class loader and its compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "ticketlake") -> SparkSession.Builder:
    """Return a builder configured with ``SPARK_SETTINGS``. The master and cluster size come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_SETTINGS)
