"""Spark settings that the jobs depend on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Use UTC for day, week and month boundaries, and for timestamps without an offset.
    "spark.sql.session.timeZone": "UTC",
    # Fail the job when a sum overflows instead of returning null.
    "spark.sql.ansi.enabled": "true",
    # Preserve all 18 decimal places when subtracting amounts.
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
    # Allow duplicate keys in JSON objects; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Write timestamps with Parquet statistics so predicate pushdown can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # Compressed JSON is CPU-intensive for its size, so even modest inputs need all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# These take effect only when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Steps and micro-batches repeat the same plans, so keep generated code cached between them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset defaults to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("orderdock")
    if master:
        builder = builder.master(master)
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return configure(builder.getOrCreate())


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM and therefore share its disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"
