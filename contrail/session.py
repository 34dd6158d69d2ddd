"""Spark session defaults for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event times and adaptive execution (runtime re-planning,
# partition coalescing and skew splitting for joins), and removal of checkpointed rows once unused.
JOB_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "contrail", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create the session with the job defaults; cluster settings are left as given."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# Streaming jobs keep their state (dedup keys inside the watermark, windows, per-aircraft maxima)
# in RocksDB on local disk with changelog checkpoints, instead of JVM heap maps.
STREAMING_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
