"""Session settings the library's plans are designed around.

The jobs do not depend on these for correctness (they are time-zone independent
and read their paths from arguments), but on a large cluster they decide how
well the plans run:

* adaptive execution re-plans joins and shuffle sizes from measured statistics,
  broadcasting only sides whose measured size is under the threshold, and splits
  skewed join partitions (one player can own a large share of all events);
* the RocksDB state store keeps streaming state on local disk instead of the
  executor heap, for the exact live views whose state is never evicted;
* input splits and shuffle partitions are sized so a task's data fits in memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Spark settings for running the jobs at scale (pass ``shuffle_partitions`` to fix the count)."""
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(
    app_name: str = "fraglens",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :func:`recommended_settings`; ``checkpoint_dir`` must be shared storage on a cluster."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = recommended_settings()
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
