"""Where jobs put the tables, checkpoints and staging data they write.

On a cluster every path must be shared storage, never an executor's local disk.
The root is read from the session, in this order:

1. ``spark.fraglens.workspace`` if the caller set it;
2. the checkpoint directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
3. ``spark.sql.warehouse.dir``.

Each run takes a fresh, uniquely named folder below the root, so concurrent or
repeated runs never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.fraglens.workspace"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        current = None
    return current or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which this library writes."""
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory and return it.

    An existing directory is kept; otherwise ``spark.checkpoint.dir`` from the
    session is registered, and only when that is unset too, a folder under the
    warehouse (as in local runs and tests).
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    )
    spark.sparkContext.setCheckpointDir(target)
    return target


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name for one run of ``purpose``; nothing is created until written."""
    return f"{shared_root(spark)}/fraglens/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read back.

    Later steps neither compute it again nor depend on the executors that did, and Spark
    knows its size when it plans them.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
