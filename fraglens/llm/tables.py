"""Intermediate tables of the text operators, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraglens.sources.workspace import new_run_dir


#: Whether Spark removes a query's shuffle files when it ends, not when the driver collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read back.

    Later steps neither compute it again nor depend on the executors that did, so the
    shuffle files behind it go as soon as it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
