"""Tables that change as a whole: every write is a new version, and readers switch to it at once.

A version is a numbered folder below the table's path. It counts once a marker says that it
is complete, so a write that fails leaves the version before it in place, and readers of
that one are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fraglens.sources.append import COMPLETE, file_system


def _complete_versions(spark: SparkSession, path: str) -> list[int]:
    folder, files = file_system(spark, path)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(n) for n in names if n.isdigit() and files.exists(folder.suffix(f"/{n}/{COMPLETE}")))


def read_version(spark: SparkSession, path: str, part: str, schema: T.StructType) -> DataFrame:
    """Table ``part`` of the newest complete version at ``path``; empty if there is none."""
    versions = _complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{versions[-1]}/{part}")


def write_version(spark: SparkSession, path: str, parts: dict[str, DataFrame]) -> None:
    """Write all ``parts`` as the next version, and switch to it when they are complete."""
    number = max(_complete_versions(spark, path), default=0) + 1
    for name, df in parts.items():
        # An attempt that failed may have left a part behind.
        df.write.mode("overwrite").parquet(f"{path}/{number}/{name}")
    marker, files = file_system(spark, f"{path}/{number}/{COMPLETE}")
    files.create(marker).close()
