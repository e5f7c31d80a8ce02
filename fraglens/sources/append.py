"""Appending a batch to a table exactly once, though the job may fail and repeat the batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraglens.sources.tables import Layout

#: Written when all rows of a batch are staged; it stays as the record that the batch is done.
COMPLETE = "_complete"
#: Snapshot property by which an Iceberg table knows the batches it holds.
BATCH_PROPERTY = "ingest-batch"


def file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def forget(spark: SparkSession, staging: str) -> None:
    """Remove the record of a batch that will never be repeated."""
    path, files = file_system(spark, staging)
    files.delete(path, True)


def append_once(rows: DataFrame, path: str, staging: str, partition_col: str | None = None) -> None:
    """Append ``rows`` to the Parquet table at ``path``, once for each ``staging`` folder.

    The rows are first written to ``staging``, a folder of this batch and table alone. Once
    it is complete its files are moved into the table, each exactly once: a call after a
    failure writes the staged rows anew if they were incomplete, and otherwise only moves
    the files that are left. A call after a success does nothing.
    """
    spark = rows.sparkSession
    source, files = file_system(spark, staging)
    complete = source.suffix(f"/{COMPLETE}")
    if not files.exists(complete):
        if partition_col:
            # A few files of full size for each partition, not one from every task.
            rows.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(staging)
        else:
            rows.hint("rebalance").write.mode("overwrite").parquet(staging)
        files.create(complete).close()
    base = files.makeQualified(source).toUri().getPath()
    found, staged = files.listFiles(source, True), []
    while found.hasNext():
        file = found.next().getPath()
        if not file.getName().startswith(("_", ".")):
            staged.append(file)
    for file in staged:
        moved, _ = file_system(spark, path + file.toUri().getPath()[len(base) :])
        files.mkdirs(moved.getParent())
        # In an object store a move can leave both copies behind when it is interrupted.
        if not files.exists(moved) and not files.rename(file, moved):
            raise OSError(f"could not move {file} to {moved}")


def append_batch(rows: DataFrame, layout: Layout, table: tuple[str, str], staging: str, partition_col: str) -> None:
    """Append ``rows`` to a warehouse table once for each ``staging`` name, in the layout's format."""
    if layout.format != "iceberg":
        append_once(rows, layout.path(table), staging, partition_col)
        return
    name = layout.table_name(table)
    snapshots = rows.sparkSession.table(f"{name}.snapshots")
    if snapshots.where(snapshots.summary[BATCH_PROPERTY] == staging).isEmpty():
        rows.writeTo(name).option(f"snapshot-property.{BATCH_PROPERTY}", staging).option("fanout-enabled", "true").append()
