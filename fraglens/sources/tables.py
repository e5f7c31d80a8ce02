"""The warehouse: day-partitioned raw, anomaly and feature tables.

Two storage layouts are supported:

* ``parquet`` (default): each table is a folder of Parquet files partitioned by
  its day column, addressed by path.  This is the tested path.
* ``iceberg``: tables live in an Iceberg catalog; :meth:`Layout.spark_conf`
  gives the catalog settings (REST catalog, object store).  The jars are not
  bundled, so this layout is configuration only.

Writes that replace data replace whole day partitions, so a rerun of a day is
idempotent and other days are never touched.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens import schemas
from fraglens.operators.features import latest_version
from fraglens.functions.time import in_utc_day
from fraglens.sources.workspace import ensure_checkpoint_dir

RAW_EVENTS = ("bronze", "raw_events")
ANOMALY_EVENTS = ("silver", "anomaly_events")
PLAYER_FEATURES = ("silver", "player_features_daily")

# Table -> (schema, partition column).
TABLES: dict[tuple[str, str], tuple[T.StructType, str]] = {
    RAW_EVENTS: (schemas.RAW_EVENTS_SCHEMA, "event_date"),
    ANOMALY_EVENTS: (schemas.ANOMALY_EVENTS_SCHEMA, "event_date"),
    PLAYER_FEATURES: (schemas.PLAYER_FEATURES_SCHEMA, "feature_date"),
}


@dataclass(frozen=True)
class Layout:
    """Binds the logical tables to a storage format and location."""

    root: str
    format: str = "parquet"
    catalog: str = "spark_catalog"
    catalog_uri: str | None = None
    object_store: dict[str, str] = field(default_factory=dict)

    def path(self, table: tuple[str, str]) -> str:
        layer, name = table
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def table_name(self, table: tuple[str, str]) -> str:
        layer, name = table
        return f"{self.catalog}.{layer}.{name}"

    def quarantine_path(self) -> str:
        return f"{self.root.rstrip('/')}/bronze/rejected_messages"

    def checkpoint_path(self, sink: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{sink}"

    def spark_conf(self) -> dict[str, str]:
        """Session settings this layout needs; empty for the Parquet layout."""
        if self.format == "parquet":
            return {}
        if self.format != "iceberg":
            raise ValueError(f"unknown table format {self.format!r}")
        prefix = f"spark.sql.catalog.{self.catalog}"
        conf = {
            "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
            prefix: "org.apache.iceberg.spark.SparkCatalog",
            f"{prefix}.warehouse": self.root,
        }
        if self.catalog_uri:
            conf[f"{prefix}.type"] = "rest"
            conf[f"{prefix}.uri"] = self.catalog_uri
        else:
            conf[f"{prefix}.type"] = "hadoop"
        if self.object_store:
            conf[f"{prefix}.io-impl"] = "org.apache.iceberg.aws.s3.S3FileIO"
            for key, value in self.object_store.items():
                conf[f"{prefix}.s3.{key}"] = value
        return conf


def read_table(spark: SparkSession, layout: Layout, table: tuple[str, str]) -> DataFrame:
    """Read a warehouse table; an absent Parquet table reads as empty."""
    schema, _ = TABLES[table]
    if layout.format == "iceberg":
        return spark.table(layout.table_name(table)).select(*schema.fieldNames())
    return read_parquet_folder(spark, layout.path(table), schema)


def read_parquet_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet folder with a fixed schema; empty when the folder is absent."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as exc:  # absent folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def scan_day(df: DataFrame, day: dt.date, time_col: str = "event_time", partition_col: str | None = None) -> DataFrame:
    """Rows whose ``time_col`` falls on UTC ``day``.

    The time range is a plain comparison, so Parquet row groups outside it are
    skipped.  When the table is known to be partitioned by the UTC day of
    ``time_col`` (tables this library wrote), pass ``partition_col`` to prune
    partitions as well.
    """
    out = df.where(in_utc_day(time_col, day))
    if partition_col is not None:
        out = out.where(F.col(partition_col) == F.lit(day))
    return out


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay untouched.

    Uses dynamic partition overwrite on a path write, which only deletes the
    partitions the job writes.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_days(df: DataFrame, layout: Layout, table: tuple[str, str]) -> None:
    """Replace the day partitions of ``table`` that ``df`` covers, in the layout's format.

    Parquet: dynamic partition overwrite on the table's path.  Iceberg:
    ``overwritePartitions`` on the catalog table, which replaces the same days
    atomically in one snapshot.
    """
    schema, partition_col = TABLES[table]
    rows = schemas.conform(df, schema)
    if layout.format == "iceberg":
        rows.writeTo(layout.table_name(table)).overwritePartitions()
    else:
        overwrite_partitions(rows, layout.path(table), partition_col)


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_col: str, values) -> None:
    """Leave the given partitions of a table with no rows.

    A dynamic overwrite replaces only partitions that receive rows, so a
    partition whose rows must all go is overwritten here on its own with an
    empty frame (NULL is Hive's default partition).
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
    for value in values:
        name = NULL_PARTITION if value is None else str(value)
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={name}")


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    schema: T.StructType,
    keys: list[str],
    partition_col: str,
    collapse_order: str | None = None,
) -> None:
    """Upsert ``updates`` into a partitioned Parquet table by ``keys``.

    Rows of ``updates`` replace stored rows with the same key; other stored rows
    are kept (collapsed to the latest ``collapse_order`` per key when given).
    Only partitions that receive updates are read and rewritten: their values
    (days or key buckets, a short list) select them at the scan.  ``keys`` must
    include ``partition_col`` (a key never moves between partitions).  The merged
    partitions are checkpointed to the shared checkpoint folder before they are
    written back, so the write never reads the files it replaces.  Persist
    ``updates`` first if it is expensive to recompute.
    """
    ensure_checkpoint_dir(spark)
    updates = schemas.conform(updates, schema)
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        return
    existing = read_parquet_folder(spark, path, schema).where(F.col(partition_col).isin(touched))
    if collapse_order is not None:
        existing = latest_version(existing, keys, collapse_order)
    kept = existing.join(updates.select(*keys), keys, "left_anti")
    merged = kept.unionByName(updates).checkpoint(eager=True)
    overwrite_partitions(merged, path, partition_col)


def ensure_tables(spark: SparkSession, layout: Layout, database_prefix: str = "") -> list[str]:
    """Create both layers and the three day-partitioned tables if they are missing.

    Returns the qualified names of the tables.  Parquet tables are registered in
    the session catalog at the layout's paths.
    """
    names = []
    for table, (schema, partition_col) in TABLES.items():
        layer, name = table
        ns = f"{database_prefix}{layer}"
        if layout.format == "iceberg":
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layout.catalog}.{ns}")
            qualified = f"{layout.catalog}.{ns}.{name}"
            ddl = schema.toDDL()
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl}) USING iceberg "
                f"PARTITIONED BY ({partition_col})"
            )
        else:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {ns}")
            qualified = f"{ns}.{name}"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified} ({schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({partition_col}) LOCATION '{layout.path(table)}'"
            )
        names.append(qualified)
    return names


def list_tables(spark: SparkSession, database_prefix: str = "", layout: Layout | None = None) -> DataFrame:
    """Schemas and tables of both layers, as ``namespace, tableName`` rows.

    With ``layout`` its catalog is listed, otherwise the session's current one.
    """
    catalog = f"{layout.catalog}." if layout else ""
    found = spark.createDataFrame([], "namespace string, tableName string")
    for schema in (f"{catalog}{database_prefix}bronze", f"{catalog}{database_prefix}silver"):
        if spark.catalog.databaseExists(schema):
            found = found.unionByName(spark.sql(f"SHOW TABLES IN {schema}").select("namespace", "tableName"))
    return found
