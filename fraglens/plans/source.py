"""Reading a folder of exported tables.

Plans take a folder ``root`` holding one ``<table>.parquet`` (a file or a
folder of files) per table: ``telemetry_messages``, ``raw_events``,
``anomaly_events``, ``player_features_daily``, ``review_verdicts`` and
``client_logins``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraglens.sources.messages import TopicSource, landed_file_source


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def source_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The exported table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "raw_events")


def anomaly_events(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "anomaly_events")


def player_features(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "player_features_daily")


def review_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "review_verdicts")


def telemetry_messages(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "telemetry_messages")


def tasks_to_parse(messages: DataFrame) -> int | None:
    """How many tasks should parse a topic that lands in fewer file splits than the cluster has cores.

    None for a topic with enough splits, which is parsed where it is read.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return cores if messages.rdd.getNumPartitions() < cores else None


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    """The landed topic for jobs that parse all of it, dealt over all cores if it has few files."""
    messages = telemetry_messages(spark, root)
    tasks = tasks_to_parse(messages)
    return messages.repartition(tasks) if tasks else messages


def topic_source(root: str) -> TopicSource:
    """The landed topic under ``root`` as a stream source."""
    return landed_file_source(table_path(root, "telemetry_messages"))


def client_logins(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "client_logins")


def case_flags(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "case_flags")
