"""Stages of ingest and of the daily job, the catalog, and storage configuration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fraglens import schemas
from fraglens.functions.time import resolve_day, utc_date
from fraglens.operators.features import FEATURE_KEY
from fraglens.plans import source as S
from fraglens.plans import stages
from fraglens.__main__ import _layout, _parser
from fraglens.sources.tables import Layout, ensure_tables, list_tables


def test_message_roundtrip_gives_back_every_event(spark, sf001):
    back = stages.message_roundtrip(spark, sf001)
    fields = list(schemas.EVENT_FIELD_NAMES)
    raw = S.raw_events(spark, sf001).where("event_id IS NOT NULL AND event_time IS NOT NULL").select(*fields)
    assert raw.exceptAll(back.select(*fields)).count() == 0
    assert back.select(*fields).exceptAll(raw).count() == 0


def test_day_scan_defaults_to_latest_day(spark, sf001):
    rows = stages.day_scan(spark, sf001)
    days = {r[0] for r in rows.select(utc_date("event_time")).distinct().collect()}
    assert days == {dt.date(2026, 2, 28)}
    explicit = stages.day_scan(spark, sf001, "2026-02-14")
    assert {r[0] for r in explicit.select(utc_date("event_time")).distinct().collect()} == {dt.date(2026, 2, 14)}


def test_day_scan_pushes_the_time_range_to_the_scan(spark, sf001):
    plan = stages.day_scan(spark, sf001, "2026-02-14")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan


def test_rerun_leaves_one_row_per_key(spark, sf001):
    table = stages.features_rerun(spark, sf001)
    assert table.groupBy(*FEATURE_KEY).count().where("count > 1").count() == 0
    assert table.where(F.year("last_updated") == 2000).count() == 0


def test_catalog_tables(spark, sf001):
    listed = stages.catalog_tables(spark, sf001).collect()
    assert sorted(r["tableName"] for r in listed) == ["anomaly_events", "player_features_daily", "raw_events"]
    assert listed[0]["raw_rows_loaded"] == S.raw_events(spark, sf001).count()


def test_parse_events_equals_valid_records(spark, sf001):
    assert stages.parse_events(spark, sf001).count() == stages.parse_events(spark, sf001).where("event_id IS NOT NULL").count()


def test_resolve_day():
    assert resolve_day("2024-01-02") == dt.date(2024, 1, 2)
    assert resolve_day(None, today=dt.date(2024, 3, 1)) == dt.date(2024, 2, 29)


def test_iceberg_layout_settings():
    conf = Layout("s3a://lake/warehouse", format="iceberg", catalog="lake", catalog_uri="http://catalog:8181",
                  object_store={"endpoint": "http://store:9000", "path-style-access": "true"}).spark_conf()
    assert conf["spark.sql.catalog.lake"] == "org.apache.iceberg.spark.SparkCatalog"
    assert conf["spark.sql.catalog.lake.type"] == "rest"
    assert conf["spark.sql.catalog.lake.uri"] == "http://catalog:8181"
    assert conf["spark.sql.catalog.lake.s3.endpoint"] == "http://store:9000"
    assert Layout("/tmp/x").spark_conf() == {}
    assert Layout("/w").path(("bronze", "raw_events")) == "/w/bronze/raw_events"


def test_command_line_arguments_and_report_lookup():
    import pytest

    from fraglens.__main__ import _parser, _report
    from fraglens.plans import reports, warehouse

    args = _parser().parse_args(["ingest", "--warehouse", "/w", "--landed", "/t/telemetry_messages.parquet", "--replay"])
    assert (args.command, args.replay, args.landed) == ("ingest", True, "/t/telemetry_messages.parquet")
    assert _parser().parse_args(["daily", "--warehouse", "/w", "--day", "2026-02-14"]).day == "2026-02-14"
    live = _parser().parse_args(["live", "window_counts", "--warehouse", "/w", "--kafka", "b:9092", "--shuffle-partitions", "64"])
    assert (live.view, live.shuffle_partitions) == ("window_counts", 64)
    assert _parser().parse_args(["explain", "match_summary", "--root", "/r"]).name == "match_summary"
    assert _report("top_risk") is reports.top_risk
    assert _report("features_backfill") is warehouse.features_backfill
    with pytest.raises(SystemExit):
        _report("no_such_report")


def test_queries_accept_empty_tables(spark, scratch, sf001):
    import os
    import uuid

    from fraglens.plans import streams, warehouse

    empty = os.path.join(scratch, f"empty-{uuid.uuid4().hex[:8]}")
    for name in ("telemetry_messages", "raw_events", "anomaly_events", "player_features_daily", "review_verdicts"):
        S.source_table(spark, sf001, name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert stages.day_scan(spark, empty).count() == 0
    assert warehouse.behaviour_clusters(spark, empty).count() == 0
    metrics = {r["metric"]: r["value"] for r in warehouse.cheat_classifier(spark, empty).collect()}
    assert metrics["train_rows"] == 0
    assert warehouse.cheat_model_scoring(spark, empty).count() == 0
    assert streams.alert_messages(spark, empty).count() == 0


def test_batch_ingest_rerun_replaces_the_same_rows(spark, scratch, sf001):
    import os
    import uuid

    from fraglens.plans import jobs
    from fraglens.sources.tables import RAW_EVENTS, read_table

    layout = Layout(os.path.join(scratch, f"ingest-{uuid.uuid4().hex[:8]}"))
    messages = S.telemetry_messages(spark, sf001)
    stamp = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    first = jobs.ingest_batch(spark, messages, layout, now=stamp).collect()
    jobs.ingest_batch(spark, messages, layout, now=stamp)
    again = read_table(spark, layout, RAW_EVENTS)
    assert again.count() == len(first)
    assert again.exceptAll(spark.createDataFrame(first, again.schema)).count() == 0
    jobs.ingest_batch(spark, messages, layout)
    later = read_table(spark, layout, RAW_EVENTS).drop("event_received")
    assert later.exceptAll(spark.createDataFrame(first, again.schema).drop("event_received")).count() == 0


def test_tables_of_a_layout_are_listed_apart(spark, scratch):
    for name in ("one_", "two_"):
        ensure_tables(spark, Layout(f"{scratch}/{name}"), name)
    listed = list_tables(spark, "one_", Layout(f"{scratch}/one_")).collect()
    assert {r["namespace"] for r in listed} == {"one_bronze", "one_silver"} and len(listed) == 3
    assert list_tables(spark, "three_", Layout(f"{scratch}/one_")).count() == 0


def test_object_store_settings_come_from_the_command_line():
    options = ["--format", "iceberg", "--catalog", "lake", "--object-store", "endpoint=http://store:9000", "--object-store", "path-style-access=true"]
    conf = _layout(_parser().parse_args(["daily", "--warehouse", "s3://lake", *options])).spark_conf()
    assert conf["spark.sql.catalog.lake.s3.endpoint"] == "http://store:9000"
    assert conf["spark.sql.catalog.lake.s3.path-style-access"] == "true"
