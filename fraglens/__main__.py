"""Command line: run the ingest streams, the daily feature job, a backfill, or a report.

    python -m fraglens ingest  --warehouse PATH (--kafka SERVERS | --landed PATH) [--replay]
    python -m fraglens daily   --warehouse PATH [--day YYYY-MM-DD]
    python -m fraglens backfill --warehouse PATH
    python -m fraglens report  NAME --root PATH [--show N]
    python -m fraglens live    VIEW --warehouse PATH (--kafka SERVERS | --landed PATH) [--replay]
    python -m fraglens compact VIEW --warehouse PATH
    python -m fraglens explain NAME --root PATH

``--warehouse`` holds the bronze and silver tables (see ``fraglens.sources.tables.Layout``);
``--root`` is a folder of exported ``<table>.parquet`` files for the reports.
"""

from __future__ import annotations

import argparse
import sys

from fraglens.session import build_session


LIVE_VIEWS = ["daily_features", "dedup_events", "player_alerts", "session_totals", "window_counts"]


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fraglens", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="stream the topic into the raw, anomaly and quarantine tables")
    ingest.add_argument("--warehouse", required=True)
    src = ingest.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--landed", help="the topic in its landed Parquet form: a folder or one .parquet file")
    ingest.add_argument("--topic", default="game.telemetry.v2")
    ingest.add_argument("--starting-offsets", default="earliest")
    ingest.add_argument("--trigger", default="10 seconds")
    ingest.add_argument("--replay", action="store_true", help="process what is available, then stop")

    daily = sub.add_parser("daily", help="build one UTC day of features (default yesterday)")
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--day")

    backfill = sub.add_parser("backfill", help="rebuild features for every day in the raw table")
    backfill.add_argument("--warehouse", required=True)

    for command in (ingest, daily, backfill):
        command.add_argument("--format", choices=["parquet", "iceberg"], default="parquet")
        command.add_argument("--catalog", default="spark_catalog", help="Iceberg catalog name")
        command.add_argument("--catalog-uri", help="Iceberg REST catalog URI")
        command.add_argument(
            "--object-store", action="append", default=[], metavar="KEY=VALUE",
            help="setting of the tables' object store, such as endpoint=http://store:9000; repeatable",
        )

    live = sub.add_parser("live", help="keep a live view current from the topic")
    live.add_argument("view", choices=LIVE_VIEWS)
    live.add_argument("--warehouse", required=True)
    live_src = live.add_mutually_exclusive_group(required=True)
    live_src.add_argument("--kafka", help="bootstrap servers")
    live_src.add_argument("--landed", help="the topic in its landed Parquet form")
    live.add_argument("--topic", default="game.telemetry.v2")
    live.add_argument("--trigger", default="10 seconds")
    live.add_argument("--replay", action="store_true")
    live.add_argument("--shuffle-partitions", type=int)

    compact = sub.add_parser("compact", help="combine the stored rows of a stopped live view")
    compact.add_argument("view", choices=LIVE_VIEWS)
    compact.add_argument("--warehouse", required=True)

    report = sub.add_parser("report", help="run a named report over a folder of exported tables")
    report.add_argument("name")
    report.add_argument("--root", required=True)
    report.add_argument("--show", type=int, default=20)

    explain = sub.add_parser("explain", help="print the physical plan of a read-only report")
    explain.add_argument("name")
    explain.add_argument("--root", required=True)
    return p


def _live(spark, args) -> int:
    from fraglens.sources.messages import TopicSource, landed_file_source
    from fraglens.streaming import ingest, live

    view = live.VIEWS[args.view]
    root = f"{args.warehouse.rstrip('/')}/live/{args.view}"
    if args.command == "compact":
        live.compact_view(spark, root, view)
        return 0
    source = TopicSource("kafka", args.kafka, topic=args.topic) if args.kafka else landed_file_source(args.landed)
    settings = ingest.StreamSettings(
        trigger=args.trigger, available_now=args.replay, shuffle_partitions=args.shuffle_partitions
    )
    ingest.await_ingest([live.start_view(spark, source, root, settings, view)], replay=args.replay)
    return 0


def _report(name: str):
    from fraglens.plans import reports, stages, streams, warehouse

    for module in (reports, warehouse, stages, streams):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def _layout(args):
    from fraglens.sources.tables import Layout

    store = dict(setting.split("=", 1) for setting in args.object_store)
    return Layout(args.warehouse, format=args.format, catalog=args.catalog, catalog_uri=args.catalog_uri, object_store=store)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    extra = _layout(args).spark_conf() if args.command in ("ingest", "daily", "backfill") else {}
    spark = build_session("fraglens-" + args.command, extra=extra)
    if args.command in ("live", "compact"):
        return _live(spark, args)
    if args.command == "ingest":
        from fraglens.sources.messages import TopicSource, landed_file_source
        from fraglens.streaming.ingest import StreamSettings, await_ingest, start_ingest

        if args.kafka:
            source = TopicSource("kafka", args.kafka, topic=args.topic, starting_offsets=args.starting_offsets)
        else:
            source = landed_file_source(args.landed)
        settings = StreamSettings(trigger=args.trigger, available_now=args.replay, register_tables=True)
        await_ingest(start_ingest(spark, source, _layout(args), settings), replay=args.replay)
        return 0
    if args.command in ("daily", "backfill"):
        from fraglens.plans import jobs
        from fraglens.sources.tables import ANOMALY_EVENTS, RAW_EVENTS, read_table

        layout = _layout(args)
        raw = read_table(spark, layout, RAW_EVENTS)
        anomalies = read_table(spark, layout, ANOMALY_EVENTS)
        if args.command == "daily":
            written = jobs.run_daily(spark, raw, anomalies, layout, args.day, raw_partitioned=True)
            print(f"rows written: {written}")
        else:
            for day in jobs.backfill_features(raw, anomalies, layout).orderBy("feature_date").toLocalIterator():
                print(day["feature_date"], day["rows_written"])
        return 0
    if args.command == "explain":
        from fraglens.plans import reports

        fn = getattr(reports, args.name, None)
        if not callable(fn):
            raise SystemExit(f"{args.name!r} is not a read-only report")
        fn(spark, args.root).explain("formatted")
        return 0
    _report(args.name)(spark, args.root).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
