"""Command line: run the project's jobs.

    python -m plantpulse ingest   --topic-folder DIR --out DIR [--continuous]
    python -m plantpulse ingest   --topic-folder DIR --lake DIR [--continuous]
    python -m plantpulse backfill --topic-folder DIR --lake DIR
    python -m plantpulse retention --lake DIR [--now ISO-8601]
    python -m plantpulse compact  --lake DIR

`ingest` reads the topic (Kafka when PLANTPULSE_BOOTSTRAP_SERVERS is set,
otherwise the topic folder), and writes raw readings, quarantine and window
aggregates: with --out to folders that only this job changes (or to the
database, when PLANTPULSE_DB_URL is set), with --lake to the lasting tables of
that folder, which the other commands work on. Without --continuous it drains
what is there and stops; rerunning resumes. The other commands run while no
ingest job writes to the lake. `backfill` replaces what the tables hold by what
the whole topic gives. PLANTPULSE_LAKE stands in for --lake.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from plantpulse.config import broker_from_env, database_from_env, lake_from_env
from plantpulse.session import build_session
from plantpulse.sinks.lake import open_lake


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plantpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="streaming ingest job")
    ingest.add_argument("--topic-folder")
    ingest.add_argument("--out")
    ingest.add_argument("--continuous", action="store_true")
    ingest.add_argument("--interval", default="10 seconds")
    ingest.add_argument("--max-files", type=int, help="files of a stored topic in one micro-batch, at most")
    ingest.add_argument("--max-records", type=int, default=10_000_000, help="records of a broker's topic in one micro-batch, at most")
    backfill = sub.add_parser("backfill", help="reprocess the whole topic as a batch")
    backfill.add_argument("--topic-folder")
    retention = sub.add_parser("retention", help="delete raw readings older than 90 days")
    retention.add_argument("--now", default=None)
    compact = sub.add_parser("compact", help="merge the files of closed days")
    for command in (ingest, backfill, retention, compact):
        command.add_argument("--lake", default=lake_from_env())
    args = parser.parse_args(argv)

    if not args.lake and not getattr(args, "out", None):
        parser.error("name a folder with --lake")

    spark = build_session()
    if args.command == "ingest":
        from plantpulse.streaming import jobs

        trigger = jobs.Trigger(available_now=not args.continuous, interval=args.interval)
        limits = {"max_files_per_trigger": args.max_files, "max_offsets_per_trigger": args.max_records}
        if args.out:
            out = args.out.rstrip("/")
            paths = jobs.IngestPaths(f"{out}/raw", f"{out}/quarantine", f"{out}/aggregates", f"{out}/checkpoints")
            queries = jobs.start_ingest_job(spark, paths, args.topic_folder, broker_from_env(), trigger, database_from_env(), **limits)
        else:
            lake = open_lake(spark, args.lake)
            queries = jobs.start_lake_ingest(spark, lake, f"{args.lake.rstrip('/')}/progress", args.topic_folder, broker_from_env(), trigger, **limits)
        if args.continuous:
            spark.streams.awaitAnyTermination()
        else:
            jobs.drain(queries)
    elif args.command == "backfill":
        from plantpulse.plans import batch

        batch.backfill_lake(spark, args.topic_folder, open_lake(spark, args.lake))
    elif args.command == "retention":
        from plantpulse.operators import retention as policy

        policy.apply_retention(spark, open_lake(spark, args.lake).raw, args.now or datetime.now(timezone.utc).isoformat())
    elif args.command == "compact":
        from plantpulse.operators.compaction import merge_closed_days

        print(f"days merged: {merge_closed_days(open_lake(spark, args.lake))}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
