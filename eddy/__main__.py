"""Command line: run a query over a folder of tables, or start a live job.

    python -m eddy query messages.window_sliding_60s_10s --tables <folder> --out <path>
    python -m eddy topic-a-windows --bootstrap <servers> --topics orders,test \\
        --table <folder> --checkpoint <folder> [--trigger "1 second"]
    python -m eddy word-count --bootstrap <servers> --topics test,lines \\
        --table <folder> --checkpoint <folder> [--trigger "5 seconds"]

    python -m eddy socket-word-count --host <host> --port 9999 --table <folder> --checkpoint <folder>
    python -m eddy append-word-count --bootstrap <servers> --topics test,lines \\
        --existing <Parquet word-count table> --run-id 3 --checkpoint <folder>

``query`` names a function of ``eddy.plans`` as ``<module>.<function>`` and
writes its result as Parquet to ``--out`` (or shows the first rows). The
live jobs read Kafka, or a text socket, and keep running until stopped.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _session(ui: bool = False) -> SparkSession:
    # The web UI opens a port; it stays off unless asked for.
    builder = SparkSession.builder.appName("eddy").config("spark.ui.enabled", str(ui).lower())
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _query(args) -> None:
    module, _, name = args.name.partition(".")
    fn = getattr(importlib.import_module(f"eddy.plans.{module}"), name)
    df = fn(_session(args.ui), args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


def _live(args, kind: str) -> None:
    from eddy.operators import tables
    from eddy.sources.kafka import subscribe
    from eddy.sources.socket import socket_lines
    from eddy.streaming import jobs

    spark = _session(args.ui)
    trigger = {"processingTime": args.trigger}
    if kind == "socket-word-count":
        job = jobs.word_count_job(socket_lines(spark, args.host, args.port), f"{args.table}/word_counts", args.checkpoint,
                                  view=args.view, trigger=trigger, keep_hours=args.keep_hours)
        job.query.awaitTermination()
        return
    records = subscribe(spark, args.bootstrap, args.topics, starting_offsets=args.starting_offsets)
    if kind == "append-word-count":
        tables.register_table(spark, args.view, args.existing, tables.WORD_TABLE_SCHEMA)
        job = jobs.append_word_counts_job(spark, records, args.view, args.run_id, args.checkpoint, trigger=trigger)
    elif kind == "topic-a-windows":
        job = jobs.topic_a_window_job(
            records, f"{args.table}/windows", f"{args.table}/quarantine", args.checkpoint,
            view=args.view, trigger=trigger, heartbeat_rows_per_second=1,
            report_dir=f"{args.table}/report",
        )
    else:
        job = jobs.kafka_word_count_job(records, f"{args.table}/word_counts", args.checkpoint,
                                        view=args.view, trigger=trigger, keep_hours=args.keep_hours)
    job.query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eddy")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query over a folder of tables")
    q.add_argument("name", help="<module>.<function> of eddy.plans")
    q.add_argument("--tables", required=True)
    q.add_argument("--out")
    q.add_argument("--show", type=int, default=20)
    for cmd, view, every in (("topic-a-windows", "topic_a_windows", "1 second"),
                             ("word-count", "word_counts_live", "5 seconds"),
                             ("socket-word-count", "word_counts_live", "5 seconds"),
                             ("append-word-count", "word_counts", "5 seconds")):
        p = sub.add_parser(cmd, help="start the live job")
        if cmd == "socket-word-count":
            p.add_argument("--host", default="localhost")
            p.add_argument("--port", type=int, default=9999)
        else:
            p.add_argument("--bootstrap", required=True)
            p.add_argument("--topics", required=True)
            p.add_argument("--starting-offsets", default="latest")
        if cmd == "append-word-count":
            p.add_argument("--existing", required=True, help="folder of the existing table")
            p.add_argument("--run-id", type=int, required=True)
        else:
            p.add_argument("--table", required=True, help="folder for the job's tables")
        if cmd in ("word-count", "socket-word-count"):
            p.add_argument("--keep-hours", type=int, help="forget batches this much older than the newest")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--trigger", default=every)
        p.add_argument("--view", default=view)
    for p in sub.choices.values():
        p.add_argument("--ui", action="store_true", help="serve Spark's web UI")
    args = parser.parse_args(argv)
    if args.command == "query":
        _query(args)
    else:
        _live(args, args.command)


if __name__ == "__main__":
    main()
