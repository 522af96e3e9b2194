"""Command line: run a job over a folder of tables, or the scheduled refresh over export files.

    python -m faultlens list
    python -m faultlens run fault_statistics --tables /data/tables --out /data/out/statistics
    python -m faultlens refresh --exports /data/exports/2024-01-02 --store /data/serving --work /data/work/run-1
    python -m faultlens ingest --exports /data/exports --work /data/ingest
    python -m faultlens stream fault_statistics --landed /data/landed --out /data/live/statistics --every "1 minute"
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import batch, scheduled, sinks


# Streaming jobs over landed tickets: (start function, reader of the current result).
STREAM_JOBS = {
    "first_arrivals": ("start_first_arrivals", "first_arrivals"),
    "monthly_trend": ("start_monthly_trend", "monthly_trend"),
    "fault_sites": ("start_fault_sites", "fault_sites"),
    "fault_statistics": ("start_fault_statistics", "fault_statistics"),
    "repeat_alerts": ("start_repeat_alerts", "repeat_alerts"),
    "fault_bursts": ("start_fault_bursts", "fault_bursts"),
    "daily_counts": ("start_daily_counts", "closed_daily_counts"),
}


def _jobs() -> dict:
    jobs = {}
    for module in (batch, sinks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            )
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                jobs[name] = fn
    jobs["load_fault_tables"] = scheduled.load_fault_tables_job
    jobs["publish_reports"] = scheduled.publish_reports_job
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faultlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (default: print the first rows)")
    run.add_argument("--as-of", help="load time stamped on published tables (UTC)")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    refresh = sub.add_parser("refresh", help="ingest export files, load the fault tables and publish all reports")
    refresh.add_argument("--exports", required=True)
    refresh.add_argument("--store", required=True, help="folder of published tables")
    refresh.add_argument("--work", required=True, help="folder for this run's stage tables")
    refresh.add_argument("--as-of")
    refresh.add_argument("--master")
    incremental = sub.add_parser("ingest", help="ingest export files that arrived since the last run")
    incremental.add_argument("--exports", required=True)
    incremental.add_argument("--work", required=True, help="folder holding progress, landed lines and the raw table")
    incremental.add_argument("--files-per-batch", type=int, default=100)
    incremental.add_argument("--master")
    stream = sub.add_parser("stream", help="run a streaming job over landed tickets (Parquet files as they arrive)")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("--landed", required=True, help="folder where landed ticket files arrive")
    stream.add_argument("--out", required=True, help="folder for the job's logs and checkpoint")
    stream.add_argument("--every", help="trigger interval for a continuous run (default: process what is there, then stop)")
    stream.add_argument("--max-files", type=int, default=100, help="files per micro-batch")
    stream.add_argument("--master")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0

    from .session import build_session
    from .sources.store import FolderStore

    spark = build_session(args.master)
    if args.command == "ingest":
        raw = scheduled.ingest_exports_incrementally(spark, args.exports, args.work, args.files_per_batch)
        print(f"raw tickets: {raw.count()}")
        return 0
    if args.command == "stream":
        from .schema import RAW_SCHEMA
        from .streaming import jobs as stream_jobs

        start, read = STREAM_JOBS[args.job]
        landed = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", args.max_files).parquet(args.landed)
        out = stream_jobs.Output(args.out)
        getattr(stream_jobs, start)(landed, out, args.every).awaitTermination()
        getattr(stream_jobs, read)(spark, out).show(20, truncate=False)
        return 0
    if args.command == "refresh":
        result = scheduled.refresh_fault_reports(spark, args.exports, FolderStore(args.store), args.work, args.as_of)
        result.show(50, truncate=False)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m faultlens list'")
    fn = jobs[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
