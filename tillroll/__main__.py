"""Command line for the batch and streaming jobs.

    python -m tillroll report --input FILES --output DIR [--kind hour] [--quarantine DIR]
    python -m tillroll report --table POS_TABLE --output DIR [--kind age]
    python -m tillroll clean  (--input FILES | --lines LINES.parquet) --output DIR --rejects DIR
    python -m tillroll ingest (--input FILES | --lines LINES.parquet) --table DIR --rejects DIR
    python -m tillroll files  --input FILES --table DIR --rejects DIR --checkpoint DIR
    python -m tillroll master --master DIR --changes CHANGES.parquet
    python -m tillroll result NAME --tables DIR --output DIR
    python -m tillroll stream JOB --feed DIR --output DIR --checkpoint DIR [--products P.parquet]

``result`` runs any result computed from a table folder (``<table>.parquet``
files) and writes it as Parquet; ``--list`` shows the names.  Paths may be any
file system URI Spark can read.  The session comes from ``spark-submit`` or
is created with the defaults of :func:`tillroll.session.build_session`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import line_jobs, master_jobs, record_jobs, report_jobs
from tillroll.schema import DEFAULT_CATEGORIES
from tillroll.session import build_session
from tillroll.sources.lines import read_lines_table, read_text_lines
from tillroll.streaming import feed, files


def results() -> dict:
    """Every result function taking (spark, tables_dir), by name."""
    out = {}
    for module in (record_jobs, line_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and list(
                inspect.signature(fn).parameters
            ) == ["spark", "tables_dir"] and name != "lines_table":
                out[name] = fn
    out["number_lines"] = out.pop("number_lines_result")
    out["apply_product_changes"] = master_jobs.apply_product_changes_result
    return dict(sorted(out.items()))


STREAM_JOBS = {
    "land": lambda spark, a: feed.land_feed(spark, a.feed, a.output, a.checkpoint, a.max_files),
    "item_totals": lambda spark, a: feed.run_item_running_totals(spark, a.feed, a.output, a.checkpoint, a.max_files),
    "hourly": lambda spark, a: feed.run_hourly_category_sales(spark, a.feed, a.output, a.checkpoint, a.max_files),
    "hourly_watermarked": lambda spark, a: feed.run_watermarked_hourly_sales(
        spark, a.feed, a.output, a.checkpoint, a.max_files),
    "late": lambda spark, a: feed.run_late_arrivals(spark, a.feed, a.output, a.checkpoint, a.max_files),
    "sessions": lambda spark, a: feed.run_register_sessions(spark, a.feed, a.output, a.checkpoint, a.max_files),
    "sessions_closed": lambda spark, a: feed.run_closed_sessions(spark, a.feed, a.output, a.checkpoint, a.max_files),
    "receipts": lambda spark, a: feed.run_receipt_totals(spark, a.feed, a.output, a.checkpoint, a.max_files),
    "daily": lambda spark, a: feed.run_daily_item_upsert(spark, a.feed, a.output, a.checkpoint, a.max_files),
    "enrich": lambda spark, a: feed.run_enrich_with_master(
        spark, a.feed, spark.read.parquet(a.products), a.output, a.checkpoint, a.max_files),
}


def add_line_source(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder or glob of register files")
    source.add_argument("--lines", help="Parquet table of lines: source, byte_offset, value")


def read_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_text_lines(spark, args.input) if args.input else read_lines_table(spark, args.lines)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("report", help="sales report from register files or the typed table")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder or glob of register files")
    source.add_argument("--table", help="typed Parquet table written by ingest")
    p.add_argument("--output", required=True)
    p.add_argument("--kind", default="item", choices=["item", "hour", "month", "age", "sex", "age_sex", "all"])
    p.add_argument("--categories", help="comma-separated; default: the seven default categories")
    p.add_argument("--all-categories", action="store_true")
    p.add_argument("--quarantine")
    p.add_argument("--file-glob")

    p = sub.add_parser("clean", help="number, clean and write register lines")
    add_line_source(p)
    p.add_argument("--output", required=True)
    p.add_argument("--rejects", required=True)

    p = sub.add_parser("ingest", help="typed sales table from register lines")
    add_line_source(p)
    p.add_argument("--table", required=True)
    p.add_argument("--rejects", required=True)

    p = sub.add_parser("files", help="incremental ingest of arriving register files")
    p.add_argument("--input", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files", type=int)

    p = sub.add_parser("master", help="apply a change feed to the stored product master")
    p.add_argument("--master", required=True)
    p.add_argument("--changes", required=True)

    p = sub.add_parser("result", help="a named result over a table folder")
    p.add_argument("name", nargs="?")
    p.add_argument("--tables")
    p.add_argument("--output")
    p.add_argument("--list", action="store_true")

    p = sub.add_parser("stream", help="a streaming job over the register feed")
    p.add_argument("job", choices=sorted(STREAM_JOBS))
    p.add_argument("--feed", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--products")
    p.add_argument("--max-files", type=int)

    args = parser.parse_args(argv)
    if args.command == "result" and args.list:
        print("\n".join(results()))
        return 0
    spark = build_session()
    if args.command == "report":
        categories = None if args.all_categories else (
            args.categories.split(",") if args.categories else DEFAULT_CATEGORIES)
        if args.table:
            report_jobs.run_table_sales_report(spark, args.table, args.output, args.kind, categories, args.quarantine)
        elif args.kind == "all":
            report_jobs.run_all_sales_reports(spark, args.input, args.output, categories, args.quarantine)
        else:
            report_jobs.run_sales_report(spark, args.input, args.output, args.kind, categories, args.quarantine,
                                         file_glob=args.file_glob)
    elif args.command == "clean":
        line_jobs.run_clean(spark, read_lines(spark, args), args.output, args.rejects)
    elif args.command == "ingest":
        line_jobs.run_ingest(spark, read_lines(spark, args), args.table, args.rejects)
    elif args.command == "files":
        files.run_incremental_ingest(spark, args.input, args.table, args.rejects, args.checkpoint, args.max_files)
    elif args.command == "master":
        master_jobs.upsert_master(spark, args.master, spark.read.parquet(args.changes))
    elif args.command == "result":
        results()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.output)
    elif args.command == "stream":
        STREAM_JOBS[args.job](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
