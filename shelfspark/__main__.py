"""Command-line launcher for the pipeline's jobs, e.g. under spark-submit.

    python -m shelfspark ingest --pages s3://b/catalogue_pages.parquet --raw s3://b/raw/books --crawl 42
    python -m shelfspark curate --raw s3://b/raw/books --curated s3://b/curated/books --checkpoint s3://b/_ck/curate
    python -m shelfspark curate-table --curated s3://b/curated/books --database books_db --table raw_books
    python -m shelfspark workflow --pages s3://b/catalogue_pages.parquet --location s3://b/books --crawl 42
    python -m shelfspark report band_summary --tables s3://b/tables --out s3://b/exports/band_summary
"""

from __future__ import annotations

import argparse
import logging
import sys
from datetime import datetime

from shelfspark.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfspark")
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="land a crawl's pages as raw NDJSON records")
    ingest.add_argument("--pages", required=True, help="fetch log (Parquet)")
    ingest.add_argument("--raw", required=True, help="raw zone root")
    ingest.add_argument("--crawl", type=int, help="crawl id; all crawls that did not fail when omitted")
    ingest.add_argument("--page-limit", type=int, default=5)
    ingest.add_argument("--base-url", default="https://bookshop.example/catalogue")

    curate = sub.add_parser("curate", help="curate raw files no earlier run processed")
    curate.add_argument("--raw", required=True)
    curate.add_argument("--curated", required=True)
    curate.add_argument("--checkpoint", required=True)
    curate.add_argument("--max-files", type=int, help="bound each unit of work to this many files")

    table = sub.add_parser("curate-table", help="curate what earlier runs left of a raw table known to the catalog")
    table.add_argument("--curated", required=True)
    table.add_argument("--database", default="books_db")
    table.add_argument("--table", default="raw_books")

    flow = sub.add_parser("workflow", help="run the whole flow from fetched pages to the registered curated table")
    flow.add_argument("--pages", required=True, help="fetch log (Parquet)")
    flow.add_argument("--location", required=True, help="folder for both zones and the reports")
    flow.add_argument("--crawl", type=int, help="crawl id; every crawl when omitted")
    flow.add_argument("--page-limit", type=int, default=10)
    flow.add_argument("--run-time", type=datetime.fromisoformat, help="UTC, e.g. 2024-03-05T12:00:00; now when omitted")
    flow.add_argument("--database", default="books_db")

    report = sub.add_parser("report", help="run a query over stored tables and export it as CSV")
    report.add_argument("name", help="query name, e.g. band_summary")
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    report.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session()

    if args.command == "ingest":
        from shelfspark.plans.ingest import ingest_catalogue

        pages = spark.read.parquet(args.pages)
        print(ingest_catalogue(pages, args.raw, args.crawl, args.page_limit, base_url=args.base_url))
    elif args.command == "curate":
        from shelfspark.streaming.curate import curate_backlog_in_batches, curate_incremental

        if args.max_files:
            units = curate_backlog_in_batches(spark, args.raw, args.curated, args.checkpoint, args.max_files)
        else:
            units = curate_incremental(spark, args.raw, args.curated, args.checkpoint)
        for u in units:
            print(u)
    elif args.command == "curate-table":
        from shelfspark.streaming.curate import curate_registered_table

        print(curate_registered_table(spark, args.curated, args.database, args.table))
    elif args.command == "workflow":
        from shelfspark.plans.workflow import StageFailed, launch_catalogue_workflow

        pages, status = spark.read.parquet(args.pages), 0
        try:
            stages = launch_catalogue_workflow(spark, pages, args.location, args.crawl, args.page_limit, args.run_time, args.database)
        except StageFailed as failed:
            stages, status = failed.report, 1
        for step, stage, outcome, n_rows in stages:
            print(step, stage, outcome, "" if n_rows is None else n_rows)
        return status
    else:
        from shelfspark.operators import history, profiles, reports
        from shelfspark.sources.export import export_result

        fn = None
        for module in (reports, profiles, history):
            fn = fn or getattr(module, f"query_{args.name}", None)
        if fn is None:
            parser.error(f"unknown report {args.name}")
        print(export_result(fn(spark, args.tables), args.out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
