"""End-to-end flows from fetched pages to summaries and registered tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark import storage, tables
from shelfspark.functions.times import now_utc
from shelfspark.operators.curate import curate_frame
from shelfspark.operators.pages import DEFAULT_PAGE_LIMIT
from shelfspark.operators.reports import band_summary
from shelfspark.plans.ingest import crawl_records, first_crawl, ingest_catalogue, land_all_crawls
from shelfspark.schemas import BAND_PARTITION, CURATED_SCHEMA, DATE_PARTITIONS, RAW_SCHEMA, RECORD_FIELDS
from shelfspark.sources.catalog import register_table, scan_table
from shelfspark.streaming.curate import curate_incremental, curate_registered_table

log = logging.getLogger(__name__)


def pages_to_band_summary(pages: DataFrame, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Cut off every crawl, extract its cards, curate them in memory and summarise per band."""
    records = crawl_records(pages, None, limit, stop_at_gap=True).select(RECORD_FIELDS)
    return band_summary(curate_frame(records))


def run_catalogue_workflow(
    spark: SparkSession,
    pages: DataFrame,
    crawl_id: int | None,
    raw_location: str,
    curated_location: str,
    checkpoint: str,
    limit: int = DEFAULT_PAGE_LIMIT,
    run_time: datetime | None = None,
    database: str = "books_db",
) -> DataFrame:
    """Ingest, register raw, curate incrementally, register curated; each stage only after the last succeeded.

    An exception from a stage stops the run; finished stages keep their output.
    Returns the curated table as read through its registered name.
    """
    stage = "ingest"
    try:
        ingest_catalogue(pages, raw_location, crawl_id, limit, run_time)
        stage = "register raw"
        register_table(spark, database, "raw_books", raw_location, "json", RAW_SCHEMA, DATE_PARTITIONS)
        stage = "curate"
        curate_incremental(spark, raw_location, curated_location, checkpoint)
        stage = "register curated"
        register_table(spark, database, "curated_books", curated_location, "parquet", CURATED_SCHEMA, [BAND_PARTITION])
    except Exception:
        log.error("catalogue workflow stopped at stage %r", stage)
        raise
    return scan_table(spark, database, "curated_books")


# Stages of the launched workflow, in order.
STAGES = ["ingest", "register_raw", "curate", "register_curated"]
WORKFLOW_PAGE_LIMIT = 10


class StageFailed(RuntimeError):
    """A workflow stage ended with an error; ``report`` says how every stage ended."""

    def __init__(self, report: list[tuple[int, str, str, int | None]]):
        super().__init__("; ".join(f"{stage}: {outcome}" for _, stage, outcome, _ in report))
        self.report = report


def launch_catalogue_workflow(
    spark: SparkSession,
    pages: DataFrame,
    location: str,
    crawl_id: int | None = None,
    limit: int = WORKFLOW_PAGE_LIMIT,
    run_time: datetime | None = None,
    database: str = "books_db",
    raw_location: str | None = None,
    curated_location: str | None = None,
) -> list[tuple[int, str, str, int | None]]:
    """Run the whole flow and return (step, stage, outcome, rows) for its four stages.

    Without a crawl id every crawl is landed; those that failed are listed below ``location`` and skipped.
    A stage runs only if the one before is done; after a failure the rest are skipped and ``StageFailed``
    is raised. The report is also appended to the table ``workflow_runs`` below ``location``.
    Both zones lie below ``location`` unless the caller names others.
    """
    base = location.rstrip("/")
    raw, curated = raw_location or f"{base}/raw/books", curated_location or f"{base}/curated/books"
    started = run_time or now_utc()

    def ingest() -> int:
        if crawl_id is None:
            return land_all_crawls(pages, raw, f"{base}/reports", limit, started).n_records
        landed = Observation("landed")
        ingest_catalogue(pages, raw, crawl_id, limit, started, landed=landed)
        return storage.observed(landed, "n")

    def register_raw() -> int:
        register_table(spark, database, "raw_books", raw, "json", RAW_SCHEMA, DATE_PARTITIONS)
        return scan_table(spark, database, "raw_books").count()

    def curate() -> int:
        return curate_registered_table(spark, curated, database, "raw_books", started, f"{base}/_checkpoints/curate")["rows_kept"]

    def register_curated() -> int:
        register_table(spark, database, "curated_books", curated, "parquet", CURATED_SCHEMA, [BAND_PARTITION])
        return scan_table(spark, database, "curated_books").count()

    report, failure = [], None
    for step, (stage, run) in enumerate(zip(STAGES, (ingest, register_raw, curate, register_curated), strict=True), start=1):
        outcome, n_rows = "skipped", None
        if failure is None:
            try:
                outcome, n_rows = "done", run()
            except Exception as error:
                log.exception("workflow stage %s failed", stage)
                outcome, failure = "failed", error
        report.append((step, stage, outcome, n_rows))
    stage_report(spark, report).withColumn("started", F.lit(started)).coalesce(1).write.mode("append").parquet(f"{base}/workflow_runs")
    if failure is not None:
        raise StageFailed(report) from failure
    return report


def stage_report(spark: SparkSession, report: list[tuple[int, str, str, int | None]]) -> DataFrame:
    return spark.createDataFrame(report, "step int, stage string, outcome string, n_rows bigint")


# Table-level queries.


def query_launch_catalogue_workflow(spark: SparkSession, root: str, crawl_id: int | None = None) -> DataFrame:
    """Run the flow for every crawl, or for one, at a new location, and report how each stage ended."""
    base = storage.new_location(spark, "workflow")
    database = f"books_{base.rsplit('-', 1)[1][:8]}"
    try:
        report = launch_catalogue_workflow(spark, tables.catalogue_pages(spark, root), base, crawl_id, database=database)
    except StageFailed as failed:
        report = failed.report
    return stage_report(spark, report)


def query_pages_to_band_summary(spark: SparkSession, root: str, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    return pages_to_band_summary(tables.catalogue_pages(spark, root), limit)


def query_run_catalogue_workflow(spark: SparkSession, root: str, crawl_id: int | None = None) -> DataFrame:
    """Run the flow for one crawl (by default the first) at new locations."""
    pages = tables.catalogue_pages(spark, root)
    return _workflow_at_new_location(spark, pages, first_crawl(pages) if crawl_id is None else crawl_id)


def query_run_workflow_over_all_crawls(spark: SparkSession, root: str) -> DataFrame:
    """Run the flow once for every crawl that did not fail, at new locations."""
    return _workflow_at_new_location(spark, tables.catalogue_pages(spark, root), None)


def _workflow_at_new_location(spark: SparkSession, pages: DataFrame, crawl_id: int | None) -> DataFrame:
    base = storage.new_location(spark, "workflow")
    return run_catalogue_workflow(
        spark,
        pages,
        crawl_id,
        f"{base}/raw/books",
        f"{base}/curated/books",
        f"{base}/_checkpoints/curate",
        database=f"books_{base.rsplit('-', 1)[1][:8]}",
    )
