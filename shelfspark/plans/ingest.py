"""Landing crawled pages as raw NDJSON records: one crawl, or every crawl of the fetch log."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark import storage, tables
from shelfspark.functions.times import now_utc, utc_text, utc_text_of
from shelfspark.operators.pages import (
    DEFAULT_BASE_URL,
    DEFAULT_PAGE_LIMIT,
    CrawlFailed,
    cards_of,
    failed_crawls,
    count_cards,
    kept_pages,
    walk,
    write_failed_crawls,
)
from shelfspark.operators.ranking import top_k
from shelfspark.schemas import RECORD_FIELDS
from shelfspark.sources.raw import scan_raw, write_raw

log = logging.getLogger(__name__)


def crawl_pages(pages: DataFrame, crawl_id: int | None, limit: int) -> DataFrame:
    """The fetch rows of one crawl (or all crawls) within pages 1..limit; both filters reach the scan."""
    rows = pages.where(F.col("page").between(1, limit))
    if crawl_id is not None:
        rows = rows.where(F.col("crawl_id") == F.lit(crawl_id))
    return rows


def crawl_records(
    pages: DataFrame,
    crawl_id: int | None = None,
    limit: int = DEFAULT_PAGE_LIMIT,
    scraped_at: datetime | None = None,
    base_url: str = DEFAULT_BASE_URL,
    stop_at_gap: bool = False,
) -> DataFrame:
    """The listing records a crawl yields: cards of its kept pages, stamped with one UTC time.

    A crawl keeps its pages before the first error status; with ``stop_at_gap``
    a page number missing from the log ends it too.  Raises ``CrawlFailed`` for a
    single crawl that stopped at an error other than 404.  Failed crawls contribute
    nothing when all crawls are taken together.
    """
    rows = crawl_pages(pages, crawl_id, limit)
    if crawl_id is not None:
        failure = failed_crawls(rows, limit, stop_at_gap).first()
        if failure is not None:
            raise CrawlFailed(failure.crawl_id, failure.page, failure.status)
    kept = kept_pages(rows, limit, stop_at_gap)
    stamp = utc_text(scraped_at or now_utc())
    return cards_of(rows, kept, base_url).select(
        "crawl_id",
        "card_no",
        "title",
        "price_raw",
        "rating",
        "availability",
        "detail_url",
        "page",
        F.lit(stamp).alias("scraped_at"),
    )


def ingest_catalogue(
    pages: DataFrame,
    raw_location: str,
    crawl_id: int | None = None,
    limit: int = DEFAULT_PAGE_LIMIT,
    upload_time: datetime | None = None,
    base_url: str = DEFAULT_BASE_URL,
    landed: Observation | None = None,
) -> str:
    """Extract a crawl's cards and append them as NDJSON under the upload date; return the location.

    With ``landed``, the number of records written is observed as ``n``.

    The failure check runs before anything is written.  For one crawl, cards per
    page and in total are logged; for all crawls only their total, as
    ``page_counts`` gives the rest as a table.
    """
    t = upload_time or now_utc()
    # Kept in executor memory (spilling to disk) so the cards are extracted
    # once for both the write and the per-page report; lost blocks are
    # recomputed from the pages.
    records = crawl_records(pages, crawl_id, limit, t, base_url).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = records.select(RECORD_FIELDS)
        if landed is not None:
            written = written.observe(landed, F.count(F.lit(1)).alias("n"))
        target = write_raw(written, raw_location, t)
        if crawl_id is None:
            log.info("%s cards landed at %s", records.count(), target)
            return target
        counts = count_cards(kept_pages(crawl_pages(pages, crawl_id, limit), limit, stop_at_gap=False), records)
        for r in counts.orderBy(F.col("page").asc_nulls_last()).collect():
            if r.page is None:
                log.info("crawl %s: %s cards in total landed at %s", r.crawl_id, r.n_cards, target)
            else:
                log.info("crawl %s page %s: %s cards", r.crawl_id, r.page, r.n_cards)
        return target
    finally:
        records.unpersist()


@dataclass(frozen=True)
class Landing:
    """Where a run over all crawls wrote its records, failed crawls and card counts, and how many of the first two there are."""

    records: str
    failures: str
    counts: str
    n_records: int
    n_failed: int


def land_all_crawls(
    pages: DataFrame,
    raw_location: str,
    report_location: str,
    limit: int = DEFAULT_PAGE_LIMIT,
    upload_time: datetime | None = None,
    base_url: str = DEFAULT_BASE_URL,
) -> Landing:
    """Land the records of every crawl that did not fail, each stamped with the time its page was fetched.

    Below ``report_location`` the failed crawls, with the page and status they stopped at, are appended to
    ``failed_crawls`` and the cards per crawl and kept page to ``card_counts``. Pages are parsed once for
    all three, and nothing but two counts reaches the driver.
    """
    rows = crawl_pages(pages, None, limit)
    walked = walk(rows, limit, stop_at_gap=False).persist(StorageLevel.MEMORY_AND_DISK)
    kept = kept_pages(rows, limit, walked=walked).persist(StorageLevel.MEMORY_AND_DISK)
    fetched = kept.select("fetch_id", utc_text_of(F.col("fetched_at")).alias("scraped_at"))
    cards = cards_of(rows, kept, base_url).join(fetched, "fetch_id").persist(StorageLevel.MEMORY_AND_DISK)
    root, seen = report_location.rstrip("/"), Observation("landed")
    try:
        records = write_raw(cards.select(RECORD_FIELDS).observe(seen, F.count(F.lit(1)).alias("n")), raw_location, upload_time or now_utc())
        n_failed = write_failed_crawls(failed_crawls(rows, limit, walked=walked), f"{root}/failed_crawls")
        per_page = count_cards(kept, cards).where(F.col("page").isNotNull())
        per_page.write.mode("append").parquet(f"{root}/card_counts")
    finally:
        for frame in (cards, kept, walked):
            frame.unpersist()
    landing = Landing(records, f"{root}/failed_crawls", f"{root}/card_counts", storage.observed(seen, "n"), n_failed)
    log.info("landed all crawls: %s", landing)
    return landing


def dry_run_preview(
    pages: DataFrame,
    crawl_id: int,
    limit: int = DEFAULT_PAGE_LIMIT,
    scraped_at: datetime | None = None,
    n: int = 3,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """The first ``n`` records a crawl would land, as JSON text, in page then card order; nothing is written."""
    records = crawl_records(pages, crawl_id, limit, scraped_at, base_url)
    as_json = records.select(
        "page",
        "card_no",
        F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"}).alias("json"),
    )
    return top_k(as_json, [F.col("page").asc(), F.col("card_no").asc()], n, ["json"])


# Table-level queries.


def first_crawl(pages: DataFrame) -> int | None:
    """The lowest crawl id in the log, which single-crawl jobs take when none is named."""
    return pages.agg(F.min("crawl_id")).first()[0]


def query_ingest_catalogue(spark: SparkSession, root: str, crawl_id: int | None = None) -> DataFrame:
    """Land one crawl (by default the first) at a new raw location and read the rows back."""
    pages = tables.catalogue_pages(spark, root)
    location = storage.new_location(spark, "raw/books")
    ingest_catalogue(pages, location, first_crawl(pages) if crawl_id is None else crawl_id)
    return scan_raw(spark, location)


def query_ingest_all_crawls(spark: SparkSession, root: str) -> DataFrame:
    """Land every crawl that did not fail at a new raw location and read the rows back."""
    location = storage.new_location(spark, "raw/books")
    ingest_catalogue(tables.catalogue_pages(spark, root), location)
    return scan_raw(spark, location)


def query_land_all_crawls(spark: SparkSession, root: str) -> DataFrame:
    """Land every crawl that did not fail, with tables of failed crawls and card counts, and read the records back."""
    base = storage.new_location(spark, "landing")
    land_all_crawls(tables.catalogue_pages(spark, root), f"{base}/raw/books", f"{base}/reports")
    return scan_raw(spark, f"{base}/raw/books")


def query_dry_run_preview(spark: SparkSession, root: str, crawl_id: int | None = None) -> DataFrame:
    pages = tables.catalogue_pages(spark, root)
    return dry_run_preview(pages, first_crawl(pages) if crawl_id is None else crawl_id)
