"""Catalogue pages to listing records.

Page HTML is the bulk of the fetch log, so extraction never shuffles it by
key.  Pages are filtered at the scan (status, page limit), cards are
extracted where the pages were read, and only the compact card rows meet the
(equally compact) choice of the winning fetch per page in a join on
``fetch_id``.  ``spread`` deals the pages of a log too small to occupy all cores
out again.
"""

from __future__ import annotations

import logging
import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shelfspark import storage, tables
from shelfspark.functions.html import PRODUCT_CARD, PRODUCT_FIELDS, Field, extract_cards, parse_selector
from shelfspark.functions.sql_tables import RATING_WORDS, register_product_cards
from shelfspark.functions.text import strip_unicode
from shelfspark.functions.times import now_utc, utc_text

log = logging.getLogger(__name__)

DEFAULT_BASE_URL = "https://bookshop.example/catalogue"
DEFAULT_PAGE_LIMIT = 5

_PAGE_NUMBER = "page-([0-9]+)[.]html"


class CrawlFailed(RuntimeError):
    """A crawl stopped at an HTTP error other than 404."""

    def __init__(self, crawl_id: int, page: int, status: int):
        super().__init__(f"crawl {crawl_id} failed at page {page} with HTTP {status}")
        self.crawl_id, self.page, self.status = crawl_id, page, status


# Fetch log.


def page_number(url: Column) -> Column:
    """The N of ``.../page-N.html``."""
    return F.regexp_extract(url, _PAGE_NUMBER, 1).try_cast("int")


def latest_fetch(pages: DataFrame) -> DataFrame:
    """Per (crawl_id, page): the winning fetch (latest fetched_at, then highest fetch_id), no HTML.

    Output: crawl_id, page, fetch_id, status, fetched_at.  Max of a struct is a
    partial aggregate, so a page fetched many times is reduced map-side.
    """
    best = pages.groupBy("crawl_id", "page").agg(
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("w")
    )
    return best.select("crawl_id", "page", "w.fetch_id", "w.status", "w.fetched_at")


def scan_pages(pages: DataFrame) -> DataFrame:
    """One stored document per (crawl_id, page), from its winning fetch, pages of every status.

    Few fetches are repeats, so the losing ones are found without HTML and taken out of the log.
    """
    won = latest_fetch(pages).select("crawl_id", "page", F.col("fetch_id").alias("won_id"))
    lost = pages.join(won, ["crawl_id", "page"]).where(F.col("fetch_id") != F.col("won_id")).select(F.col("fetch_id").alias("lost_id"))
    return pages.join(lost, F.col("fetch_id") == F.col("lost_id"), "left_anti").select(
        "crawl_id", F.coalesce(page_number(F.col("url")), F.col("page")).alias("page"), "status", "fetched_at", "html"
    )


def walk(pages: DataFrame, limit: int = DEFAULT_PAGE_LIMIT, stop_at_gap: bool = True) -> DataFrame:
    """How each crawl's page walk 1, 2, ... limit ends.

    Output per crawl_id: stop_page (first error page, first page missing from
    the log, or limit + 1), stop_status (the error status, else NULL), outcome
    ('not_found', 'failed', 'missing', 'limit') and pages_kept.  A crawl's
    window spans at most ``limit`` rows.  With ``stop_at_gap`` off, page numbers
    missing from the log are passed over and only an error page ends the walk.
    """
    crawls = pages.select("crawl_id").distinct()
    fetched = latest_fetch(pages.where(F.col("page").between(1, limit)))
    w = Window.partitionBy("crawl_id").orderBy("page")
    marked = fetched.select(
        "crawl_id",
        "page",
        "status",
        F.coalesce(F.lag("page").over(w), F.lit(0)).alias("prev_page"),
    )
    stops = marked.groupBy("crawl_id").agg(
        F.min(F.when(F.col("status") >= 400, F.struct("page", "status"))).alias("err"),
        F.min(F.when(F.col("page") != F.col("prev_page") + 1, F.col("prev_page") + 1)).alias("gap"),
        F.max("page").alias("last_page"),
    )
    gap = F.coalesce(
        F.col("gap"), F.when(F.col("last_page") < limit, F.col("last_page") + 1)
    )
    stopped = crawls.join(stops, "crawl_id", "left").select(
        "crawl_id",
        F.col("err.page").alias("err_page"),
        F.col("err.status").alias("err_status"),
        (F.coalesce(gap, F.when(F.col("last_page").isNull(), F.lit(1))) if stop_at_gap else F.lit(None).cast("int")).alias("gap_page"),
    )
    err_first = F.col("err_page").isNotNull() & (F.col("gap_page").isNull() | (F.col("err_page") < F.col("gap_page")))
    stop_page = (
        F.when(err_first, F.col("err_page")).when(F.col("gap_page").isNotNull(), F.col("gap_page")).otherwise(limit + 1)
    )
    outcome = (
        F.when(err_first & (F.col("err_status") == 404), F.lit("not_found"))
        .when(err_first, F.lit("failed"))
        .when(F.col("gap_page").isNotNull(), F.lit("missing"))
        .otherwise(F.lit("limit"))
    )
    return stopped.select(
        "crawl_id",
        stop_page.cast("int").alias("stop_page"),
        F.when(err_first, F.col("err_status")).cast("int").alias("stop_status"),
        outcome.alias("outcome"),
        F.when(outcome == "failed", F.lit(0)).otherwise(stop_page - 1).cast("int").alias("pages_kept"),
    )


def kept_pages(
    pages: DataFrame, limit: int = DEFAULT_PAGE_LIMIT, stop_at_gap: bool = True, walked: DataFrame | None = None
) -> DataFrame:
    """(crawl_id, page, fetch_id, fetched_at) of every page a crawl keeps; failed crawls keep none.

    ``walked`` is the result of ``walk``, where the caller has it already.
    """
    ends = (walk(pages, limit, stop_at_gap) if walked is None else walked).where(F.col("outcome") != "failed")
    fetched = latest_fetch(pages.where(F.col("page").between(1, limit))).where(F.col("status") == 200)
    return fetched.join(ends, "crawl_id").where(F.col("page") < F.col("stop_page")).select(
        "crawl_id", "page", "fetch_id", "fetched_at"
    )


def failed_crawls(
    pages: DataFrame, limit: int = DEFAULT_PAGE_LIMIT, stop_at_gap: bool = True, walked: DataFrame | None = None
) -> DataFrame:
    """Crawls whose walk stopped at an error other than 404, with that page and status."""
    return (
        (walk(pages, limit, stop_at_gap) if walked is None else walked)
        .where(F.col("outcome") == "failed")
        .select("crawl_id", F.col("stop_page").alias("page"), F.col("stop_status").alias("status"))
    )


def crawl_cutoff(pages: DataFrame, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    return kept_pages(pages, limit).select("crawl_id", "page")


# Card extraction.


def may_hold_card(html: Column, card) -> Column:
    """JVM-side test that a page can hold a card: the card's tag occurs in it, in any case.

    Pages failing it never travel to the Python parser.  Classes are not tested, as
    entities can spell them differently in the text.
    """
    tag = card.steps[-1][1].tag
    return html.isNotNull() if tag is None else html.isNotNull() & html.rlike(f"(?i)<{re.escape(tag)}")


def spread(pages: DataFrame) -> DataFrame:
    """Deal page rows out where a scan has fewer tasks than the cluster has cores.

    Parsing is CPU-bound, so a small fetch log in a few row groups would keep a few cores busy.
    A larger log, whose HTML is costly to shuffle, has more tasks and is parsed where it is read.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.isStreaming or pages.rdd.getNumPartitions() >= cores:
        return pages
    return pages.repartition(cores)


def cards_in(html: Column, card: str, fields: list[tuple[str, str, str]]) -> Column:
    """The cards of an HTML text: an array of structs of card_no and the raw field strings.

    A plain function of the row, since Spark hands those about a hundred rows at a time: Arrow batches
    are filled up to tens of megabytes of HTML, which each worker would hold several times over.
    Spark is told not to repeat it, which also keeps joins of cards above it: below, they would shuffle HTML.
    """
    card_sel, specs = parse_selector(card), [Field.of(*f) for f in fields]
    row = StructType([StructField("card_no", IntegerType())] + [StructField(f.name, StringType()) for f in specs])

    def read(text: str | None) -> list[tuple]:
        return [(n, *values) for n, values in enumerate(extract_cards(text, card_sel, specs), start=1)]

    return F.udf(read, ArrayType(row), useArrow=False).asNondeterministic()(html)


def raw_cards(
    pages: DataFrame,
    card: str = PRODUCT_CARD,
    fields: list[tuple[str, str, str]] = PRODUCT_FIELDS,
) -> DataFrame:
    """One row per card of every page row given: keys, card_no and the raw field strings.

    Pages are parsed where they are read; no HTML is shuffled.
    """
    src = spread(
        pages.where(may_hold_card(F.col("html"), parse_selector(card))).select(
            F.col("fetch_id").cast("bigint"), F.col("crawl_id").cast("bigint"), F.col("page").cast("int"), "html"
        )
    )
    return src.select("fetch_id", "crawl_id", "page", F.inline(cards_in(F.col("html"), card, fields)))


def listing_title(title_attr: Column) -> Column:
    return F.coalesce(title_attr, F.lit("Unknown"))


def listing_price_text(price_text: Column) -> Column:
    return F.coalesce(strip_unicode(price_text), F.lit("£0.00"))


def listing_rating(rating_class: Column) -> Column:
    """Second class token of the star-rating element, One..Five to 1..5; anything else 0."""
    tokens = F.split(F.regexp_replace(rating_class, "^[ \\t\\n\\f\\r]+", ""), "[ \\t\\n\\f\\r]+")
    word = F.get(tokens, 1)
    words = F.create_map(*[x for k, v in RATING_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(words, word), F.lit(0)).cast("int")


def listing_availability(availability_text: Column) -> Column:
    return F.coalesce(strip_unicode(availability_text), F.lit("Unknown"))


def listing_url(href: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Base URL, '/', and the link with every leading '.' and '/' removed; not URL resolution."""
    rest = F.coalesce(F.regexp_replace(href, "^[./]+", ""), F.lit(""))
    return F.concat(F.lit(base_url.rstrip("/") + "/"), rest)


def card_fields(cards: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return cards.select(
        "fetch_id",
        "crawl_id",
        "page",
        "card_no",
        listing_title(F.col("title_attr")).alias("title"),
        listing_price_text(F.col("price_text")).alias("price_raw"),
        listing_rating(F.col("rating_class")).alias("rating"),
        listing_availability(F.col("availability_text")).alias("availability"),
        listing_url(F.col("href"), base_url).alias("detail_url"),
    )


def cards_of(pages: DataFrame, chosen: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Cards of the chosen fetches (a frame with a fetch_id column).

    Pages are filtered to status 200 with HTML before extraction; the join runs
    on compact card rows and fetch ids only.
    """
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    cards = card_fields(raw_cards(ok), base_url)
    return cards.join(chosen.select("fetch_id"), "fetch_id", "left_semi")


LISTING_COLUMNS = ["crawl_id", "page", "card_no", "title", "price_raw", "rating", "availability", "detail_url"]


def extract_listings(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every card of every page's winning fetch, over all crawls, no cutoff."""
    winners = latest_fetch(pages).where(F.col("status") == 200)
    return cards_of(pages, winners, base_url).select(LISTING_COLUMNS)


def stamp_provenance(cards: DataFrame, extracted_at: datetime) -> DataFrame:
    """Add the extraction time as UTC text with six fraction digits; the same for every card."""
    return cards.withColumn("scraped_at", F.lit(utc_text(extracted_at)))


def count_cards(kept: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards per kept page (0 included) and, with page NULL, per crawl in total."""
    per_page = cards.groupBy("crawl_id", "page").agg(F.count(F.lit(1)).alias("n"))
    counted = kept.join(per_page, ["crawl_id", "page"], "left").select(
        "crawl_id", "page", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_cards")
    )
    totals = counted.groupBy("crawl_id").agg(F.sum("n_cards").cast("bigint").alias("n_cards"))
    return counted.unionByName(totals.select("crawl_id", F.lit(None).cast("int").alias("page"), "n_cards"))


def page_counts(pages: DataFrame, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Cards per kept page (0 included) and, with page NULL, per crawl in total."""
    kept = kept_pages(pages, limit)
    return count_cards(kept, cards_of(pages.where(F.col("page").between(1, limit)), kept))


def crawl_outcomes(pages: DataFrame, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    ends = walk(pages, limit)
    kept = kept_pages(pages, limit, walked=ends)
    per_crawl = (
        cards_of(pages.where(F.col("page").between(1, limit)), kept)
        .groupBy("crawl_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return ends.join(per_crawl, "crawl_id", "left").select(
        "crawl_id",
        "outcome",
        F.col("stop_status").alias("error_status"),
        "pages_kept",
        F.when(F.col("outcome") == "failed", F.lit(0)).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("n_cards"),
    )


def crawl_summary(pages: DataFrame) -> DataFrame:
    """Per crawl, from the fetch log alone: fetches, distinct pages, pages fetched more than once,
    first and last fetch time, and the error statuses seen (sorted, without repeats).

    Statuses are deduplicated per crawl before they are gathered, so the list
    is bounded by the distinct statuses, not by the crawl's pages.
    """
    per_page = pages.groupBy("crawl_id", "page").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    per_crawl = per_page.groupBy("crawl_id").agg(
        F.sum("fetches").cast("bigint").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("fetches") > 1).alias("n_refetched_pages"),
        F.min("first").alias("first_fetch"),
        F.max("last").alias("last_fetch"),
    )
    errors = (
        pages.where(F.col("status") >= 400)
        .select("crawl_id", "status")
        .distinct()
        .groupBy("crawl_id")
        .agg(F.sort_array(F.collect_list("status")).alias("error_statuses"))
    )
    return per_crawl.join(errors, "crawl_id", "left").select(
        "crawl_id",
        "n_fetches",
        "n_pages",
        "n_refetched_pages",
        "first_fetch",
        "last_fetch",
        F.coalesce(F.col("error_statuses"), F.array().cast("array<int>")).alias("error_statuses"),
    )


def mojibake_pages(pages: DataFrame) -> DataFrame:
    """Pages of status 200 with cards whose price text holds the mis-decoded pound sign 'Â£'."""
    listings = extract_listings(pages)
    return (
        listings.groupBy("crawl_id", "page")
        .agg(
            F.count(F.lit(1)).alias("n_cards"),
            F.count_if(F.col("price_raw").contains("Â£")).alias("n_mojibake"),
        )
        .where(F.col("n_mojibake") > 0)
    )


def extract_with_selectors(
    pages: DataFrame, card: str, fields: list[tuple[str, str, str]], strip: bool = True
) -> DataFrame:
    """Cards of arbitrary pages with user-given selectors.

    ``fields`` holds (name, selector, read) triples, read being ``text`` or
    ``@attribute``.  Text values are stripped of Unicode white space at both ends
    when ``strip`` is set.  Missing elements give NULL.  Every row of ``pages``
    with a ``page_id`` (or fetch_id) and ``html`` column is processed.
    """
    key = "page_id" if "page_id" in pages.columns else "fetch_id"
    candidates = pages.where(may_hold_card(F.col("html"), parse_selector(card)))
    src = spread(candidates.select(F.col(key).cast("bigint").alias("page_id"), "html"))
    out = src.select("page_id", F.inline(cards_in(F.col("html"), card, fields)))
    if strip:
        out = out.select(
            "page_id", "card_no", *[strip_unicode(F.col(n)).alias(n) if read == "text" else F.col(n) for n, _, read in fields]
        )
    return out


# Table-level queries.


def query_scan_pages(spark: SparkSession, root: str) -> DataFrame:
    return scan_pages(tables.catalogue_pages(spark, root))


def write_failed_crawls(failed: DataFrame, location: str) -> int:
    """Append the failed crawls, with the page and status each stopped at, as a table; log and return their number."""
    seen = Observation("failed_crawls")
    failed.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(location)
    n = storage.observed(seen, "n")
    log.info("%s failed crawls listed at %s; their pages are not kept", n, location)
    return n


def query_crawl_cutoff(spark: SparkSession, root: str, limit: int = DEFAULT_PAGE_LIMIT, failures: str | None = None) -> DataFrame:
    """The pages every crawl keeps; failed crawls are listed at their own location."""
    fetches = tables.catalogue_pages(spark, root)
    write_failed_crawls(failed_crawls(fetches, limit), failures or storage.new_location(spark, "failed_crawls"))
    return crawl_cutoff(fetches, limit)


def query_listings_in_sql(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The cards of every logged page, by one SQL statement over the log."""
    register_product_cards(spark)
    return spark.sql(
        "SELECT p.fetch_id, p.crawl_id, p.page, c.* FROM {log} p, LATERAL product_cards(p.html, {base_url}) c",
        log=spread(tables.catalogue_pages(spark, root).select("fetch_id", "crawl_id", "page", "html")),
        base_url=base_url,
    )


def query_crawl_outcomes(spark: SparkSession, root: str, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    return crawl_outcomes(tables.catalogue_pages(spark, root), limit)


def query_extract_listings(spark: SparkSession, root: str) -> DataFrame:
    return extract_listings(tables.catalogue_pages(spark, root))


def _one(spark: SparkSession, root: str, column: str) -> DataFrame:
    return extract_listings(tables.catalogue_pages(spark, root)).select("crawl_id", "page", "card_no", column)


def query_listing_title(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "title")


def query_listing_price_text(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "price_raw")


def query_listing_rating(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "rating")


def query_listing_availability(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "availability")


def query_listing_url(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "detail_url")


def query_stamp_provenance(spark: SparkSession, root: str, extracted_at: datetime | None = None) -> DataFrame:
    cards = extract_listings(tables.catalogue_pages(spark, root)).select("crawl_id", "page", "card_no")
    return stamp_provenance(cards, extracted_at or now_utc())


def query_page_counts(spark: SparkSession, root: str, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    return page_counts(tables.catalogue_pages(spark, root), limit)


def query_crawl_summary(spark: SparkSession, root: str) -> DataFrame:
    return crawl_summary(tables.catalogue_pages(spark, root))


def query_mojibake_pages(spark: SparkSession, root: str) -> DataFrame:
    return mojibake_pages(tables.catalogue_pages(spark, root))


# Headings and links of any page: article elements as cards, their h1 text and
# first link.  An example of the selector-driven extractor on other sites.
EXAMPLE_CARD = "article"
EXAMPLE_FIELDS = [("heading", "h1", "text"), ("link", "a", "@href"), ("link_text", "a", "text")]


def query_extract_with_custom_selectors(spark: SparkSession, root: str) -> DataFrame:
    pages = tables.catalogue_pages(spark, root).where(F.col("html").isNotNull())
    return extract_with_selectors(pages.select("fetch_id", "html"), EXAMPLE_CARD, EXAMPLE_FIELDS)


# Reference SQL (DuckDB dialect) stating what the fetch-log queries return.

SCAN_PAGES_SQL = (
    "SELECT crawl_id, page, status, fetched_at, html FROM ("
    "SELECT *, row_number() OVER (PARTITION BY crawl_id, page ORDER BY fetched_at DESC, fetch_id DESC) AS r "
    "FROM catalogue_pages) WHERE r = 1"
)

CRAWL_SUMMARY_SQL = (
    "SELECT crawl_id, CAST(count(*) AS BIGINT) AS n_fetches, CAST(count(DISTINCT page) AS BIGINT) AS n_pages, "
    "CAST((SELECT count(*) FROM (SELECT page FROM catalogue_pages c2 WHERE c2.crawl_id = c.crawl_id "
    "GROUP BY page HAVING count(*) > 1)) AS BIGINT) AS n_refetched_pages, "
    "min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, "
    "coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status >= 400))), []::INTEGER[]) AS error_statuses "
    "FROM catalogue_pages c GROUP BY crawl_id"
)

CRAWL_CUTOFF_SQL = (
    "WITH p AS (SELECT crawl_id, page, status FROM ("
    "SELECT *, row_number() OVER (PARTITION BY crawl_id, page ORDER BY fetched_at DESC, fetch_id DESC) AS r "
    f"FROM catalogue_pages WHERE page BETWEEN 1 AND {DEFAULT_PAGE_LIMIT}) WHERE r = 1), "
    "g AS (SELECT crawl_id, page, status, coalesce(lag(page) OVER (PARTITION BY crawl_id ORDER BY page), 0) AS prev "
    "FROM p), "
    "s AS (SELECT c.crawl_id, "
    "min(CASE WHEN g.status >= 400 THEN g.page END) AS err_page, "
    f"least(coalesce(min(CASE WHEN g.page <> g.prev + 1 THEN g.prev + 1 END), {DEFAULT_PAGE_LIMIT} + 1), "
    f"coalesce(max(g.page) + 1, 1)) AS gap_page "
    "FROM (SELECT DISTINCT crawl_id FROM catalogue_pages) c LEFT JOIN g ON c.crawl_id = g.crawl_id GROUP BY c.crawl_id), "
    "e AS (SELECT s.*, p.status AS err_status FROM s LEFT JOIN p ON s.crawl_id = p.crawl_id AND s.err_page = p.page) "
    "SELECT p.crawl_id, p.page FROM p JOIN e ON p.crawl_id = e.crawl_id "
    "WHERE p.page < least(coalesce(e.err_page, 1000000000), e.gap_page) "
    "AND NOT (e.err_page IS NOT NULL AND e.err_page < e.gap_page AND e.err_status <> 404)"
)
