"""Crawls compared with each other and with the clock: catalogue changes and page latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark import tables
from shelfspark.functions.times import utc_date
from shelfspark.operators.pages import DEFAULT_BASE_URL, cards_of, latest_fetch


def complete_pages(pages: DataFrame) -> DataFrame:
    """(crawl_id, started, fetch_id) of the catalogue pages of every complete crawl.

    A crawl is complete if its pages 1, 2, ... are all there, with status 200, up to a 404 after page 1.
    """
    fetched = latest_fetch(pages.where(F.col("page") >= 1))
    ends = fetched.groupBy("crawl_id").agg(
        F.min(F.when(F.col("status") != 200, F.struct("page", "status"))).alias("stop"),
        F.min(F.when(F.col("page") == 1, F.col("fetched_at"))).alias("started"),
    )
    ended = ends.where("stop.status = 404 and stop.page > 1").select("crawl_id", "started", F.col("stop.page").alias("end_page"))
    before = fetched.join(ended, "crawl_id").where(F.col("page") < F.col("end_page"))
    whole = before.groupBy("crawl_id", "end_page").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.col("end_page") - 1)
    return before.join(whole.select("crawl_id"), "crawl_id", "left_semi").select("crawl_id", "started", "fetch_id")


def with_neighbours(crawls: DataFrame) -> DataFrame:
    """(crawl_id, previous_crawl_id, next_crawl_id), in order of ``started``, then crawl_id.

    Crawls are ordered within each day; across days only the last crawl of each is compared.
    """
    dated = crawls.withColumn("day", utc_date(F.col("started")))
    last = dated.groupBy("day").agg(F.max(F.struct("started", "crawl_id")).alias("last"))
    carried = last.select("day", F.lag("last.crawl_id").over(Window.orderBy("day")).alias("carried"))
    inside = F.lag("crawl_id").over(Window.partitionBy("day").orderBy("started", "crawl_id"))
    ordered = dated.withColumn("inside", inside).join(carried, "day").select("crawl_id", F.coalesce("inside", "carried").alias("previous_crawl_id"))
    following = ordered.select(F.col("previous_crawl_id").alias("crawl_id"), F.col("crawl_id").alias("next_crawl_id")).where("crawl_id is not null")
    return ordered.join(following, "crawl_id", "left")


def catalogue_changes(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Books that entered or left the catalogue between each complete crawl and the one before.

    Every book of a crawl is counted once for that crawl and once for the next; what is then found on one
    side only has changed. So all crawls are compared in one pass over their cards.
    """
    chosen = complete_pages(pages)
    crawls = with_neighbours(chosen.select("crawl_id", "started").distinct())
    books = cards_of(pages, chosen, base_url).where(F.col("detail_url") != base_url.rstrip("/") + "/").select("crawl_id", "detail_url").distinct()
    here = F.struct("crawl_id", "previous_crawl_id", F.lit("added").alias("change"))
    later = F.struct(F.col("next_crawl_id").alias("crawl_id"), F.col("crawl_id").alias("previous_crawl_id"), F.lit("removed").alias("change"))
    sides = books.join(crawls, "crawl_id").select("detail_url", F.explode(F.array(here, later)).alias("side")).select("detail_url", "side.*")
    return (
        sides.where("crawl_id is not null and previous_crawl_id is not null")
        .groupBy("crawl_id", "detail_url", "previous_crawl_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("change").alias("change"))
        .where("n = 1")
        .select("crawl_id", "detail_url", "previous_crawl_id", "change")
    )


def crawl_page_latency(pages: DataFrame) -> DataFrame:
    """Per crawl: the number of gaps between consecutive fetches, their mean and maximum in seconds, and the slowest page.

    A fetch logged twice counts once. Gaps are taken inside each hour of a crawl, and between an hour's
    first fetch and the last one before, so a very long crawl isn't sorted by one task.
    """
    fetches = pages.select("crawl_id", "page", "fetched_at").distinct().withColumn("hour", F.floor(F.unix_seconds("fetched_at") / 3600))
    inside = Window.partitionBy("crawl_id", "hour").orderBy("fetched_at", "page")
    timed = fetches.withColumn("before", F.lag("fetched_at").over(inside))
    hours = fetches.groupBy("crawl_id", "hour").agg(F.max("fetched_at").alias("last"))
    carried = hours.select("crawl_id", "hour", F.lag("last").over(Window.partitionBy("crawl_id").orderBy("hour")).alias("carried"))
    micros = F.unix_micros("fetched_at") - F.unix_micros(F.coalesce("before", "carried"))
    gaps = timed.join(carried, ["crawl_id", "hour"]).select("crawl_id", "page", micros.alias("gap"))
    slowest = F.max(F.when(F.col("gap").isNotNull(), F.struct("gap", (-F.col("page")).alias("page"))))
    return gaps.groupBy("crawl_id").agg(
        F.count("gap").alias("n_gaps"),
        (F.avg("gap") / 1e6).alias("avg_gap_s"),
        (F.max("gap") / 1e6).alias("max_gap_s"),
        (-slowest["page"]).cast("int").alias("slowest_page"),
    )


# Table-level queries.


def query_catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    """Books added to and removed from the catalogue, complete crawl by complete crawl."""
    return catalogue_changes(tables.catalogue_pages(spark, root))


def query_crawl_page_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time between the page fetches of every crawl."""
    return crawl_page_latency(tables.catalogue_pages(spark, root))


# Reference SQL (DuckDB dialect).

CRAWL_PAGE_LATENCY_SQL = """
WITH f AS (SELECT DISTINCT crawl_id, page, fetched_at FROM catalogue_pages),
g AS (SELECT crawl_id, page, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY crawl_id ORDER BY fetched_at, page)) AS gap FROM f)
SELECT crawl_id, count(gap) AS n_gaps, avg(gap) / 1e6 AS avg_gap_s, max(gap) / 1e6 AS max_gap_s,
  CAST(-max(CASE WHEN gap IS NOT NULL THEN {'gap': gap, 'page': -page} END).page AS INTEGER) AS slowest_page
FROM g GROUP BY crawl_id
"""
