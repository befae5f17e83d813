"""Streaming jobs over the stored tables, each run to the end of the available input.

Every job streams the table's files, keeps its progress in a checkpoint under
the work root and returns the result as read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark import sql_text as _q
from shelfspark import storage
from shelfspark.schemas import PAGES_SCHEMA, RAW_SCHEMA
from shelfspark.sources.curated import scan_curated
from shelfspark.streaming import curate, extract, summaries
from shelfspark.streaming.sources import table_stream
from shelfspark.tables import CATALOGUE_PAGES, RAW_LISTINGS


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, RAW_LISTINGS, RAW_SCHEMA)


def query_stream_curate(spark: SparkSession, root: str) -> DataFrame:
    base = storage.new_location(spark, "stream_curate")
    curate.stream_curate(spark, _raw(spark, root), f"{base}/curated", f"{base}/_checkpoint")
    return scan_curated(spark, f"{base}/curated")


def query_stream_band_summary(spark: SparkSession, root: str) -> DataFrame:
    base = storage.new_location(spark, "stream_band_summary")
    summaries.run_band_summary(_raw(spark, root), f"{base}/result", f"{base}/_checkpoint")
    return summaries.read_band_summary(spark, f"{base}/result")


def query_stream_daily_scrapes(spark: SparkSession, root: str) -> DataFrame:
    base = storage.new_location(spark, "stream_daily_scrapes")
    summaries.run_daily_scrapes(_raw(spark, root), f"{base}/result", f"{base}/_checkpoint")
    return summaries.read_daily_scrapes(spark, f"{base}/result")


def query_stream_quality_report(spark: SparkSession, root: str) -> DataFrame:
    base = storage.new_location(spark, "stream_quality_report")
    summaries.run_quality_report(_raw(spark, root), f"{base}/result", f"{base}/_checkpoint")
    return summaries.read_quality_report(spark, f"{base}/result")


def query_stream_extract_listings(spark: SparkSession, root: str) -> DataFrame:
    base = storage.new_location(spark, "stream_extract_listings")
    fetches = table_stream(spark, root, CATALOGUE_PAGES, PAGES_SCHEMA)
    extract.run_extract_stream(fetches, f"{base}/logs", f"{base}/_checkpoint")
    return extract.read_extracted(spark, f"{base}/logs")


# Reference SQL (DuckDB dialect): the streamed summaries equal their batch forms over the whole table.

STREAM_BAND_SUMMARY_SQL = (
    "SELECT rating_band, CAST(count(*) AS BIGINT) AS total_books, "
    f"{_q.round_half_up('sum(price_gbp) / count(price_gbp)', 2)} AS avg_price, "
    "CAST(count(*) FILTER (WHERE in_stock) AS BIGINT) AS in_stock_count "
    f"FROM {_q.curated_rows()} GROUP BY rating_band"
)

STREAM_QUALITY_REPORT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(sum(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_titles, "
    "CAST(sum(CASE WHEN p IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_prices, "
    "CAST(sum(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ratings, "
    "CAST(sum(CASE WHEN p <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_prices "
    f"FROM (SELECT title, rating, {_q.price('price_raw')} AS p FROM raw_listings)"
)

STREAM_DAILY_SCRAPES_SQL = (
    f"SELECT CAST({_q.scrape_time('scraped_at')} AS DATE) AS scrape_date, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {_q.price('price_raw')} > 0) AS BIGINT) AS n_kept FROM raw_listings "
    f"WHERE {_q.scrape_time('scraped_at')} IS NOT NULL GROUP BY 1"
)
