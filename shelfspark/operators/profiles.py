"""Profiles of the raw listing table: repeats, hot books, defaults, partitions, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import sql_text as _q
from shelfspark import tables
from shelfspark.functions import parse_price, scrape_date, stock_flag
from shelfspark.functions.text import normalised_title
from shelfspark.operators.ranking import top_k
from shelfspark.schemas import RAW_SCHEMA

DEFAULT_BASE_URL = "https://bookshop.example/catalogue"

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def duplicate_listings(raw: DataFrame) -> DataFrame:
    """Rows present more than once, identical in all ten columns (NULLs equal)."""
    return (
        raw.groupBy(RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def hot_books(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most-scraped books and their share of all rows.

    Counting is a partial-then-final aggregation, so a book holding a large part
    of the table is summed map-side.  The row total is a scalar subquery.
    """
    total = raw.agg(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col("detail_url").isNotNull()).groupBy("detail_url").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    order = [F.col("n_rows").desc(), F.col("detail_url").asc()]
    best = top_k(counts, order, k, ["detail_url", "n_rows"])
    return best.withColumn("share", F.col("n_rows") / total)


def approx_top_books(raw: DataFrame, support: float = 0.005, threshold: float = 0.01) -> DataFrame:
    """Books holding at least ``threshold`` of all rows.

    A frequent-items sketch (at most 1/support candidates, so its size is bounded
    by the parameter, not the data) finds every book above ``support``; one more
    pass counts only those candidates through a broadcast hash join.
    """
    urls = raw.select("detail_url")
    candidates = (
        urls.where(F.col("detail_url").isNotNull())
        .freqItems(["detail_url"], support)
        .select(F.explode("detail_url_freqItems").alias("detail_url"))
    )
    total = raw.agg(F.count(F.lit(1))).scalar()
    counts = (
        urls.join(F.broadcast(candidates), "detail_url")
        .groupBy("detail_url")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    return counts.where(F.col("approx_rows") >= F.lit(threshold) * total)


def availability_values(raw: DataFrame) -> DataFrame:
    return (
        raw.groupBy("availability")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("availability", "n_rows", stock_flag(F.col("availability")).alias("in_stock"))
    )


def default_value_counts(raw: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Rows carrying each missing-element default of the extractor; exact comparisons."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("title") == "Unknown").alias("unknown_titles"),
        F.count_if(F.col("price_raw") == "£0.00").alias("zero_price_texts"),
        F.count_if(F.col("rating") == 0).alias("zero_ratings"),
        F.count_if(F.col("availability") == "Unknown").alias("unknown_availability"),
        F.count_if(F.col("detail_url") == F.lit(base_url + "/")).alias("bare_urls"),
    )


def raw_partition_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(parse_price(F.col("price_raw")) > 0).alias("n_kept"),
        F.countDistinct("detail_url").alias("n_books"),
    )


def upload_date(raw: DataFrame):
    return F.try_to_date(F.concat_ws("-", "year", "month", "day"), "yyyy-MM-dd")


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows uploaded after the day they were scraped, per upload partition."""
    lag = F.datediff(upload_date(raw), scrape_date(F.col("scraped_at")))
    return (
        raw.select("year", "month", "day", lag.alias("lag"))
        .where(F.col("lag") > 0)
        .groupBy("year", "month", "day")
        .agg(F.count(F.lit(1)).alias("n_late"), F.max("lag").cast("int").alias("max_lag_days"))
    )


def title_variants(raw: DataFrame) -> DataFrame:
    """Books listed under two or more exact titles, with the count after normalisation.

    Titles are deduplicated per book before anything else, so the Python
    normaliser sees each (book, title) pair once and a hot book adds no work.
    """
    pairs = (
        raw.where(F.col("detail_url").isNotNull() & F.col("title").isNotNull())
        .select("detail_url", "title")
        .distinct()
        .withColumn("norm", normalised_title(F.col("title")))
    )
    return (
        pairs.groupBy("detail_url")
        .agg(
            F.sort_array(F.collect_list("title")).alias("titles"),
            F.count(F.lit(1)).alias("n_titles"),
            F.countDistinct("norm").alias("n_normalised"),
        )
        .where(F.col("n_titles") >= 2)
    )


# Table-level queries.


def query_duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_listings(tables.raw_listings(spark, root))


def query_hot_books(spark: SparkSession, root: str) -> DataFrame:
    return hot_books(tables.raw_listings(spark, root))


def query_approx_top_books(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_books(tables.raw_listings(spark, root))


def query_availability_values(spark: SparkSession, root: str) -> DataFrame:
    return availability_values(tables.raw_listings(spark, root))


def query_default_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return default_value_counts(tables.raw_listings(spark, root))


def query_raw_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    return raw_partition_counts(tables.raw_listings(spark, root))


def query_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(tables.raw_listings(spark, root))


def query_title_variants(spark: SparkSession, root: str) -> DataFrame:
    return title_variants(tables.raw_listings(spark, root))


# Reference SQL (DuckDB dialect) stating what the queries above return.

_RAW_COLS = ", ".join(RAW_COLUMNS)

DUPLICATE_LISTINGS_SQL = (
    f"SELECT {_RAW_COLS}, CAST(count(*) AS BIGINT) AS n_copies FROM raw_listings "
    f"GROUP BY {_RAW_COLS} HAVING count(*) >= 2"
)

HOT_BOOKS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, detail_url) AS INTEGER) AS rank, detail_url, n_rows, "
    "n_rows / (SELECT count(*) FROM raw_listings) AS share FROM ("
    "SELECT detail_url, CAST(count(*) AS BIGINT) AS n_rows FROM raw_listings WHERE detail_url IS NOT NULL "
    "GROUP BY detail_url) ORDER BY rank LIMIT 10"
)

APPROX_TOP_BOOKS_SQL = (
    "SELECT detail_url, CAST(count(*) AS BIGINT) AS approx_rows FROM raw_listings WHERE detail_url IS NOT NULL "
    "GROUP BY detail_url HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_listings)"
)

AVAILABILITY_VALUES_SQL = (
    f"SELECT availability, CAST(count(*) AS BIGINT) AS n_rows, {_q.in_stock('availability')} AS in_stock "
    "FROM raw_listings GROUP BY availability"
)

DEFAULT_VALUE_COUNTS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(count(*) FILTER (WHERE title = 'Unknown') AS BIGINT) AS unknown_titles, "
    "CAST(count(*) FILTER (WHERE price_raw = '£0.00') AS BIGINT) AS zero_price_texts, "
    "CAST(count(*) FILTER (WHERE rating = 0) AS BIGINT) AS zero_ratings, "
    "CAST(count(*) FILTER (WHERE availability = 'Unknown') AS BIGINT) AS unknown_availability, "
    f"CAST(count(*) FILTER (WHERE detail_url = '{DEFAULT_BASE_URL}/') AS BIGINT) AS bare_urls FROM raw_listings"
)

RAW_PARTITION_COUNTS_SQL = (
    "SELECT year, month, day, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {_q.price('price_raw')} > 0) AS BIGINT) AS n_kept, "
    "CAST(count(DISTINCT detail_url) AS BIGINT) AS n_books FROM raw_listings GROUP BY year, month, day"
)

LATE_ARRIVALS_SQL = (
    "SELECT year, month, day, CAST(count(*) AS BIGINT) AS n_late, CAST(max(lag) AS INTEGER) AS max_lag_days FROM ("
    "SELECT year, month, day, date_diff('day', "
    "CASE WHEN regexp_matches(substr(scraped_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN CAST(try_strptime(substr(scraped_at, 1, 10), '%Y-%m-%d') AS DATE) END, "
    "CAST(try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') AS DATE)) AS lag FROM raw_listings) "
    "WHERE lag > 0 GROUP BY year, month, day"
)
