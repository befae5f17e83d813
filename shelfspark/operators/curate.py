"""Raw listings to curated listings.

The transform is one chain of column expressions: map and type the raw record,
parse the price, derive the stock flag, bands and category, stamp the run time,
and keep only positive prices.  It is the same chain for batch and streaming
input, so a micro-batch is curated exactly like a whole table.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark import sql_text as _q
from shelfspark import storage, tables
from shelfspark.functions import parse_price, price_category, rating_band, stock_flag
from shelfspark.functions.times import as_utc
from shelfspark.operators.reports import price_by_rating, quality_report, sample_curated
from shelfspark.schemas import CURATED_COLUMNS, MAPPED_SCHEMA
from shelfspark.sources.curated import scan_curated, write_curated

log = logging.getLogger(__name__)

# Raw column -> (curated column, type).  page becomes source_page; the date
# partitions are not carried over.
MAPPING = [
    ("title", "title", "string"),
    ("price_raw", "price_raw", "string"),
    ("rating", "rating", "int"),
    ("availability", "availability", "string"),
    ("detail_url", "detail_url", "string"),
    ("page", "source_page", "int"),
    ("scraped_at", "scraped_at", "string"),
]

VALID_COLUMNS = ["title", "rating", "availability", "detail_url", "source_page", "scraped_at", "price_gbp"]


def apply_mapping(raw: DataFrame, mapping: list[tuple[str, str, str]] = MAPPING) -> DataFrame:
    """Select, rename and type the record columns in one projection."""
    return raw.select([F.col(src).try_cast(dtype).alias(dst) for src, dst, dtype in mapping])


def with_price(mapped: DataFrame) -> DataFrame:
    return mapped.withColumn("price_gbp", parse_price(F.col("price_raw")))


def kept_price(price_gbp: Column) -> Column:
    """Curation keeps a row when its parsed price is present and above zero."""
    return price_gbp > 0


def valid_prices(priced: DataFrame) -> DataFrame:
    """Drop the price text and keep rows with a positive parsed price."""
    return priced.where(kept_price(F.col("price_gbp"))).select(VALID_COLUMNS)


def processed_at_column(run_time: datetime | None) -> Column:
    if run_time is None:
        return F.current_timestamp()
    return F.lit(as_utc(run_time)).cast("timestamp")


def derive(valid: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add the stock flag, bands, category and run stamp; columns in curated order."""
    return valid.select(
        "title",
        "rating",
        "availability",
        "detail_url",
        "source_page",
        "scraped_at",
        "price_gbp",
        stock_flag(F.col("availability")).alias("in_stock"),
        price_category(F.col("price_gbp")).alias("price_category"),
        processed_at_column(run_time).alias("processed_at"),
        rating_band(F.col("rating")).alias("rating_band"),
    )


def curate_frame(raw: DataFrame, run_time: datetime | None = None, observation: Observation | None = None) -> DataFrame:
    """The whole raw-to-curated transform as a lazy plan.

    With an observation, rows read and kept are counted in the same pass that
    produces the output (no extra job).
    """
    priced = with_price(apply_mapping(raw))
    if observation is not None:
        priced = priced.observe(observation, *reconciliation_counts())
    return derive(valid_prices(priced), run_time).select(CURATED_COLUMNS)


def reconciliation_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(kept_price(F.col("price_gbp"))).alias("rows_kept"),
    ]


def reconciliation(raw: DataFrame) -> DataFrame:
    """Rows read, kept by curation and dropped, as one row."""
    priced = with_price(apply_mapping(raw))
    return priced.agg(*reconciliation_counts()).select(
        "rows_read", "rows_kept", (F.col("rows_read") - F.col("rows_kept")).alias("rows_dropped")
    )


def log_counts(observation: Observation, label: str) -> dict:
    try:
        counts = dict(observation.get or {})
    except Exception:
        # An input without any partition runs no task, so nothing was observed.
        counts = {}
    read = counts.get("rows_read", 0) or 0
    kept = counts.get("rows_kept", 0) or 0
    counts["rows_dropped"] = read - kept
    log.info("%s: read %d, kept %d, dropped %d", label, read, kept, read - kept)
    return counts


DROP_REASONS = ["missing", "unparseable", "not_positive"]


def quarantine(raw: DataFrame) -> DataFrame:
    """Every row curation drops, with its mapped columns and the reason."""
    priced = with_price(apply_mapping(raw))
    reason = (
        F.when(F.col("price_raw").isNull(), F.lit("missing"))
        .when(F.col("price_gbp").isNull(), F.lit("unparseable"))
        .otherwise(F.lit("not_positive"))
    )
    return priced.where(~F.coalesce(kept_price(F.col("price_gbp")), F.lit(False))).select(
        [f.name for f in MAPPED_SCHEMA.fields] + [reason.alias("reason")]
    )


def derived_before_validation(raw: DataFrame) -> DataFrame:
    """Mapped rows with their parsed price, nothing dropped."""
    return with_price(apply_mapping(raw))


# Table-level queries.


def query_apply_mapping(spark: SparkSession, root: str) -> DataFrame:
    return apply_mapping(tables.raw_listings(spark, root))


def query_parse_price(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct price text with its parsed price."""
    raw = tables.raw_listings(spark, root)
    return raw.select("price_raw").distinct().select("price_raw", parse_price(F.col("price_raw")).alias("price_gbp"))


def query_stock_flag(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.raw_listings(spark, root)
    return raw.select("availability").distinct().select(
        "availability", stock_flag(F.col("availability")).alias("in_stock")
    )


def query_rating_band(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.raw_listings(spark, root)
    return raw.select("rating").distinct().select("rating", rating_band(F.col("rating")).alias("rating_band"))


def query_price_category(spark: SparkSession, root: str) -> DataFrame:
    cur = tables.curated_books(spark, root)
    return cur.select("price_gbp").distinct().select(
        "price_gbp", price_category(F.col("price_gbp")).alias("price_category")
    )


def query_valid_prices(spark: SparkSession, root: str) -> DataFrame:
    return valid_prices(with_price(apply_mapping(tables.raw_listings(spark, root))))


def query_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation(tables.raw_listings(spark, root))


def query_stamp_processed(spark: SparkSession, root: str, run_time: datetime | None = None) -> DataFrame:
    """Rows per run stamp of a batch curate: one stamp for the whole run."""
    cur = curate_frame(tables.raw_listings(spark, root), run_time)
    return cur.groupBy("processed_at").agg(F.count(F.lit(1)).alias("n_rows"))


def query_quality_report_raw(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(derived_before_validation(tables.raw_listings(spark, root)))


def query_raw_price_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Curate in memory and summarise price per rating, writing nothing."""
    return price_by_rating(curate_frame(tables.raw_listings(spark, root)))


def query_curate_in_memory(spark: SparkSession, root: str, run_time: datetime | None = None) -> DataFrame:
    return curate_frame(tables.raw_listings(spark, root), run_time)


# Reference SQL (DuckDB dialect, tables as views named like the stored tables)
# stating what the queries above return.

APPLY_MAPPING_SQL = (
    "SELECT title, price_raw, rating, availability, detail_url, page AS source_page, scraped_at FROM raw_listings"
)

PARSE_PRICE_SQL = f"SELECT price_raw, {_q.price('price_raw')} AS price_gbp FROM (SELECT DISTINCT price_raw FROM raw_listings)"

STOCK_FLAG_SQL = (
    f"SELECT availability, {_q.in_stock('availability')} AS in_stock FROM (SELECT DISTINCT availability FROM raw_listings)"
)

RATING_BAND_SQL = f"SELECT rating, {_q.band('rating')} AS rating_band FROM (SELECT DISTINCT rating FROM raw_listings)"

PRICE_CATEGORY_SQL = (
    f"SELECT price_gbp, {_q.category('price_gbp')} AS price_category FROM (SELECT DISTINCT price_gbp FROM curated_books)"
)

VALID_PRICES_SQL = (
    "SELECT title, rating, availability, detail_url, page AS source_page, scraped_at, price_gbp "
    f"FROM (SELECT *, {_q.price('price_raw')} AS price_gbp FROM raw_listings) WHERE price_gbp > 0"
)

ROW_RECONCILIATION_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE p > 0) AS BIGINT) AS rows_kept, "
    "CAST(count(*) - count(*) FILTER (WHERE p > 0) AS BIGINT) AS rows_dropped "
    f"FROM (SELECT {_q.price('price_raw')} AS p FROM raw_listings)"
)

QUALITY_REPORT_RAW_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(sum(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_titles, "
    "CAST(sum(CASE WHEN p IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_prices, "
    "CAST(sum(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ratings, "
    "CAST(sum(CASE WHEN p <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_prices "
    f"FROM (SELECT title, rating, {_q.price('price_raw')} AS p FROM raw_listings)"
)

RAW_PRICE_BY_RATING_SQL = (
    "SELECT rating, CAST(count(*) AS BIGINT) AS book_count, "
    f"{_q.round_half_up('avg(price_gbp)', 2)} AS avg_price_gbp, "
    "round(min(price_gbp), 2) AS min_price_gbp, round(max(price_gbp), 2) AS max_price_gbp "
    f"FROM {_q.curated_rows()} GROUP BY rating ORDER BY rating DESC NULLS LAST"
)

QUARANTINE_INVALID_SQL = (
    "SELECT title, price_raw, rating, availability, detail_url, page AS source_page, scraped_at, "
    "CASE WHEN price_raw IS NULL THEN 'missing' WHEN p IS NULL THEN 'unparseable' ELSE 'not_positive' END AS reason "
    f"FROM (SELECT *, {_q.price('price_raw')} AS p FROM raw_listings) WHERE NOT coalesce(p > 0, false)"
)


def query_quarantine_invalid(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write every dropped raw row with its reason to its own location and read it back."""
    target = location or storage.new_location(spark, "quarantine/invalid_prices")
    quarantine(tables.raw_listings(spark, root)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def query_curate(spark: SparkSession, root: str, run_time: datetime | None = None, location: str | None = None) -> DataFrame:
    """The batch curate job: one pass that writes the curated table and counts rows read and kept.

    Logs the reconciliation counts and a five-row sample, and returns the rows
    as read back from the written location.
    """
    target = location or storage.new_location(spark, "curated/books")
    obs = Observation("curate")
    write_curated(curate_frame(tables.raw_listings(spark, root), run_time, obs), target)
    log_counts(obs, f"curate into {target}")
    out = scan_curated(spark, target)
    for row in sample_curated(out).collect():
        log.info("sample: %s", {k: (str(v)[:40] if v is not None else None) for k, v in row.asDict().items()})
    return out


def partition_rows(raw: DataFrame, year: str, month: str, day: str) -> DataFrame:
    """The raw rows of one upload date; on a date-partitioned raw zone only that directory is read."""
    return raw.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))


def query_curate_partition(
    spark: SparkSession,
    root: str,
    year: str | None = None,
    month: str | None = None,
    day: str | None = None,
    run_time: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Curate one upload-date partition (by default the latest one) and append it to a curated location.

    The partition filter is on the date columns only, so on a date-partitioned
    raw table it prunes directories and on a flat file it reaches the scan.
    """

    raw = tables.raw_listings(spark, root)
    if year is None:
        latest = raw.agg(F.max(F.struct("year", "month", "day")).alias("d")).first().d
        if latest is None:
            return curate_frame(raw, run_time)
        year, month, day = latest.year, latest.month, latest.day
    chosen = partition_rows(raw, year, month, day)
    target = location or storage.new_location(spark, "curated/partition")
    obs = Observation("curate_partition")
    write_curated(curate_frame(chosen, run_time, obs), target)
    log_counts(obs, f"curate {year}-{month}-{day} into {target}")
    return scan_curated(spark, target)
