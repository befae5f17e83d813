"""Checks of the curated table: rows that break a rule, repeated scrapes, and raw rows that never arrived."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark import sql_text as _q
from shelfspark import storage, tables
from shelfspark.functions import price_category, rating_band, stock_flag
from shelfspark.operators.curate import MAPPING, VALID_COLUMNS, apply_mapping, kept_price, with_price
from shelfspark.schemas import CURATED_COLUMNS, DATE_PARTITIONS
from shelfspark.sources.catalog import replace_contents, scan_table, table_files
from shelfspark.sources.curated import write_curated

log = logging.getLogger(__name__)


# Rules.


def broken_rules() -> dict[str, Column]:
    """What is wrong with a curated row, by the column at fault, in report order."""
    price = F.col("price_gbp")
    return {
        "price_gbp": F.isnan(price) | price.isin(float("inf"), float("-inf")) | (price <= 0),
        "rating": ~F.col("rating").between(0, 5),
        "in_stock": ~F.col("in_stock").eqNullSafe(stock_flag(F.col("availability"))),
        "rating_band": ~F.col("rating_band").eqNullSafe(rating_band(F.col("rating"))),
        "price_category": ~F.col("price_category").eqNullSafe(price_category(price)),
    }


def with_failed_rules(curated: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Add ``failed_rules``, the names of all rules a row breaks."""
    names = [F.when(broken, F.lit(name)) for name, broken in (rules or broken_rules()).items()]
    return curated.withColumn("failed_rules", F.array_compact(F.array(*names)))


def write_invalid(curated: DataFrame, location: str, rules: dict[str, Column] | None = None) -> dict[str, int]:
    """Append the rows that break a rule to ``location``; return the failures of every rule, counted in the same pass."""
    rules = rules or broken_rules()
    seen = Observation("broken_rules")
    checked = with_failed_rules(curated, rules).observe(seen, *[F.count_if(broken).alias(name) for name, broken in rules.items()])
    checked.where(F.size("failed_rules") > 0).write.mode("append").parquet(location)
    failures = {name: storage.observed(seen, name) for name in rules}
    log.info("rows breaking each rule, listed at %s: %s", location, failures)
    return failures


# Repeated scrapes.


def without_repeats(curated: DataFrame) -> DataFrame:
    """One row, that of the earliest run, for each set of rows equal in all columns but ``processed_at``.

    Rows are reduced before they are shuffled, and by all their columns, so a book with very many scrapes is spread.
    """
    same = [c for c in CURATED_COLUMNS if c != "processed_at"]
    return curated.groupBy(same).agg(F.min("processed_at").alias("processed_at")).select(CURATED_COLUMNS)


def remove_repeated_scrapes(spark: SparkSession, database: str, table: str) -> int:
    """Rewrite a registered curated table without repeats; return the number of rows removed.

    The new rows are written to a folder of their own before the table is pointed at them, so a run
    stopped at any time leaves a full table, and the next run finishes the work.
    """
    location, _, _ = table_files(spark, database, table)
    target = f"{location.rstrip('/').rsplit('/', 1)[0]}/{table}-{uuid.uuid4().hex}"
    before, after = Observation("rows_before"), Observation("rows_after")
    count = F.count(F.lit(1)).alias("n")
    rows = without_repeats(scan_table(spark, database, table).observe(before, count)).observe(after, count)
    storage.claim(spark, write_curated(rows, target))
    removed = storage.observed(before, "n") - storage.observed(after, "n")
    if removed:
        replace_contents(spark, database, table, target)
    else:
        storage.discard(spark, target)
    log.info("%s.%s: %d repeated rows removed", database, table, removed)
    return removed


# Lost rows.


def curation_gaps(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Per upload date with rows that curation keeps but the curated table lacks: the rows kept and missing.

    Equal rows are counted first. The comparison is by all seven columns, which spreads the scrapes of one book.
    """
    kept = with_price(apply_mapping(raw, MAPPING + [(c, c, "string") for c in DATE_PARTITIONS])).where(kept_price(F.col("price_gbp")))
    counts = kept.groupBy(*DATE_PARTITIONS, *VALID_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    present = curated.select([F.col(c).alias(f"curated_{c}") for c in VALID_COLUMNS]).distinct().withColumn("present", F.lit(True))
    same = F.lit(True)
    for c in VALID_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"curated_{c}"))
    missing = F.sum(F.when(F.col("present").isNull(), F.col("n")).otherwise(0))
    return counts.join(present, same, "left").groupBy(*DATE_PARTITIONS).agg(F.sum("n").alias("n_kept"), missing.alias("n_missing")).where("n_missing > 0")


# Table-level queries.


def query_validate_curated(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Set apart every curated row that breaks a rule."""
    target = location or storage.new_location(spark, "quarantine/invalid_curated")
    write_invalid(tables.curated_books(spark, root), target)
    return spark.read.parquet(target)


def query_curation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Upload dates whose raw listings are not all in the curated table."""
    return curation_gaps(tables.raw_listings(spark, root), tables.curated_books(spark, root))


# Reference SQL (DuckDB dialect).

VALIDATE_CURATED_SQL = f"""
SELECT * FROM (SELECT *, list_filter([
  CASE WHEN isnan(price_gbp) OR isinf(price_gbp) OR price_gbp <= 0 THEN 'price_gbp' END,
  CASE WHEN rating < 0 OR rating > 5 THEN 'rating' END,
  CASE WHEN in_stock <> {_q.in_stock('availability')} THEN 'in_stock' END,
  CASE WHEN rating_band <> {_q.band('rating')} THEN 'rating_band' END,
  CASE WHEN price_category <> {_q.category('price_gbp')} THEN 'price_category' END], lambda x: x IS NOT NULL) AS failed_rules
FROM curated_books) WHERE len(failed_rules) > 0
"""

CURATION_GAPS_SQL = f"""
SELECT year, month, day, count(*) AS n_kept, count(*) FILTER (WHERE present IS NULL) AS n_missing
FROM (SELECT *, {_q.price('price_raw')} AS price FROM raw_listings) r
LEFT JOIN (SELECT DISTINCT title, rating, availability, detail_url, source_page, scraped_at, price_gbp, true AS present FROM curated_books) c
ON {' AND '.join(f'r.{a} IS NOT DISTINCT FROM c.{b}' for a, b in [*[(x, x) for x in ('title', 'rating', 'availability', 'detail_url', 'scraped_at')], ('page', 'source_page'), ('price', 'price_gbp')])}
WHERE price > 0 GROUP BY year, month, day HAVING n_missing > 0
"""
