"""Per-book history of the raw listings: latest state, price changes and a merged snapshot.

A single book may hold a large share of all rows, so none of these jobs puts
all of one book's rows into one task: the latest row is a min-aggregate over a
struct (merged map-side), and price changes are found inside (book, day)
buckets, with each bucket's first row compared against the last price of the
book's previous bucket.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark import sql_text as _q
from shelfspark import storage, tables
from shelfspark.functions import parse_price, rating_band, scrape_time, stock_flag
from shelfspark.functions.times import utc_date
from shelfspark.operators.curate import kept_price

log = logging.getLogger(__name__)


def _ymd_number(df: DataFrame) -> Column:
    """Upload date as yyyymmdd; the partition values are zero-padded digits."""
    return F.concat("year", "month", "day").cast("bigint")


def _nulls_last(c: Column) -> list[Column]:
    """Struct fields that sort ``c`` ascending with NULL last under min()."""
    return [c.isNull(), c]


def latest_listing_per_book(raw: DataFrame) -> DataFrame:
    ts = scrape_time(F.col("scraped_at"))
    ranked = raw.where(F.col("detail_url").isNotNull()).select(
        "detail_url",
        F.struct(
            ts.isNull().alias("no_time"),
            (-F.unix_micros(ts)).alias("neg_time"),
            (-_ymd_number(raw)).alias("neg_ymd"),
            *[c.alias(f"k{i}") for i, c in enumerate(_nulls_last(F.col("price_raw")))],
            *[c.alias(f"a{i}") for i, c in enumerate(_nulls_last(F.col("availability")))],
            *[c.alias(f"t{i}") for i, c in enumerate(_nulls_last(F.col("title")))],
            *[c.alias(f"s{i}") for i, c in enumerate(_nulls_last(F.col("scraped_at")))],
            *[c.alias(f"r{i}") for i, c in enumerate(_nulls_last(F.col("rating")))],
        ).alias("key"),
    )
    best = ranked.groupBy("detail_url").agg(F.min("key").alias("best"), F.count(F.lit(1)).alias("n_scrapes"))
    return best.select(
        "detail_url",
        F.col("best.t1").alias("title"),
        F.col("best.k1").alias("price_raw"),
        F.col("best.r1").alias("rating"),
        F.col("best.a1").alias("availability"),
        F.col("best.s1").alias("scraped_at"),
        "n_scrapes",
    )


def kept_timed_rows(raw: DataFrame, *more: Column) -> DataFrame:
    """Rows curation keeps, with a book key and a readable scrape time; ``more`` columns are carried along."""
    priced = raw.select(
        "detail_url",
        "title",
        "rating",
        "availability",
        "scraped_at",
        _ymd_number(raw).alias("ymd"),
        parse_price(F.col("price_raw")).alias("price_gbp"),
        scrape_time(F.col("scraped_at")).alias("ts"),
        *more,
    )
    return priced.where(kept_price(F.col("price_gbp")) & F.col("detail_url").isNotNull() & F.col("ts").isNotNull())


def value_changes(rows: DataFrame, value: str, order: list[str]) -> DataFrame:
    """Rows whose ``value`` differs from the same book's previous row.

    Input: detail_url, ts and the ``order`` columns (which include ``value``);
    rows are ordered by (ts, *order) within a book.  Output: detail_url, ts,
    old, new.

    Exact repeats cannot change the value, so they are collapsed first (a
    map-side combined aggregation).  A heavily scraped book is split by the hour
    of the scrape: rows are compared inside each (book, hour) bucket, and the
    first row of a bucket with the last value of the book's previous bucket.
    That second window sees at most one row per hour for any book.
    """
    keys = ["detail_url", "ts", *order]
    bucketed = rows.select(keys).distinct().withColumn("bucket", F.floor(F.unix_seconds("ts") / F.lit(3600)))
    w = Window.partitionBy("detail_url", "bucket").orderBy("ts", *order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = bucketed.select(
        "detail_url",
        "ts",
        "bucket",
        F.col(value).alias("new"),
        F.lag(value).over(w).alias("old"),
        F.last(value).over(whole).alias("bucket_last"),
        F.row_number().over(w).alias("pos"),
    )
    inside = ordered.where((F.col("pos") > 1) & ~F.col("old").eqNullSafe(F.col("new")))
    carried = ordered.where(F.col("pos") == 1).withColumn(
        "carry", F.lag("bucket_last").over(Window.partitionBy("detail_url").orderBy("bucket"))
    )
    across = carried.where(F.col("carry").isNotNull() & ~F.col("carry").eqNullSafe(F.col("new")))
    return inside.select("detail_url", "ts", "old", "new").unionByName(
        across.select("detail_url", "ts", F.col("carry").alias("old"), "new")
    )


def price_changes(raw: DataFrame) -> DataFrame:
    """Every scrape whose price differs from the book's previous scrape.

    Order within a book: scrape time, upload date, price.
    """
    rows = kept_timed_rows(raw).select("detail_url", "ts", "ymd", "price_gbp")
    changes = value_changes(rows, "price_gbp", ["ymd", "price_gbp"])
    return changes.select(
        "detail_url", F.col("ts").alias("changed_at"), F.col("old").alias("old_price"), F.col("new").alias("new_price")
    )


def stock_changes(raw: DataFrame) -> DataFrame:
    """Every scrape where a book goes in or out of stock compared with its previous scrape.

    Rows are those curation keeps, with a scrape time; order within a book:
    scrape time, upload date, price, then the flag itself (out of stock first).
    """
    rows = kept_timed_rows(raw).select(
        "detail_url", "ts", "ymd", "price_gbp", stock_flag(F.col("availability")).alias("in_stock")
    )
    changes = value_changes(rows, "in_stock", ["ymd", "price_gbp", "in_stock"])
    return changes.select("detail_url", F.col("ts").alias("changed_at"), F.col("new").alias("in_stock"))


def book_price_summary(raw: DataFrame) -> DataFrame:
    """One row per book over the rows curation keeps: first and last scrape time, scrapes, lowest,
    highest and last price (last in the price history's order), and the number of price changes."""
    rows = kept_timed_rows(raw)
    per_book = rows.groupBy("detail_url").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_scrapes"),
        F.min("price_gbp").alias("min_price"),
        F.max("price_gbp").alias("max_price"),
        F.max(F.struct("ts", "ymd", "price_gbp")).alias("last"),
    )
    changes = price_changes(raw).groupBy("detail_url").agg(F.count(F.lit(1)).alias("n_price_changes"))
    return per_book.join(changes, "detail_url", "left").select(
        "detail_url",
        "first_seen",
        "last_seen",
        "n_scrapes",
        "min_price",
        "max_price",
        F.col("last.price_gbp").alias("last_price"),
        F.coalesce(F.col("n_price_changes"), F.lit(0)).cast("bigint").alias("n_price_changes"),
    )


def monthly_band_prices(raw: DataFrame) -> DataFrame:
    """Price trend: per UTC scrape month and rating band of the rows curation keeps,
    the row count, mean price (half up to pence) and share of rows in stock."""
    rows = kept_timed_rows(raw).select(
        F.trunc(utc_date(F.col("ts")), "month").alias("scrape_month"),
        rating_band(F.col("rating")).alias("rating_band"),
        "price_gbp",
        stock_flag(F.col("availability")).alias("in_stock"),
    )
    return (
        rows.groupBy("scrape_month", "rating_band")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.round(F.avg("price_gbp"), 2).alias("avg_price"),
            (F.count_if(F.col("in_stock")) / F.count(F.lit(1))).alias("in_stock_share"),
        )
        .orderBy("scrape_month", "rating_band")
    )


# Snapshot merge.

SNAPSHOT_COLUMNS = [
    "detail_url",
    "title",
    "price_gbp",
    "rating",
    "in_stock",
    "last_scraped",
    "first_scraped",
    "n_seen",
]


def _batch_best(rows: DataFrame) -> DataFrame:
    """Per book: the winning row (latest time, then cheapest, then earliest upload), first time, count."""
    key = F.struct(
        (-F.unix_micros("ts")).alias("neg_time"),
        F.col("price_gbp").alias("price_gbp"),
        F.col("ymd").alias("ymd"),
        F.col("title").isNull().alias("t0"),
        F.col("title").alias("title"),
        F.col("rating").isNull().alias("r0"),
        F.col("rating").alias("rating"),
        stock_flag(F.col("availability")).alias("in_stock"),
        F.col("ts").alias("ts"),
    )
    agg = rows.groupBy("detail_url").agg(
        F.min(key).alias("w"), F.min("ts").alias("first_scraped"), F.count(F.lit(1)).alias("n_seen")
    )
    return agg.select(
        "detail_url",
        F.col("w.title").alias("title"),
        F.col("w.price_gbp").alias("price_gbp"),
        F.col("w.rating").alias("rating"),
        F.col("w.in_stock").alias("in_stock"),
        F.col("w.ts").alias("last_scraped"),
        "first_scraped",
        "n_seen",
    )


def _combine(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer merge on the book key: the incoming row wins if it is later, or equally late and cheaper."""
    o = old.alias("o")
    n = new.alias("n")
    joined = o.join(n, F.col("o.detail_url") == F.col("n.detail_url"), "full_outer")
    take_new = F.col("o.detail_url").isNull() | (
        F.col("n.detail_url").isNotNull()
        & (
            (F.col("n.last_scraped") > F.col("o.last_scraped"))
            | ((F.col("n.last_scraped") == F.col("o.last_scraped")) & (F.col("n.price_gbp") < F.col("o.price_gbp")))
        )
    )

    def pick(name: str) -> Column:
        return F.when(take_new, F.col(f"n.{name}")).otherwise(F.col(f"o.{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("n.detail_url"), F.col("o.detail_url")).alias("detail_url"),
        pick("title"),
        pick("price_gbp"),
        pick("rating"),
        pick("in_stock"),
        pick("last_scraped"),
        F.least(F.col("o.first_scraped"), F.col("n.first_scraped")).alias("first_scraped"),
        (F.coalesce(F.col("o.n_seen"), F.lit(0)) + F.coalesce(F.col("n.n_seen"), F.lit(0))).alias("n_seen"),
    )


class BookSnapshot:
    """A table holding one current row per book, merged from upload partitions.

    Layout under ``location``: ``versions/<n>-<id>/`` holds full snapshot
    versions, each in a folder of its own, and ``merged/`` a log of (version,
    folder, year, month, day).  A version counts only once the log names it, so
    a run stopped between the two writes leaves the committed state untouched
    and the next run redoes the merge into a new folder; nothing is overwritten.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.log_path = f"{self.location}/merged"

    def merged_partitions(self) -> DataFrame:
        if storage.path_exists(self.spark, self.log_path):
            return self.spark.read.parquet(self.log_path)
        return self.spark.createDataFrame([], "version int, folder string, year string, month string, day string")

    def _latest(self):
        return self.merged_partitions().agg(F.max(F.struct("version", "folder")).alias("v")).first().v

    def current_version(self) -> int:
        v = self._latest()
        return int(v.version) if v is not None else 0

    def read(self, latest=None) -> DataFrame:
        v = latest if latest is not None else self._latest()
        if v is None:
            return self.spark.createDataFrame([], _snapshot_schema())
        path = f"{self.location}/versions/{v.folder}"
        return self.spark.read.schema(_snapshot_schema()).parquet(path).select(SNAPSHOT_COLUMNS)

    def merge(self, raw: DataFrame, partitions: list[tuple[str, str, str]] | None = None) -> DataFrame:
        """Merge every upload partition of ``raw`` not merged before (or only ``partitions``).

        Merging several dates in one pass gives the same rows as merging them one
        by one in date order: the winner key puts the later scrape first, then the
        cheaper price, then the earlier upload date.
        """
        done = self.merged_partitions().select("year", "month", "day")
        todo = raw.select("year", "month", "day").distinct().join(done, ["year", "month", "day"], "left_anti")
        if partitions is not None:
            wanted = self.spark.createDataFrame(partitions, "year string, month string, day string")
            todo = todo.join(wanted, ["year", "month", "day"], "left_semi")
        todo_rows = todo.collect()
        if not todo_rows:
            log.info("snapshot %s: nothing new to merge", self.location)
            return self.read()
        todo_df = self.spark.createDataFrame(todo_rows, "year string, month string, day string")
        batch_raw = raw.join(F.broadcast(todo_df), ["year", "month", "day"], "left_semi")
        batch = _batch_best(kept_timed_rows(batch_raw))
        latest = self._latest()
        merged = _combine(self.read(latest), batch)
        version = (int(latest.version) if latest is not None else 0) + 1
        folder = f"{version:06d}-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(f"{self.location}/versions/{folder}")
        todo_df.select(
            F.lit(version).alias("version"), F.lit(folder).alias("folder"), "year", "month", "day"
        ).write.mode("append").parquet(self.log_path)
        log.info("snapshot %s: merged %d partitions into version %d", self.location, len(todo_rows), version)
        return self.read()


def _snapshot_schema() -> str:
    return (
        "detail_url string, title string, price_gbp double, rating int, in_stock boolean, "
        "last_scraped timestamp, first_scraped timestamp, n_seen bigint"
    )


def snapshot_history(raw: DataFrame) -> DataFrame:
    """One row per book and upload date: the book's snapshot row after that date was merged, and what it changed.

    Rows are first reduced to one per book and date, so the running winner of the most scraped book
    passes over no more rows than there are dates.
    """
    date = F.concat_ws("-", "year", "month", "day").alias("upload_date")
    rows = kept_timed_rows(raw, date).withColumn("in_stock", stock_flag(F.col("availability")))
    fields = ["price_gbp", *[x for c in ("title", "rating") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))], "in_stock"]
    winner = F.struct((-F.unix_micros("ts")).alias("age"), *fields, F.col("ts").alias("last_scraped"))
    daily = rows.groupBy("detail_url", "upload_date").agg(F.min(winner).alias("best"), F.min("ts").alias("first"), F.count(F.lit(1)).alias("n"))
    book = Window.partitionBy("detail_url").orderBy("upload_date")
    so_far = book.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = daily.select(
        "detail_url",
        "upload_date",
        F.min("best").over(so_far).alias("best"),
        F.min("first").over(so_far).alias("first_scraped"),
        F.sum("n").over(so_far).alias("n_seen"),
    )
    # The winner holds all the columns that count as an update.
    before = F.lag("best").over(book)
    change = F.when(before.isNull(), "inserted").when(before == F.col("best"), "counted").otherwise("updated")
    best = [F.col(f"best.{c}") for c in ("title", "price_gbp", "rating", "in_stock", "last_scraped")]
    return merged.select("detail_url", "upload_date", change.alias("change"), *best, "first_scraped", "n_seen")


# Table-level queries.


def query_latest_listing_per_book(spark: SparkSession, root: str) -> DataFrame:
    return latest_listing_per_book(tables.raw_listings(spark, root))


def query_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return price_changes(tables.raw_listings(spark, root))


def query_book_price_summary(spark: SparkSession, root: str) -> DataFrame:
    return book_price_summary(tables.raw_listings(spark, root))


def query_monthly_band_prices(spark: SparkSession, root: str) -> DataFrame:
    return monthly_band_prices(tables.raw_listings(spark, root))


def query_stock_changes(spark: SparkSession, root: str) -> DataFrame:
    return stock_changes(tables.raw_listings(spark, root))


def query_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """What each upload date changed in the book snapshot."""
    return snapshot_history(tables.raw_listings(spark, root))


def query_book_snapshot_upsert(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Merge every upload partition of the raw table into a snapshot and return it."""
    snapshot = BookSnapshot(spark, location or storage.new_location(spark, "book_snapshot"))
    return snapshot.merge(tables.raw_listings(spark, root))


# Reference SQL (DuckDB dialect) stating what the queries above return.

_TS = _q.scrape_time("scraped_at")
_YMD = "CAST(year || month || day AS BIGINT)"

LATEST_LISTING_PER_BOOK_SQL = (
    "SELECT detail_url, title, price_raw, rating, availability, scraped_at, n_scrapes FROM ("
    "SELECT *, count(*) OVER (PARTITION BY detail_url) AS n_scrapes, row_number() OVER (PARTITION BY detail_url "
    f"ORDER BY {_TS} DESC NULLS LAST, {_YMD} DESC, price_raw NULLS LAST, availability NULLS LAST, "
    "title NULLS LAST, scraped_at NULLS LAST, rating NULLS LAST) AS r "
    "FROM raw_listings WHERE detail_url IS NOT NULL) WHERE r = 1"
)

_KEPT_TIMED = (
    f"(SELECT *, {_TS} AS ts, {_YMD} AS ymd FROM (SELECT *, {_q.price('price_raw')} AS price_gbp FROM raw_listings) "
    f"WHERE price_gbp > 0 AND detail_url IS NOT NULL AND {_TS} IS NOT NULL)"
)

PRICE_CHANGES_SQL = (
    "SELECT detail_url, ts AS changed_at, old_price, price_gbp AS new_price FROM ("
    "SELECT *, lag(price_gbp) OVER (PARTITION BY detail_url ORDER BY ts, ymd, price_gbp) AS old_price "
    f"FROM {_KEPT_TIMED}) WHERE old_price IS NOT NULL AND old_price <> price_gbp"
)

STOCK_CHANGES_SQL = (
    "SELECT detail_url, ts AS changed_at, in_stock FROM ("
    "SELECT *, lag(in_stock) OVER (PARTITION BY detail_url ORDER BY ts, ymd, price_gbp, in_stock) AS was "
    f"FROM (SELECT *, {_q.in_stock('availability')} AS in_stock FROM {_KEPT_TIMED})) "
    "WHERE was IS NOT NULL AND was <> in_stock"
)

BOOK_PRICE_SUMMARY_SQL = (
    "SELECT k.detail_url, min(ts) AS first_seen, max(ts) AS last_seen, CAST(count(*) AS BIGINT) AS n_scrapes, "
    "min(price_gbp) AS min_price, max(price_gbp) AS max_price, "
    "arg_max(price_gbp, struct_pack(t := ts, y := ymd, p := price_gbp)) AS last_price, "
    "CAST(coalesce(any_value(c.n), 0) AS BIGINT) AS n_price_changes "
    f"FROM {_KEPT_TIMED} k LEFT JOIN (SELECT detail_url, count(*) AS n FROM ({PRICE_CHANGES_SQL}) GROUP BY detail_url) c "
    "ON k.detail_url = c.detail_url GROUP BY k.detail_url"
)

MONTHLY_BAND_PRICES_SQL = (
    f"SELECT CAST(date_trunc('month', ts) AS DATE) AS scrape_month, {_q.band('rating')} AS rating_band, "
    f"CAST(count(*) AS BIGINT) AS n_rows, {_q.round_half_up('avg(price_gbp)', 2)} AS avg_price, "
    "count(*) FILTER (WHERE " + _q.in_stock("availability") + ") / count(*) AS in_stock_share "
    f"FROM {_KEPT_TIMED} GROUP BY 1, 2 ORDER BY 1, 2"
)

BOOK_SNAPSHOT_UPSERT_SQL = (
    "SELECT detail_url, title, price_gbp, rating, in_stock, last_scraped, first_scraped, n_seen FROM ("
    f"SELECT detail_url, title, price_gbp, rating, {_q.in_stock('availability')} AS in_stock, ts AS last_scraped, "
    "min(ts) OVER (PARTITION BY detail_url) AS first_scraped, "
    "CAST(count(*) OVER (PARTITION BY detail_url) AS BIGINT) AS n_seen, "
    "row_number() OVER (PARTITION BY detail_url ORDER BY ts DESC, price_gbp, ymd, title NULLS LAST, "
    f"rating NULLS LAST, {_q.in_stock('availability')}) AS r FROM {_KEPT_TIMED}) WHERE r = 1"
)

SNAPSHOT_HISTORY_SQL = f"""
WITH k AS (SELECT *, {_q.in_stock('availability')} AS stock, concat_ws('-', year, month, day) AS upload_date FROM {_KEPT_TIMED}),
d AS (SELECT DISTINCT detail_url, upload_date FROM k),
v AS (SELECT d.detail_url, d.upload_date, title, price_gbp, rating, stock, ts,
    min(ts) OVER w AS first_scraped, count(*) OVER w AS n_seen,
    row_number() OVER (PARTITION BY d.detail_url, d.upload_date ORDER BY ts DESC, price_gbp, title NULLS LAST, rating NULLS LAST, stock) AS r
  FROM d JOIN k ON k.detail_url = d.detail_url AND k.upload_date <= d.upload_date WINDOW w AS (PARTITION BY d.detail_url, d.upload_date)),
b AS (SELECT *, lag(struct_pack(title, price_gbp, rating, stock, ts)) OVER (PARTITION BY detail_url ORDER BY upload_date) AS before,
    row_number() OVER (PARTITION BY detail_url ORDER BY upload_date) AS version FROM v WHERE r = 1)
SELECT detail_url, upload_date, CASE WHEN version = 1 THEN 'inserted'
    WHEN before IS DISTINCT FROM struct_pack(title, price_gbp, rating, stock, ts) THEN 'updated' ELSE 'counted' END AS change,
  title, price_gbp, rating, stock AS in_stock, ts AS last_scraped, first_scraped, n_seen FROM b
"""
