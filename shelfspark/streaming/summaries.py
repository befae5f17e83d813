"""Running summaries kept up to date while rows stream in.

Aggregation state lives in the checkpoint's state store, so a restarted query
continues from its last committed batch.  Results go through idempotent
batch logs (``sinks``); reading a result folds the log to the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions import band_order, parse_price, scrape_time
from shelfspark.functions.times import utc_date
from shelfspark.operators.curate import apply_mapping, derive, valid_prices, with_price
from shelfspark.operators.reports import quality_report
from shelfspark.streaming.sinks import batch_log_writer, latest_per_key

# Rows may arrive this long after rows with later scrape times and still count.
LATE_ALLOWANCE = "30 days"


# State partitions of the running aggregates.  Their keys are bands, days or
# nothing at all, so a few partitions hold the state at any input size; the
# number is fixed in the checkpoint when a query first starts.
STATE_PARTITIONS = 8


def _start(agg: DataFrame, mode: str, location: str, checkpoint: str) -> StreamingQuery:
    spark = agg.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(STATE_PARTITIONS))
    try:
        return (
            agg.writeStream.outputMode(mode)
            .foreachBatch(batch_log_writer(location))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Band summary.

BAND_SUMMARY_SCHEMA = "rating_band string, total_books bigint, avg_price double, in_stock_count bigint"


def band_summary_aggregate(raw_stream: DataFrame) -> DataFrame:
    curated = derive(valid_prices(with_price(apply_mapping(raw_stream))))
    return curated.groupBy("rating_band").agg(
        F.count(F.lit(1)).alias("total_books"),
        F.sum("price_gbp").alias("price_sum"),
        F.count("price_gbp").alias("price_n"),
        F.count_if(F.col("in_stock")).alias("in_stock_count"),
    )


def run_band_summary(raw_stream: DataFrame, location: str, checkpoint: str) -> None:
    _finish(_start(band_summary_aggregate(raw_stream), "update", location, checkpoint))


def read_band_summary(spark: SparkSession, location: str) -> DataFrame:
    cols = ["rating_band", "total_books", "price_sum", "price_n", "in_stock_count"]
    schema = "rating_band string, total_books bigint, price_sum double, price_n bigint, in_stock_count bigint"
    state = latest_per_key(spark, location, ["rating_band"], cols, schema)
    return state.select(
        "rating_band",
        "total_books",
        F.round(F.col("price_sum") / F.col("price_n"), 2).alias("avg_price"),
        "in_stock_count",
    ).orderBy(band_order(F.col("rating_band")))


# Daily scrapes with event-time state bounds.


def daily_scrapes_aggregate(raw_stream: DataFrame) -> DataFrame:
    """Rows and curatable rows per UTC scrape day.

    The watermark trails the latest scrape time by the late allowance; a day's
    state is dropped once the watermark passes it, so state stays bounded by
    the allowance, not by the history.
    """
    timed = raw_stream.select(
        scrape_time(F.col("scraped_at")).alias("ts"), (parse_price(F.col("price_raw")) > 0).alias("kept")
    ).where(F.col("ts").isNotNull())
    return (
        timed.withWatermark("ts", LATE_ALLOWANCE)
        .groupBy(F.window("ts", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("kept")).alias("n_kept"))
        .select(utc_date(F.col("w.start")).alias("scrape_date"), "n_rows", "n_kept")
    )


def run_daily_scrapes(raw_stream: DataFrame, location: str, checkpoint: str) -> None:
    _finish(_start(daily_scrapes_aggregate(raw_stream), "update", location, checkpoint))


def read_daily_scrapes(spark: SparkSession, location: str) -> DataFrame:
    return latest_per_key(
        spark,
        location,
        ["scrape_date"],
        ["scrape_date", "n_rows", "n_kept"],
        "scrape_date date, n_rows bigint, n_kept bigint",
    )


# Quality counts before validation.

QUALITY_SCHEMA = "total_rows bigint, null_titles bigint, null_prices bigint, null_ratings bigint, zero_prices bigint"


def quality_aggregate(raw_stream: DataFrame) -> DataFrame:
    return quality_report(with_price(apply_mapping(raw_stream)))


def run_quality_report(raw_stream: DataFrame, location: str, checkpoint: str) -> None:
    _finish(_start(quality_aggregate(raw_stream), "complete", location, checkpoint))


def read_quality_report(spark: SparkSession, location: str) -> DataFrame:
    cols = ["total_rows", "null_titles", "null_prices", "null_ratings", "zero_prices"]
    return latest_per_key(spark, location, [], cols, QUALITY_SCHEMA)
