"""Card extraction from a stream of logged page fetches.

Fetches may arrive in any order and a page may be fetched again later, so
extraction is append-only and the choice of fetch happens on read: every
micro-batch appends the fetch headers and the cards of its status-200 fetches
to two batch logs, and the result keeps the cards of each page's winning fetch
(latest fetched_at, then highest fetch_id).  A later fetch therefore replaces
an earlier one's cards, and rows that a replayed batch appends again are left out on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfspark.operators.pages import DEFAULT_BASE_URL, LISTING_COLUMNS, card_fields, latest_fetch, raw_cards
from shelfspark.storage import path_exists
from shelfspark.streaming.sinks import write_batch_log


def start_extract_stream(
    fetches: DataFrame, location: str, checkpoint: str, base_url: str = DEFAULT_BASE_URL
) -> StreamingQuery:
    headers_at = f"{location}/fetches"
    cards_at = f"{location}/cards"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_log(batch.select("fetch_id", "crawl_id", "page", "status", "fetched_at"), batch_id, headers_at)
        ok = batch.where((F.col("status") == 200) & F.col("html").isNotNull())
        write_batch_log(card_fields(raw_cards(ok), base_url), batch_id, cards_at)

    return (
        fetches.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


HEADERS_SCHEMA = "fetch_id bigint, crawl_id bigint, page int, status int, fetched_at timestamp, batch_id bigint"
CARDS_SCHEMA = (
    "fetch_id bigint, crawl_id bigint, page int, card_no int, title string, price_raw string, rating int, "
    "availability string, detail_url string, batch_id bigint"
)


def _log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_extracted(spark: SparkSession, location: str) -> DataFrame:
    headers = _log(spark, f"{location}/fetches", HEADERS_SCHEMA).drop("batch_id").dropDuplicates(["fetch_id"])
    winners = latest_fetch(headers).where(F.col("status") == 200)
    cards = _log(spark, f"{location}/cards", CARDS_SCHEMA).drop("batch_id").dropDuplicates(["fetch_id", "card_no"])
    return cards.join(winners.select("fetch_id"), "fetch_id", "left_semi").select(LISTING_COLUMNS)


def run_extract_stream(fetches: DataFrame, location: str, checkpoint: str) -> None:
    q = start_extract_stream(fetches, location, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
