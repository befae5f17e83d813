"""Idempotent micro-batch sinks built on ``foreachBatch``.

Each micro-batch is appended under its own ``batch_id=<n>`` partition.  A
batch replayed after a restart produces the same rows again under the same
batch id, and readers fold the log by key and batch id, so the repeat is
harmless and nothing is ever deleted.  A write that died half-way leaves only
uncommitted temporary files, which readers do not see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.storage import path_exists


def write_batch_log(batch: DataFrame, batch_id: int, location: str) -> None:
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("append")
        .partitionBy("batch_id")
        .parquet(location)
    )


def batch_log_writer(location: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_log(batch, batch_id, location)

    return write


def latest_per_key(spark: SparkSession, location: str, keys: list[str], columns: list[str], schema: str) -> DataFrame:
    """Fold a log of full per-key results: the row of the latest batch wins for every key.

    Keys compare NULL-safely (a NULL band or a global aggregate's empty key is one key).
    """
    if not path_exists(spark, location):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}, batch_id bigint").parquet(location)
    if not keys:
        latest = log.where(F.col("batch_id") == log.agg(F.max("batch_id")).scalar())
        return latest.select(columns).limit(1)
    best = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    cond = [log[k].eqNullSafe(best[k]) for k in keys] + [log["batch_id"] == best["batch_id"]]
    return log.join(best, cond, "left_semi").dropDuplicates(keys).select(columns)
