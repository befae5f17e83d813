"""Helpers shared by the text operators: reading documents, walking Arrow batches, fitting models in a task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.storage import work_root
from shelfspark.tables import read_table

# Rows of text turned into Python objects at a time, which bounds a worker's memory.
ROWS_AT_ONCE = 256
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only the columns an operator reads, so that unrelated columns never clash or travel."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *more)


def without_ids(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``found``, with their columns unchanged; rows without a doc_id stay.

    Columns are named through their frames, so documents may have any other columns.
    """
    ids = found.select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["found_id"], "left_anti")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The batches as dictionaries of Python lists, a bounded number of rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE).to_pydict()


def map_slices(df: DataFrame, make: Callable[[], Callable[[dict[str, list]], dict]], schema: str) -> DataFrame:
    """Run ``make()`` once per task, then its result on each slice of rows; it returns the output columns."""
    arrow = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for rows in slices(batches):
            yield pa.RecordBatch.from_pydict(each(rows), schema=arrow)

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], object]) -> object:
    """Fit a model on a bounded sample in one executor task; only the finished model reaches the driver.

    ``sample`` must be bounded by its caller. Rows arrive in no fixed order, so ``fit`` sorts them
    where order matters. An empty sample calls ``fit`` with an empty frame.
    """
    names = sample.columns

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [f for f in frames if len(f)]
        if rows:
            yield pd.DataFrame({"model": [pickle.dumps(fit(pd.concat(rows, ignore_index=True)))]})

    found = sample.repartition(1).mapInPandas(run, "model binary").collect()
    return pickle.loads(found[0][0]) if found else fit(pd.DataFrame({n: [] for n in names}))


def sampled(rows: DataFrame, key: str, most: int, count: int) -> DataFrame:
    """About ``most`` of ``count`` rows, chosen by a hash of ``key`` so that every run picks the same."""
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int((1 << 30) * most / count))


def fold(key: str, of: int) -> F.Column:
    """crc32 of the key as text modulo ``of``: a stable split of rows into folds."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(of))


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the cluster's shared checkpoint folder and read back, with their lineage cut.

    Nothing reads the shuffles behind them again, so Spark frees their disk as soon as the rows are written.
    """
    spark = df.sparkSession
    work_root(spark)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a new query, as Spark reads the setting when one is made
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
