"""Exact duplicates, found by sorting the texts themselves.

Texts are dealt out by ranges of their first characters, with splitters that Spark samples, and each
range is sorted, so equal texts come to lie next to each other. A window compares each text in full
with its neighbour; within a run of equal texts the smallest identifier stays.

The sampled splitters reach the driver, so they are short: leading characters, then a hash of the
whole text, which also separates texts with a common beginning. Texts with so many copies that one
range could not hold them are dealt into several heaps; the heaps' few winners are then compared once
more. There are never more such texts than a small multiple of the shuffle partitions.

Defined results: texts are equal when they differ only in the length and kind of their white space;
null counts as empty. Of rows that share text and identifier one stays. Rows without an identifier
come last, so one of them stays only where no copy has an identifier. No other column is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.texts import documents, saved, without_ids

WHITE = "[\\x20\\x09-\\x0D]+"
LEAD = 16  # characters that splitters are made of
SHARES = 4  # heaps of a text with very many copies, for each partition's worth of them


def single_spaced(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE, " ")


def heaps_of_crowded_texts(texts: DataFrame) -> DataFrame:
    """(mark, heaps) of the texts whose copies outweigh a fraction of an average partition."""
    weights = saved(texts.groupBy("mark").agg(F.sum(F.octet_length("content") + 64).alias("weight")))
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = (weights.agg(F.sum("weight")).first()[0] or 0) / (SHARES * partitions)
    # The weights add up to SHARES * partitions shares, so no more than that many texts can exceed one.
    return weights.where(F.col("weight") > share).select("mark", F.ceil(F.col("weight") / share).alias("heaps"))


def exact_copies(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    ``content`` is what is compared; by default the single-spaced text.
    """
    content = single_spaced(F.col("text")) if content is None else content
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), content.alias("content")).withColumn("mark", F.xxhash64("content"))
    dealt = texts.join(F.broadcast(heaps_of_crowded_texts(texts)), "mark", "left").select(
        "doc_id",
        "content",
        F.substring("content", 1, LEAD).alias("lead"),
        "mark",
        F.col("heaps").isNotNull().alias("crowded"),
        F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("heaps")), F.lit(0)).alias("heap"),
    )
    equal = Window.partitionBy("lead", "mark", "heap", "content").orderBy(F.col("doc_id").asc_nulls_last())
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = saved(
        dealt.repartitionByRange("lead", "mark", "heap").select(
            "doc_id",
            "crowded",
            F.row_number().over(equal).alias("place"),
            F.first("doc_id").over(whole).alias("keep_id"),
            F.count(F.lit(1)).over(whole).alias("group_size"),
            F.sha2("content", 256).alias("text_sha256"),
        )
    )
    over_heaps = (
        runs.where("crowded and place = 1")
        .groupBy("text_sha256")
        .agg(F.min("keep_id").alias("least_id"), F.sum("group_size").alias("copies"))
    )
    joined = runs.join(F.broadcast(over_heaps), "text_sha256", "left")
    keep_id = F.when(F.col("crowded"), F.col("least_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents without later copies, with their columns unchanged. Rows that repeat an identifier stay."""
    return without_ids(docs, exact_copies(docs).where("doc_id > keep_id"))


def query_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document and whether the document stays."""
    return exact_copies(documents(spark, root))


# Reference SQL (DuckDB dialect).
EXACT_COPIES_SQL = """
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS content FROM documents),
groups AS (SELECT content, min(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY content)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM texts JOIN groups USING (content)
"""
