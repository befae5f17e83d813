"""Checks on landed raw files, line by line, before they are read as a table.

Lines are classified with Spark's own JSON functions: ``is_json_object`` decides
whether a line is one JSON object, ``json_object_keys`` lists its keys, and
``schema_of_variant`` tells the JSON kind of a value.  All of it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import storage, tables
from shelfspark.functions.json_lines import is_blank, is_json_object
from shelfspark.schemas import RECORD_FIELDS


def parsed(line: Column) -> Column:
    return F.try_parse_json(line)


def json_kind(line: Column, key: str) -> Column:
    """The JSON kind of a top-level value ('STRING', 'BIGINT', ...), NULL if absent."""
    return F.schema_of_variant(F.variant_get(parsed(line), f"$.{key}", "variant"))


def line_facts(lines: DataFrame) -> DataFrame:
    """Lines with blank, is_object, keys and whether rating or page is a JSON string."""
    obj = is_json_object(F.col("line"))
    drift = (json_kind(F.col("line"), "rating") == "STRING") | (json_kind(F.col("line"), "page") == "STRING")
    return lines.select(
        "source_file",
        "line_no",
        "line",
        F.coalesce(is_blank(F.col("line")), F.lit(True)).alias("blank"),
        obj.alias("is_object"),
        F.when(obj, F.json_object_keys("line")).alias("keys"),
        F.when(obj, F.coalesce(drift, F.lit(False))).alias("drift"),
    )


def schema_drift_report(lines: DataFrame, declared: list[str] = RECORD_FIELDS) -> DataFrame:
    """Per file: non-blank lines, broken lines, lines with string-typed rating or page, extra and missing keys.

    Extra keys are deduplicated per (file, key) before they are gathered, so a
    file's list is bounded by its distinct unexpected keys, not by its lines.
    """
    facts = line_facts(lines)
    declared_arr = F.array(*[F.lit(k) for k in declared])
    missing_counts = [
        F.count_if(F.col("is_object") & ~F.array_contains(F.col("keys"), k)).alias(f"missing_{i}")
        for i, k in enumerate(declared)
    ]
    per_file = facts.groupBy("source_file").agg(
        F.count_if(~F.col("blank")).alias("n_lines"),
        F.count_if(~F.col("blank") & ~F.col("is_object")).alias("n_broken"),
        F.count_if(F.col("drift")).alias("n_drift"),
        *missing_counts,
    )
    extra = (
        facts.select("source_file", F.explode(F.array_except(F.col("keys"), declared_arr)).alias("key"))
        .distinct()
        .groupBy("source_file")
        .agg(F.sort_array(F.collect_list("key")).alias("extra_keys"))
    )
    missing = F.filter(
        F.array(*[F.when(F.col(f"missing_{i}") > 0, F.lit(k)) for i, k in enumerate(declared)]),
        lambda x: x.isNotNull(),
    )
    return per_file.join(extra, "source_file", "left").select(
        "source_file",
        "n_lines",
        "n_broken",
        "n_drift",
        F.coalesce(F.col("extra_keys"), F.array().cast("array<string>")).alias("extra_keys"),
        F.array_sort(missing).alias("missing_keys"),
    )


def broken_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object, unchanged."""
    facts = line_facts(lines)
    return facts.where(~F.col("blank") & ~F.col("is_object")).select("source_file", "line_no", "line")


def quarantine_broken_lines(lines: DataFrame, location: str) -> DataFrame:
    """Append the broken lines as Parquet at ``location`` and return them as read back."""
    broken_lines(lines).write.mode("append").parquet(location)
    return lines.sparkSession.read.parquet(location)


def landed_duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose ordered line sequence equals another file's.

    A file's content is summarised by an order-aware fingerprint: the line
    count plus two XOR-folded 64-bit hashes of (line_no, line).  XOR is
    commutative, so the fingerprint is a partial aggregate and no file is ever
    gathered into one row.  twin_of is the smallest other file with the same
    fingerprint.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("shelfspark"))
    files = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(h1).alias("f1"),
        F.bit_xor(h2).alias("f2"),
        F.sum(F.length("line")).alias("f3"),
    )
    key = ["n_lines", "f1", "f2", "f3"]
    groups = files.groupBy(key).agg(F.min("source_file").alias("first"), F.count(F.lit(1)).alias("copies"))
    dup = files.join(groups.where(F.col("copies") >= 2), key)
    second = (
        dup.where(F.col("source_file") != F.col("first"))
        .groupBy(key)
        .agg(F.min("source_file").alias("second"))
    )
    with_second = dup.join(second, key)
    twin = F.when(F.col("source_file") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return with_second.select("source_file", twin.alias("twin_of"), "n_lines")


# Table-level queries.


def query_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift_report(tables.landed_lines(spark, root))


def query_broken_lines(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    target = location or storage.new_location(spark, "quarantine/broken_lines")
    return quarantine_broken_lines(tables.landed_lines(spark, root), target)


def query_landed_duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    return landed_duplicate_files(tables.landed_lines(spark, root))


# Reference SQL (DuckDB dialect): files whose ordered lines equal another file's.

LANDED_DUPLICATE_FILES_SQL = (
    "WITH f AS (SELECT source_file, CAST(count(*) AS BIGINT) AS n_lines, "
    "string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no) AS content "
    "FROM landed_lines GROUP BY source_file) "
    "SELECT a.source_file, min(b.source_file) AS twin_of, a.n_lines FROM f a JOIN f b "
    "ON a.content = b.content AND a.source_file <> b.source_file GROUP BY a.source_file, a.n_lines"
)
