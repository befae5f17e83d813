"""Catalogue pages stored as files, one ``page-N.html`` document per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_PAGE = "page-([0-9]+)[.]html$"


def read_page_files(spark: SparkSession, path: str, crawl_id: int | None = None, status: int = 200) -> DataFrame:
    """One row per stored page file, in the fetch log's shape.

    Each file is read whole (``wholetext``), the page number comes from the
    file name, and the fetch time from the file's modification time.  Files
    not named ``page-N.html`` are skipped.  ``fetch_id`` is a hash of the file
    path, stable across reads.
    """
    docs = spark.read.option("pathGlobFilter", "page-*.html").text(path, wholetext=True)
    name = F.col("_metadata.file_name")
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("fetch_id"),
        F.lit(crawl_id).cast("bigint").alias("crawl_id"),
        F.regexp_extract(name, _FILE_PAGE, 1).try_cast("int").alias("page"),
        F.col("_metadata.file_path").alias("url"),
        F.lit(status).cast("int").alias("status"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("html"),
    ).where(F.col("page").isNotNull())
