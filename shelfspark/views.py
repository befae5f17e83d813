"""Temporary views for SQL users: the stored tables and the frames derived from them.

After ``register_views(spark, root)``, ``spark.sql`` can query

- ``raw_listings``, ``curated_books``, ``catalogue_pages``, ``landed_lines``: the stored tables;
- ``curated_listings``: the raw listings curated in memory (no files written);
- ``extracted_listings``: one row per product card of every page's winning fetch.

Views are lazy plans; a query over them is optimised together with the
derivation, so filters and column lists still reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfspark import tables
from shelfspark.operators.curate import curate_frame
from shelfspark.operators.pages import extract_listings

STORED = [tables.RAW_LISTINGS, tables.CURATED_BOOKS, tables.CATALOGUE_PAGES, tables.LANDED_LINES]


def register_views(spark: SparkSession, root: str) -> list[str]:
    for name in STORED:
        tables.read_table(spark, root, name).createOrReplaceTempView(name)
    curate_frame(tables.raw_listings(spark, root)).createOrReplaceTempView("curated_listings")
    extract_listings(tables.catalogue_pages(spark, root)).createOrReplaceTempView("extracted_listings")
    return STORED + ["curated_listings", "extracted_listings"]
