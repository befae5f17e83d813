"""Declared schemas of the pipeline's tables.

Reading with a declared schema keeps ``rating`` an INT and the date partition
values as zero-padded strings; inference would widen and retype them.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One listing record as extracted from a product card, before landing.
RECORD_FIELDS = ["title", "price_raw", "rating", "availability", "detail_url", "page", "scraped_at"]

RECORD_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("price_raw", StringType()),
        StructField("rating", IntegerType()),
        StructField("availability", StringType()),
        StructField("detail_url", StringType()),
        StructField("page", IntegerType()),
        StructField("scraped_at", StringType()),
    ]
)

DATE_PARTITIONS = ["year", "month", "day"]

# The raw zone: records plus the upload date taken from the partition path.
RAW_SCHEMA = StructType(
    RECORD_SCHEMA.fields
    + [StructField(name, StringType()) for name in DATE_PARTITIONS]
)

# Columns handed to curation: page is renamed to source_page.
MAPPED_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("price_raw", StringType()),
        StructField("rating", IntegerType()),
        StructField("availability", StringType()),
        StructField("detail_url", StringType()),
        StructField("source_page", IntegerType()),
        StructField("scraped_at", StringType()),
    ]
)

CURATED_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("rating", IntegerType()),
        StructField("availability", StringType()),
        StructField("detail_url", StringType()),
        StructField("source_page", IntegerType()),
        StructField("scraped_at", StringType()),
        StructField("price_gbp", DoubleType()),
        StructField("in_stock", BooleanType(), False),
        StructField("price_category", StringType(), False),
        StructField("processed_at", TimestampType(), False),
        StructField("rating_band", StringType(), False),
    ]
)

CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

BAND_PARTITION = "rating_band"

# The fetch log of catalogue pages.
PAGES_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("crawl_id", LongType()),
        StructField("page", IntegerType()),
        StructField("url", StringType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("html", StringType()),
    ]
)

# Lines of landed raw files, as a table.
LANDED_LINES_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)
