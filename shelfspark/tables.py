"""Access to the pipeline's tables stored as ``<root>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

RAW_LISTINGS = "raw_listings"
CURATED_BOOKS = "curated_books"
CATALOGUE_PAGES = "catalogue_pages"
LANDED_LINES = "landed_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def raw_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_LISTINGS)


def curated_books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CURATED_BOOKS)


def catalogue_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOGUE_PAGES)


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDED_LINES)
