"""Query results stored as CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark import storage, tables
from shelfspark.operators.reports import BAND_SUMMARY_SQL, band_summary


def export_result(result: DataFrame, location: str) -> str:
    """Write the result to ``location`` as UTF-8 CSV: one header line, NULL as an empty field.

    Fields holding a comma, a quote or a line break are quoted, with quotes
    doubled inside.  A location this process exported to earlier is replaced;
    any other existing location is left alone and the export fails, so no
    data the job did not write is ever deleted.
    """
    mode = "overwrite" if storage.made_here(result.sparkSession, location) else "errorifexists"
    (
        result.write.mode(mode)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quote", '"')
        .option("escape", '"')
        .csv(location)
    )
    storage.claim(result.sparkSession, location)
    return location


def read_export(spark: SparkSession, location: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        # An empty field is NULL and a quoted empty one is empty text; naming any other null text keeps them apart.
        .option("nullValue", "\x01")
        .csv(location)
    )


def query_export_result(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Export the band summary as CSV and read it back with its schema."""
    result = band_summary(tables.curated_books(spark, root))
    target = location or storage.new_location(spark, "exports/band_summary")
    export_result(result, target)
    return read_export(spark, target, result.schema)


# Reference SQL (DuckDB dialect): the exported band summary reads back unchanged.
EXPORT_RESULT_SQL = BAND_SUMMARY_SQL
