"""Publishing locations as catalog tables and keeping them in step with their files."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from shelfspark import storage
from shelfspark.functions.json_lines import READ_OPTIONS
from shelfspark.schemas import DATE_PARTITIONS, RAW_SCHEMA
from shelfspark.sources.raw import discovered_columns

log = logging.getLogger(__name__)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def ensure_database(spark: SparkSession, database: str) -> None:
    if not spark.catalog.databaseExists(database):
        where = f"{storage.work_root(spark)}/warehouse/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION {_literal(where)}")


def _location_of(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Publish ``location`` as ``database.table`` and pick up partitions added since.

    Creates the database if needed.  An existing table at the same location is
    kept and refreshed; registering twice is harmless.  Without a schema, the
    table's columns and partitioning are taken from the files.
    """
    ensure_database(spark, database)
    name = table_name(database, table)
    if spark.catalog.tableExists(f"{database}.{table}"):
        existing = _location_of(spark, name)
        if existing and storage.qualified(spark, existing) != storage.qualified(spark, location):
            raise ValueError(f"{database}.{table} is registered at {existing}, not {location}")
    else:
        cols = f"({_ddl_columns(schema)})" if schema is not None else ""
        parts = f"PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})" if partition_by and schema else ""
        options = "OPTIONS (allowSingleQuotes 'false', allowNonNumericNumbers 'false')" if fmt == "json" else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {cols} USING {fmt} {options} {parts} LOCATION {_literal(location)}"
        )
    if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{table}")):
        spark.catalog.recoverPartitions(f"{database}.{table}")
    spark.catalog.refreshTable(f"{database}.{table}")
    log.info("registered %s.%s at %s", database, table, location)
    return f"{database}.{table}"


def table_files(spark: SparkSession, database: str, table: str) -> tuple[str, str, StructType]:
    """Location, file format and schema of a registered table; an unknown name raises."""
    name = table_name(database, table)
    if not spark.catalog.tableExists(name):
        raise LookupError(f"no table {database}.{table} is registered")
    location = _location_of(spark, name)
    if location is None:
        raise ValueError(f"{database}.{table} has no files of its own")
    return location, _provider_of(spark, name).lower(), spark.table(name).schema


def replace_contents(spark: SparkSession, database: str, table: str, written: str) -> None:
    """Let a registered Parquet table read the complete rows at ``written`` instead of its present files.

    Partitions are switched one at a time, then the table itself, so at every moment each partition
    is whole, old or new. The old files stay where they are. Jobs that append by location must ask
    ``table_files`` for the new one.
    """
    name = table_name(database, table)
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if parts:
        files = spark.read.schema(spark.table(name).schema).parquet(written)
        folders = files.groupBy(parts).agg(F.min("_metadata.file_path").alias("file")).collect()  # one row per partition
        for row in folders:
            spec = "PARTITION (" + ", ".join(f"{_quote(p)} = {_literal(str(row[p]))}" for p in parts) + ")"
            where = _literal(row.file.rsplit("/", 1)[0])
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} LOCATION {where}")
            spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {where}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_literal(written)}")
    spark.catalog.refreshTable(name)
    log.info("%s now reads %s", name, written)


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Every row of a registered table; an unknown name raises."""
    return spark.table(table_name(database, table))


def _same_type(a: str, b: str) -> bool:
    ints = {"int", "bigint", "smallint", "tinyint"}
    return a == b or (a in ints and b in ints)


def schema_changes(spark: SparkSession, database: str, table: str, location: str) -> DataFrame:
    """Differences between a registered raw table and what its files now hold.

    One row per differing column: 'added' (only in the files), 'type_changed'
    (both, with different types; int and bigint count as the same) or
    'missing' (registered, in no file).  Names compare exactly.
    """
    registered = spark.table(table_name(database, table))
    parts = {c.name for c in spark.catalog.listColumns(f"{database}.{table}") if c.isPartition}
    old = {f.name: f.dataType.simpleString() for f in registered.schema.fields if f.name not in parts}
    found = discovered_columns(spark, location).where("not is_partition").orderBy("column_name").collect()
    new = {r.column_name: r.data_type for r in found}
    rows = []
    for name, t in new.items():
        if name not in old:
            rows.append((name, "added", None, t))
        elif not _same_type(old[name], t):
            rows.append((name, "type_changed", old[name], t))
    for name, t in old.items():
        if name not in new:
            rows.append((name, "missing", t, None))
    return spark.createDataFrame(rows, "column_name string, change string, old_type string, new_type string")


def evolve_schema(spark: SparkSession, database: str, table: str, location: str) -> DataFrame:
    """Apply added columns and type changes found in the files; keep and report missing columns.

    Added columns are appended with ``ALTER TABLE ... ADD COLUMNS`` (older rows
    read NULL).  A type change re-registers the external table over the same
    files with the new type; no data file is touched, and managed tables are refused.
    """
    if spark.catalog.getTable(f"{database}.{table}").tableType == "MANAGED":
        raise ValueError(f"{database}.{table} owns its files; only external tables can be registered anew")
    changes = schema_changes(spark, database, table, location)
    found = changes.collect()
    name = table_name(database, table)
    existing_lower = {c.name.lower() for c in spark.catalog.listColumns(f"{database}.{table}")}
    case_sensitive = spark.conf.get("spark.sql.caseSensitive") == "true"
    added = []
    for r in found:
        if r.change != "added":
            continue
        if not case_sensitive and r.column_name.lower() in existing_lower:
            log.warning("%s: column %s differs from an existing one only in case; not added", name, r.column_name)
            continue
        added.append(r)
        existing_lower.add(r.column_name.lower())
    if added:
        cols = ", ".join(f"{_quote(r.column_name)} {r.new_type}" for r in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    retyped = {r.column_name: r.new_type for r in found if r.change == "type_changed"}
    if retyped:
        cols = spark.catalog.listColumns(f"{database}.{table}")
        data_cols = [c for c in cols if not c.isPartition]
        part_cols = [c.name for c in cols if c.isPartition]
        ddl = ", ".join(f"{_quote(c.name)} {retyped.get(c.name, c.dataType)}" for c in data_cols + [c for c in cols if c.isPartition])
        fmt = _provider_of(spark, name)
        options = ", ".join(f"{_literal(k)} {_literal(v)}" for k, v in READ_OPTIONS.items()) if fmt.lower() == "json" else ""
        options = options and f"OPTIONS ({options})"
        parts = f"PARTITIONED BY ({', '.join(_quote(p) for p in part_cols)})" if part_cols else ""
        # The new registration is complete before the old one gives up its name.
        run = uuid.uuid4().hex[:12]
        new, old = (table_name(database, f"{table}_{kind}_{run}") for kind in ("new", "old"))
        spark.sql(f"CREATE TABLE {new} ({ddl}) USING {fmt} {options} {parts} LOCATION {_literal(location)}")
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
        spark.sql(f"DROP TABLE {old}")
    if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{table}")):
        spark.catalog.recoverPartitions(f"{database}.{table}")
    spark.catalog.refreshTable(f"{database}.{table}")
    return changes


def discover_raw_table(spark: SparkSession, database: str, table: str, location: str) -> DataFrame:
    """Publish the raw files below ``location`` with the schema found in them; return its columns.

    On a later run, added columns, changed types and new partitions are applied to the table, and columns
    that are in no file any more are kept and logged. Of names that differ only in case, the first in
    lower-case order is registered unless the session compares names exactly. A location without
    records is registered with the declared raw schema.
    """
    found = discovered_columns(spark, location)
    if spark.catalog.tableExists(f"{database}.{table}"):
        for r in evolve_schema(spark, database, table, location).where("change = 'missing'").collect():
            log.warning("%s.%s: column %s is in no file any more", database, table, r.column_name)
        return found
    columns, exact = {}, spark.conf.get("spark.sql.caseSensitive") == "true"
    for r in sorted(found.collect(), key=lambda r: (r.column_name.lower(), r.column_name.swapcase())):
        columns.setdefault(r.column_name if exact else r.column_name.lower(), r)
    ordered = sorted(columns.values(), key=lambda r: r.is_partition)
    parts = [p for p in DATE_PARTITIONS if any(r.is_partition and r.column_name == p for r in ordered)]
    data = [StructField(r.column_name, DataType.fromDDL(r.data_type)) for r in ordered if not r.is_partition]
    schema = StructType(data + [StructField(p, StringType()) for p in parts])
    if not data:
        schema, parts = RAW_SCHEMA, DATE_PARTITIONS
    register_table(spark, database, table, location, "json", schema, parts)
    return found


def _provider_of(spark: SparkSession, name: str) -> str:
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if r[0] == "Provider":
            return r[1]
    return "parquet"
