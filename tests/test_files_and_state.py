"""Writers, readers, the catalog and incremental state, each in a fresh folder."""

import glob
import json
import os
from datetime import datetime, timezone

import pytest

from shelfspark.operators.curate import curate_frame
from shelfspark.schemas import RECORD_SCHEMA
from shelfspark.sources.catalog import discover_raw_table, register_table, scan_table
from shelfspark.sources.export import export_result, read_export

T = datetime(2024, 1, 5, 9, 30, tzinfo=timezone.utc)

RECORDS = [
    ("Café & Crème", "£51.77", 3, "In stock", "https://shop.example/catalogue/a_1/index.html", 1, "2024-01-01T12:00:00.000001Z"),
    (None, "£19.99", None, None, "https://shop.example/catalogue/b_2/index.html", 2, "2024-01-02T12:00:00.000001Z"),
    ("Book Ⅲ", "£0.00", 5, "In stock", "https://shop.example/catalogue/c_3/index.html", 2, "2024-01-02T12:00:00.000001Z"),
]


def record_frame(spark, rows=RECORDS):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def lines_of(folder):
    out = []
    for f in sorted(glob.glob(f"{folder}/**/*.json", recursive=True)):
        with open(f, encoding="utf-8") as h:
            out += [ln for ln in h.read().splitlines() if ln.strip()]
    return out


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as h:
        h.write("".join(ln + "\n" for ln in lines))


GOOD = json.dumps(dict(zip([f.name for f in RECORD_SCHEMA.fields], RECORDS[0])), ensure_ascii=False)


def test_register_picks_up_new_partitions(spark, scratch, data_dir):
    cur = spark.read.parquet(f"{data_dir}/sf0.001/curated_books.parquet")
    loc = f"{scratch}/curated"
    cur.where("rating_band = 'high'").write.partitionBy("rating_band").parquet(loc)
    register_table(spark, "reg_db", "curated_books", loc)
    first = scan_table(spark, "reg_db", "curated_books").count()
    cur.where("rating_band <> 'high'").write.mode("append").partitionBy("rating_band").parquet(loc)
    register_table(spark, "reg_db", "curated_books", loc)
    assert first == cur.where("rating_band = 'high'").count()
    assert spark.sql("SELECT * FROM reg_db.curated_books").count() == cur.count()
    with pytest.raises(Exception):
        scan_table(spark, "reg_db", "no_such_table").collect()


def test_export_replaces_location(spark, scratch):
    df = spark.createDataFrame([("a,b", 1, None), ('q"x', None, 2.5), ("line\nbreak", 3, 1.0)], "s string, n bigint, d double")
    loc = f"{scratch}/out"
    export_result(df.limit(1), loc)
    export_result(df, loc)
    back = read_export(spark, loc, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    header = open(glob.glob(f"{loc}/*.csv")[0], encoding="utf-8").readline().strip()
    assert header == "s,n,d"


def land_file(root, name, rows):
    keys = [f.name for f in RECORD_SCHEMA.fields]
    write_text(f"{root}/{name}", [json.dumps(dict(zip(keys, r)), ensure_ascii=False) for r in rows])


def test_the_discovered_schema_is_registered(spark, scratch):
    root = f"{scratch}/raw"
    write_text(f"{root}/year=2024/month=01/day=05/a.json", ['{"title": "A", "stock_count": 3, "price_raw": "£1"}', '{"Price_Raw": "£2", "old": 1.5}', "broken"])
    columns = {r.column_name: r.data_type for r in discover_raw_table(spark, "found", "raw_books", root).collect()}
    assert columns["stock_count"] == "bigint" and {"price_raw", "Price_Raw"} <= set(columns)
    assert [tuple(r) for r in spark.sql("SELECT title, stock_count, day FROM found.raw_books WHERE title IS NOT NULL").collect()] == [("A", 3, "05")]
    write_text(f"{root}/year=2024/month=02/day=01/b.json", ['{"title": "B", "pages": 9}'])
    discover_raw_table(spark, "found", "raw_books", root)
    assert [tuple(r) for r in spark.sql("SELECT title, pages, month FROM found.raw_books WHERE pages > 0").collect()] == [("B", 9, "02")]
