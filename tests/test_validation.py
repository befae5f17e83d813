"""Checks and repairs of the curated table, on small tables and against reference SQL."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import bag
from shelfspark.operators.validation import curation_gaps, with_failed_rules, without_repeats, write_invalid
from shelfspark.schemas import CURATED_SCHEMA, RAW_SCHEMA

T1, T2 = datetime(2024, 3, 1), datetime(2024, 3, 2)
BOOK = ("A", 4, "In stock", "b/a", 1, "2024-03-01T00:00:00Z", 12.5, True, "budget", T1, "high")


def book(**changes):
    return tuple(changes.get(f.name, v) for f, v in zip(CURATED_SCHEMA.fields, BOOK, strict=True))


def curated(spark, rows):
    return spark.createDataFrame(rows, CURATED_SCHEMA)


def test_every_broken_rule_is_named_and_counted(spark, scratch):
    wrong = [
        book(price_gbp=float("nan"), price_category="premium"),
        book(price_gbp=float("inf"), price_category="mid"),
        book(price_gbp=-1.0),
        book(rating=6),
        book(rating=-1, rating_band="low"),
        book(availability=None),
        book(availability="in stock"),
        book(rating=None, rating_band="Low"),
        book(price_gbp=40.0, price_category="premium"),
    ]
    fine = [BOOK, book(availability=" In stock "), book(rating=None, rating_band="low", title=None), book(price_gbp=40.0, price_category="mid")]
    rows = curated(spark, wrong + fine)
    assert [r.failed_rules for r in with_failed_rules(rows).collect()] == [
        ["price_gbp"], ["price_gbp", "price_category"], ["price_gbp"], ["rating"], ["rating"],
        ["in_stock"], ["in_stock"], ["rating_band"], ["price_category"], [], [], [], [],
    ]
    assert write_invalid(rows, f"{scratch}/invalid") == {"price_gbp": 3, "rating": 2, "in_stock": 2, "rating_band": 1, "price_category": 2}
    assert spark.read.parquet(f"{scratch}/invalid").count() == len(wrong)
    assert set(write_invalid(curated(spark, fine), f"{scratch}/none").values()) == {0}


def test_repeats_keep_their_earliest_run(spark):
    nan = float("nan")
    rows = [BOOK, book(processed_at=T2), book(title="a"), book(price_gbp=nan), book(price_gbp=nan, processed_at=T2), book(title=None), book(title=None), book(title="A ")]
    assert bag(without_repeats(curated(spark, rows)).collect()) == bag([BOOK, book(title="a"), book(price_gbp=nan), book(title=None), book(title="A ")])


def test_gaps_compare_all_columns_with_nulls(spark):
    def raw(day, title="A", price="£12.50", **changes):
        row = {"title": title, "price_raw": price, "rating": 4, "availability": "In stock", "detail_url": "b/a", "page": 1, "scraped_at": "2024-03-01T00:00:00Z"} | changes
        return (*row.values(), "2024", "03", day)

    rows = [raw("01"), raw("01"), raw("01", title=None), raw("02", title="a"), raw("02", title="a"), raw("02"), raw("03", price="free"), raw("04", rating=None)]
    found = curation_gaps(spark.createDataFrame(rows, RAW_SCHEMA), curated(spark, [BOOK, BOOK, book(title=None), book(title="unrelated")]))
    assert bag(found.collect()) == [("2024", "03", "02", 3, 2), ("2024", "03", "04", 1, 1)]


def test_gaps_of_a_full_table(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    assert curation_gaps(raw, curated(spark, [BOOK]).where(F.lit(False))).collect() == []
