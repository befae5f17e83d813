"""Curation and report results on hand-made rows covering every boundary, NULL and bad price."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import rows
from shelfspark.operators import curate, reports
from shelfspark.schemas import RAW_SCHEMA

RUN = datetime(2024, 5, 1, 12, 0, tzinfo=timezone.utc)

# (id, title, price_raw, rating, availability)
GOLDEN = [
    ("u01", "A", "£51.77", 3, "In stock"),
    ("u02", "B", "£19.99", 5, "In stock"),
    ("u03", "C", "£20.00", 4, " In stock "),
    ("u04", "D", "£40.00", 2, "Out of stock"),
    ("u05", "E", "£40.01", 1, "In stock (3 available)"),
    ("u06", "F", " £1,234.50 ", 0, "Unknown"),
    ("u07", "G", "£10.00", None, None),
    ("u08", None, "£19.995", 5, "In stock"),
    ("u09", "I", "£12.50", 4, "in stock"),
    ("u10", "J", "£0.00", 5, "In stock"),
    ("u11", "K", "Â£51.77", 5, "In stock"),
    ("u12", "L", None, 5, "In stock"),
    ("u13", "M", "-£5.00", 5, "In stock"),
    ("u14", "N", "£0.004", 5, "In stock"),
]

EXPECTED = {
    "u01": (51.77, True, "medium", "premium"),
    "u02": (19.99, True, "high", "budget"),
    "u03": (20.00, True, "high", "mid"),
    "u04": (40.00, False, "low", "mid"),
    "u05": (40.01, False, "low", "premium"),
    "u06": (1234.50, False, "low", "premium"),
    "u07": (10.00, False, "low", "budget"),
    "u08": (20.00, True, "high", "mid"),
    "u09": (12.50, False, "high", "budget"),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (title, price, rating, avail, rid, 1, "2024-01-01T12:00:00.000001Z", "2024", "01", "01")
        for rid, title, price, rating, avail in GOLDEN
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def cur(raw):
    return curate.curate_frame(raw, RUN).cache()


def test_curated_values(cur):
    got = {r.detail_url: (r.price_gbp, r.in_stock, r.rating_band, r.price_category) for r in cur.collect()}
    assert got == EXPECTED


def test_curated_schema_and_stamp(cur):
    assert cur.columns == [
        "title", "rating", "availability", "detail_url", "source_page", "scraped_at",
        "price_gbp", "in_stock", "price_category", "processed_at", "rating_band",
    ]
    stamps = {r.processed_at for r in cur.select("processed_at").distinct().collect()}
    assert len(stamps) == 1
    assert cur.where(F.col("availability") == " In stock ").count() == 1


def test_reconciliation(raw):
    r = curate.reconciliation(raw).first()
    assert (r.rows_read, r.rows_kept, r.rows_dropped) == (14, 9, 5)


def test_reconciliation_observed_during_write(spark, raw):
    from pyspark.sql import Observation

    obs = Observation("golden")
    curate.curate_frame(raw, RUN, obs).collect()
    counts = curate.log_counts(obs, "golden")
    assert (counts["rows_read"], counts["rows_kept"], counts["rows_dropped"]) == (14, 9, 5)


def test_quarantine_reasons(raw):
    got = {r.detail_url: r.reason for r in curate.quarantine(raw).collect()}
    assert got == {"u10": "not_positive", "u11": "unparseable", "u12": "missing", "u13": "not_positive", "u14": "not_positive"}


def test_preview_curated_order(cur):
    got = [r.title for r in reports.preview_curated(cur).collect()]
    assert got == ["B", None, "I", "C", "A", "D", "E", "F", "G"]
    ranks = [r["rank"] for r in reports.preview_curated(cur).collect()]
    assert ranks == list(range(1, 10))


def test_top_affordable(cur):
    assert [r.title for r in reports.top_affordable(cur).collect()] == ["B"]


def test_price_by_rating(cur):
    got = [tuple(r) for r in reports.price_by_rating(cur).collect()]
    assert got[0] == (5, 2, 19.99, 19.99, 20.0)
    assert got[1] == (4, 2, 16.25, 12.5, 20.0)
    assert [g[0] for g in got] == [5, 4, 3, 2, 1, 0, None]


def test_band_summary(cur):
    got = [tuple(r) for r in reports.band_summary(cur).collect()]
    assert got == [("high", 4, 18.12, 3), ("medium", 1, 51.77, 1), ("low", 4, 331.13, 0)]


def test_best_value(cur):
    got = [(r.title, r.value_score) for r in reports.best_value(cur).collect()]
    assert got == [("B", 0.25), (None, 0.25), ("C", 0.2), ("A", 0.058)]


def test_quality_report_and_empty_input(spark, cur):
    assert tuple(reports.quality_report(cur).first()) == (9, 1, 0, 1, 0)
    empty = cur.where(F.lit(False))
    assert tuple(reports.quality_report(empty).first()) == (0, None, None, None, None)


def test_cheapest_in_band(cur):
    assert [r.title for r in reports.cheapest_in_band(cur, "high").collect()] == ["I", "B", "C", None]
    assert reports.cheapest_in_band(cur, "nope").count() == 0


def test_cheapest_per_band(cur):
    got = [(r.rating_band, r["rank"], r.title) for r in reports.cheapest_per_band(cur, 2).orderBy("rating_band", "rank").collect()]
    assert got == [("high", 1, "I"), ("high", 2, "B"), ("low", 1, "G"), ("low", 2, "D"), ("medium", 1, "A")]


def test_category_counts_add_up(cur):
    got = {r.price_category: r.n_rows for r in reports.price_category_counts(cur).collect()}
    assert sum(got.values()) == cur.count()


def test_previews_show_rows_of_the_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for query, table, n in ((reports.query_preview_raw, "raw_listings", 10), (reports.query_sample_curated, "curated_books", 5)):
        shown, stored = query(spark, root), spark.read.parquet(f"{root}/{table}.parquet")
        assert shown.count() == n
        assert set(rows(shown.collect())) <= set(rows(stored.select(shown.columns).collect()))
        if table == "raw_listings":
            assert shown.columns == stored.columns
