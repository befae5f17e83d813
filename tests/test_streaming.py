"""Streaming jobs end with the same result as their batch forms, whatever the batch sizes and order."""

from datetime import datetime, timedelta, timezone

import pytest
from shelfspark.operators import curate, pages, reports
from shelfspark.schemas import PAGES_SCHEMA, RAW_SCHEMA
from shelfspark.streaming import extract, summaries
from shelfspark.streaming.sources import table_stream

NO_STAMP = [c for c in curate.CURATED_COLUMNS if c != "processed_at"]


def land_chunks(df, folder, n):
    """Write ``df`` as ``n`` separate Parquet appends, so a stream sees several files."""
    parts = df.randomSplit([1.0] * n, seed=3)
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/raw_listings.parquet")


def test_stream_band_summary_equals_batch(spark, raw, scratch):
    src = f"{scratch}/raw_listings.parquet"
    land_chunks(raw, src, 4)
    summaries.run_band_summary(table_stream(spark, scratch, "raw_listings", RAW_SCHEMA, 1), f"{scratch}/r", f"{scratch}/ck")
    got = [tuple(r) for r in summaries.read_band_summary(spark, f"{scratch}/r").collect()]
    want = [tuple(r) for r in reports.band_summary(curate.curate_frame(raw)).collect()]
    assert got == want


def test_stream_quality_equals_batch(spark, raw, scratch):
    land_chunks(raw, f"{scratch}/raw_listings.parquet", 3)
    summaries.run_quality_report(table_stream(spark, scratch, "raw_listings", RAW_SCHEMA, 1), f"{scratch}/r", f"{scratch}/ck")
    got = tuple(summaries.read_quality_report(spark, f"{scratch}/r").first())
    want = tuple(reports.quality_report(curate.derived_before_validation(raw)).first())
    assert got == want


def scrape_rows(day_offsets):
    base = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)
    rows = []
    for i, d in enumerate(day_offsets):
        t = base + timedelta(days=d)
        rows.append(("T", "£5.00" if i % 3 else "£0.00", 4, "In stock", f"u{i}", 1, t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), "2024", "07", "01"))
    return rows


def test_daily_scrapes_counts_late_rows_in_any_order(spark, scratch):
    early, late = scrape_rows([0, 5, 20, 20]), scrape_rows([1, 25, 29, 3])
    results = []
    for order, name in [((early, late), "a"), ((late, early), "b")]:
        src = f"{scratch}/{name}/raw_listings.parquet"
        for chunk in order:
            spark.createDataFrame(chunk, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(src)
            summaries.run_daily_scrapes(
                table_stream(spark, f"{scratch}/{name}", "raw_listings", RAW_SCHEMA), f"{scratch}/{name}/r", f"{scratch}/{name}/ck"
            )
        results.append(sorted(map(tuple, summaries.read_daily_scrapes(spark, f"{scratch}/{name}/r").collect())))
    assert results[0] == results[1]
    assert sum(r[1] for r in results[0]) == 8


def test_daily_scrapes_drops_rows_beyond_allowance(spark, scratch):
    src = f"{scratch}/raw_listings.parquet"
    for offsets in ([100], [0]):
        spark.createDataFrame(scrape_rows(offsets), RAW_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        summaries.run_daily_scrapes(table_stream(spark, scratch, "raw_listings", RAW_SCHEMA), f"{scratch}/r", f"{scratch}/ck")
    got = summaries.read_daily_scrapes(spark, f"{scratch}/r").collect()
    assert [r.n_rows for r in got] == [1]


CARD = '<article class="product_pod"><h3><a href="x_{n}" title="{t}"></a></h3></article>'


def test_extract_stream_later_fetch_replaces_cards(spark, scratch):
    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    first = [(1, 1, 1, "b/page-1.html", 200, t0, CARD.format(n=1, t="old") * 2), (2, 1, 2, "b/page-2.html", 200, t0, CARD.format(n=2, t="p2"))]
    later = [(3, 1, 1, "b/page-1.html", 200, t0 + timedelta(hours=1), CARD.format(n=9, t="new")), (4, 1, 2, "b/page-2.html", 200, t0 - timedelta(hours=1), CARD.format(n=3, t="older"))]
    src = f"{scratch}/catalogue_pages.parquet"
    out, ck = f"{scratch}/logs", f"{scratch}/ck"
    spark.createDataFrame(first, PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    extract.run_extract_stream(table_stream(spark, scratch, "catalogue_pages", PAGES_SCHEMA), out, ck)
    assert sorted(r.title for r in extract.read_extracted(spark, out).collect()) == ["old", "old", "p2"]
    spark.createDataFrame(later, PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    extract.run_extract_stream(table_stream(spark, scratch, "catalogue_pages", PAGES_SCHEMA), out, ck)
    got = sorted((r.page, r.card_no, r.title) for r in extract.read_extracted(spark, out).collect())
    assert got == [(1, 1, "new"), (2, 1, "p2")]
    batch = pages.extract_listings(spark.createDataFrame(first + later, PAGES_SCHEMA))
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, extract.read_extracted(spark, out).collect()))
