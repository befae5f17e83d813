"""Approximate queries stay within their stated error of the exact answer."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import reports


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def cur(request, spark, data_dir):
    path = os.path.join(data_dir, request.param, "curated_books.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no table at {path}")
    return spark.read.parquet(path)


def test_distinct_books_within_five_percent(cur):
    exact = {r.rating_band: r.n for r in cur.groupBy("rating_band").agg(F.countDistinct("detail_url").alias("n")).collect()}
    for r in reports.approx_distinct_books(cur).collect():
        e = exact[r.rating_band]
        assert abs(r.approx_books - e) <= (5 if e < 100 else 0.05 * e)


def test_quantiles_within_one_percent_of_rank(cur):
    finite = cur.where(~F.isnan("price_gbp") & (F.abs("price_gbp") != float("inf")))
    groups = {}
    for r in finite.select("rating", "price_gbp").collect():
        groups.setdefault(r.rating, []).append(r.price_gbp)
    for r in reports.approx_price_quantiles(cur).collect():
        prices = sorted(groups[r.rating])
        n = len(prices)
        assert r.n_prices == n
        for q, got in [(0.5, r.p50_price), (0.9, r.p90_price)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_price_outliers_against_exact_medians(cur):
    import statistics

    groups = {}
    rows = cur.where(F.col("detail_url").isNotNull() & ~F.isnan("price_gbp") & (F.abs("price_gbp") != float("inf")))
    for r in rows.select("detail_url", "price_gbp").collect():
        groups.setdefault(r.detail_url, []).append(r.price_gbp)
    got = reports.price_outliers(cur).collect()
    for r in got:
        prices = sorted(groups[r.detail_url])
        assert len(prices) >= 3
        assert r.median_price in prices
        assert r.price_gbp >= 10 * r.median_price or r.price_gbp <= r.median_price / 10
    flagged_books = {r.detail_url for r in got}
    for url, prices in groups.items():
        if len(prices) < 3:
            continue
        med = statistics.median_low(sorted(prices))
        clear = [p for p in prices if med > 0 and (p >= 20 * med or p <= med / 20)]
        if clear:
            assert url in flagged_books
