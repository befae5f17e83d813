"""Physical plans: pruning, pushdown, top-k without a full sort, no Python in curation, no HTML in shuffles."""

import re

import pytest

from shelfspark import tables
from shelfspark.operators import curate, pages, profiles, reports


def plan(df):
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def sections(text):
    """Formatted-plan node sections: (header, body)."""
    parts = re.split(r"\n(?=\(\d+\) )", text)
    return [(p.splitlines()[0], p) for p in parts if re.match(r"\(\d+\) ", p)]


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_curate_has_no_python_and_is_codegen(spark, root):
    text = plan(curate.curate_frame(tables.raw_listings(spark, root)))
    assert "Python" not in text and "ArrowEval" not in text and "MapInArrow" not in text
    executed = curate.curate_frame(tables.raw_listings(spark, root))._jdf.queryExecution().executedPlan().toString()
    assert "*(1)" in executed


def test_scan_reads_only_needed_columns(spark, root):
    text = plan(reports.band_summary(tables.curated_books(spark, root)))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert schema == "struct<price_gbp:double,in_stock:boolean,rating_band:string>"


def test_filters_reach_the_scan(spark, root):
    text = plan(reports.top_affordable(tables.curated_books(spark, root)))
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", text).group(1)
    assert "EqualTo(in_stock,true)" in pushed and "LessThan(price_gbp,20.0)" in pushed


@pytest.mark.parametrize("query", [reports.preview_curated, reports.top_affordable, reports.best_value, reports.cheapest_in_band])
def test_top_k_without_full_sort(spark, root, query):
    text = plan(query(tables.curated_books(spark, root)))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text


def test_top_k_per_band_limits_before_the_shuffle(spark, root):
    text = plan(reports.cheapest_per_band(tables.curated_books(spark, root)))
    assert "WindowGroupLimit" in text
    order = [h for h, _ in sections(text)]
    first_limit = min(i for i, h in enumerate(order) if "WindowGroupLimit" in h)
    first_exchange = min(i for i, h in enumerate(order) if "Exchange" in h)
    assert first_limit < first_exchange


def test_counts_combine_map_side(spark, root):
    text = plan(profiles.hot_books(tables.raw_listings(spark, root)))
    assert "partial_count" in text


def html_exchanges(df):
    out = []
    for header, body in sections(plan(df)):
        if "Exchange" in header and "Broadcast" not in header:
            inputs = re.search(r"Input \[\d+\]: \[([^\]]*)\]", body)
            if inputs and re.search(r"\bhtml#", inputs.group(1)):
                out.append(body)
    return out


def test_html_is_only_spread_never_keyed(spark, root):
    fetches = tables.catalogue_pages(spark, root)
    for df in [pages.extract_listings(fetches), pages.page_counts(fetches), pages.crawl_outcomes(fetches)]:
        for body in html_exchanges(df):
            assert "RoundRobinPartitioning" in body


def test_html_is_not_shuffled_when_the_scan_is_wide(spark, root, scratch):
    cores = spark.sparkContext.defaultParallelism
    tables.catalogue_pages(spark, root).repartition(cores * 2).write.parquet(f"{scratch}/catalogue_pages.parquet")
    fetches = tables.catalogue_pages(spark, scratch)
    assert fetches.rdd.getNumPartitions() >= cores
    for df in [pages.extract_listings(fetches), pages.page_counts(fetches)]:
        assert html_exchanges(df) == []


def test_pages_reach_the_parser_in_small_groups_and_before_any_join(spark, root):
    fetches = tables.catalogue_pages(spark, root)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        for df in [pages.extract_listings(fetches).select("crawl_id", "page", "card_no"), pages.query_extract_with_custom_selectors(spark, root)]:
            text = plan(df)
            assert "BatchEvalPython" in text and "MapInArrow" not in text and "ArrowEval" not in text
            assert all("RoundRobinPartitioning" in body for body in html_exchanges(df))
    finally:
        spark.conf.set(key, before)


def test_landing_parses_pages_in_small_groups(spark, root):
    from shelfspark.plans.ingest import crawl_records

    text = plan(crawl_records(tables.catalogue_pages(spark, root), limit=10))
    assert "BatchEvalPython" in text and "MapInArrow" not in text
