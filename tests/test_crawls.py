"""Crawls compared pair by pair, and the landing of all crawls at once."""

from datetime import datetime, timedelta

import pytest

from helpers import bag
from shelfspark.operators import crawls
from shelfspark.operators.pages import card_fields, query_listings_in_sql, raw_cards
from shelfspark.plans.workflow import STAGES, StageFailed, launch_catalogue_workflow
from shelfspark.schemas import PAGES_SCHEMA
from shelfspark.tables import catalogue_pages

START = datetime(2024, 5, 1, 23, 0)
BASE = "https://bookshop.example/catalogue"


def html(books):
    return "".join(f'<article class="product_pod"><h3><a title="{b}" href="{b}">{b}</a></h3><p class="price_color">£9.50</p></article>' for b in books)


def fetch_log(spark, log):
    """``log`` maps a crawl to (start, books or error status of page 1, 2, ...); made up for these tests."""
    rows, n = [], 0
    for crawl, (start, pages) in log.items():
        for page, content in enumerate(pages, start=1):
            if content is None:
                continue
            n += 1
            status, text = (content, None) if isinstance(content, int) else (200, html(content))
            rows.append((n, crawl, page, f"{BASE}/page-{page}.html", status, start + timedelta(seconds=page), text))
    return spark.createDataFrame(rows, PAGES_SCHEMA)


@pytest.fixture()
def log(spark):
    day = timedelta(days=1)
    return fetch_log(spark, {
        1: (START, [["a", "b"], ["c", "a"], 404]),
        2: (START + day, [["a"], 500]),  # failed
        3: (START + 2 * day, [["a", "d"], None, ["x"], 404]),  # a page is missing
        7: (START + 3 * day, [["c", ""], ["e"], 404, ["y"]]),
        5: (START + 3 * day, [["b", "c"], 404]),  # as early as crawl 7, with a lower id
        9: (START + 9 * day, [404]),
        8: (START + 10 * day, [["e", "c"], 404]),
    })


def test_changes_between_complete_crawls(log):
    found = bag((r.previous_crawl_id, r.crawl_id, r.change, r.detail_url.removeprefix(f"{BASE}/")) for r in crawls.catalogue_changes(log).collect())
    assert found == bag([(1, 5, "removed", "a"), (5, 7, "removed", "b"), (5, 7, "added", "e")])
    assert crawls.catalogue_changes(log.limit(0)).collect() == []


def test_workflow_reports_every_stage(spark, log, scratch):
    report = launch_catalogue_workflow(spark, log, f"{scratch}/all", database="flow_all")
    assert report == [(k, stage, "done", 14) for k, stage in enumerate(STAGES, 1)]
    assert spark.table("flow_all.curated_books").count() == 14
    with pytest.raises(StageFailed) as failed:
        launch_catalogue_workflow(spark, log, f"{scratch}/one", 2, database="flow_one")
    assert [r[2:] for r in failed.value.report] == [("failed", None), ("skipped", None), ("skipped", None), ("skipped", None)]
    assert bag(spark.read.parquet(f"{scratch}/one/workflow_runs").select("step", "outcome").collect())[0] == (1, "failed")
    empty = launch_catalogue_workflow(spark, log.limit(0), f"{scratch}/none", database="flow_none")
    assert [r[2:] for r in empty] == [("done", 0)] * 4


def test_cards_in_sql_equal_the_extracted_ones(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    want = card_fields(raw_cards(catalogue_pages(spark, root)))
    assert bag(query_listings_in_sql(spark, root).collect()) == bag(want.collect())
    odd = spark.sql("SELECT c.* FROM VALUES (NULL), (''), ('<p>x</p>') t(h), LATERAL product_cards(h, 'b') c")
    assert odd.collect() == []
