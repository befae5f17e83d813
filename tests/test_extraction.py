"""Product-card extraction from HTML pages, and the page walk that decides which pages are kept."""

import html as html_lib
from datetime import datetime, timezone

import pytest

from shelfspark.functions.html import PRODUCT_CARD, PRODUCT_FIELDS, Field, extract_cards, parse_selector
from shelfspark.operators import pages
from shelfspark.schemas import PAGES_SCHEMA

B = "https://shop.example/catalogue"

CARD = """<article class="product_pod">
  <a href="ignored.html"><img src="x.jpg"></a>
  <p class="star-rating Three"><i></i></p>
  <h3><a href="../../salt_1/index.html" title="Salt &amp; Stone">Salt &amp; ...</a></h3>
  <div>
    <p class="price_color"> &pound;51.77 </p>
    <p class="instock availability"><i></i>
      In stock
    </p>
  </div>
</article>"""

T0 = datetime(2024, 3, 1, 8, 0, tzinfo=timezone.utc)


def page_rows(spark, bodies, crawl_id=1, status=200):
    rows = [
        (i + 1, crawl_id, i + 1, f"{B}/page-{i + 1}.html", status, T0, body) for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def extract(spark, bodies):
    df = pages.extract_listings(page_rows(spark, bodies), B)
    return [tuple(r)[2:] for r in df.orderBy("page", "card_no").collect()]


def test_full_card(spark):
    assert extract(spark, [CARD]) == [(1, "Salt & Stone", "£51.77", 3, "In stock", f"{B}/salt_1/index.html")]


VARIATIONS = [
    ('<article class="product_pod"></article>', [("Unknown", "£0.00", 0, "Unknown", f"{B}/")]),
    ("<div>no cards</div>", []),
    ('<!-- <article class="product_pod"><h3><a title="x" href="y"></a></h3></article> -->', []),
    ("<script>var t = '<article class=\"product_pod\"></article></p>';</script>", []),
    (
        '<article class="product_pod"><h3><span><a title="deep" href="x"></a></span></h3></article>',
        [("Unknown", "£0.00", 0, "Unknown", f"{B}/")],
    ),
    ('<article class="product_pod"><p class="star-rating Six"></p></article>', [("Unknown", "£0.00", 0, "Unknown", f"{B}/")]),
    ('<article class="product_pod"><p class="star-rating three"></p></article>', [("Unknown", "£0.00", 0, "Unknown", f"{B}/")]),
    ('<article class="product_pod"><p class="Three star-rating"></p></article>', [("Unknown", "£0.00", 0, "Unknown", f"{B}/")]),
    ('<article class="product_pod"><p class="star-rating"></p></article>', [("Unknown", "£0.00", 0, "Unknown", f"{B}/")]),
    (
        '<article class="product_pod"><p class="price_color">£1.00</p><p class="price_color">£2.00</p></article>',
        [("Unknown", "£1.00", 0, "Unknown", f"{B}/")],
    ),
    ('<article class="product_pod"><p class="price_color">  </p></article>', [("Unknown", "", 0, "Unknown", f"{B}/")]),
    ('<article class="product_pod"><h3><a href=".hidden/x" title="t"></a></h3></article>', [("t", "£0.00", 0, "Unknown", f"{B}/hidden/x")]),
    (
        '<article class="product_pod"><h3><a href="https://o.example/x" title="t"></a></h3></article>',
        [("t", "£0.00", 0, "Unknown", f"{B}/https://o.example/x")],
    ),
    ('<article class="product_pod"><h3><a href="x">no title</a></h3></article>', [("Unknown", "£0.00", 0, "Unknown", f"{B}/x")]),
    ('<article class="product_pod"><h3><a title="only title"></a></h3></article>', [("only title", "£0.00", 0, "Unknown", f"{B}/")]),
    (
        '<ul><li><article class="product_pod"><p class="price_color">&#163;3<li><article class="product_pod">'
        '<p class="availability">Out <b>of</b> stock&nbsp;</p></ul>',
        [("Unknown", "£3", 0, "Unknown", f"{B}/"), ("Unknown", "£0.00", 0, "Out of stock", f"{B}/")],
    ),
    ('<article class="product_pod"><p class="price_color">Â£9.99</p></article>', [("Unknown", "Â£9.99", 0, "Unknown", f"{B}/")]),
]


@pytest.mark.parametrize("body,expected", VARIATIONS)
def test_card_variations(spark, body, expected):
    got = [r[1:] for r in extract(spark, [body])]
    assert got == expected


def test_nested_card_in_unclosed_paragraph():
    card = parse_selector(PRODUCT_CARD)
    fields = [Field.of(*f) for f in PRODUCT_FIELDS]
    got = extract_cards('<p class="price_color">x<article class="product_pod"><p class="price_color">£4', card, fields)
    assert got == [[None, None, "£4", None, None]]


def render(book):
    """One card for a record; an element is left out when its value is NULL."""
    title, price, rating, avail, slug = book
    words = {1: "One", 2: "Two", 3: "Three", 4: "Four", 5: "Five"}
    parts = ['<article class="product_pod">']
    if rating is not None:
        parts.append(f'<p class="star-rating {words.get(rating, "Zero")}"></p>')
    if title is not None:
        parts.append(f'<h3><a href="../../{slug}/index.html" title="{html_lib.escape(title)}">x</a></h3>')
    if price is not None:
        parts.append(f'<p class="price_color">{html_lib.escape(price)}</p>')
    if avail is not None:
        parts.append(f'<p class="instock availability">\n  {html_lib.escape(avail)}\n</p>')
    parts.append("</article>")
    return "".join(parts)


def test_render_then_extract_round_trip(spark):
    books = [
        (f"Book & Co #{k} ü 東", f"£{10 + k}.{k % 100:02d}", k % 6, ["In stock", "Out of stock"][k % 2], f"b_{k}")
        for k in range(1, 120)
    ]
    books[3] = (None, "£1.00", 2, "In stock", "b_4")
    books[7] = ("T", None, None, None, "b_8")
    per_page = [books[i:i + 20] for i in range(0, len(books), 20)]
    bodies = ["<html><body>" + "".join(render(b) for b in chunk) + "</body></html>" for chunk in per_page]
    df = pages.extract_listings(page_rows(spark, bodies).repartition(3), B)
    got = sorted((r.page, r.card_no, r.title, r.price_raw, r.rating, r.availability, r.detail_url) for r in df.collect())
    want = []
    for p, chunk in enumerate(per_page, start=1):
        for n, (title, price, rating, avail, slug) in enumerate(chunk, start=1):
            want.append(
                (
                    p,
                    n,
                    title if title is not None else "Unknown",
                    price if price is not None else "£0.00",
                    rating if rating in (1, 2, 3, 4, 5) else 0,
                    avail if avail is not None else "Unknown",
                    f"{B}/{slug}/index.html" if title is not None else f"{B}/",
                )
            )
    assert got == sorted(want)


def test_latest_fetch_wins(spark):
    t1 = datetime(2024, 3, 2, tzinfo=timezone.utc)
    rows = [
        (1, 1, 1, f"{B}/page-1.html", 200, T0, CARD),
        (2, 1, 1, f"{B}/page-1.html", 200, t1, '<article class="product_pod"></article>' * 2),
        (3, 1, 2, f"{B}/page-2.html", 200, t1, CARD),
        (4, 1, 2, f"{B}/page-2.html", 500, t1, None),
    ]
    df = pages.extract_listings(spark.createDataFrame(rows, PAGES_SCHEMA), B)
    got = sorted((r.page, r.card_no, r.title) for r in df.collect())
    assert got == [(1, 1, "Unknown"), (1, 2, "Unknown")]


CUTOFFS = [
    ([200, 200, 200], 2, [1, 2], "limit"),
    ([200, 200, 404, 200], 5, [1, 2], "not_found"),
    ([404, 200], 5, [], "not_found"),
    ([200, 404, 500], 5, [1], "not_found"),
    ([200, 500, 404], 5, [], "failed"),
    ([200, 200], 5, [1, 2], "missing"),
]


@pytest.mark.parametrize("statuses,limit,kept,outcome", CUTOFFS)
def test_crawl_cutoff(spark, statuses, limit, kept, outcome):
    rows = [
        (i + 1, 7, i + 1, f"{B}/page-{i + 1}.html", s, T0, CARD if s == 200 else None) for i, s in enumerate(statuses)
    ]
    df = spark.createDataFrame(rows, PAGES_SCHEMA)
    assert sorted(r.page for r in pages.crawl_cutoff(df, limit).collect()) == kept
    o = pages.crawl_outcomes(df, limit).first()
    assert o.outcome == outcome
    assert o.pages_kept == len(kept)
    assert o.n_cards == len(kept)
    if outcome == "failed":
        f = pages.failed_crawls(df, limit).first()
        assert (f.page, f.status) == (2, 500)


def test_missing_page_stops_walk(spark):
    rows = [(i, 3, p, f"{B}/page-{p}.html", 200, T0, CARD) for i, p in enumerate([1, 2, 4], start=1)]
    df = spark.createDataFrame(rows, PAGES_SCHEMA)
    assert sorted(r.page for r in pages.crawl_cutoff(df, 5).collect()) == [1, 2]
    counts = {(r.page, r.n_cards) for r in pages.page_counts(df, 5).collect()}
    assert counts == {(1, 1), (2, 1), (None, 2)}


def test_ingest_fails_before_writing(spark, scratch):
    from shelfspark.operators.pages import CrawlFailed
    from shelfspark.plans.ingest import ingest_catalogue

    rows = [(1, 9, 1, f"{B}/page-1.html", 200, T0, CARD), (2, 9, 2, f"{B}/page-2.html", 503, T0, None)]
    df = spark.createDataFrame(rows, PAGES_SCHEMA)
    with pytest.raises(CrawlFailed):
        ingest_catalogue(df, f"{scratch}/raw", crawl_id=9)
    import os

    assert not os.path.exists(f"{scratch}/raw")


def test_custom_selectors(spark):
    body = "<article><h1> Hello </h1><a href='/a'>x</a></article><article><h1>Two</h1></article>"
    df = spark.createDataFrame([(5, body)], "page_id bigint, html string")
    got = [tuple(r) for r in pages.extract_with_selectors(df, "article", [("h", "h1", "text"), ("link", "a", "@href")]).collect()]
    assert got == [(5, 1, "Hello", "/a"), (5, 2, "Two", None)]


def test_pages_stored_as_files(spark, scratch):
    import os

    from shelfspark.sources.pages import read_page_files

    os.makedirs(f"{scratch}/site", exist_ok=True)
    for n, body in [(1, CARD * 2), (2, CARD), (3, "<html>none</html>")]:
        with open(f"{scratch}/site/page-{n}.html", "w", encoding="utf-8") as h:
            h.write(body)
    with open(f"{scratch}/site/index.html", "w", encoding="utf-8") as h:
        h.write(CARD)
    fetched = read_page_files(spark, f"{scratch}/site", crawl_id=5)
    assert sorted(r.page for r in fetched.collect()) == [1, 2, 3]
    got = sorted((r.crawl_id, r.page, r.card_no, r.title) for r in pages.extract_listings(fetched, B).collect())
    assert got == [(5, 1, 1, "Salt & Stone"), (5, 1, 2, "Salt & Stone"), (5, 2, 1, "Salt & Stone")]


def test_ingest_passes_over_missing_pages(spark, scratch):
    from shelfspark.operators.pages import CrawlFailed
    from shelfspark.plans.ingest import crawl_records

    rows = [(1, 9, 1, f"{B}/page-1.html", 200, T0, CARD), (2, 9, 3, f"{B}/page-3.html", 500, T0, None)]
    rows += [(3, 8, 1, f"{B}/page-1.html", 200, T0, CARD), (4, 8, 3, f"{B}/page-3.html", 200, T0, CARD), (5, 8, 4, f"{B}/page-4.html", 404, T0, None)]
    df = spark.createDataFrame(rows, PAGES_SCHEMA)
    with pytest.raises(CrawlFailed):
        crawl_records(df, 9)
    assert sorted(r.page for r in crawl_records(df, 8).collect()) == [1, 3]
    assert sorted((r.crawl_id, r.page) for r in crawl_records(df).collect()) == [(8, 1), (8, 3)]
    assert sorted((r.crawl_id, r.page) for r in crawl_records(df, stop_at_gap=True).collect()) == [(8, 1), (9, 1)]


def test_workflow_runs_again_and_stops_at_a_failed_crawl(spark, scratch):
    from shelfspark.operators.pages import CrawlFailed
    from shelfspark.plans.workflow import run_catalogue_workflow

    rows = [(1, 8, 1, f"{B}/page-1.html", 200, T0, CARD * 2), (2, 8, 2, f"{B}/page-2.html", 404, T0, None)]
    rows += [(3, 9, 1, f"{B}/page-1.html", 200, T0, CARD), (4, 9, 2, f"{B}/page-2.html", 500, T0, None)]
    df = spark.createDataFrame(rows, PAGES_SCHEMA)

    def run(crawl_id):
        return run_catalogue_workflow(spark, df, crawl_id, f"{scratch}/raw", f"{scratch}/curated", f"{scratch}/checkpoint", database="workflow_test")

    first = run(8).collect()
    assert [(r.title, r.source_page) for r in first] == [("Salt & Stone", 1)] * 2
    with pytest.raises(CrawlFailed):
        run(9)
    assert spark.table("workflow_test.curated_books").count() == 2
    assert run(8).count() == 4
