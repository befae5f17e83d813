"""Card extraction over the stored fetch log against an independent tree-walking extractor."""

import os
from html.parser import HTMLParser

import pytest

from shelfspark import tables
from shelfspark.operators import pages

B = "https://bookshop.example/catalogue"
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def classes(self):
        return (self.attrs.get("class") or "").split()


class TreeBuilder(HTMLParser):
    """A plain element tree: an end tag closes up to its open element, nothing closes implicitly."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        d = {}
        for k, v in attrs:
            d.setdefault(k, v or "")
        n = Node(tag, d, self.cur)
        self.cur.children.append(n)
        if tag not in VOID:
            self.cur = n

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, d):
        self.cur.children.append(d)


def descendants(n):
    for c in n.children:
        if not isinstance(c, str):
            yield c
            yield from descendants(c)


def cards_of(doc):
    t = TreeBuilder()
    t.feed(doc)
    t.close()
    out = []
    for card in descendants(t.root):
        if card.tag != "article" or "product_pod" not in card.classes():
            continue
        first = {}
        for e in descendants(card):
            if e.tag == "a" and e.parent.tag == "h3":
                first.setdefault("link", e)
            for c in ("price_color", "star-rating", "availability"):
                if e.tag == "p" and c in e.classes():
                    first.setdefault(c, e)
        link = first.get("link")
        price = first.get("price_color")
        star = first.get("star-rating")
        avail = first.get("availability")
        tokens = star.attrs.get("class", "").split() if star else []
        out.append(
            (
                link.attrs.get("title", "Unknown") if link else "Unknown",
                price.text().strip() if price else "£0.00",
                WORDS.get(tokens[1], 0) if len(tokens) > 1 else 0,
                avail.text().strip() if avail else "Unknown",
                B + "/" + (link.attrs.get("href", "").lstrip("./") if link else ""),
            )
        )
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_listings_matches_tree_walk(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.exists(os.path.join(root, "catalogue_pages.parquet")):
        pytest.skip(f"no table at {root}")
    fetches = tables.catalogue_pages(spark, root)
    want = []
    for r in pages.scan_pages(fetches).where("status = 200 AND html IS NOT NULL").collect():
        for n, c in enumerate(cards_of(r.html), start=1):
            want.append((r.crawl_id, r.page, n) + c)
    got = [tuple(r) for r in pages.extract_listings(fetches).collect()]
    assert sorted(got) == sorted(want)
    assert len(got) > 0


@pytest.mark.parametrize("scale,limit", [("sf0.01", 5), ("odd", 5), ("sf0.01", 50), ("odd", 3)])
def test_page_walk_matches_brute_force(spark, data_dir, scale, limit):
    root = os.path.join(data_dir, scale)
    if not os.path.exists(os.path.join(root, "catalogue_pages.parquet")):
        pytest.skip(f"no table at {root}")
    fetches = tables.catalogue_pages(spark, root)
    docs = {(r.crawl_id, r.page): (r.status, r.html) for r in pages.scan_pages(fetches).collect()}
    crawls = sorted({c for c, _ in docs})
    outcomes, kept, counts = {}, set(), {}
    for c in crawls:
        stop, status, outcome = limit + 1, None, "limit"
        for p in range(1, limit + 1):
            if (c, p) not in docs:
                stop, outcome = p, "missing"
                break
            s = docs[(c, p)][0]
            if s >= 400:
                stop, status, outcome = p, s, "not_found" if s == 404 else "failed"
                break
        pages_kept = 0 if outcome == "failed" else stop - 1
        n = 0
        for p in range(1, pages_kept + 1):
            kept.add((c, p))
            s, h = docs[(c, p)]
            k = len(cards_of(h)) if s == 200 and h else 0
            counts[(c, p)] = k
            n += k
        if pages_kept:
            counts[(c, None)] = n
        outcomes[c] = (outcome, status, pages_kept, n)
    got = {r.crawl_id: (r.outcome, r.error_status, r.pages_kept, r.n_cards) for r in pages.crawl_outcomes(fetches, limit).collect()}
    assert got == outcomes
    assert {(r.crawl_id, r.page) for r in pages.crawl_cutoff(fetches, limit).collect()} == kept
    assert {(r.crawl_id, r.page): r.n_cards for r in pages.page_counts(fetches, limit).collect()} == counts
