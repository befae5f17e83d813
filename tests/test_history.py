"""Per-book history jobs against brute-force versions computed in plain Python."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from shelfspark.functions import scrape_time
from shelfspark.operators import history, profiles
from shelfspark.schemas import RAW_SCHEMA

HOT = "https://shop.example/catalogue/hot_0/index.html"


def make_rows(seed=7, n=1500):
    """Made-up scrapes: one book holds about a third of all rows, spread over days and repeated times."""
    rnd = random.Random(seed)
    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        url = HOT if rnd.random() < 0.33 else f"https://shop.example/catalogue/b_{rnd.randint(1, 40)}/index.html"
        t = base + timedelta(hours=rnd.randint(0, 24 * 20), seconds=rnd.choice([0, 0, 1]))
        up = t + timedelta(days=rnd.choice([0, 0, 0, 1, 3]))
        price = rnd.choice(["£10.00", "£10.00", "£12.50", "£9.99", "£0.00", None, "£1,000.00", "£12.505"])
        text = rnd.choice(
            [t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), t.strftime("%Y-%m-%dT%H:%M:%SZ"), t.strftime("%Y-%m-%d %H:%M:%S"), None, "junk"]
        )
        title = rnd.choice(["T", "T ", None, "Unknown"])
        rows.append(
            (title, price, rnd.choice([None, 1, 4, 5]), rnd.choice(["In stock", "Out of stock", None]),
             url if rnd.random() > 0.02 else None, 1, text, f"{up.year:04d}", f"{up.month:02d}", f"{up.day:02d}")
        )
    rows += rows[:50]
    return rows


def parse_time(text):
    import re

    m = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)(\.\d{1,6})?Z?", text or "")
    if not m:
        return None
    frac = int((m.group(7) or ".0")[1:].ljust(6, "0"))
    try:
        return datetime(*(int(m.group(i)) for i in range(1, 7)), frac, tzinfo=timezone.utc)
    except ValueError:
        return None


def parse_price(text):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    if text is None:
        return None
    cleaned = "".join(ch for ch in text if ch not in "£, \t\n\x0b\f\r")
    try:
        d = Decimal(cleaned)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return float(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def raw_rows():
    return make_rows()


@pytest.fixture(scope="module")
def raw(spark, raw_rows):
    return spark.createDataFrame(raw_rows, RAW_SCHEMA).repartition(5)


def brute_changes(rows):
    kept = []
    for r in rows:
        p, ts = parse_price(r[1]), parse_time(r[6])
        if p is not None and p > 0 and r[4] is not None and ts is not None:
            kept.append((r[4], ts, int(r[7] + r[8] + r[9]), p))
    out = []
    for url in {k[0] for k in kept}:
        seq = sorted(k for k in kept if k[0] == url)
        for a, b in zip(seq, seq[1:]):
            if a[3] != b[3]:
                out.append((url, b[1], a[3], b[3]))
    return sorted(out)


def test_price_changes_match_brute_force(raw, raw_rows):
    got = sorted((r.detail_url, r.changed_at.replace(tzinfo=timezone.utc) if r.changed_at.tzinfo is None else r.changed_at, r.old_price, r.new_price) for r in history.price_changes(raw).collect())
    assert got == brute_changes(raw_rows)
    assert any(g[0] == HOT for g in got)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_price_changes_independent_of_partition_count(raw, parts):
    a = sorted(map(tuple, history.price_changes(raw).collect()))
    assert sorted(map(tuple, history.price_changes(raw.repartition(parts)).collect())) == a


def test_latest_listing_matches_brute_force(raw, raw_rows):
    def nl(v):
        return (v is None, v if v is not None else "")

    def key(r):
        ts = parse_time(r[6])
        return (
            ts is None,
            -(ts.timestamp()) if ts else 0,
            -int(r[7] + r[8] + r[9]),
            nl(r[1]), nl(r[3]), nl(r[0]), nl(r[6]), (r[2] is None, r[2] or 0),
        )

    want = {}
    for url in {r[4] for r in raw_rows if r[4] is not None}:
        group = [r for r in raw_rows if r[4] == url]
        best = min(group, key=key)
        want[url] = (best[0], best[1], best[2], best[3], best[6], len(group))
    got = {r.detail_url: (r.title, r.price_raw, r.rating, r.availability, r.scraped_at, r.n_scrapes)
           for r in history.latest_listing_per_book(raw).collect()}
    assert got == want


def test_snapshot_merge_by_date_equals_one_pass(spark, raw, scratch):
    dates = sorted({(r.year, r.month, r.day) for r in raw.select("year", "month", "day").distinct().collect()})
    step = history.BookSnapshot(spark, f"{scratch}/stepwise")
    for d in dates[:5]:
        step.merge(raw, [d])
    step.merge(raw, [dates[2]])
    step.merge(raw)
    once = history.BookSnapshot(spark, f"{scratch}/once").merge(raw)
    assert sorted(map(tuple, step.read().collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    merged = step.merged_partitions().count()
    assert merged == len(dates)
    before = step.current_version()
    step.merge(raw)
    assert step.current_version() == before


def test_hot_books_share(raw, raw_rows):
    got = profiles.hot_books(raw).collect()
    assert got[0].detail_url == HOT
    n_hot = sum(1 for r in raw_rows if r[4] == HOT)
    assert got[0].n_rows == n_hot and abs(got[0].share - n_hot / len(raw_rows)) < 1e-12
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_approx_top_books_bounds(raw, raw_rows):
    n = len(raw_rows)
    exact = {}
    for r in raw_rows:
        if r[4] is not None:
            exact[r[4]] = exact.get(r[4], 0) + 1
    got = {r.detail_url: r.approx_rows for r in profiles.approx_top_books(raw).collect()}
    for url, c in exact.items():
        if c >= 0.01 * n:
            assert url in got
        if c < 0.005 * n:
            assert url not in got
    assert all(abs(got[u] - exact[u]) <= 0.001 * n for u in got)


def test_scrape_time_shapes(spark):
    df = spark.createDataFrame(
        [("2024-03-05T12:00:00.123456Z",), ("2024-03-05 12:00:00",), ("2024-03-05T12:00:00.5",), ("2024-02-30T00:00:00Z",), ("x",), (None,)],
        "s string",
    )
    got = [r.t for r in df.select(scrape_time(df.s).alias("t")).collect()]
    assert got[0] == datetime(2024, 3, 5, 12, 0, 0, 123456)
    assert got[1] == datetime(2024, 3, 5, 12, 0, 0)
    assert got[2] == datetime(2024, 3, 5, 12, 0, 0, 500000)
    assert got[3:] == [None, None, None]


def test_stock_changes_match_brute_force(raw, raw_rows):
    kept = []
    for r in raw_rows:
        p, ts = parse_price(r[1]), parse_time(r[6])
        if p is not None and p > 0 and r[4] is not None and ts is not None:
            kept.append((r[4], ts, int(r[7] + r[8] + r[9]), p, (r[3] or "").strip(" ") == "In stock"))
    want = []
    for url in {k[0] for k in kept}:
        seq = sorted(k for k in kept if k[0] == url)
        want += [(url, b[1], b[4]) for a, b in zip(seq, seq[1:]) if a[4] != b[4]]
    got = sorted(
        (r.detail_url, r.changed_at.replace(tzinfo=timezone.utc), r.in_stock) for r in history.stock_changes(raw).collect()
    )
    assert got == sorted(want)
    assert sorted(map(tuple, history.stock_changes(raw.repartition(5)).collect())) == sorted(map(tuple, history.stock_changes(raw).collect()))


def test_hot_book_within_one_hour_spans_partitions(spark):
    """Made-up scrapes of one book in one hour, many repeated: the change list still matches brute force."""
    rnd = random.Random(3)
    base = datetime(2024, 5, 1, 10, tzinfo=timezone.utc)
    rows = []
    for i in range(900):
        t = base + timedelta(seconds=rnd.randint(0, 3599), microseconds=rnd.choice([0, 5]))
        price = rnd.choice(["£10.00", "£11.00", "£10.00"])
        rows.append(("T", price, 4, "In stock", HOT, 1, t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), "2024", "05", "01"))
    rows += rows[:300]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = sorted(
        (r.detail_url, r.changed_at.replace(tzinfo=timezone.utc), r.old_price, r.new_price)
        for r in history.price_changes(raw.repartition(6)).collect()
    )
    assert got == brute_changes(rows)
