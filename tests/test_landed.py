"""Line-level checks of landed files against a brute-force reading with Python's json module."""

import json
import os

import pytest

from shelfspark.operators import landed
from shelfspark.schemas import LANDED_LINES_SCHEMA, RECORD_FIELDS


def brute_report(rows):
    files = {}
    for f, _, line in rows:
        d = files.setdefault(f, {"n": 0, "broken": 0, "drift": 0, "extra": set(), "missing": set()})
        if not line.strip():
            continue
        d["n"] += 1
        try:
            v = json.loads(line)
        except ValueError:
            v = None
        if not isinstance(v, dict):
            d["broken"] += 1
            continue
        if isinstance(v.get("rating"), str) or isinstance(v.get("page"), str):
            d["drift"] += 1
        d["extra"] |= set(v) - set(RECORD_FIELDS)
        d["missing"] |= set(RECORD_FIELDS) - set(v)
    return {
        f: (d["n"], d["broken"], d["drift"], sorted(d["extra"]), sorted(d["missing"])) for f, d in files.items()
    }


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def lines(request, spark, data_dir):
    path = os.path.join(data_dir, request.param, "landed_lines.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no table at {path}")
    return spark.read.parquet(path)


def test_schema_drift_report_matches_brute_force(lines):
    rows = [tuple(r) for r in lines.select("source_file", "line_no", "line").collect()]
    got = {
        r.source_file: (r.n_lines, r.n_broken, r.n_drift, list(r.extra_keys), list(r.missing_keys))
        for r in landed.schema_drift_report(lines).collect()
    }
    assert got == brute_report(rows)


def test_broken_lines_match_brute_force(lines):
    rows = [tuple(r) for r in lines.select("source_file", "line_no", "line").collect()]

    def broken(line):
        try:
            return not isinstance(json.loads(line), dict)
        except ValueError:
            return True

    want = sorted((f, n, ln) for f, n, ln in rows if ln.strip() and broken(ln))
    assert sorted(map(tuple, landed.broken_lines(lines).collect())) == want


def test_made_up_lines(spark):
    rows = [
        ("a.json", 1, '{"title": "A", "rating": "4", "page": 1, "Price_Raw": "x", "stock_count": null}'),
        ("a.json", 2, "   "),
        ("a.json", 3, '[1, 2]'),
        ("a.json", 4, '{"title": "trunc'),
        ("a.json", 5, '"just text"'),
        ("b.json", 1, '{"title": "B", "price_raw": "£1", "rating": 4, "availability": "x", "detail_url": "u", "page": 2, "scraped_at": "t"}'),
        ("c.json", 1, '{"title": "B", "price_raw": "£1", "rating": 4, "availability": "x", "detail_url": "u", "page": 2, "scraped_at": "t"}'),
        ("d.json", 1, "line two"),
        ("d.json", 2, "line one"),
        ("e.json", 1, "line one"),
        ("e.json", 2, "line two"),
        ("f.json", 1, " \t"),
    ]
    df = spark.createDataFrame(rows, LANDED_LINES_SCHEMA)
    report = {r.source_file: tuple(r)[1:] for r in landed.schema_drift_report(df).collect()}
    assert report["a.json"] == (4, 3, 1, ["Price_Raw", "stock_count"], ["availability", "detail_url", "price_raw", "scraped_at"])
    assert report["b.json"] == (1, 0, 0, [], [])
    assert report["f.json"] == (0, 0, 0, [], [])
    dups = sorted(map(tuple, landed.landed_duplicate_files(df).collect()))
    assert dups == [("b.json", "c.json", 1), ("c.json", "b.json", 1)]
    broken = sorted((r.source_file, r.line_no) for r in landed.broken_lines(df).collect())
    assert broken == [("a.json", 3), ("a.json", 4), ("a.json", 5), ("d.json", 1), ("d.json", 2), ("e.json", 1), ("e.json", 2)]
