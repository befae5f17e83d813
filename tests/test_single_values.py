"""Values that once broke a whole query or were read by different rules in different places."""

import pytest
from pyspark.sql import functions as F

from shelfspark.functions.json_lines import is_json_object
from shelfspark.functions.prices import parse_price
from shelfspark.functions.times import scrape_time
from shelfspark.operators import history, reports
from shelfspark.sources import export

# Made-up lines: some are deliberately not one JSON object.
LINES = {
    '{"title": "a"}': True,
    ' {"title": "a", "title": "b"} ': True,
    "{}": True,
    "[]": False,
    '[{"title": "a"}]': False,
    '[{"title": "a"}, {"title": "b"}]': False,
    '{"title": "a"} junk': False,
    '{"title": "a"},{"title": "b"}': False,
    '{"title": "a"': False,
    "{'title': 'a'}": False,
    '"text"': False,
    "3": False,
}


def test_json_object_rule(spark):
    rows = spark.createDataFrame([(line,) for line in LINES], "line string").select("line", is_json_object(F.col("line")).alias("found"))
    assert {r.line: r.found for r in rows.collect()} == LINES


@pytest.mark.parametrize(("text", "price"), [("£19.99499999999999", 19.99), ("19.995", 20.0), ("-0.0050001", -0.01), ("1e2", 100.0), ("1.005", 1.01), ("9" * 30 + ".995", 1e30)])
def test_price_is_rounded_once(spark, text, price):
    assert spark.createDataFrame([(text,)], "t string").select(parse_price(F.col("t"))).first()[0] == price


def test_scrape_time_with_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2024-03-05T12:00:00Z\n",), ("2024-03-05T12:00:00\n",), ("2024-03-05T12:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(scrape_time(F.col("t"))).collect()] == [True, True, False]


@pytest.mark.parametrize("pairs", [[], [(3, 1.0)], [(3, 1.0), (3, 2.0)], [(1, 2.0), (3, 2.0)]])
def test_correlation_without_variance_is_null(spark, pairs):
    found = reports.price_rating_correlation(spark.createDataFrame(pairs, "rating int, price_gbp double")).first()
    assert (found.n_pairs, found.pearson_r) == (len(pairs), None)


def test_value_score_of_a_huge_price(spark):
    rows = spark.createDataFrame([(5, 1e25), (5, 2.0)], "rating int, price double")
    assert [r[0] for r in rows.select(reports.value_score(F.col("rating"), F.col("price"))).collect()] == [0.0, 2.5]


def test_changes_do_not_depend_on_exchange_reuse(spark, data_dir):
    listings = spark.read.parquet(f"{data_dir}/sf0.01/raw_listings.parquet")
    with_reuse = sorted(map(tuple, history.price_changes(listings).collect()))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(map(tuple, history.price_changes(listings).collect())) == with_reuse
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_export_keeps_spaces_and_empty_text(spark, scratch):
    rows = [(" In stock ", 1), ("", 2), (None, 3), ('a "b", c\nd', 4)]
    result = spark.createDataFrame(rows, "t string, n int")
    export.export_result(result, f"{scratch}/out")
    assert sorted(map(tuple, export.read_export(spark, f"{scratch}/out", result.schema).collect()), key=lambda r: r[1]) == rows
