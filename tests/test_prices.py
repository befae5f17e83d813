"""The price rule on individual texts."""

import pytest
from pyspark.sql import functions as F

from shelfspark.functions import parse_price

CASES = [
    ("£19.995", 20.0),
    ("£0.005", 0.01),
    ("£0.004", 0.0),
    ("£12,50", 1250.0),
    (" £1,234.50 ", 1234.5),
    ("Â£5", None),
    ("$9.99", None),
    ("-£5.00", -5.0),
    ("1e2", 100.0),
    ("£1 2.50", 12.5),
    ("£40.004", 40.0),
    ("£40.005", 40.01),
    ("", None),
    ("£\u00a053.53", None),  # a no-break space stays and spoils the number
    ("NaN", None),
    ("Infinity", None),
    ("-Infinity", None),
    ("£ 53.53\t", 53.53),
    ("12d", None),
    ("1_000", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_parse_price(spark, text, expected):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(parse_price(F.col("p")).alias("v")).first().v == expected
