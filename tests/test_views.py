"""SQL over the registered views gives the DataFrame queries' answers."""

from shelfspark import tables
from shelfspark.operators import curate, reports
from shelfspark.views import register_views


def test_sql_over_views(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    names = register_views(spark, root)
    assert "curated_listings" in names
    got = {
        r.rating_band: r.n
        for r in spark.sql("SELECT rating_band, count(*) AS n FROM curated_listings GROUP BY rating_band").collect()
    }
    want = {r.rating_band: r.total_books for r in reports.band_summary(curate.curate_frame(tables.raw_listings(spark, root))).collect()}
    assert got == want
    top = spark.sql(
        "SELECT title, price_gbp FROM curated_books WHERE rating_band = 'high' ORDER BY price_gbp LIMIT 3"
    ).collect()
    assert len(top) == 3
    assert spark.sql("SELECT count(*) FROM extracted_listings").first()[0] > 0
