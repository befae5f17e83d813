"""Ranking, summary and data-quality queries over curated listings.

Every ordering is total: ties are broken by detail_url and then the remaining
output columns, NULLs last, and NaN or infinite prices sort as NULL.  Top-k
queries never sort the whole table (see ``ranking``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import sql_text as _q
from shelfspark import tables
from shelfspark.functions import band_order, finite_or_null, is_finite
from shelfspark.functions.labels import category_order
from shelfspark.operators.ranking import top_k, top_k_per_group
from shelfspark.schemas import RAW_SCHEMA


def _price_key() -> Column:
    return finite_or_null(F.col("price_gbp"))


def _count_where(cond: Column) -> Column:
    """Sum of 1/0 flags: NULL on empty input, unlike count_if."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def preview_raw(raw: DataFrame, n: int = 10) -> DataFrame:
    return raw.select([f.name for f in RAW_SCHEMA.fields]).limit(n)


def preview_curated(cur: DataFrame, k: int = 20) -> DataFrame:
    order = [
        F.col("rating").desc_nulls_last(),
        _price_key().asc_nulls_last(),
        F.col("detail_url").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("scraped_at").asc_nulls_last(),
    ]
    return top_k(cur, order, k, ["title", "price_gbp", "rating", "rating_band", "in_stock", "scraped_at"])


def top_affordable(cur: DataFrame, k: int = 10, below: float = 20.0) -> DataFrame:
    rows = cur.where(F.col("in_stock") & (F.col("price_gbp") < below))
    order = [
        F.col("rating").desc_nulls_last(),
        F.col("price_gbp").asc_nulls_last(),
        F.col("detail_url").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]
    return top_k(rows, order, k, ["title", "price_gbp", "rating", "rating_band"])


def price_by_rating(cur: DataFrame) -> DataFrame:
    p = _price_key()
    return (
        cur.groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("book_count"),
            F.round(F.avg(p), 2).alias("avg_price_gbp"),
            F.round(F.min(p), 2).alias("min_price_gbp"),
            F.round(F.max(p), 2).alias("max_price_gbp"),
        )
        .orderBy(F.col("rating").desc_nulls_last())
    )


def band_summary(cur: DataFrame) -> DataFrame:
    return (
        cur.groupBy("rating_band")
        .agg(
            F.count(F.lit(1)).alias("total_books"),
            F.round(F.avg(_price_key()), 2).alias("avg_price"),
            F.count_if(F.col("in_stock")).alias("in_stock_count"),
        )
        .orderBy(band_order(F.col("rating_band")), F.col("rating_band"))
    )


def value_score(rating: Column, price: Column) -> Column:
    """rating / price rounded half up to 3 places, on exact decimals; prices too large for them use doubles."""
    exact = F.try_divide(rating.cast("decimal(10,0)"), price.try_cast("decimal(30,10)"))
    return F.coalesce(F.round(exact, 3).cast("double"), F.round(F.try_divide(rating.cast("double"), price), 3))


def best_value(cur: DataFrame, k: int = 15) -> DataFrame:
    p = F.col("price_gbp")
    rows = cur.where(F.col("in_stock") & is_finite(p) & (p > 0)).withColumn(
        "value_score", value_score(F.col("rating"), p)
    )
    order = [
        F.col("value_score").desc_nulls_last(),
        p.asc_nulls_last(),
        F.col("detail_url").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]
    return top_k(rows, order, k, ["title", "price_gbp", "rating", "value_score"])


def quality_report(df: DataFrame) -> DataFrame:
    """Totals, NULL titles, prices and ratings, and prices at or below zero; one row."""
    p = F.col("price_gbp")
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_where(F.col("title").isNull()).alias("null_titles"),
        _count_where(p.isNull()).alias("null_prices"),
        _count_where(F.col("rating").isNull()).alias("null_ratings"),
        _count_where(p <= 0).alias("zero_prices"),
    )


def _cheapest_order() -> list[Column]:
    return [
        _price_key().asc_nulls_last(),
        F.col("detail_url").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("rating").asc_nulls_last(),
    ]


def cheapest_in_band(cur: DataFrame, band: str = "high", k: int = 10) -> DataFrame:
    """The k cheapest rows of one band; on a band-partitioned table the filter prunes partitions."""
    rows = cur.where(F.col("rating_band") == F.lit(band))
    return top_k(rows, _cheapest_order(), k, ["title", "price_gbp", "rating"])


def cheapest_per_band(cur: DataFrame, k: int = 10) -> DataFrame:
    return top_k_per_group(cur, "rating_band", _cheapest_order(), k, ["title", "price_gbp", "rating"])


def sample_curated(cur: DataFrame, n: int = 5) -> DataFrame:
    return cur.select("title", "price_gbp", "price_category", "rating", "rating_band", "in_stock").limit(n)


def price_category_counts(cur: DataFrame) -> DataFrame:
    return (
        cur.groupBy("price_category")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("in_stock")).alias("n_in_stock"))
        .orderBy(category_order(F.col("price_category")), F.col("price_category"))
    )


def band_category_matrix(cur: DataFrame) -> DataFrame:
    return (
        cur.groupBy("rating_band", "price_category")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.round(F.avg(_price_key()), 2).alias("avg_price"))
        .orderBy(band_order(F.col("rating_band")), category_order(F.col("price_category")))
    )


def price_rating_correlation(cur: DataFrame) -> DataFrame:
    p = F.col("price_gbp")
    pairs = cur.where(F.col("rating").isNotNull() & is_finite(p)).select(
        F.col("rating").cast("double").alias("x"), p.alias("y")
    )
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("r"),
    )
    # Rounding can push a perfect correlation past 1; least and greatest would turn NULL into a number.
    clamped = F.when(F.col("r").isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("r"))))
    return agg.select("n_pairs", clamped.alias("pearson_r"))


def curated_run_counts(cur: DataFrame) -> DataFrame:
    return (
        cur.groupBy("processed_at")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("detail_url").alias("n_books"),
            F.count_if(F.col("in_stock")).alias("n_in_stock"),
        )
        .orderBy("processed_at")
    )


def reprocessed_books(cur: DataFrame) -> DataFrame:
    """Books seen in two or more runs.

    The distinct count is planned as an aggregation on (book, run) first, which
    collapses a heavily repeated book map-side before any shuffle.
    """
    return (
        cur.where(F.col("detail_url").isNotNull())
        .groupBy("detail_url")
        .agg(
            F.countDistinct("processed_at").alias("n_runs"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("processed_at").alias("first_run"),
            F.max("processed_at").alias("last_run"),
        )
        .where(F.col("n_runs") >= 2)
    )


def approx_distinct_books(cur: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per band: fixed-size state per group, mergeable map-side."""
    return cur.groupBy("rating_band").agg(F.approx_count_distinct("detail_url", rsd).alias("approx_books"))


def approx_price_quantiles(cur: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile per rating from mergeable quantile sketches (rank error 1/accuracy)."""
    p = F.col("price_gbp")
    q = F.percentile_approx(p, [0.5, 0.9], accuracy)
    return (
        cur.where(is_finite(p))
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
        .select("rating", "n_prices", F.col("q")[0].alias("p50_price"), F.col("q")[1].alias("p90_price"))
    )


def price_outliers(cur: DataFrame, factor: float = 10.0, min_prices: int = 3, accuracy: int = 1000) -> DataFrame:
    """Curated rows priced at least ``factor`` times, or at most 1/``factor`` of, their book's median price.

    Such rows are usually misread prices (a hundredfold value, a 0.01
    placeholder).  Per-book medians come from mergeable quantile sketches, so a
    book with a huge share of rows is summarised map-side; joining the rows back
    to one median per book is a shuffle join whose skewed partitions adaptive
    execution splits.  Books with fewer than ``min_prices`` finite prices are
    not judged.
    """
    p = F.col("price_gbp")
    medians = (
        cur.where(F.col("detail_url").isNotNull() & is_finite(p))
        .groupBy("detail_url")
        .agg(F.percentile_approx(p, 0.5, accuracy).alias("median_price"), F.count(F.lit(1)).alias("n_prices"))
        .where((F.col("n_prices") >= min_prices) & (F.col("median_price") > 0))
    )
    rows = cur.where(is_finite(p)).join(medians, "detail_url")
    ratio = p / F.col("median_price")
    return rows.where((ratio >= factor) | (ratio <= 1.0 / factor)).select(
        "detail_url", "title", "price_gbp", "median_price", F.round(ratio, 3).alias("ratio"), "processed_at"
    )


# Table-level queries.


def query_preview_raw(spark: SparkSession, root: str) -> DataFrame:
    return preview_raw(tables.raw_listings(spark, root))


def query_preview_curated(spark: SparkSession, root: str) -> DataFrame:
    return preview_curated(tables.curated_books(spark, root))


def query_top_affordable(spark: SparkSession, root: str) -> DataFrame:
    return top_affordable(tables.curated_books(spark, root))


def query_price_by_rating(spark: SparkSession, root: str) -> DataFrame:
    return price_by_rating(tables.curated_books(spark, root))


def query_band_summary(spark: SparkSession, root: str) -> DataFrame:
    return band_summary(tables.curated_books(spark, root))


def query_best_value(spark: SparkSession, root: str) -> DataFrame:
    return best_value(tables.curated_books(spark, root))


def query_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(tables.curated_books(spark, root))


def query_cheapest_in_band(spark: SparkSession, root: str, band: str = "high") -> DataFrame:
    return cheapest_in_band(tables.curated_books(spark, root), band)


def query_cheapest_per_band(spark: SparkSession, root: str) -> DataFrame:
    return cheapest_per_band(tables.curated_books(spark, root))


def query_sample_curated(spark: SparkSession, root: str) -> DataFrame:
    return sample_curated(tables.curated_books(spark, root))


def query_price_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return price_category_counts(tables.curated_books(spark, root))


def query_band_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    return band_category_matrix(tables.curated_books(spark, root))


def query_price_rating_correlation(spark: SparkSession, root: str) -> DataFrame:
    return price_rating_correlation(tables.curated_books(spark, root))


def query_curated_run_counts(spark: SparkSession, root: str) -> DataFrame:
    return curated_run_counts(tables.curated_books(spark, root))


def query_reprocessed_books(spark: SparkSession, root: str) -> DataFrame:
    return reprocessed_books(tables.curated_books(spark, root))


def query_approx_distinct_books(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_books(tables.curated_books(spark, root))


def query_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return price_outliers(tables.curated_books(spark, root))


def query_approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles(tables.curated_books(spark, root))


# Reference SQL (DuckDB dialect) stating what the queries above return.

_P = _q.finite("price_gbp")

PRICE_BY_RATING_SQL = (
    "SELECT rating, CAST(count(*) AS BIGINT) AS book_count, "
    f"{_q.round_half_up(f'avg({_P})', 2)} AS avg_price_gbp, "
    f"round(min({_P}), 2) AS min_price_gbp, round(max({_P}), 2) AS max_price_gbp "
    "FROM curated_books GROUP BY rating ORDER BY rating DESC NULLS LAST"
)

BAND_SUMMARY_SQL = (
    "SELECT rating_band, CAST(count(*) AS BIGINT) AS total_books, "
    f"{_q.round_half_up(f'avg({_P})', 2)} AS avg_price, "
    "CAST(count(*) FILTER (WHERE in_stock) AS BIGINT) AS in_stock_count "
    f"FROM curated_books GROUP BY rating_band ORDER BY {_q.band_rank('rating_band')}, rating_band"
)

_PENCE = "CAST(round(price_gbp * 100) AS BIGINT)"

BEST_VALUE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY value_score DESC NULLS LAST, price_gbp, detail_url NULLS LAST, "
    "title NULLS LAST) AS INTEGER) AS rank, title, price_gbp, rating, value_score FROM ("
    f"SELECT *, CAST((200000 * rating + {_PENCE}) // (2 * {_PENCE}) AS DOUBLE) / 1000 AS value_score "
    "FROM curated_books WHERE in_stock AND isfinite(price_gbp) AND price_gbp > 0) "
    "ORDER BY rank LIMIT 15"
)

PREVIEW_CURATED_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, "
    f"{_P} NULLS LAST, detail_url NULLS LAST, title NULLS LAST, scraped_at NULLS LAST) AS INTEGER) AS rank, "
    "title, price_gbp, rating, rating_band, in_stock, scraped_at FROM curated_books ORDER BY rank LIMIT 20"
)

TOP_AFFORDABLE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, price_gbp NULLS LAST, "
    "detail_url NULLS LAST, title NULLS LAST) AS INTEGER) AS rank, title, price_gbp, rating, rating_band "
    "FROM curated_books WHERE in_stock AND price_gbp < 20 ORDER BY rank LIMIT 10"
)

QUALITY_REPORT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(sum(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_titles, "
    "CAST(sum(CASE WHEN price_gbp IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_prices, "
    "CAST(sum(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ratings, "
    "CAST(sum(CASE WHEN price_gbp <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_prices FROM curated_books"
)

_CHEAPEST_ORDER = f"{_P} NULLS LAST, detail_url NULLS LAST, title NULLS LAST, rating NULLS LAST"

CHEAPEST_IN_BAND_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY {_CHEAPEST_ORDER}) AS INTEGER) AS rank, title, price_gbp, rating "
    "FROM curated_books WHERE rating_band = 'high' ORDER BY rank LIMIT 10"
)

CHEAPEST_PER_BAND_SQL = (
    "SELECT rating_band, rank, title, price_gbp, rating FROM ("
    f"SELECT *, CAST(row_number() OVER (PARTITION BY rating_band ORDER BY {_CHEAPEST_ORDER}) AS INTEGER) AS rank "
    "FROM curated_books) WHERE rank <= 10"
)

PRICE_CATEGORY_COUNTS_SQL = (
    "SELECT price_category, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(*) FILTER (WHERE in_stock) AS BIGINT) AS n_in_stock FROM curated_books GROUP BY price_category "
    "ORDER BY CASE price_category WHEN 'budget' THEN 1 WHEN 'mid' THEN 2 WHEN 'premium' THEN 3 ELSE 4 END"
)

BAND_CATEGORY_MATRIX_SQL = (
    "SELECT rating_band, price_category, CAST(count(*) AS BIGINT) AS n_rows, "
    f"{_q.round_half_up(f'avg({_P})', 2)} AS avg_price FROM curated_books GROUP BY rating_band, price_category"
)

CURATED_RUN_COUNTS_SQL = (
    "SELECT processed_at, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT detail_url) AS BIGINT) AS n_books, "
    "CAST(count(*) FILTER (WHERE in_stock) AS BIGINT) AS n_in_stock FROM curated_books GROUP BY processed_at "
    "ORDER BY processed_at"
)

REPROCESSED_BOOKS_SQL = (
    "SELECT detail_url, CAST(count(DISTINCT processed_at) AS BIGINT) AS n_runs, CAST(count(*) AS BIGINT) AS n_rows, "
    "min(processed_at) AS first_run, max(processed_at) AS last_run FROM curated_books "
    "WHERE detail_url IS NOT NULL GROUP BY detail_url HAVING count(DISTINCT processed_at) >= 2"
)

PRICE_RATING_CORRELATION_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS n_pairs, "
    "CASE WHEN count(*) >= 2 AND var_samp(rating) > 0 AND var_samp(price_gbp) > 0 "
    "THEN greatest(-1.0, least(1.0, corr(rating, price_gbp))) END AS pearson_r "
    "FROM curated_books WHERE rating IS NOT NULL AND isfinite(price_gbp)"
)
