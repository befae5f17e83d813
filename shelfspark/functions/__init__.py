"""Column expressions shared by the batch and streaming jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from shelfspark.functions.labels import band_order, price_category, rating_band, stock_flag
from shelfspark.functions.prices import finite_or_null, is_finite, parse_price, price_text_cleaned
from shelfspark.functions.times import scrape_date, scrape_time, utc_date_parts, utc_text

__all__ = [
    "band_order",
    "finite_or_null",
    "is_finite",
    "parse_price",
    "price_category",
    "price_text_cleaned",
    "rating_band",
    "scrape_date",
    "scrape_time",
    "stock_flag",
    "utc_date_parts",
    "utc_text",
]
