"""Derived flags and bands of a curated listing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IN_STOCK_TEXT = "In stock"

# Rating bands in report order.
BANDS = ["high", "medium", "low"]

# Price categories in report order, with their upper bounds in pounds:
# budget is below 20, mid is 20 to 40 inclusive, premium is the rest.
PRICE_CATEGORIES = ["budget", "mid", "premium"]
BUDGET_BELOW = 20.0
MID_UP_TO = 40.0


def stock_flag(availability: Column) -> Column:
    """True only when the text with U+0020 spaces trimmed at both ends is exactly 'In stock'."""
    return F.coalesce(F.trim(availability) == F.lit(IN_STOCK_TEXT), F.lit(False))


def rating_band(rating: Column) -> Column:
    """'high' for 4 and up, 'medium' for 3, 'low' for everything else, NULL included."""
    return F.when(rating >= 4, F.lit("high")).when(rating == 3, F.lit("medium")).otherwise(F.lit("low"))


def price_category(price_gbp: Column) -> Column:
    """'budget' below 20, 'mid' 20 to 40 inclusive, 'premium' otherwise (NaN and infinity too)."""
    return (
        F.when(price_gbp < BUDGET_BELOW, F.lit("budget"))
        .when(price_gbp <= MID_UP_TO, F.lit("mid"))
        .otherwise(F.lit("premium"))
    )


def band_order(band: Column) -> Column:
    """Sort key putting bands in the order high, medium, low, then anything else."""
    return F.when(band == "high", 1).when(band == "medium", 2).when(band == "low", 3).otherwise(4)


def category_order(category: Column) -> Column:
    """Sort key putting categories in the order budget, mid, premium."""
    return (
        F.when(category == "budget", 1).when(category == "mid", 2).when(category == "premium", 3).otherwise(4)
    )
