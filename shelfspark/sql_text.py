"""Reusable fragments of the reference SQL (DuckDB dialect) that the tests compare queries with.

The fragments restate the rules of the column expressions in plain SQL so
each query's reference statement reads as one self-contained SELECT.
"""

# Price text to pounds: delete '£', ',' and ASCII white space, read a plain
# decimal number, round half up to pence on its decimal form.
_CLEAN = "regexp_replace({c}, '[£,\\t\\n\\x0B\\f\\r ]', '', 'g')"
_NUMBER = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def price(c: str) -> str:
    cleaned = _CLEAN.format(c=c)
    return (
        f"(CASE WHEN regexp_matches({cleaned}, {_NUMBER}) THEN coalesce("
        f"CAST(round(TRY_CAST({cleaned} AS DECIMAL(38,10)), 2) AS DOUBLE), "
        f"CASE WHEN isfinite(TRY_CAST({cleaned} AS DOUBLE)) THEN round(TRY_CAST({cleaned} AS DOUBLE), 2) END) END)"
    )


def round_half_up(x: str, places: int) -> str:
    """Half-up rounding of a double on its shortest decimal text, as Spark rounds doubles."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), {places}) AS DOUBLE)"


def finite(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def in_stock(c: str) -> str:
    return f"coalesce(trim({c}, ' ') = 'In stock', false)"


def band(c: str) -> str:
    return f"(CASE WHEN {c} >= 4 THEN 'high' WHEN {c} = 3 THEN 'medium' ELSE 'low' END)"


def category(c: str) -> str:
    return f"(CASE WHEN {c} < 20 THEN 'budget' WHEN {c} <= 40 THEN 'mid' ELSE 'premium' END)"


def band_rank(c: str) -> str:
    return f"(CASE {c} WHEN 'high' THEN 1 WHEN 'medium' THEN 2 WHEN 'low' THEN 3 ELSE 4 END)"


_TIME = "'^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})([.][0-9]{1,6})?Z?$'"


def scrape_time(c: str) -> str:
    """scraped_at read as UTC wall time; other shapes and invalid dates give NULL."""
    parts = [f"regexp_extract({c}, {_TIME}, {i})" for i in range(1, 8)]
    frac = f"rpad(ltrim({parts[6]}, '.'), 6, '0')"
    text = (
        f"{parts[0]} || '-' || {parts[1]} || '-' || {parts[2]} || ' ' || {parts[3]} || ':' || {parts[4]}"
        f" || ':' || {parts[5]} || '.' || {frac}"
    )
    return f"(CASE WHEN regexp_matches({c}, {_TIME}) THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S.%f') END)"


def curated_rows(raw: str = "raw_listings") -> str:
    """Curation of raw rows as a subquery (processed_at left out)."""
    p = price("price_raw")
    return (
        f"(SELECT title, rating, availability, detail_url, page AS source_page, scraped_at, price_gbp, "
        f"{in_stock('availability')} AS in_stock, {category('price_gbp')} AS price_category, "
        f"{band('rating')} AS rating_band "
        f"FROM (SELECT *, {p} AS price_gbp FROM {raw}) WHERE price_gbp > 0)"
    )
