"""Scrape-time parsing and UTC stamps, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss with an optional fraction of up to 6 digits, 'T' or a
# space between date and time, and an optional trailing 'Z'.
SCRAPE_TIME_PATTERN = (
    "^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})([.][0-9]{1,6})?Z?\\z"
)

DATE_PREFIX_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def scrape_time(scraped_at: Column) -> Column:
    """Scrape text to a TIMESTAMP read as UTC; text of any other shape, or an invalid date, gives NULL.

    One pattern match validates the shape; the fields then sit at fixed
    positions, so they are cut out with substrings instead of further regex work.
    """

    def at(pos: int, n: int) -> Column:
        return F.substring(scraped_at, pos, n).try_cast("int")

    seconds = F.concat(F.substring(scraped_at, 18, 2), F.rtrim(F.substring(scraped_at, 20, 8), F.lit("Z")))
    stamp = F.call_function(
        "try_make_timestamp",
        at(1, 4),
        at(6, 2),
        at(9, 2),
        at(12, 2),
        at(15, 2),
        seconds.try_cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(scraped_at.rlike(SCRAPE_TIME_PATTERN) & (at(18, 2) < 60), stamp)


def scrape_date(scraped_at: Column) -> Column:
    """The DATE in the first ten characters when they form a valid yyyy-MM-dd, else NULL."""
    head = F.substring(scraped_at, 1, 10)
    return F.when(head.rlike(DATE_PREFIX_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_text_of(ts: Column) -> Column:
    """ISO-8601 UTC text of an instant, with six fraction digits and a trailing Z."""
    micros = F.pmod(F.unix_micros(ts), F.lit(86_400_000_000))
    parts = [F.floor(micros / size) % of for size, of in ((3_600_000_000, 24), (60_000_000, 60), (1_000_000, 60))]
    return F.format_string("%sT%02d:%02d:%02d.%06dZ", utc_date(ts).cast("string"), *parts, micros % 1_000_000)


def as_utc(t: datetime) -> datetime:
    if t.tzinfo is None:
        return t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc)


def utc_text(t: datetime) -> str:
    """ISO-8601 UTC text with six fraction digits and a trailing Z."""
    return as_utc(t).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def utc_date_parts(t: datetime) -> tuple[str, str, str]:
    """Zero-padded UTC (year, month, day) of a time, as used by the raw partitions."""
    u = as_utc(t)
    return f"{u.year:04d}", f"{u.month:02d}", f"{u.day:02d}"


def now_utc() -> datetime:
    return datetime.now(timezone.utc)
