"""Properties that hold for any input: counts reconcile, bands add up, partitioning does not matter."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import bag
from shelfspark.operators import curate, reports
from shelfspark.schemas import RAW_SCHEMA

# Made-up price texts, good and bad, as scraped pages may render them.
PRICES = st.one_of(
    st.none(),
    st.sampled_from(["£0.00", "Â£5.00", "$9.99", "", " £1,234.50 ", "NaN", "1e2", "£19.995", "-£5.00", "£0.004"]),
    st.decimals(min_value=0, max_value=5000, places=3, allow_nan=False).map(lambda d: f"£{d}"),
)
ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.text(max_size=6)),
        PRICES,
        st.one_of(st.none(), st.integers(min_value=-1, max_value=6)),
        st.one_of(st.none(), st.sampled_from(["In stock", " In stock ", "in stock", "Out of stock", "In stock\n"])),
        st.one_of(st.none(), st.sampled_from([f"u{i}" for i in range(6)])),
    ),
    max_size=40,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, parts=1):
    full = [(t, p, r, a, u, 1, "2024-01-01T00:00:00.000000Z", "2024", "01", "01") for t, p, r, a, u in rows]
    return spark.createDataFrame(full, RAW_SCHEMA).repartition(parts)


@SETTINGS
@given(rows=ROWS)
def test_read_equals_kept_plus_dropped(spark, rows):
    raw = frame(spark, rows)
    r = curate.reconciliation(raw).first()
    assert r.rows_read == len(rows)
    assert r.rows_kept == curate.curate_frame(raw).count()
    assert r.rows_dropped == curate.quarantine(raw).count()


@SETTINGS
@given(rows=ROWS)
def test_band_and_category_counts_add_up(spark, rows):
    cur = curate.curate_frame(frame(spark, rows))
    total = cur.count()
    assert sum(r.total_books for r in reports.band_summary(cur).collect()) == total
    assert sum(r.n_rows for r in reports.price_category_counts(cur).collect()) == total


@SETTINGS
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_partitioning_does_not_change_results(spark, rows, parts):
    one, many = frame(spark, rows, 1), frame(spark, rows, parts)
    for q in (reports.band_summary, reports.cheapest_per_band):
        assert bag(q(curate.curate_frame(one)).collect()) == bag(q(curate.curate_frame(many)).collect())
