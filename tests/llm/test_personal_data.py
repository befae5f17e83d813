"""What the boosted trees add to the strict patterns, with made-up numbers that they haven't learnt from."""

import random
import time

import pytest

from shelfspark.llm import pii
from shelfspark.llm.pii_examples import CARDS, OTHERS, PHONES, with_luhn, written


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(5)
    words = ["ba", "coran", "delt", "fim", "grot", "hal", "mondo", "ter", "vil.", "zu,"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(60))) for i in range(600)]
    return pii.train(spark.createDataFrame(docs, "doc_id bigint, text string"))


def found(text, models, kind):
    return [text[start:end] for start, end in pii.all_spans(text, models)[1][kind]]


def share_found(models, kind, make):
    rng = random.Random(99)
    values = [make(rng) for _ in range(300)]
    return sum(value in found(f"It was then that {value} came up again.", models, kind) for value in values) / len(values)


def test_other_formats_are_found(models):
    # None of these formats is among those learnt.
    phones, cards = ["(ddd)-ddd-dddd", "ddd/ddd-dddd", "+dd-dd-dddd-dddd", "(ddd) ddd.dddd"], ["dddd- dddd- dddd- dddd", "dddd. dddd. dddd. dddd"]
    assert not set(phones) & set(PHONES) and not set(cards) & set(CARDS)
    assert share_found(models, "phone", lambda rng: written(rng.choice(phones), rng)) >= 0.9
    assert share_found(models, "card", lambda rng: with_luhn(written(rng.choice(cards), rng), True)) >= 0.9
    assert found("Call (212) 555-0123 now", models, "phone") == ["(212) 555-0123"]
    assert found("17 4111 1111 1111 1111", models, "card") == ["4111 1111 1111 1111"]


def test_other_numbers_stay(models):
    rng = random.Random(7)
    kept = 0
    for _ in range(400):
        text = f"We read that {written(rng.choice(OTHERS[:4] + OTHERS[8:9] + OTHERS[14:24]), rng)} was the one."
        strict, spans = pii.all_spans(text, models)
        kept += spans == strict
    assert kept >= 0.97 * 400
    for text in ("on 2024-03-05 at noon", "order 114-3941689-8772232", "from 1998-2004", "ISBN 978-3-16-148410-0"):
        assert pii.listed(pii.all_spans(text, models)[1]) == "", text


def test_spans_never_overlap_and_take_linear_time(models):
    def seconds(n):
        text = " ".join(f"a{i}@b.com (212) 555-{i % 10_000:04d}" for i in range(n))
        start = time.process_time()
        spans = sorted(s for kind in pii.all_spans(text, models)[1].values() for s in kind)
        assert len(spans) == 2 * n and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        return time.process_time() - start

    seconds(500)
    assert seconds(12_000) < 8 * seconds(3_000)


def test_digest_and_list_of_spans(spark, models):
    text = "é a@b.org 10.0.0.1 and (212) 555-0123"
    row = pii.personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), models).first()
    assert row.spans == "email:2:9,ip:10:18,phone:23:37"
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 0)
    assert row.base_sha256 == pii.sha256(b"email:2:9,ip:10:18").hexdigest()
