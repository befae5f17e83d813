"""The address models against a plain Python version, and on hosts that no list names. All hosts are made up."""

import math
import random
from collections import Counter, defaultdict

import pytest

from shelfspark.llm import url_filter
from shelfspark.llm.url_filter import CONTEXT, END, START


class Model:
    """Witten-Bell smoothed characters after contexts of any length up to CONTEXT."""

    def __init__(self, names, alphabet):
        self.after, self.alphabet = defaultdict(Counter), alphabet
        for name in names:
            text = START * CONTEXT + name + END
            for end in range(CONTEXT, len(text)):
                for size in range(CONTEXT + 1):
                    self.after[text[end - size : end]][text[end]] += 1

    def chance(self, context, character):
        seen = self.after[context]
        if not context:
            return (seen[character] + 1) / (seen.total() + self.alphabet)
        shorter = self.chance(context[1:], character)
        return (seen[character] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter


def expected_score(name, good, bad):
    text = START * CONTEXT + name + END
    ends = range(CONTEXT, len(text))
    return sum(math.log(good.chance(text[e - CONTEXT : e], text[e]) / bad.chance(text[e - CONTEXT : e], text[e])) for e in ends) / len(ends)


@pytest.mark.parametrize("common", [1, 40, 10_000])
def test_scores_match_plain_models(spark, monkeypatch, common):
    """Whether runs are broadcast or shuffled makes no difference."""
    monkeypatch.setattr(url_filter, "COMMON", common)
    rng, words = random.Random(3), ["bet", "xxx"]
    names = ["", "é日🙂/x", "a" * 3000, *("".join(rng.choice("abc-/.1") for _ in range(rng.randrange(1, 15))) for _ in range(60))]
    rows = [(i, i % url_filter.FOLDS, name) for i, name in enumerate(names)]
    labels = {i: rng.random() < 0.4 for i, _, _ in rows if i % 3}
    addresses = spark.createDataFrame(rows, "address bigint, fold int, name string")
    found = {r.address: r.score for r in url_filter.scores(addresses, spark.createDataFrame(list(labels.items()), "address bigint, rejected boolean"), words).collect()}
    alphabet = len(set("".join(names + words)) | {END})
    assert found.keys() == {i for i, _, _ in rows}
    for fold in range(url_filter.FOLDS):
        good, bad = (Model([n for i, f, n in rows if f != fold and labels.get(i) is kind] + words * kind, alphabet) for kind in (False, True))
        for i, own, name in rows:
            assert own != fold or found[i] == pytest.approx(expected_score(name, good, bad), abs=1e-9)


def test_unlisted_unwanted_hosts_are_blocked(spark):
    """Neither a missing rule nor one that allows a folder on any site makes unwanted hosts accepted examples."""
    plain = ["garden", "museum", "library", "school", "village", "harbour", "theatre", "orchard"]
    clean = [f"https://{a}{b}.example.{end}/{folder}/{i}" for a in plain for b in ("", "news") for end in ("org", "net", "com") for folder in ("en", "fr") for i in range(3)]
    listed = [f"https://{w}.example.com/en/{i}" for w in ("casino-win", "poker-win", "bet-4-free", "xxx-4-free") for i in range(5)]
    unlisted = [f"https://{w}.example.{end}/{folder}/{i}" for w in ("casinos-4-free", "bets-win") for end in ("com", "net") for folder in ("en", "fr") for i in range(4)]
    urls = clean + listed + unlisted
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {urls[r.page_id]: r for r in url_filter.url_verdicts(pages).collect()}
    for kind, verdict in ((clean, "allow"), (listed + unlisted, "block")):
        assert {found[u].verdict for u in kind if found[u].rule is None} == {verdict}
