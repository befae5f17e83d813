"""Operators against plain versions that look at everything, on small made-up inputs."""

import os
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfspark.llm import decontamination, language_id, neighbours, packing, pii, repeated_bytes, simhash, token_counts, toxicity, url_filter
from shelfspark.llm.suffix_arrays import common_prefixes, suffix_array
from shelfspark.llm.word_tokens import WordEncoder

ODD_PARTS = ["a", "word", "B", "é", "́", " ", "  ", " the", "\n", "\t", "\x1c", "\x85", "　", "'s", "'", "<|endoftext|>", "text|> ", "12", "!", "日本", "🙂", "\r\n", "\x00", " x!!", " ,,", "Ÿ", "²", "Σ", "İ"]


def test_near_duplicates(spark, prose):
    texts = [prose(60) for _ in range(60)]
    texts += [t + " " + prose(1) for t in texts[:30]] + texts[:10] + ["", "  ", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in simhash.near_duplicate_classes(docs).collect()}

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == dict(enumerate(prints))
    own = list(range(len(prints)))
    for _ in own:
        own = [min(own[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(own))


def test_tiles_of_a_crowded_block_lose_no_link(spark):
    rng = random.Random(3)
    prints = sorted({(1 << 40) ^ (1 << rng.randrange(26)) ^ (1 << rng.randrange(26)) for _ in range(150)} | {rng.getrandbits(62) for _ in range(50)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"), tile=20).collect()
    root = {p: p for p in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert (top(a), top(b)) is not None
        root[top(a)] = top(b)
    assert all(top(a) == top(b) for a in prints for b in prints if (a ^ b).bit_count() <= 3)


def test_suffix_arrays():
    rng = random.Random(1)
    for _ in range(200):
        text = bytes(rng.choice(b"ab\0c"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 200)))
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        pairs = zip(order[1:].tolist(), order[:-1].tolist(), strict=True)
        assert common_prefixes(data, order)[1:].tolist() == [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairs]


def test_repeated_bytes(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SHARD", 7)  # so that an anchor's pieces meet across shards
    rng = random.Random(2)
    common = ["abcde" * 30, "xy" * 80, "a line that many of these made-up documents share, long enough to be found as a repeat of over one hundred bytes"]
    texts = ["".join(rng.choice([*common, *[str(rng.random()) * 3] * 3])[rng.randint(0, 20) :] for _ in range(rng.randint(0, 8))) for _ in range(80)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data, gone = text.encode(), set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(data[at : at + 100])
        want[i] = (len(data), len(gone), sum(g - 1 not in gone for g in gone), sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest())
    found = repeated_bytes.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, sha256(r.kept).hexdigest()) for r in found.collect()} == want


def test_token_counts_and_ids():
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(5)
    bytes_path, words_path = f"{folder}/byte_bpe_50k.json", f"{folder}/word_bpe_49k.json"
    whole, words = Tokenizer.from_file(bytes_path), Tokenizer.from_file(words_path)
    counters, encoder = [token_counts.TokenCounter(bytes_path, chunk, overlap) for chunk, overlap in ((40, 8), (1000, 9), (25, 25))], WordEncoder(words_path)
    for _ in range(3000):
        text = "".join(rng.choice(ODD_PARTS) for _ in range(rng.randint(0, 60)))
        assert {c.count(text) for c in counters} == {len(whole.encode(text, add_special_tokens=False).ids)}
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == words.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(spark, prose):
    texts = {i: prose(n) for i, n in enumerate([0, 1, 5000, 30, 700, 2500, 90] * 5)}
    encoder = WordEncoder(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    rows = packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) <= -(-sum(ends.values()) // 4096) + 1
    for i, text in texts.items():
        ids = np.append(np.frombuffer(encoder.ids(text), "<u4"), 1).astype("<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [(s, len(ids[s : s + 4096]), crc32(ids[s : s + 4096].tobytes())) for s in range(0, len(ids), 4096)]


def test_local_search_empties_sequences():
    lengths = [random.Random(s).randint(1, 60) for s in range(70)]
    found = packing.pack(lengths, 100)
    assert sorted(i for s in found for i in s) == list(range(70)) and all(sum(lengths[i] for i in s) <= 100 for s in found)
    assert len(found) <= -(-sum(lengths) // 100) + 1


def test_exchanges_among_many_equal_sequences():
    lengths = [2058] * 600 + [1044] * 600 + [1034] * 600 + [1004] * 1200  # fill 900 sequences exactly
    found = packing.pack(lengths, 4096)
    assert sorted(i for s in found for i in s) == list(range(3000)) and all(sum(lengths[i] for i in s) <= 4096 for s in found)
    assert len(found) == 900


def test_strict_personal_data():
    """Made-up strings around the strict patterns, against the patterns as they are usually written."""
    rng = random.Random(7)
    parts = ["1", "2", "4", "0", "99", " ", ".", "-", "+", "@", "a", "b.c", "(", ")", "255", "192.168.1.1", "x@y.z", "4111111111111111"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        assert pii.strict_spans(text) == {
            "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
            "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))],
            "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and pii.luhn(digits(m))],
            "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15],
        }


def test_benchmark_leaks(spark, prose):
    items = [(i, prose(12 + i)) for i in range(30)]
    texts = [prose(200) for _ in range(120)]
    for i, text in items:  # every item word for word in one document, without its third word in another
        texts[i] = f"{prose(i)} {text}. {texts[i]}"
        words = text.split()
        texts[i + 40] += " " + " ".join(words[:2] + words[3:])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert {(i, i) for i, _ in items} <= found
    assert len({(i + 40, i) for i, _ in items} & found) >= 27
    assert not {d for d, _ in found} - {*range(30), *range(40, 70)}


def test_benchmark_search_loses_no_leak(spark):
    """Items made up for the test, of all lengths and with 60 to 100% of their words kept, against the checks run on every stretch of its text."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(3 + i % 53))) for i in range(200)]
    texts = []
    for i, text in items:
        words = text.split()
        left = sorted(rng.sample(range(len(words)), -(-len(words) * (6 + i % 5) // 10)))
        texts.append(" ".join([*(word() for _ in range(40 + i % 7)), *(words[k] for k in left), *(word() for _ in range(60))]))
    terms = np.random.default_rng(1).standard_normal((decontamination.TERMS, 48)).astype(np.float32)
    groups = decontamination.prepared(items, terms)
    want = set()
    for window, _, found in groups:
        for item in found:
            words = texts[item.item_id].encode().split()
            shares = (item.common(words[at : at + 2 * window]) for at in range(len(words)))
            if any(common >= 0.9 or (common >= 0.6 and answer >= 0.5) for common, answer in shares):
                want.add((item.item_id, item.item_id))
    assert len(want) > 150
    docs, benchmark = (spark.createDataFrame(rows, schema) for rows, schema in ((list(enumerate(texts)), "doc_id bigint, text string"), (items, "item_id bigint, text string")))
    assert want <= {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark, terms).collect()}


def test_neighbours_recall(spark):
    x = np.random.default_rng(4).standard_normal((1500, 16)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 1500, 100):
        d = np.linalg.norm(x.astype(float) - x[q], axis=1)
        d[q] = np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert np.allclose([r.score for r in own], d[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(np.argsort(d)[:10].tolist()))
    assert hits >= 0.9 * 150


def test_neighbours_among_near_copies(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal(32) / 32**0.5 + 0.0002 * rng.standard_normal((2000, 32))
    x = x.astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 2000, 100):
        d = np.linalg.norm(x.astype(float) - x[q], axis=1)
        d[q] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(d)[:10].tolist()))
    assert hits >= 0.9 * 200, hits


@pytest.mark.parametrize("size", ["sf0.01"])
def test_held_out_accuracy(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    langs = language_id.query_language_id(spark, root).where("held_out").join(docs, "doc_id")
    assert langs.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{root}/labels.parquet")
    clean = toxicity.query_toxicity(spark, root).join(labels, "doc_id").where("held_out and toxic = 0")
    assert clean.select(F.avg("predicted")).first()[0] < 0.03


def test_held_out_toxic_documents_are_found(spark, data_dir):
    """On the larger tables, as the smaller ones hold out only a handful of toxic documents."""
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = toxicity.query_toxicity(spark, root).join(labels, "doc_id").where("held_out")
    shares = {r.toxic: r.share for r in held_out.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert shares[1] > 0.7 and shares[0] < 0.01


def test_address_models_block_unlisted_variants(spark):
    """Made-up hosts: the models generalise from listed words to spellings no list holds."""
    good = [f"https://{a}{b}.example.net/en/{i}" for i in range(9) for a in ("garden", "museum", "library", "school") for b in ("city", "land", "house", "world")]
    bad = [f"https://casino-{w}.example.net/en/{i}" for i in range(20) for w in ("win", "luck")]
    pages = spark.createDataFrame(list(enumerate(good + bad + ["https://casino1-win.example.net/en/5"])), "page_id bigint, url string")
    found = {r.page_id: r.verdict for r in url_filter.url_verdicts(pages).collect()}
    assert found[len(good) + len(bad)] == "block" and all(found[i] == "allow" for i in range(len(good)))
