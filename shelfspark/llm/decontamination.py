"""Finds documents that contain benchmark items, word for word or paraphrased.

Passages and items are compared in a latent space: a randomised singular value decomposition of the
corpus's TF-IDF passages gives every term a short vector, and a passage's vector is the sum of its
terms'. Leading singular vectors describe frequent terms well and rare ones hardly at all, so what
they leave of a term is projected at random into further dimensions. Windows of about an item's length whose cosine with the item is high become candidates. A
candidate counts as a leak if the longest common subsequence of words covers most of the item and
the item's closing part, where the answer stands, is there too.

Vectors this short are noisy, so a second search goes by the words themselves. A stretch of text that
holds most of an item's words holds a known number of its rarest ones, whichever words are missing;
every stretch with that many is compared too, so that no leak is lost to the noise.

The decomposition needs one pass over the corpus: every passage is added, with a random sign, to one
of a few rows, and the singular vectors of these rows, weighted by inverse document frequency, stand
for those of all passages. Terms are hashed, so what tasks send and receive has a fixed size.

Defined results: null and empty texts and items match nothing; repeated rows give repeated links;
without benchmark items the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.texts import documents, id_and_text, map_slices, slices, without_ids
from shelfspark.llm.word_hashes import HashedTexts
from shelfspark.tables import read_table

TERMS = 1 << 14  # what terms_of gives
RANK = 16
ROWS = 64  # of the sketch
RESIDUAL = 32  # dimensions for what the singular vectors leave out
LATENT = 0.5  # weight of the singular directions against the residual ones
PASSAGE = 64  # words
COSINE = 0.58
COMMON = 0.6  # share of an item's words in the longest common subsequence
VERBATIM = 0.9  # share above which no separate look at the answer is needed
ANSWER = 0.5  # share of the closing quarter's words that must be found
STEP = 5  # words; windows begin and end at whole steps
SEGMENT = 20_000  # words handled at once, in whole steps
ITEMS_AT_ONCE = 2_000  # fewer than 65,536
KEY_BITS = 20  # of a word's hash, looked up before the whole hash
WORD_BITS = 12  # of a word's hash, for counting an item's words
WORDS_COUNTED = 2_000_000  # at once


def terms_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 14)).astype(np.int64)


def word_part(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def earlier_places(hashes: np.ndarray) -> np.ndarray:
    """For every word the last place before it with the same word, or -1."""
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    places = np.full(len(hashes), -1)
    places[order[same + 1]] = order[same]
    return places


def term_sketch(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Sketch rows, passages per term, occurrences per term, and the number of passages, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, passages = np.zeros((ROWS + 2, TERMS)), 0
        for rows in slices(batches):
            texts = HashedTexts(rows["text"])
            sizes = [n for words in np.diff(texts.first).tolist() for n in [PASSAGE] * (words // PASSAGE) + [words % PASSAGE] * (words % PASSAGE > 0)]
            if not sizes:
                continue
            terms = terms_of(texts.hashes)
            starts = np.cumsum(sizes) - sizes
            # A passage's row and sign depend on its terms alone, so that a rerun adds up the same.
            mixed = (np.add.reduceat(terms * terms + 12345, starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
            row, sign = (mixed % np.uint64(ROWS)).astype(np.int64), np.where(mixed & np.uint64(1 << 20), 1.0, -1.0)
            total[:ROWS] += np.bincount(np.repeat(row * TERMS, sizes) + terms, np.repeat(sign / sizes, sizes), ROWS * TERMS).reshape(ROWS, TERMS)
            met = np.sort(np.repeat(np.arange(len(sizes)) * TERMS, sizes) + terms)
            total[ROWS] += np.bincount(met[np.append(True, met[1:] != met[:-1])] & (TERMS - 1), minlength=TERMS)
            total[ROWS + 1] += np.bincount(terms, minlength=TERMS)
            passages += len(sizes)
        if passages:
            parts = [row.astype(np.float32).tobytes() for row in total]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(ROWS + 2), pa.int32()), "sums": pa.array(parts, pa.binary()), "passages": pa.array([passages] * (ROWS + 2), pa.int64())})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list] = {}
        for frame in frames:
            for part, data, passages in frame.itertuples(index=False):
                held = sums.setdefault(part, [np.zeros(TERMS), 0])
                held[0] += np.frombuffer(data, np.float32)
                held[1] += passages
        yield pd.DataFrame({"part": list(sums), "sums": [v[0].astype(np.float32).tobytes() for v in sums.values()], "passages": [v[1] for v in sums.values()]})

    schema = "part int, sums binary, passages bigint"
    summed = id_and_text(docs).select("text").mapInArrow(run, schema).repartition("part").mapInPandas(add, schema).collect()
    total = np.zeros((ROWS + 2, TERMS))
    for part, data, _ in summed:
        total[part] = np.frombuffer(data, np.float32)
    return total[:ROWS], total[ROWS], total[ROWS + 1], max((row[2] for row in summed), default=0)


def term_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for every hashed term: its place among the singular directions, then its residual."""
    rows, passages_with, occurrences, passages = term_sketch(docs)
    if not passages:
        return np.zeros((TERMS, RESIDUAL), np.float32)
    idf = np.log((passages + 1) / (passages_with + 1)) + 0.1
    _, s, v = np.linalg.svd(rows * idf, full_matrices=False)
    kept = s[:RANK] > s[0] * 1e-6
    u, s = v[:RANK][kept].T, s[:RANK][kept]
    rest = np.random.default_rng(8).standard_normal((TERMS, RESIDUAL))
    seen = occurrences / occurrences.sum()

    def even(vectors: np.ndarray) -> np.ndarray:
        """Centred on the corpus's average word and scaled to an average length of 1."""
        vectors = idf[:, None] * vectors
        vectors -= seen @ vectors
        return vectors / max(np.sqrt(seen @ (vectors**2).sum(axis=1)), 1e-12)

    return np.hstack([LATENT * even(u / s), even(rest - u @ (u.T @ rest))]).astype(np.float32)


class Item:
    """A benchmark item prepared for comparison."""

    def __init__(self, item_id: int, words: list[bytes], vector: np.ndarray):
        self.item_id, self.words, self.vector = item_id, words, vector
        self.places: dict[bytes, int] = {}
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i
        self.distinct = frozenset(words)

    def common(self, words: list[bytes]) -> tuple[float, float]:
        """Shares of the item and of its closing quarter in the longest common subsequence with ``words``.

        Both are 0 where the first can't reach COMMON.
        Bit-parallel: a zero bit in ``row`` marks a place of the item where the subsequence grows.
        """
        if len(self.distinct.difference(words)) > (1 - COMMON) * len(self.words):
            return 0.0, 0.0  # too many of the item's words are missing
        full = (1 << len(self.words)) - 1
        row = full
        for word in words:
            met = row & self.places.get(word, 0)
            row = ((row + met) | (row - met)) & full
        grown = ~row & full
        closing = max(1, len(self.words) // 4)
        return grown.bit_count() / len(self.words), (grown >> (len(self.words) - closing)).bit_count() / closing


def prepared(items: list[tuple[int, str]], terms: np.ndarray) -> list[tuple[int, np.ndarray, list[Item]]]:
    """Items grouped by window length: (words in the window, item vectors as columns, items)."""
    groups: dict[int, list[Item]] = {}
    texts = HashedTexts([text for _, text in items])
    for (item_id, _), start, stop in zip(items, texts.first[:-1].tolist(), texts.first[1:].tolist(), strict=True):
        if words := texts.words(start, stop):
            vector = terms[terms_of(texts.hashes[start:stop])].sum(axis=0)
            window = STEP * max(1, round(1.4 ** round(np.log(len(words) / STEP) / np.log(1.4))))
            groups.setdefault(window, []).append(Item(item_id, words, vector / max(float(np.linalg.norm(vector)), 1e-12)))
    return [(window, np.stack([i.vector for i in found], axis=1), found) for window, found in sorted(groups.items())]


class RareWords:
    """Finds every stretch of text that may hold COMMON of an item's words, by the item's rarest words.

    A stretch is half as long again as the item. It may lack only a certain number of the item's words,
    so of any larger number of them it holds at least the difference.
    """

    def __init__(self, groups: list, terms: np.ndarray):
        self.items = [item for _, _, items in groups for item in items]
        rarity = np.linalg.norm(terms, axis=1)  # weighted by inverse document frequency
        self.needed, keys, owners = np.ones(len(self.items), int), [], []
        for k, item in enumerate(self.items):
            n = len(item.words)
            missing = next(m for m in range(n, -1, -1) if (n - m) / n >= COMMON)
            self.needed[k] = min(n - missing, max(1, n // 3))
            hashes = HashedTexts([b" ".join(item.words).decode("utf-8", "surrogatepass")]).hashes
            rarest = np.argsort(-rarity[terms_of(hashes)], kind="stable")[: missing + self.needed[k]]
            own = np.unique(hashes[rarest])
            keys.append(own)
            owners.append(np.full(len(own), k))
        keys, owners = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((keys, np.uint64), (owners, int)))
        order = np.argsort(keys, kind="stable")
        self.owners = owners[order].astype(np.uint16)
        self.needed = self.needed.astype(np.int32)
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << KEY_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - KEY_BITS)] = True
        self.reach = np.array([len(item.words) * 3 // 2 for item in self.items], np.int32)
        # Which words an item has, by a part of their hashes: words that share it are counted too, none is missed.
        self.has = np.zeros((len(self.items), 1 << WORD_BITS), bool)
        for k, item in enumerate(self.items):
            self.has[k, word_part(HashedTexts([b" ".join(item.words).decode("utf-8", "surrogatepass")]).hashes)] = True
        self.least = np.array([len(item.distinct) - (1 - COMMON) * len(item.words) - 1e-9 for item in self.items])

    def stretches(self, hashed: HashedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, index of the item, first start and last start, in words of all texts, of the stretches with enough rare words."""
        at = np.flatnonzero(self.maybe[hashed.hashes >> np.uint64(64 - KEY_BITS)]).astype(np.int32)
        key = np.searchsorted(self.keys, hashed.hashes[at])
        same = self.keys[np.minimum(key, len(self.keys) - 1)] == hashed.hashes[at] if len(at) else np.zeros(0, bool)
        at, key = at[same], key[same]
        count = self.count[key]
        owner = self.owners[np.repeat(self.first[key] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        at = np.repeat(at, count)
        order = np.argsort(owner, kind="stable")  # places are in order already
        at, owner = at[order], owner[order]
        sizes = np.diff(hashed.first)
        text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[at]
        last = np.arange(len(at), dtype=np.int32) + self.needed[owner] - 1
        inside = np.minimum(last, len(at) - 1)
        full = np.flatnonzero((last < len(at)) & (owner[inside] == owner) & (text[inside] == text) & (at[inside] - at < self.reach[owner]))
        text, owner, high = text[full], owner[full], at[full]
        low = np.maximum(at[last[full]] - self.reach[owner] + 1, hashed.first[text])
        # Stretches that touch become one.
        new = np.ones(len(full), bool)
        new[1:] = (text[1:] != text[:-1]) | (owner[1:] != owner[:-1]) | (low[1:] > high[:-1] + 1)
        begins = np.flatnonzero(new)
        return text[begins], owner[begins], low[begins], high[np.append(begins[1:], len(full)) - 1] if len(full) else high

    def starts(self, hashed: HashedTexts) -> Iterator[tuple[int, int, int]]:
        """(text, index of the item, start) of every stretch of text that lacks no more of the item's words than a leak may.

        Words are counted as they come and go, each once however often a stretch holds it.
        """
        text, owner, low, high = self.stretches(hashed)
        stop = np.minimum(high + self.reach[owner], hashed.first[text + 1])
        part, before = word_part(hashed.hashes), earlier_places(hashed.hashes)
        blocks = np.cumsum(stop - low) // WORDS_COUNTED
        for block in np.split(np.arange(len(text)), np.flatnonzero(np.diff(blocks)) + 1):
            sizes, item = (stop - low)[block], owner[block]
            offset = np.cumsum(sizes) - sizes
            shift, reach = np.repeat(low[block] - offset, sizes), np.repeat(self.reach[item], sizes)
            word = np.arange(sizes.sum()) + shift
            met = self.has[np.repeat(item, sizes), part[word]]
            running = np.append(0, np.cumsum(met))
            # A word that stands at p and, before that, at q is one too many for starts from p - reach + 1 to q.
            p = np.flatnonzero(met & (word - before[word] < reach) & (before[word] >= np.repeat(low[block], sizes)))
            q = before[word[p]] - shift[p]
            begin = np.maximum(p - reach[p] + 1, np.repeat(offset, sizes)[p])
            repeated = np.cumsum(np.bincount(begin, minlength=len(word) + 1) - np.bincount(q + 1, minlength=len(word) + 1))
            tried = (high - low)[block] + 1
            stretch = np.repeat(np.arange(len(block)), tried)
            first = np.arange(tried.sum()) + np.repeat(offset - np.cumsum(tried) + tried, tried)
            last = np.minimum(first + self.reach[item][stretch], (offset + sizes)[stretch])
            # A stretch that begins with another word holds no more than the next one.
            kept = np.flatnonzero(met[first] & (running[last] - running[first] - repeated[first] >= self.least[item][stretch]))
            yield from zip(text[block][stretch[kept]].tolist(), item[stretch[kept]].tolist(), word[first[kept]].tolist(), strict=True)


def is_leak(common: float, answer: float) -> bool:
    return common >= VERBATIM or (common >= COMMON and answer >= ANSWER)


def leaks_by_words(hashed: HashedTexts, terms: np.ndarray, rare: RareWords, known: dict[tuple[int, int], tuple]) -> dict[tuple[int, int], tuple]:
    """Like ``leaks_in``, for the leaks that ``known`` lacks."""
    best: dict[tuple[int, int], tuple] = {}
    for text, k, start in rare.starts(hashed):
        item = rare.items[k]
        key = (text, item.item_id)
        if key in known or best.get(key, (0.0,))[0] == 1:
            continue
        end = int(hashed.first[text + 1])
        common, answer = item.common(hashed.words(start, min(end, start + int(rare.reach[k]))))
        if is_leak(common, answer) and common > best.get(key, (0.0,))[0]:
            vector = terms[terms_of(hashed.hashes[start : min(end, start + len(item.words))])].sum(axis=0)
            best[key] = (common, float(vector @ item.vector / max(float(np.linalg.norm(vector)), 1e-12)), start - int(hashed.first[text]))
    return best


def leaks_in(texts: list[str | None], terms: np.ndarray, groups: list, rare: RareWords) -> dict[tuple[int, int], tuple]:
    """Best (common, cosine, first word) of each (position in ``texts``, item) found.

    All texts lie in one row, each padded to whole steps with terms that count nothing; a window may
    reach into the next text, but the words compared with an item are those of one text.
    """
    hashed = HashedTexts(texts)
    sizes = np.diff(hashed.first)
    padded = -(-sizes // STEP) * STEP
    begins = np.cumsum(padded) - padded
    widest = max((g[0] for g in groups), default=0)
    row = np.full(int(padded.sum()) + widest, TERMS)
    row[np.arange(len(hashed.hashes)) + np.repeat(begins - hashed.first[:-1], sizes)] = terms_of(hashed.hashes)
    vectors_of = np.vstack([terms, np.zeros((1, terms.shape[1]), np.float32)])
    best: dict[tuple[int, int], tuple] = {}
    for base in range(0, len(row) - widest, SEGMENT):
        part = row[base : base + SEGMENT + widest]
        steps = np.take(vectors_of, part[::STEP], axis=0)
        for k in range(1, STEP):
            steps += np.take(vectors_of, part[k::STEP], axis=0)
        sums = np.zeros((len(steps) + 1, terms.shape[1]), np.float32)
        np.cumsum(steps, axis=0, out=sums[1:])
        for window, vectors, items in groups:
            stride = max(1, window // STEP // 3)
            found = sums[window // STEP :: stride]
            found = found - sums[: len(sums) - window // STEP : stride]
            found /= np.sqrt(np.einsum("ij,ij->i", found, found))[:, None] + np.float32(1e-9)
            cosines = found @ vectors
            at_hit, item_hit = np.nonzero(cosines >= np.float32(COSINE))
            start_hit = base + at_hit * stride * STEP
            # The texts a window touches: usually one, more where short texts meet.
            touched = np.searchsorted(begins, start_hit, "right") - 1, np.searchsorted(begins, start_hit + window, "left")
            for at, k, start, text_from, text_to in zip(*(x.tolist() for x in (at_hit, item_hit, start_hit, *touched)), strict=True):
                for text in range(text_from, text_to):
                    word = start - int(begins[text])
                    low, high = max(0, word - window // 2), min(int(sizes[text]), word + window + window // 2)
                    if high <= low:
                        continue
                    first = int(hashed.first[text])
                    common, answer = items[k].common(hashed.words(first + low, first + high))
                    if is_leak(common, answer):
                        key = (text, items[k].item_id)
                        best[key] = max(best.get(key, (0.0,)), (common, float(cosines[at, k]), max(0, word)))
    return best | leaks_by_words(hashed, terms, rare, best)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """(doc_id, item_id, common, cosine, first_word) for each benchmark item found in each document.

    Items are sent to the tasks in blocks of bounded size; each block is one search over the documents.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, common double, cosine double, first_word bigint"
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    if not blocks:
        return spark.createDataFrame([], schema)
    terms = spark.sparkContext.broadcast(term_vectors(docs) if terms is None else terms)
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(sorted(map(tuple, own.collect())))

        def make(sent=sent):
            groups = prepared(sent.value, terms.value)
            rare = RareWords(groups, terms.value)

            def each(rows):
                out = [(rows["doc_id"][row], item, *found) for (row, item), found in sorted(leaks_in(rows["text"], terms.value, groups, rare).items())]
                return {name: [row[k] for row in out] for k, name in enumerate(("doc_id", "item_id", "common", "cosine", "first_word"))}

            return each

        links = map_slices(id_and_text(docs), make, schema)
        found = links if found is None else found.union(links)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their columns unchanged. Rows without doc_id stay."""
    return without_ids(docs, benchmark_leaks(docs, benchmark))


def query_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_leaks(documents(spark, root), read_table(spark, root, "benchmark"))
