"""Near-duplicate documents by SimHash fingerprints that differ in at most a few bits.

A fingerprint has a bit set where more than half of the text's shingle hashes have it set. Two
fingerprints within the radius agree on at least two of five bit blocks, so fingerprints are compared
only where they share such a pair of blocks. The comparison is bit-sliced: bit i of 64 fingerprints
lies in one machine word, a carry-save counter adds up differing bits for all 64 at once, and a block
of rows is abandoned as soon as every distance in it exceeds the radius.

Exact copies share a fingerprint and take part once. A pair of blocks shared by very many
fingerprints is cut into tiles, so no task holds more than two tiles' rows and no link is lost; a
task emits a spanning forest of its links rather than all pairs.

Defined results: texts without words (null and empty ones too) have fingerprint zero and link like
any other; repeated rows appear once each; rows without doc_id get a component only through others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.components import connected_components
from shelfspark.llm.texts import documents, id_and_text, map_slices, saved, without_ids

RADIUS = 3
SHINGLE = 3
SEED = 42
# Bit blocks (first bit, width); RADIUS differing bits leave at least two of the five untouched.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
TILE = 8192


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(first, last, strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp): fp holds the 64 bits as a signed number."""

    def make():
        def each(rows):
            found = np.array([fingerprint(t, shingle) for t in rows["text"]], np.uint64).view(np.int64)
            return {"doc_id": rows["doc_id"], "fp": found}

        return each

    return map_slices(id_and_text(docs), make, "doc_id bigint, fp bigint")


def close_rows(fps: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For distinct fingerprints, each one's row of bits: which others differ in at most ``radius`` bits (up to 3)."""
    n = len(fps)
    lanes = -(-n // 64)
    bits = np.unpackbits(fps.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(np.pad(bits, ((0, lanes * 64 - n), (0, 0))).T, axis=1, bitorder="little")).view(np.uint64)
    near = np.zeros((n, lanes), np.uint64)
    real = np.packbits(np.arange(lanes * 64) < n, bitorder="little").view(np.uint64)
    step = max(1, (1 << 18) // lanes)
    for at in range(0, n, step):
        rows = np.arange(at, min(n, at + step))
        ones = np.zeros((len(rows), lanes), np.uint64)  # differing bits so far, as a two-bit number in each lane
        twos, over = np.zeros_like(ones), np.zeros_like(ones)
        over[:] = ~real
        for bit in range(64):
            differs = planes[bit] ^ (np.uint64(0) - bits[rows, bit].astype(np.uint64))[:, None]
            carry = ones & differs
            ones ^= differs
            over |= twos & carry
            twos ^= carry
            if radius < 3:
                over |= (twos & ones) if radius == 2 else twos if radius == 1 else twos | ones
            if bit % 8 == 7 and bit > 16:
                live = (~over).any(axis=1)
                if not live.all():
                    rows, ones, twos, over = rows[live], ones[live], twos[live], over[live]
                    if not len(rows):
                        break
        near[rows] = ~over
    return near


def spanning_links(fps: np.ndarray) -> tuple[list[int], list[int]]:
    """Links (member, first found) that connect exactly the fingerprints connected within the radius."""
    near = close_rows(fps)
    own = np.arange(len(fps))
    near[own, own // 64] &= ~(np.uint64(1) << (own % 64).astype(np.uint64))
    todo = np.packbits(np.pad(np.ones(len(fps), np.uint8), (0, near.shape[1] * 64 - len(fps))), bitorder="little").view(np.uint64)
    members, roots = [], []
    for start in np.flatnonzero(near.any(axis=1)).tolist():
        if not int(todo[start // 64]) >> (start % 64) & 1:
            continue
        todo[start // 64] &= ~(np.uint64(1) << np.uint64(start % 64))
        queue = [start]
        while queue:
            new = near[queue.pop()] & todo
            todo &= ~new
            words = np.flatnonzero(new)
            if len(words):
                inside = np.unpackbits(new[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                word, bit = np.nonzero(inside)
                found = (words[word] * 64 + bit).tolist()
                queue += found
                members += found
                roots += [start] * len(found)
    return members, roots


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole groups, several small ones at once: a link found across groups is a true link too."""

    def links(parts: list[np.ndarray]) -> pa.RecordBatch:
        fps = np.unique(np.concatenate(parts))
        a, b = spanning_links(fps.view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(fps[a] if a else [], pa.int64()), pa.array(fps[b] if b else [], pa.int64())], ["a", "b"])

    held, group, rows = [], [], 0  # finished groups, the open group, rows in the finished ones
    last = None
    for batch in batches:
        key = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
        fps = batch.column(3).to_numpy()
        if not len(fps):
            continue
        starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
        for s, e in zip(starts, np.append(starts[1:], len(fps)), strict=True):
            if (now := tuple(key[:, s])) != last:
                held, rows, group, last = held + group, rows + sum(map(len, group)), [], now
                if rows >= 1024:
                    yield links(held)
                    held, rows = [], 0
            group.append(fps[s:e])
    if held or group:
        yield links(held + group)


def fingerprint_links(fps: DataFrame, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` within the radius."""
    shared = [
        F.expr(f"named_struct('pair', {i}, 'bits', ((fp >> {a}) & {(1 << wa) - 1}L) * {1 << wb}L + ((fp >> {b}) & {(1 << wb) - 1}L))")
        for i, ((a, wa), (b, wb)) in enumerate(combinations(BLOCKS, 2))
    ]
    keyed = fps.select("fp", F.explode(F.array(*shared)).alias("key")).select(F.expr("key.pair * 67108864L + key.bits").alias("key"), "fp")
    met = keyed.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / tile).alias("tiles"))
    rows = keyed.join(met, "key").withColumn("own", F.pmod(F.xxhash64("fp"), "tiles"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
    rows = rows.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
    grouped = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return grouped.mapInArrow(_links_in_blocks, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``."""
    found = saved(fingerprints(docs, shingle))
    distinct = found.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(distinct.select("fp")))
    # A component is named after its smallest document, not its smallest fingerprint.
    named = roots.join(distinct, roots["node"] == distinct["fp"]).select("node", "root", "first")
    smallest = named.groupBy("root").agg(F.min("first").alias("smallest"))
    linked = named.join(smallest, "root").select(F.col("node").alias("fp"), "smallest")
    classes = distinct.join(linked, "fp", "left").select("fp", F.coalesce("smallest", "first").alias("component_id"))
    return found.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_class(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate class, that of the smallest doc_id, with its columns unchanged.

    Rows without doc_id are kept, as nothing names them.
    """
    return without_ids(docs, near_duplicate_classes(docs).where("doc_id != component_id"))


def query_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return near_duplicate_classes(documents(spark, root))
