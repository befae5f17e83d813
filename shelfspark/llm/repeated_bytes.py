"""Removes every byte that lies in a 100-byte string which also starts earlier in the corpus.

Earlier means in a document with a smaller id, or further left in the same document. Equal strings
must meet in one task without sending every string: a string's anchor is the smallest hash of its
20-byte parts (the first of equal ones), and neighbouring strings with one anchor form a piece
(about 40 strings). Pieces are
compared as a whole first. A piece that occurred before repeats entirely; one that shares its anchor
with a different piece is contested, and only those travel as text.

Contested pieces are dealt into shards by anchor. Each shard builds a suffix array (Larsson-Sadakane
refinement) with common prefixes (Kasai), in which equal strings are neighbours. An anchor with very
many pieces is spread over several shards; their sorted strings are then merged by binary search.

Defined results: null texts count as empty; texts shorter than a string lose nothing; repeated rows
(same id and text) are one document and keep the same bytes; rows without doc_id come last in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.suffix_arrays import common_prefixes, suffix_array
from shelfspark.llm.texts import ROWS_AT_ONCE, documents, saved

LENGTH = 100
PART = 20  # bytes hashed for an anchor
SEGMENT = 1 << 20  # bytes whose hashes are held at once
SHARD = 4096  # contested pieces of one anchor in a shard
NO_ID = (1 << 63) - 1

_PLACE = np.uint64((1 << 21) - 1)  # SEGMENT and the bytes after it fit
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, factor)]), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Pieces:
    """Cuts byte strings into pieces: (anchor, hash of the piece, start, number of 100-byte strings)."""

    def __init__(self):
        self.up, self.down = _powers(_FACTOR, SEGMENT + LENGTH), _powers(_INVERSE, SEGMENT + LENGTH)

    def of(self, data: bytes) -> tuple[np.ndarray, ...]:
        found = [self._segment(data[at : at + SEGMENT + LENGTH - 1], at) for at in range(0, max(0, len(data) - LENGTH + 1), SEGMENT)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2

    def _segment(self, data: bytes, offset: int) -> tuple[np.ndarray, ...]:
        words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
        parts = mixed(words[:-12] * np.uint64(0xD6E8FEB86659FD93) + words[8:-4] * np.uint64(0xA0761D6478BD642F) + words[12:] * np.uint64(0xE7037ED1A0B428DB))
        # The low bits hold the place, so that equal parts of repetitive text stay different anchors.
        lowest, width, span = parts & ~_PLACE | np.arange(len(parts), dtype=np.uint64), 1, LENGTH - PART + 1
        while 2 * width <= span:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        lowest = np.minimum(lowest[: len(parts) - span + 1], lowest[span - width :])
        starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        count = np.diff(starts, append=len(lowest))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(parts * self.up[: len(parts)], dtype=np.uint64)])
        whole = (sums[starts + count + span - 1] - sums[starts]) * self.down[starts]
        return parts[(lowest[starts] & _PLACE).astype(np.int64)], mixed(whole + count.astype(np.uint64)), starts + offset, count


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of all texts. Of equal pieces in a batch only the first goes on to be compared; the others repeat it."""
    pieces = Pieces()
    for batch in batches:
        found, ids = [], []
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(at, ROWS_AT_ONCE).to_pydict()
            for doc_id, copy, text in zip(rows["doc_id"], rows["copy"], rows["text"], strict=True):
                if len((own := pieces.of(text.encode("utf-8", "surrogatepass")))[0]):
                    found.append(own)
                    ids.append((doc_id, copy, len(own[0])))
        if not found:
            continue
        anchor, whole, start, count = (np.concatenate(x) for x in zip(*found, strict=True))
        doc_id, copy = (np.repeat(np.array([i[k] for i in ids]), [i[2] for i in ids]) for k in (0, 1))
        order = np.lexsort((start, copy, doc_id, whole, anchor))
        again = np.zeros(len(order), bool)
        a, b = order[1:], order[:-1]
        again[a] = (anchor[a] == anchor[b]) & (whole[a] == whole[b]) & ~((doc_id[a] == doc_id[b]) & (copy[a] == copy[b]) & (start[a] == start[b]))
        yield pa.RecordBatch.from_pydict({
            "anchor": anchor.view(np.int64), "whole": whole.view(np.int64), "doc_id": doc_id, "copy": copy,
            "start": pa.array(start, pa.int32()), "count": pa.array(count, pa.int32()), "again": again,
        })


def repeated_within(texts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare all 100-byte strings of some pieces by a suffix array.

    ``owners`` has a row (doc_id, copy, start) for each piece. Returns the piece and the place in it of
    every string, and whether an equal one starts earlier.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(texts), np.uint8)
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    group = np.cumsum(shared < LENGTH)
    piece = np.repeat(np.arange(len(texts)), sizes)[order]
    place = order - begins[piece]
    real = place <= sizes[piece] - LENGTH  # the others reach into the next piece
    group, piece, place = group[real], piece[real], place[real]
    start = owners[piece, 2] + place
    by = np.lexsort((start, owners[piece, 1], owners[piece, 0], group))
    group, piece, place, start = group[by], piece[by], place[by], start[by]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    lead = np.repeat(first, np.diff(first, append=len(group)))
    earlier = (owners[piece][:, :2] != owners[piece[lead]][:, :2]).any(axis=1) | (start != start[lead])
    return piece, place, earlier


def _shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings of a shard that repeat an earlier one, and the others if their anchor has more shards."""
    owners = rows[["doc_id", "copy", "start"]].to_numpy(np.int64)
    texts = rows["text"].tolist()
    piece, place, earlier = repeated_within(texts, owners)
    kept = earlier | (rows["shards"].to_numpy()[piece] > 1)
    piece, place, earlier = piece[kept], place[kept], earlier[kept]
    strings = [b"" if e else texts[p][q : q + LENGTH] for p, q, e in zip(piece.tolist(), place.tolist(), earlier.tolist(), strict=True)]
    return pd.DataFrame({"doc_id": owners[piece, 0], "copy": owners[piece, 1], "start": owners[piece, 2] + place, "string": strings})


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge the strings of several shards: a binary search in the sorted strings finds each one's first owner."""
    rows = rows.sort_values(["string", "doc_id", "copy", "start"], ignore_index=True)
    strings = rows["string"].to_numpy(object)
    lead = rows.iloc[np.searchsorted(strings, strings, side="left")].reset_index(drop=True)
    names = ["doc_id", "copy", "start"]
    return rows.loc[(rows[names] != lead[names]).any(axis=1), names]


def _texts_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            out = []
            for row in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                data = row["text"].encode("utf-8", "surrogatepass")
                out += [(p["anchor"], row["doc_id"], row["copy"], p["start"], data[p["start"] : p["start"] + p["count"] + LENGTH - 1]) for p in row["contested"]]
            yield pa.RecordBatch.from_pylist([dict(zip(("anchor", "doc_id", "copy", "start", "text"), x, strict=True)) for x in out], schema=_PIECE)


_PIECE = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("copy", pa.int64()), ("start", pa.int32()), ("text", pa.binary())])


def kept_parts(data: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], int, int]:
    """What is left of a text, the bytes removed and the removed runs, given runs of repeated strings."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + LENGTH - 1, -1)
    gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    ends = [0, *edges.tolist(), len(data)]
    return [data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)], int(gone.sum()), len(edges) // 2


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            out = []
            for row in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                data = row["text"].encode("utf-8", "surrogatepass")
                runs = np.array([(r["start"], r["count"]) for name in ("runs", "more") for r in row[name] or []], np.int64).reshape(-1, 2)
                kept, removed, spans = kept_parts(data, runs[:, 0], runs[:, 1])
                out.append({"doc_id": row["doc_id"], "n_bytes": len(data), "n_removed": removed, "n_spans": spans, "kept": b"".join(kept)})
            yield pa.RecordBatch.from_pylist(out, schema=schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document; ``kept`` holds the bytes that stay."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    pieces = rows.mapInArrow(_cut, "anchor bigint, whole bigint, doc_id bigint, copy bigint, start int, count int, again boolean")
    # Known repeats need no comparison; they travel under a key of their own.
    key = F.when(F.col("again"), F.xxhash64("doc_id", "copy", "start")).otherwise(F.col("anchor"))
    pieces = pieces.select(key.alias("key"), F.when(~F.col("again"), F.col("whole")).alias("whole"), "doc_id", "copy", "start", "count", "again")
    at = F.struct("doc_id", "copy", "start")
    same, anchor = Window.partitionBy("key", "again", "whole"), Window.partitionBy("key", "again")
    judged = pieces.withColumns({
        "repeats": F.col("again") | (at > F.min(at).over(same)),
        "contested": ~F.col("again") & (F.min("whole").over(anchor) != F.max("whole").over(anchor)),
    })
    marked = judged.where("repeats or contested").groupBy("doc_id", "copy").agg(
        F.collect_set(F.when(F.col("repeats"), F.struct("start", "count"))).alias("runs"),
        F.collect_set(F.when(~F.col("repeats"), F.struct(F.col("key").alias("anchor"), "start", "count"))).alias("contested"),
    )
    marked = saved(marked)
    contested = marked.where(F.size("contested") > 0).select("doc_id", "copy", "contested")
    texts = rows.dropDuplicates(["doc_id", "copy"]).join(contested, ["doc_id", "copy"]).mapInArrow(_texts_of_pieces, "anchor bigint, doc_id bigint, copy bigint, start int, text binary")
    shards = contested.select(F.explode("contested.anchor").alias("anchor")).groupBy("anchor").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = texts.join(shards, "anchor").withColumn("shard", F.when(F.col("shards") > 1, F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id", "start"), "shards"))).otherwise(F.pmod("anchor", F.lit(1 << 12))))
    strings = saved(dealt.groupBy("shard").applyInPandas(_shard, "doc_id bigint, copy bigint, start bigint, string binary"))
    merged = strings.where("string != X''").withColumn("range", F.pmod(F.xxhash64("string"), F.lit(1 << 10))).groupBy("range").applyInPandas(_merge, "doc_id bigint, copy bigint, start bigint")
    single = strings.where("string = X''").select("doc_id", "copy", "start").union(merged)
    more = single.groupBy("doc_id", "copy").agg(F.collect_set(F.struct(F.col("start"), F.lit(1).alias("count"))).alias("more"))
    found = rows.join(marked.select("doc_id", "copy", "runs"), ["doc_id", "copy"], "left").join(more, ["doc_id", "copy"], "left")
    result = found.select("doc_id", "text", "runs", "more").mapInArrow(_finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def query_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and a digest of what stays of every document."""
    return without_repeats(documents(spark, root)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
