"""Packing tokenised documents into sequences of a fixed length, with few sequences and little padding.

Documents longer than a sequence are cut into full pieces and a rest; nothing else is cut. Pieces are
dealt at random into groups that one task packs: best fit in falling order of length, then a local
search that moves a piece, exchanges one for one or two for one between underfull sequences. Every
change increases the sum of squared fills, so the emptiest sequences drain until they can be dropped.

Defined results: null and empty texts hold only the closing id; repeated rows are packed once each;
an empty table gives an empty result.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.texts import documents, id_and_text, map_slices, saved
from shelfspark.llm.word_tokens import WordEncoder

LENGTH = 4096
END_ID = 1
# Pieces that one task packs; a group ends with about one sequence that isn't full.
GROUP_ROWS = 25_000


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids with ``end_id`` appended, cut where too long."""
    end = np.array([end_id], "<u4").tobytes()

    def make():
        encoder = WordEncoder(tokenizer)

        def each(rows):
            found = []
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                ids = encoder.ids(text or "") + end
                found += [(doc_id, at // length, at, min(length, len(ids) // 4 - at), crc32(ids[4 * at : 4 * (at + length)])) for at in range(0, len(ids) // 4, length)]
            return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), map(list, zip(*found, strict=True)), strict=True))

        return each

    return map_slices(id_and_text(docs), make, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


class Bins:
    """Sequences being filled. Each holds (length, item) pairs in order of length."""

    def __init__(self, size: int):
        self.size, self.items, self.free = size, [], []
        self.by_free: dict[int, set[int]] = {}
        self.seen = 0  # bit f is set if some sequence has f places free

    def _file(self, at: int) -> None:
        self.by_free.setdefault(self.free[at], set()).add(at)
        self.seen |= 1 << self.free[at]

    def change(self, at: int, out: list, into: list) -> None:
        same = self.by_free[self.free[at]]
        same.discard(at)
        if not same:
            self.seen &= ~(1 << self.free[at])
        for x in out:
            self.items[at].pop(bisect_left(self.items[at], x))
        for x in into:
            insort(self.items[at], x)
        self.free[at] += sum(x[0] for x in out) - sum(x[0] for x in into)
        self._file(at)

    def tightest(self, length: int, but: int = -1) -> int | None:
        """The fullest sequence that still has room for ``length``."""
        rest = self.seen >> length
        while rest:
            free = length + (rest & -rest).bit_length() - 1
            if at := [x for x in list(self.by_free[free])[:2] if x != but]:
                return min(at)
            rest &= rest - 1
            length, rest = free + 1, self.seen >> (free + 1)
        return None

    def add(self, item: tuple[int, int]) -> None:
        if (at := self.tightest(item[0])) is None:
            self.items.append([])
            self.free.append(self.size)
            at = len(self.free) - 1
            self._file(at)
        self.change(at, [], [item])


class Exchanges:
    """The pieces of all underfull sequences, by the sequence's free space and the piece's length."""

    def __init__(self, bins: Bins):
        self.bins = bins
        self.holders: dict[int, dict[int, set[int]]] = {}
        self.held: dict[int, int] = {}  # bit n of held[f] is set if a sequence with f places free has a piece of length n
        for at in range(len(bins.free)):
            self.enter(at)

    def enter(self, at: int) -> None:
        if free := self.bins.free[at]:
            lengths = self.holders.setdefault(free, {})
            for n in {x[0] for x in self.bins.items[at]}:
                lengths.setdefault(n, set()).add(at)
                self.held[free] = self.held.get(free, 0) | 1 << n

    def leave(self, at: int) -> None:
        if free := self.bins.free[at]:
            for n in {x[0] for x in self.bins.items[at]}:
                same = self.holders[free][n]
                same.discard(at)
                if not same:
                    self.held[free] ^= 1 << n

    def largest(self, given: int, most: int) -> tuple[int, int, int] | None:
        """(sequence, length to give, length to get back) that moves most tokens into a sequence with at most ``most`` free.

        Bits of ``given`` are the lengths that can be given.
        """
        met = 0
        for more in range(min(most, max((f for f, held in self.held.items() if held and f <= most), default=0)), 0, -1):
            met |= self.held.get(more, 0)
            if back := (given >> more) & met:
                n = back.bit_length() - 1
                free = next(f for f in range(more, most + 1) if self.held.get(f, 0) >> n & 1)
                return min(self.holders[free][n]), n + more, n
        return None


def pack(lengths: list[int], size: int) -> list[list[int]]:
    """Items of each sequence, by their positions in ``lengths``; no sequence exceeds ``size``."""
    bins = Bins(size)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        bins.add((lengths[i], i))
    exchanges, better = Exchanges(bins), True
    while better:
        better = False
        for at in sorted((at for at, free in enumerate(bins.free) if free and bins.items[at]), key=lambda at: (-bins.free[at], at)):
            while bins.items[at] and _improve(bins, exchanges, at):
                better = True
    return [[i for _, i in items] for items in bins.items if items]


def _improve(bins: Bins, exchanges: Exchanges, at: int) -> bool:
    """One change that drains sequence ``at`` into a fuller one, if there is any."""
    mine = bins.items[at]
    for x in reversed(mine):  # move a whole piece
        to = bins.tightest(x[0], but=at)
        if to is not None and bins.free[to] < bins.free[at] + x[0]:
            _change(bins, exchanges, at, to, [x], [])
            return True
    by_length = {x[0]: x for x in mine}
    single = sum(1 << n for n in by_length)
    given = single
    for n, x in by_length.items():  # two pieces, of equal length only where there are two
        twice = mine[bisect_left(mine, (n, -1))] != x
        given |= (single if twice else single ^ 1 << n) << n
    exchanges.leave(at)
    found = exchanges.largest(given, bins.free[at])
    exchanges.enter(at)
    if found is None:
        return False
    to, total, back = found
    if total in by_length:
        lot = [by_length[total]]
    else:
        n = next(n for n in by_length if total - n in by_length and (2 * n != total or mine[bisect_left(mine, (n, -1))] != by_length[n]))
        lot = [by_length[n], by_length[total - n] if 2 * n != total else mine[bisect_left(mine, (n, -1))]]
    theirs = bins.items[to]
    _change(bins, exchanges, at, to, lot, [theirs[bisect_left(theirs, (back, -1))]])
    return True


def _change(bins: Bins, exchanges: Exchanges, at: int, to: int, lot: list, back: list) -> None:
    exchanges.leave(at)
    exchanges.leave(to)
    bins.change(to, back, lot)
    bins.change(at, lot, back)
    exchanges.enter(at)
    exchanges.enter(to)


def packed(found: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """The pieces with the sequence and offset each is given. Full pieces are sequences of their own."""
    found = saved(found)
    groups = max(1, -(-found.count() // group_rows))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequences = pack(rows["length"].tolist(), length)
        order = np.concatenate([np.array(s) for s in sequences])
        out = rows.iloc[order].reset_index(drop=True)
        number = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
        before = out["length"].cumsum() - out["length"]
        out["offset"] = before - before.groupby(number).transform("min")
        out["sequence_id"] = rows["group"].iat[0] * (1 << 32) + number
        return out[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    dealt = found.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack; ``tokenizer`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    return packed(pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def query_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(documents(spark, root))
