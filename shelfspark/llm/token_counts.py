"""Exact token counts of texts of any length, with bounded memory.

Huge documents are encoded in overlapping chunks with offsets. Two neighbouring chunks are spliced
at a boundary inside their overlap that no context can move: a space after a visible character, where
this family of tokenizers always starts a new pre-token. The tokens that follow it in the overlap must
agree in both chunks; if there is no such boundary, the overlap is widened, in the end to the whole
rest. Texts that fit into one chunk are cut at the same kind of boundary and their parts' counts
remembered, as most words are frequent.

Defined results: null counts as empty text, with no bytes and no tokens; repeated rows count alike.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm.texts import documents, id_and_text, map_slices
from shelfspark.llm.word_tokens import load, word_ids

CHUNK = 32_768  # characters
OVERLAP = 512
LIMIT = 1024  # tokens
BOUNDARY = re.compile(r"(?<=[!-~\w]) ")
UNSAFE = re.compile(r"[^!-~\w] ")  # a space that doesn't follow a visible character


class TokenCounter:
    """Counts tokens as a byte-level ``tokenizers`` vocabulary gives them, without added special tokens."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer, self.chunk, self.overlap = load(path), chunk, overlap
        self.known = word_ids(path, before=" ")

    def count(self, text: str) -> int:
        return self._count_long(text) if len(text) > self.chunk else self._count_short(text)

    def _count_short(self, text: str) -> int:
        if UNSAFE.search(text) or text.startswith(" "):
            cuts = [0, *(m.start() for m in BOUNDARY.finditer(text)), len(text)]
            first, words = text[: cuts[1]], [text[a + 1 : b] for a, b in zip(cuts[1:-1], cuts[2:], strict=True)]
        else:
            first, *words = text.split(" ")
        ids = len(self.tokenizer.encode(first, add_special_tokens=False)) * 4 + sum(map(len, map(self.known.__getitem__, words)))
        return ids // 4

    def _encoded(self, text: str, start: int, stop: int) -> tuple[list[int], list[int]]:
        """Ids of a chunk and where in the text each ends."""
        found = self.tokenizer.encode(text[start:stop], add_special_tokens=False)
        return found.ids, [start + end for _, end in found.offsets]

    def _count_long(self, text: str) -> int:
        total, done, stop = 0, 0, self.chunk  # tokens up to the character ``done`` are counted
        left = self._encoded(text, 0, stop)
        while stop < len(text):
            overlap = self.overlap
            further = min(len(text), stop + self.chunk - self.overlap)
            while True:
                start = max(done, stop - overlap)
                right = self._encoded(text, start, further)
                splice = self._splice(text, start, stop, left, right)
                if splice is not None or start == done:
                    break
                overlap *= 2
            if splice is None:  # nothing in the whole chunk splits: take a longer one
                stop = min(len(text), stop + max(self.chunk, stop - done))
                left = self._encoded(text, done, stop)
                continue
            total += bisect_right(left[1], splice) - bisect_right(left[1], done)
            left, done, stop = right, splice, further
        return total + len(left[1]) - bisect_right(left[1], done)

    @staticmethod
    def _splice(text: str, start: int, stop: int, left: tuple, right: tuple) -> int | None:
        """The first stable boundary from which both chunks agree up to the last one of their overlap."""
        stable = [m.start() for m in BOUNDARY.finditer(text, start + 1, stop)]
        if len(stable) < 2:
            return None
        first, last = stable[0], stable[-1]
        a, b = (slice(bisect_right(ends, first), bisect_right(ends, last)) for _, ends in (left, right))
        return first if left[0][a] == right[0][b] and left[1][a] == right[1][b] else None


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document; the default vocabulary is byte_bpe_50k.json in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def make():
        counter = TokenCounter(path)

        def each(rows):
            texts = [t or "" for t in rows["text"]]
            counts = [counter.count(t) for t in texts]
            return {"doc_id": rows["doc_id"], "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts], "n_tokens": counts, "over_limit": [n > limit for n in counts]}

        return each

    return map_slices(id_and_text(docs), make, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def query_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of all documents."""
    return token_counts(documents(spark, root))
