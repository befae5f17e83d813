"""Token ids of single words, each worked out once per worker process.

Byte-pair tokenizers never join words across white space, so a text's ids are those of its parts.
Most parts are letters followed by a little punctuation; these go straight to the tokenizer's merge
model, which is several times faster than its full pipeline. Everything else takes the pipeline.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np

# Letters that normalisation leaves as they are and that have a one-letter lower case; then marks
# that form one pre-token after letters (no apostrophe, which can begin a contraction).
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]*)([.,;:!?*#$%&]*)")


def byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in own else chr(next(others)) for b in range(256)}


@lru_cache(maxsize=4)
def load(path: str):
    """The ``tokenizers`` vocabulary at a path, without truncation or padding; kept by the worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordIds(dict):
    """Word to its ids as little-endian unsigned 32-bit numbers, with ``before`` put in front of every word.

    When full, it keeps the words that came first, which are the frequent ones.
    """

    def __init__(self, path: str, before: str = "", lower: bool = False, most: int = 500_000):
        self.tokenizer, self.before, self.lower, self.most = load(path), before, lower, most
        self.model, self.letters = self.tokenizer.model, byte_letters()

    def _merged(self, plain: str) -> list[int]:
        text = plain if plain.isascii() and " " not in plain else "".join(self.letters[b] for b in plain.encode())
        return [token.id for token in self.model.tokenize(text)]

    def __missing__(self, word: str) -> bytes:
        parts = PLAIN.fullmatch(word)
        if parts is None or not word:
            ids = self.tokenizer.encode(self.before + word, add_special_tokens=False).ids
        else:
            letters, marks = parts.groups()
            if self.lower:
                letters = letters.lower()
            ids = self._merged(self.before + (letters or marks)) + (self._merged(marks) if letters and marks else [])
        found = np.array(ids, "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= self.most:
                kept = dict(islice(self.items(), self.most // 2))
                self.clear()
                self.update(kept)
            self[word] = found
        return found


@lru_cache(maxsize=2)
def word_ids(path: str, before: str = "", lower: bool = False) -> WordIds:
    return WordIds(path, before, lower)


class WordEncoder:
    """Ids of whole texts for a vocabulary that lower-cases and drops white space.

    Only spaces and line breaks separate words here; other white space stays inside a word and is
    left to the tokenizer.
    """

    def __init__(self, path: str):
        self.known = word_ids(path, lower=True)

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))
