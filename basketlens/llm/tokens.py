"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken

# The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_UNSAFE = re.compile(r" (?=\s|\Z)")
_MOST_WORDS = 1 << 18
_LONG_WORD = 64


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of words that follow a blank, as they are met."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        if len(word) <= _LONG_WORD:
            if len(self) >= _MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the text, the same as of encoding it whole: no token of this vocabulary
        reaches over the front of a blank that a visible character follows, so such texts
        are put together from their words."""
        if _UNSAFE.search(text):
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        first, *words = text.split(" ")
        return array("I", self.encoding.encode_ordinary(first)).tobytes() + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_ids(ranks_file: str) -> WordIds:
    """The encoder of a vocabulary in tiktoken's rank format. Strings of special tokens in a
    text are ordinary text."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    name = os.path.basename(ranks_file)
    return WordIds(tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))
