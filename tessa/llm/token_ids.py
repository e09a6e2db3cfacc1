"""Token ids of whole texts by a stored tokenizer, computed once per distinct word.

For tokenizers that drop white space and make one piece of each run of letters, so that a
text's ids are those of its words in a row. A task keeps the ids of words it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer


class WordTokenizer:
    """Ids of texts as a compact unsigned integer array."""

    def __init__(self, path: str, keep: int = 1_200_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.spelled: dict[str, str] = {}
        self.keep = keep
        self.known: dict[bytes, bytes] = {}

    def _pieces(self, piece: str) -> array:
        """Ids of one run of letters or of signs, as the pre-tokeniser hands it to the model."""
        if not piece.isascii():
            for char in set(piece) - self.spelled.keys():
                self.spelled[char] = self.tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
            piece = "".join(map(self.spelled.__getitem__, piece))
        return array(self.dtype.char, [token.id for token in self.tokenizer.model.tokenize(piece)])

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words: letters with at most one sign after them directly, others by the whole tokenizer."""
        if len(self.known) + len(words) > self.keep:
            self.known.clear()
        for k in range(0, len(words), 1000):
            some = words[k:k + 1000]
            joined = b" ".join(some).decode()
            other_spaces = re.search(r"[^\S ]", joined)
            plain = [""] * len(some) if other_spaces else self.tokenizer.normalizer.normalize_str(joined).split(" ")
            for word, text in zip(some, plain, strict=True):
                if text.isalpha():
                    self.known[word] = self._pieces(text).tobytes()
                elif text[:-1].isalpha() and text[-1] in ".,":
                    self.known[word] = (self._pieces(text[:-1]) + self._pieces(text[-1])).tobytes()
                else:
                    ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
                    self.known[word] = array(self.dtype.char, ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, without special tokens around it; a null text counts as empty."""
        split = [(t or "").encode().split() for t in texts]
        new = set().union(*split) - self.known.keys()
        if new:
            if len(self.known) + len(new) > self.keep:
                new = set().union(*split)
            self._learn(list(new))
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), self.dtype) for words in split]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
