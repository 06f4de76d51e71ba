"""A bag-of-words text encoder that needs no model. It captures lexical overlap, not semantic similarity."""

import hashlib
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from tablelens.functions.vectors import DIMENSION

_WORD = re.compile(r"[^\W_]+")


def tokenize_text(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return _WORD.findall(text.lower())


class WordCountEncoder:
    """Feature hashing: L2-normalized word counts per MD5 bucket. Text with no words counts as one empty token."""

    def __init__(self, dimension: int = DIMENSION):
        self.dimension = dimension
        self._slot = lru_cache(maxsize=1 << 18)(self._hash)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        counts = np.empty((len(texts), self.dimension))
        for row, text in enumerate(texts):
            counts[row] = np.bincount(
                list(map(self._slot, tokenize_text(text) or [""])),
                minlength=self.dimension,
            )
        return (counts / np.linalg.norm(counts, axis=1, keepdims=True)).astype(
            np.float32
        )

    def _hash(self, word: str) -> int:
        return (
            int.from_bytes(
                hashlib.md5(word.encode(), usedforsecurity=False).digest()[:4]
            )
            % self.dimension
        )
