"""Byte-level prediction by partial matching (PPM) with a static model.

A byte is coded in the longest context in which it was observed. Each longer context emits an
*escape*, whose count is the number of distinct bytes observed there (Moffat's method C, 1990), and
those bytes are excluded from the shorter contexts.

A *gram* is a byte and its context packed into one integer, with the byte in the lowest eight bits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

MAX_ORDER = 6
STRETCH_BYTES = 1024 * 1024


def iter_gram_chunks(text: bytes, order: int) -> Iterator[np.ndarray]:
    """Yield the gram for every byte of a text in bounded chunks. The text is left-padded with spaces."""
    padded = b" " * order + text + bytes(7)
    for start in range(0, len(text), STRETCH_BYTES):
        windows = np.ndarray(
            min(STRETCH_BYTES, len(text) - start), ">u8", padded, start, (1,)
        )
        yield (windows >> 8 * (7 - order)).view(np.int64)


class _Level(NamedTuple):
    """Statistics for one context length. Each array ends in a zero sentinel for failed lookups (index -1)."""

    grams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    escapes: np.ndarray
    excluded_below: np.ndarray


class ContextTree:
    """PPM model for one language, built from the counts of its distinct highest-order grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self._levels = {}
        for length in range(order, -1, -1):
            context_idx, contexts = pd.factorize(grams >> 8)
            suffix_idx, suffix_grams = pd.factorize(grams & _mask(length - 1))
            suffix_counts = np.bincount(suffix_idx, counts)
            sums = (
                np.append(np.bincount(context_idx, values), 0)
                for values in (counts, None, suffix_counts[suffix_idx])
            )
            self._levels[length] = _Level(
                pd.Index(grams), np.append(counts, 0), pd.Index(contexts), *sums
            )
            grams, counts = suffix_grams, suffix_counts

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of each gram's byte given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = 0
        for length, level in self._levels.items():
            keys = grams[pending] & _mask(length)
            context_idx = level.contexts.get_indexer(keys >> 8)
            count = level.counts[level.grams.get_indexer(keys)]
            # Escaping an unseen context costs zero bits, since the escape is its only symbol.
            escapes = np.maximum(level.escapes[context_idx], 1)
            bits[pending] -= np.log2(
                np.where(count > 0, count, escapes)
                / (level.totals[context_idx] - excluded + escapes)
            )
            pending = pending[count == 0]
            excluded = level.excluded_below[context_idx[count == 0]]
        bits[pending] += np.log2(max(1, 256 - len(self._levels[0].grams)))
        return bits


def _mask(context_length: int) -> int:
    return (1 << 8 * (context_length + 1)) - 1
