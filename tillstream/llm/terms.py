"""Batched term extraction and TF-IDF vectorization."""

import re
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import ranges
from tillstream.llm.block_max import SparseVector

_STEM_LENGTHS = range(4, 9)
_BACKGROUND_IDF = 0.5
_ASCII_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")


class TermFrequencies(NamedTuple):
    """Sparse term counts, sorted by text index (`rows`) and then by vocabulary index (`terms`)."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array
    words_per_text: np.ndarray


def term_frequencies(
    texts: pa.Array, vocabulary: list[str] | None = None
) -> TermFrequencies:
    """Count terms in UTF-8 texts, restricted to `vocabulary` if given.

    Terms are the lowercased words plus their prefix stems of several lengths, which also match unseen inflections.
    """
    tokenized = pc.ascii_split_whitespace(
        pa.array([_normalize_text(text) for text in texts.to_pylist()], pa.string())
    )
    words = tokenized.flatten().dictionary_encode()
    candidates = (
        np.arange(len(words.dictionary))
        if vocabulary is None
        else _find_prefix_matches(vocabulary, words.dictionary)
    )
    source_idx, term_strings = _extract_terms(words.dictionary.take(candidates))
    vocab_array = (
        term_strings.unique()
        if vocabulary is None
        else pa.array(vocabulary, pa.string())
    )
    term_ids = pc.index_in(term_strings, vocab_array).fill_null(-1).to_numpy()
    source_idx = candidates[source_idx[term_ids >= 0]]
    term_ids = term_ids[term_ids >= 0]

    terms_per_word = np.bincount(source_idx, minlength=len(words.dictionary))
    positions = np.flatnonzero((terms_per_word > 0).take(words.indices.to_numpy()))
    word_ids = words.indices.to_numpy()[positions]
    offsets = np.cumsum(terms_per_word) - terms_per_word
    sizes = terms_per_word[word_ids]
    rows = np.repeat(tokenized.value_parent_indices().to_numpy()[positions], sizes)
    terms = term_ids[np.argsort(source_idx, kind="stable")][
        ranges(offsets[word_ids], sizes)
    ]
    pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
    return TermFrequencies(
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        counts,
        vocab_array,
        tokenized.value_lengths().to_numpy(),
    )


@dataclass(frozen=True)
class TermSpace:
    """A vocabulary and its inverse document frequencies.

    An extra background dimension scales with a text's word count, so that a short post and a long
    book containing the same term get vectors that point in different directions.
    """

    vocabulary: list[str]
    rarity: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.vocabulary) + 1

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized TF-IDF vectors as (row, dimension, weight) arrays for texts with any vocabulary term."""
        tf = term_frequencies(texts, self.vocabulary)
        matched_rows = np.unique(tf.rows)
        row_ends = np.searchsorted(tf.rows, matched_rows, "right")
        background_weights = _BACKGROUND_IDF * np.sqrt(tf.words_per_text[matched_rows])
        weights = np.insert(
            (1 + np.log(tf.counts)) * self.rarity[tf.terms],
            row_ends,
            background_weights,
        )
        rows = np.insert(tf.rows, row_ends, matched_rows)
        terms = np.insert(tf.terms, row_ends, len(self.vocabulary))
        return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]

    def vectors(self, texts: pa.Array) -> list[SparseVector]:
        rows, terms, weights = self.postings(texts)
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [
            SparseVector(terms[start:stop], weights[start:stop])
            for start, stop in pairwise(bounds)
        ]


def _find_prefix_matches(vocabulary: list[str], words: pa.Array) -> np.ndarray:
    """Return the indices of words that could yield a vocabulary term, since all of a word's terms share its prefix."""
    prefix_length = min(_STEM_LENGTHS)
    prefixes = pa.array([term[:prefix_length] for term in vocabulary], pa.string())
    return np.flatnonzero(
        pc.is_in(pc.utf8_slice_codeunits(words, 0, prefix_length), prefixes)
    )


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Expand words into terms, returning parallel arrays of source word indices and terms."""
    word_lengths = pc.utf8_length(words).to_numpy()
    source_idx = [np.flatnonzero(word_lengths)]
    terms = [words.filter(word_lengths > 0)]
    for length in _STEM_LENGTHS:
        source_idx.append(np.flatnonzero(word_lengths > length))
        terms.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words.take(source_idx[-1]), 0, length), "-", ""
            )
        )
    return np.concatenate(source_idx), pa.concat_arrays(terms)


def _normalize_text(text: bytes) -> bytes:
    lower = (
        text.lower()
        if text.isascii()
        else _NON_ASCII_SEPARATOR.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    )
    return lower.translate(_ASCII_SEPARATORS_TO_SPACE).strip()
