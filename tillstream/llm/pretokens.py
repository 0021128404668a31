"""Vectorized BPE pre-tokenization, which splits millions of characters into words at a time.

Lowercasing, Unicode composition and character classes beyond the Latin alphabets use the `tokenizers`
library, since Python's Unicode version differs from the one the vocabularies were built with.
"""

import re

import numpy as np
from tokenizers import Regex, normalizers

# The split pattern and normalizers that identify a lowercasing, whitespace-dropping tokenizer config.
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BARE_WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHARACTER_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_BEYOND_LATIN = re.compile("[^\x00-\u02ff]")


class SpacePreservingPreTokenizer:
    """Losslessly splits text into runs of letters, digits or symbols, each with its leading space."""

    def normalize(self, text: str) -> str:
        return text

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code points, word-start mask and per-text word counts for non-empty texts."""
        code_points, char_classes, text_offsets = _classify_characters(texts)
        is_space = char_classes == _SPACE
        is_word_start = _class_boundaries(char_classes)
        is_word_start[1:] &= is_space[1:] | (code_points[:-1] != ord(" "))
        precedes_word = np.append(is_space[:-1] & ~is_space[1:], False)
        precedes_word[text_offsets - 1] = False
        is_word_start |= precedes_word
        is_word_start[text_offsets] = True
        _mark_contractions(code_points, is_word_start, text_offsets)
        return (
            code_points,
            is_word_start,
            _count_flags_per_text(is_word_start, text_offsets),
        )


class LowercasePreTokenizer:
    """Splits lowercased text into runs of letters, runs of symbols and single digits, dropping whitespace."""

    def normalize(self, text: str) -> str:
        if text.isascii() or not _BEYOND_LATIN.search(text):
            return text.lower()
        return normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str(text)

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code points, word-start mask and per-text word counts for non-empty texts."""
        code_points, char_classes, text_offsets = _classify_characters(texts)
        is_word_start = _class_boundaries(char_classes) | (char_classes == _NUMBER)
        is_word_start[text_offsets] = True
        _mark_contractions(code_points, is_word_start, text_offsets)
        non_space = char_classes != _SPACE
        return (
            code_points[non_space],
            is_word_start[non_space],
            _count_flags_per_text(is_word_start & non_space, text_offsets),
        )


def build_pre_tokenizer(
    config: dict,
) -> SpacePreservingPreTokenizer | LowercasePreTokenizer:
    """Build the pre-tokenizer specified by a tokenizer config."""
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"]:
        if not normalizer and not splits and byte_level.get("use_regex", True):
            return SpacePreservingPreTokenizer()
        steps = [step["type"] for step in normalizer.get("normalizers", [])]
        patterns = [split.get("pattern") for split in splits]
        if steps == _BARE_WORD_NORMALIZERS and patterns == [
            {"Regex": _BARE_WORD_PATTERN}
        ]:
            return LowercasePreTokenizer()
    raise ValueError(
        "only byte-level tokenizers of spaced words or of bare lower-case words are supported"
    )


def _classify_characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    alphabet = "".join(
        map(chr, [*range(128), *np.unique(code_points[code_points >= 128])])
    )
    class_lookup = np.full(ord(alphabet[-1]) + 1, _OTHER, np.uint8)
    for char_class, pattern in _CHARACTER_CLASSES.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]"), "").normalize_str(
            alphabet
        )
        class_lookup[list(map(ord, matched_chars))] = char_class
    lengths = np.array([len(text) for text in texts])
    return code_points, class_lookup.take(code_points), np.cumsum(lengths) - lengths


def _class_boundaries(char_classes: np.ndarray) -> np.ndarray:
    return np.append(True, char_classes[1:] != char_classes[:-1])


def _count_flags_per_text(flags: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    return np.diff(
        np.searchsorted(np.flatnonzero(flags), np.append(text_offsets, len(flags)))
    )


def _mark_contractions(
    code_points: np.ndarray, is_word_start: np.ndarray, text_offsets: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    n_remaining = (
        np.append(text_offsets, len(code_points))[
            np.searchsorted(text_offsets, apostrophes, "right")
        ]
        - apostrophes
    )
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes[n_remaining > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        match_ends = match_starts + 1 + len(suffix)
        is_word_start[match_starts + 1] = False
        is_word_start[match_ends[match_ends < len(code_points)]] = True
