"""Vectorized byte-pair encoding and decoding, with words split at unmergeable byte pairs.

Two bytes that are not adjacent in any token can never be merged, so a word can be split between them
and its fragments encoded independently. Fragments repeat heavily, so they are deduplicated per batch
and encoded together, and their ids are concatenated in text order.

Ids are packed as little-endian uint32 binary, the format that trainers memory-map.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstream.llm.arrays import batch_by_size, factorize, ranges
from tillstream.llm.frames import BATCH_BYTES, make_batch_udf, text_bytes
from tillstream.llm.pretokens import build_pre_tokenizer

ID_TYPE = np.dtype("<u4")

# Bytes that tokenizer files represent as themselves; the others map to U+0100 and up, in order.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NO_MERGE = np.iinfo(np.uint32).max
_WORD_END = re.compile(r"(?<=\S) ")
_CHUNK_CHARACTERS = 256 * 1024


class BytePairTokenizer:
    """Byte-level BPE that matches the `tokenizers` library, without token insertion, truncation or padding."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        _check_supported(config)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        remapped = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        char_to_byte = {chr(b): b for b in _VISIBLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(remapped)
        }
        token_bytes = {
            i: bytes(map(char_to_byte.get, token.removesuffix(suffix)))
            for token, i in vocab.items()
        }

        self._words = build_pre_tokenizer(config)
        self._special_ids = {
            token["content"]: np.array(token["id"], ID_TYPE).tobytes()
            for token in added_tokens
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._marks_word_ends = bool(suffix)
        alphabet = sorted(char_to_byte, key=char_to_byte.get)
        self._byte_ids = np.array(
            [[vocab[char + end] for char in alphabet] for end in ("", suffix)], np.int32
        )
        adjacent_pairs = {
            pair for token in token_bytes.values() for pair in pairwise(token)
        }
        self._forces_cut = np.ones(256 * 256, bool)
        self._forces_cut[[first << 8 | second for first, second in adjacent_pairs]] = (
            False
        )

        rules = np.array(
            [[vocab[a], vocab[b], vocab[a + b]] for a, b in merges], int
        ).reshape(-1, 3)
        _check_merge_order(rules, max(token_bytes) + 1)
        self._pairs = pd.Index(rules[:, 0] << 32 | rules[:, 1])
        self._merged_ids = rules[:, 2].astype(np.int32)

        id_to_bytes = (
            token_bytes
            if config["decoder"]
            else {i: token.encode() for token, i in vocab.items()}
        )
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 2)], pa.large_binary()
        )
        self._separator = b"" if config["decoder"] else b" "

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "BytePairTokenizer":
        """Load a tokenizer file from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                    encoding="utf-8"
                )
            )
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids. Special tokens in the text map to their own ids."""
        split_texts = [self._special.split(text) for text in texts]
        segments = [
            self._words.normalize(part) for parts in split_texts for part in parts[::2]
        ]
        chunks = (
            (i, chunk)
            for i, segment in enumerate(segments)
            for chunk in _split_into_chunks(segment)
        )
        encoded = [[] for _ in segments]
        for segment_indices, batch in batch_by_size(
            chunks, BATCH_BYTES + _CHUNK_CHARACTERS
        ):
            for i, ids in zip(segment_indices, self._encode_stretches(batch)):
                encoded[i].append(ids)
        packed_segments = map(b"".join, encoded)
        return [
            b"".join(
                self._special_ids[part] if i % 2 else next(packed_segments)
                for i, part in enumerate(parts)
            )
            for parts in split_texts
        ]

    def decode(self, packed_ids: list[bytes]) -> list[str]:
        """Decode each id sequence to text, including special tokens. Unknown ids are skipped."""
        ids = np.frombuffer(b"".join(packed_ids), ID_TYPE)
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        offsets = np.cumsum([0, *map(len, packed_ids)]) // ID_TYPE.itemsize
        if tokens.null_count:
            offsets = np.searchsorted(
                np.flatnonzero(tokens.is_valid().to_numpy(zero_copy_only=False)),
                offsets,
            )
        tokens_by_text = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(tokens_by_text, pa.scalar(self._separator, tokens.type))
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_stretches(self, chunks: list[str]) -> list[bytes]:
        code_points, char_starts_word, word_counts = self._words.split(chunks)
        if not len(code_points):
            return [b""] * len(chunks)
        data = np.frombuffer(str(code_points.data, "utf-32-le").encode(), np.uint8)
        byte_starts_word = np.zeros(len(data) + 1, bool)
        byte_starts_word[np.append(data & 0xC0 != 0x80, True)] = np.append(
            char_starts_word, True
        )

        is_boundary = byte_starts_word.copy()
        is_boundary[1:-1] |= self._forces_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        offsets = np.flatnonzero(is_boundary)
        fragment_starts_word = byte_starts_word[offsets]
        ids, id_counts = self._encode_fragments(
            data, offsets, fragment_starts_word[1:] & self._marks_word_ends
        )

        first_fragments = np.flatnonzero(fragment_starts_word)[
            np.append(0, np.cumsum(word_counts))
        ]
        id_offsets = np.append(0, np.cumsum(id_counts))[first_fragments]
        return [ids[start:stop].tobytes() for start, stop in pairwise(id_offsets)]

    def _encode_fragments(
        self, data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the concatenated token ids of all fragments and the token count of each."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        dict_indices = (
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
            .dictionary_encode()
            .indices
        )
        codes, unique_keys = factorize(dict_indices.to_numpy() * 2 + ends_word)
        representatives = np.empty(len(unique_keys), int)
        representatives[codes] = np.arange(len(codes))

        sizes = offsets[representatives + 1] - offsets[representatives]
        fragment_bytes = data[ranges(offsets[representatives], sizes)]
        last_indices = np.cumsum(sizes) - 1
        symbols = self._byte_ids[0].take(fragment_bytes)
        symbols[last_indices] = self._byte_ids[
            unique_keys % 2, fragment_bytes[last_indices]
        ]
        symbols = self._merge(symbols, last_indices)

        token_positions = np.flatnonzero(symbols >= 0)
        token_offsets = np.searchsorted(token_positions, np.append(0, last_indices + 1))
        counts = np.diff(token_offsets)[codes]
        return (
            symbols[token_positions]
            .astype(ID_TYPE)
            .take(ranges(token_offsets[codes], counts)),
            counts,
        )

    def _merge(self, symbols: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
        """Apply each fragment's lowest-rank merge until none remain. Positions removed by a merge are set to -1."""
        result, indices = symbols.copy(), np.arange(len(symbols), dtype=np.int32)
        is_last = np.zeros(len(symbols), bool)
        is_last[last_indices] = True
        ranks, stale = np.full(len(symbols), _NO_MERGE, np.uint32), np.flatnonzero(
            ~is_last
        )
        while len(symbols):
            ranks[stale] = self._pairs.get_indexer(
                symbols[stale].astype(int) << 32 | symbols[stale + 1]
            )
            offsets = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            merge_pos = _non_overlapping_positions(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )

            symbols[merge_pos] = result[indices[merge_pos]] = self._merged_ids[
                ranks[merge_pos]
            ]
            result[indices[merge_pos + 1]], is_active[merge_pos + 1] = -1, False
            ranks[merge_pos], is_last[merge_pos] = _NO_MERGE, is_last[merge_pos + 1]
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_pos] = True
            active = np.flatnonzero(is_active)
            symbols, indices, ranks, is_last, is_new = (
                a.take(active) for a in (symbols, indices, ranks, is_last, is_new)
            )
            stale = np.flatnonzero((is_new[:-1] | is_new[1:]) & ~is_last[:-1])
        return result


def encode_texts(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add or replace the `token_ids` column with the packed token ids of the full `text`.

    Rows are encoded independently and without a shuffle, so duplicate rows, null ids and empty inputs
    need no special handling. A null or empty text yields no ids. Long texts are encoded in chunks.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            tokenizer.encode(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            ),
            pa.binary(),
        )

    return docs.withColumn(
        "token_ids",
        make_batch_udf(docs.sparkSession, encode, pa.binary())(text_bytes()),
    )


def decode_tokens(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add or replace the `decoded` column with the text of `token_ids`. Null decodes to an empty string."""

    def decode(packed_ids: pa.Array) -> pa.Array:
        return pa.array(
            tokenizer.decode(packed_ids.fill_null(b"").to_pylist()), pa.string()
        )

    return df.withColumn(
        "decoded", make_batch_udf(df.sparkSession, decode, pa.string())("token_ids")
    )


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split a long text before spaces that follow a word, where every pre-tokenizer splits anyway."""
    start = 0
    while start < len(text):
        match = _WORD_END.search(text, start + _CHUNK_CHARACTERS)
        stop = match.start() if match else len(text)
        yield text[start:stop]
        start = stop


def _non_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaaa", by selecting positions greedily from left to right."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    options += [
        token["normalized"] and config["normalizer"] for token in config["added_tokens"]
    ]
    if (
        model["type"] != "BPE"
        or any(options)
        or decoder
        and decoder["type"] != "ByteLevel"
    ):
        raise ValueError(
            "only plain byte-level BPE with literal special tokens is supported"
        )


def _check_merge_order(rules: np.ndarray, vocab_size: int) -> None:
    """Check that no merge enables an earlier one; otherwise a pair's occurrences cannot all be merged at once."""
    ranks = np.arange(len(rules))
    creation_ranks = np.full(vocab_size, -1)
    np.maximum.at(creation_ranks, rules[:, 2], ranks)
    if (creation_ranks[rules[:, :2]] > ranks[:, None]).any():
        raise ValueError("a merge uses a token that a later merge makes")
