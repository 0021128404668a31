"""Brute-force reference implementations of the operators, intended for small inputs."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pieces(rows: list[tuple], tokenizer_name: str) -> list[tuple]:
    """Return (id, piece index, start, length, checksum) for 2048-token pieces counted from each document's end."""
    result = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(tokenizer_name, text), 0]
        for piece, (start, stop) in enumerate(
            pairwise([0, *range(len(ids), 0, -2048)[::-1]])
        ):
            result.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(packed(ids[start:stop])),
                )
            )
    return result


def remove_repeated_lines(rows: list[tuple]) -> list[tuple]:
    """Return (id, deduplicated text, line count, dropped line count) for each row."""

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\f\r"))

    doc_ids = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 20 and doc_id is not None:
                doc_ids[normalize(line)].add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            ln
            for ln in lines
            if len(doc_ids[normalize(ln)]) < 3 or max(doc_ids[normalize(ln)]) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


def remove_repeated_windows(rows: list[tuple], window: int) -> list[tuple]:
    """Return (id, remaining words joined by spaces, word count, removed word count) for each row."""

    def make_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in make_ngrams(split_words(text)):
            min_id_by_ngram.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate(make_ngrams(words)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_indices.update(range(start, start + window))
        remaining_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        result.append((doc_id, remaining_text, len(words), len(removed_indices)))
    return result


def simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def min_reachable_ids(
    ids: list[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """For each index in `ids`, return the smallest id in its connected component."""
    labels = {}
    for start in range(len(ids)):
        if start not in labels:
            component = [start]
            for node in component:
                component += [
                    other
                    for other in range(len(ids))
                    if has_edge(node, other) and other not in component
                ]
            labels |= dict.fromkeys(
                component,
                min((ids[i] for i in component if ids[i] is not None), default=None),
            )
    return [labels[node] for node in range(len(ids))]


def simhash_groups(rows: list[tuple]) -> list[tuple]:
    """Return (id, unsigned fingerprint, smallest id in the connected component) for each row."""
    ids = [doc_id for doc_id, _ in rows]
    hashes = [simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            hashes,
            min_reachable_ids(
                ids, lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 4
            ),
        )
    )


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def top_k_inner_products(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    """Return (query id, rank, candidate id, score) for the top `k` candidates of each query."""
    vectors = [
        (i, [math.floor(256 * x) for x in vector])
        for i, vector in rows
        if i is not None and is_finite(vector)
    ]
    result = []
    for query_id, query in vectors:
        if query_id % query_stride == 0:
            scored = sorted(
                (-sum(a * b for a, b in zip(query, other)), i)
                for i, other in vectors
                if i != query_id
            )
            result += [
                (query_id, rank, i, -neg_score)
                for rank, (neg_score, i) in enumerate(scored[:k], 1)
            ]
    return result


def cosine_groups(rows: list[tuple], min_cosine: float = 0.9) -> list[tuple]:
    """Return (id, degree, smallest id in the connected component, whether the row has that id) for each row."""
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = np.zeros((len(rows), max(len(vector or []) for _, vector in rows)))
    for unit_vector, (_, vector) in zip(unit_vectors, rows):
        if is_finite(vector) and any(vector):
            unit_vector[: len(vector)] = vector / np.linalg.norm(vector)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(rows), dtype=bool
    )
    labels = min_reachable_ids(ids, adjacency.item)
    return [
        (i, int(n), label, i is not None and i == label)
        for i, n, label in zip(ids, adjacency.sum(axis=1), labels)
    ]
