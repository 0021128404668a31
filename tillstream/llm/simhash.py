"""Near-duplicate text detection with SimHash fingerprints and covering locality-sensitive hashing.

Covering masks (Pagh, 2016) have no false negatives: for any two fingerprints within the maximum
Hamming distance, some mask clears every differing bit. Identical fingerprints share one graph node,
and tasks emit spanning-forest edges rather than all matching pairs.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillstream.llm.components import UnionFind, label_components
from tillstream.llm.frames import (
    DOC_KEY_COLUMNS,
    make_batch_udf,
    keyed_texts,
    filter_by_doc_keys,
    record_batch,
    store,
    text_bytes,
)
from tillstream.llm.tiles import BLOCK_ROWS, compare_in_tiles

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_LINKS_SCHEMA = "node long, other long"


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its word-shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, int)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def covering_masks(max_distance: int) -> list[int]:
    """Return signed 64-bit masks such that any `max_distance` bits are all cleared by at least one mask.

    Each bit is labeled with a non-zero binary vector of length `max_distance + 1`. Each mask also
    corresponds to such a vector, and keeps the bits whose label has an odd dot product with it. Any
    `max_distance` labels are orthogonal to some vector, while each mask still keeps about half the bits.
    """
    vectors = np.arange(1, 2 ** (max_distance + 1))
    mask_bits = (
        np.bitwise_count(
            vectors[:, None]
            & np.resize(np.random.default_rng(0).permutation(vectors), 64)
        )
        % 2
    )
    return np.packbits(mask_bits, axis=1).view("<i8").ravel().tolist()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    For each input row, returns `doc_id`, `text_hash`, `fingerprint`, the group's minimum fingerprint as
    `root`, and its minimum id as `component_id`. Other input columns are ignored.

    Texts of any length are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words is a single shingle; a null or blank text has fingerprint 0 and is matched like
    any other. Grouping depends only on the text, even if ids are duplicated or null; `component_id` is
    null only if every id in the group is null. Empty input yields an empty result.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint_col = make_batch_udf(docs.sparkSession, fingerprint_batch, pa.int64())(
        text_bytes()
    )
    doc_fingerprints = store(
        keyed_texts(docs).select(*DOC_KEY_COLUMNS, fingerprint_col.alias("node"))
    )
    nodes = store(
        doc_fingerprints.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    )
    bucket_fn = partial(_assign_buckets, covering_masks(max_distance))
    compare_fn = partial(_spanning_links, max_distance)
    edges = compare_in_tiles(nodes, bucket_fn, compare_fn, _LINKS_SCHEMA, block_rows)
    grouped = doc_fingerprints.join(store(label_components(nodes, edges)), "node")
    return grouped.select(
        *DOC_KEY_COLUMNS, F.col("node").alias("fingerprint"), "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the group's minimum id is kept, with ties broken by the minimum text hash.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    candidates = groups.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).groupBy("root", "doc_id")
    canonical_keys = store(
        candidates.agg(
            F.min("text_hash").alias("text_hash"),
            (F.count("*") > 1).alias("is_repeated"),
        )
    )
    unique_docs = filter_by_doc_keys(docs, canonical_keys.filter(~F.col("is_repeated")))
    repeated_keys = canonical_keys.filter("is_repeated")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_doc_keys(docs, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def _assign_buckets(masks: list[int], nodes: DataFrame) -> DataFrame:
    masked = nodes.select(
        "node",
        F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks))).alias("mask"),
    )
    return masked.select(
        "node",
        F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"),
    )


def _spanning_links(max_distance: int, members: pa.RecordBatch) -> pa.RecordBatch:
    """Compare all pairs within each tile, one row offset at a time, and return spanning-forest edges."""
    nodes = members["node"].to_numpy()
    tiles = members["tile"].to_numpy()
    bits = nodes.view(np.uint64)
    tile_ends = np.searchsorted(tiles, tiles, "right")
    union_find = UnionFind(len(nodes))
    left = np.arange(len(nodes))
    offset = 1
    while len(left := left[left + offset < tile_ends[left]]):
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        union_find.link(matches, matches + offset)
        offset += 1
    roots = nodes[union_find.root]
    return record_batch(_LINKS_SCHEMA, nodes[roots != nodes], roots[roots != nodes])
