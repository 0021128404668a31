"""Substring deduplication: remove long passages that already occur in an earlier document.

Most windows in a corpus are unique, and only repeated ones should reach the De Bruijn graph. Identical
windows have the same *anchor* (a minimizer: the minimum hash among their half-windows), and adjacent
windows usually share one. Anchors are therefore sparse, and windows whose anchor occurs in only one
document can be safely pruned. The remaining *excerpts* are deduplicated before entering the graph.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import find_true_runs
from tillstream.llm.de_bruijn import (
    MAX_STEPS,
    WindowHasher,
    assign_walk_ids,
    find_repeated_ranges,
)
from tillstream.llm.frames import (
    DOC_KEY_COLUMNS,
    WHITE_SPACE,
    make_batch_udf,
    flat_map_rows,
    keyed_texts,
    store,
    text_bytes,
    enrich_documents,
)

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_SPAN_REMOVAL_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


def repeated_spans(docs: DataFrame, window: int = 50, hash_bits: int = 63) -> DataFrame:
    """Find the spans covered by runs of `window` words that also occur in a document with a smaller id.

    Returns `doc_id`, `text_hash` and `spans` for each text with a match. Spans are word offsets from
    `start` (inclusive) to `stop` (exclusive) and may overlap. Lowering `hash_bits` increases run time
    but does not affect accuracy.
    """
    excerpts = store(_candidate_excerpts(docs, window, hash_bits))
    walks = assign_walk_ids(
        excerpts.groupBy("digest", "words").agg(F.min("doc_id").alias("doc_id"))
    )
    repeated_ranges = find_repeated_ranges(walks, WindowHasher(window, hash_bits))
    walk_ranges = repeated_ranges.groupBy("walk").agg(
        F.collect_list(F.struct("start", "stop")).alias("stretches")
    )
    digest_ranges = store(
        walks.select("walk", "digest", F.col("doc_id").alias("first_id")).join(
            walk_ranges, "walk", "left"
        )
    )

    full_range = F.array(
        F.struct(F.lit(0).alias("start"), F.col("n_words").alias("stop"))
    )
    excerpt_ranges = F.when(F.col("doc_id") > F.col("first_id"), full_range).otherwise(
        F.col("stretches")
    )
    spans = excerpts.join(digest_ranges, "digest").select(
        *DOC_KEY_COLUMNS, "offset", F.inline(excerpt_ranges)
    )
    span = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "stop"))
    )
    return spans.groupBy(DOC_KEY_COLUMNS).agg(
        F.array_sort(F.collect_set(span)).alias("spans")
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, hash_bits: int = 63
) -> DataFrame:
    """Remove the `repeated_spans` from each `text` and set the `n_words` and `n_removed` columns.

    Words are split on ASCII whitespace and compared exactly. A removed span is replaced by a newline
    if it contained one, and by a space otherwise. Texts with no repeated spans, including null or empty
    ones, are unchanged. All input rows and their other columns are preserved. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Texts are
    never truncated, and empty input yields an empty result.
    """

    def remove_batch(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _remove_spans, texts.to_pylist(), starts.to_pylist(), stops.to_pylist()
            ),
            _SPAN_REMOVAL_TYPE,
        )

    remove_udf = make_batch_udf(docs.sparkSession, remove_batch, _SPAN_REMOVAL_TYPE)
    spans = store(repeated_spans(docs, window, hash_bits))
    return enrich_documents(
        docs,
        spans,
        lambda match: remove_udf(
            F.col("text").cast("binary"), match.spans.start, match.spans.stop
        ),
    )


def _candidate_excerpts(docs: DataFrame, window: int, hash_bits: int) -> DataFrame:
    """Return the excerpts of each text whose anchors occur in multiple documents, with their word `offset`."""
    texts = (
        keyed_texts(docs)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("text", text_bytes())
    )
    find_anchors = partial(
        _find_anchors, window, WindowHasher((window + 1) // 2, hash_bits)
    )
    anchors = store(
        flat_map_rows(
            texts,
            find_anchors,
            "doc_id long, text_hash long, anchor long, start long, stop long",
        )
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared = anchors.join(store(anchor_stats.filter("is_shared")), "anchor", "semi")
    candidates = store(
        shared.groupBy(DOC_KEY_COLUMNS).agg(
            F.collect_set(F.struct("start", "stop")).alias("windows")
        )
    )

    candidate_texts = texts.join(candidates, DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, "text", "windows.start", "windows.stop"
    )
    schema = "doc_id long, text_hash long, offset long, n_words long, words binary"
    excerpts = flat_map_rows(
        candidate_texts, partial(_extract_excerpts, window), schema
    )
    return excerpts.withColumns(
        {
            "words": F.col("words").cast("string"),
            "digest": F.unhex(F.sha2("words", 256)),
        }
    )


def _find_anchors(
    window: int, hasher: WindowHasher, doc_id: int, text_hash: int, text: bytes
) -> list[np.ndarray]:
    """Return each anchor in a text, with the range `[start, stop)` of windows that share it."""
    words = text.split()
    n_windows = len(words) - window + 1
    if n_windows < 1:
        return [np.empty(0, np.int64)] * 5
    anchors = sliding_window_view(hasher(words), n_windows).min(axis=0)
    bounds = np.flatnonzero(
        np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    )
    starts = bounds[:-1]
    return [
        np.full(len(starts), doc_id),
        np.full(len(starts), text_hash),
        anchors[starts],
        starts,
        bounds[1:],
    ]


def _extract_excerpts(
    window: int,
    doc_id: int,
    text_hash: int,
    text: bytes,
    starts: list[int],
    stops: list[int],
) -> list[np.ndarray]:
    words = text.split()
    bounds = [
        (offset, min(offset + MAX_STEPS, stop) + window - 1)
        for start, stop in find_true_runs(_coverage_mask(len(words), starts, stops))
        for offset in range(start, stop, MAX_STEPS)
    ]
    offsets, ends = np.array(bounds).T
    excerpts = np.array(
        [b" ".join(words[offset:end]) for offset, end in bounds], object
    )
    return [
        np.full(len(bounds), doc_id),
        np.full(len(bounds), text_hash),
        offsets,
        ends - offsets,
        excerpts,
    ]


def _remove_spans(
    text: bytes | None, starts: list[int] | None, stops: list[int] | None
) -> tuple[str | None, int, int]:
    if text is None:
        return None, 0, 0
    if not starts:
        return text.decode(errors="replace"), len(text.split()), 0
    word_bounds = find_true_runs(_IS_WORD_BYTE.take(np.frombuffer(text, np.uint8)))
    is_removed = _coverage_mask(len(word_bounds), starts, stops)
    parts, end_byte = [], 0
    for start, stop in find_true_runs(~is_removed):
        if parts:
            parts.append(
                b"\n" if b"\n" in text[end_byte : word_bounds[start, 0]] else b" "
            )
        end_byte = word_bounds[stop - 1, 1]
        parts.append(text[word_bounds[start, 0] : end_byte])
    return (
        b"".join(parts).decode(errors="replace"),
        len(word_bounds),
        int(is_removed.sum()),
    )


def _coverage_mask(size: int, starts: list[int], stops: list[int]) -> np.ndarray:
    covered = np.zeros(size, bool)
    for start, stop in zip(starts, stops):
        covered[start:stop] = True
    return covered
