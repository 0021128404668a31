"""Find repeated word windows (n-grams) as paths in a De Bruijn graph.

An edge is a window of k words, directed from its first k - 1 words to its last k - 1. A text is thus
a *walk*, and each step of each walk has a global position, its *coordinate*. Coordinates increase with
the document id, so an edge's minimum coordinate, its *source*, is in the first document that contains it.

Repeated edges are compacted into paths that no walk enters or leaves midway. Edges are identified only
by hash, so each occurrence of a path is then verified against the words at the path's source.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillstream.llm.frames import flat_map_rows, store

_STEP_BITS = 10
MAX_STEPS = 1 << _STEP_BITS
_END_OF_WALK = 0


class WindowHasher:
    """Hashes each sliding window of `window` words to `bits` bits. Hashes are never zero."""

    def __init__(self, window: int, bits: int = 63):
        self.window = window
        self._weights = (
            np.random.default_rng(window).integers(0, 2**64, window, np.uint64) | 1
        )
        self._mask = np.uint64(2**64 - 2 ** (64 - bits))

    def __call__(self, words: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        return (np.correlate(hashes, self._weights) & self._mask | 1).view(np.int64)


def assign_walk_ids(texts: DataFrame) -> DataFrame:
    """Add a `walk` id that increases with `doc_id`, and materialize the result."""
    return store(
        texts.orderBy("doc_id").withColumn("walk", F.monotonically_increasing_id())
    )


def find_repeated_ranges(walks: DataFrame, hasher: WindowHasher) -> DataFrame:
    """Return the word ranges `walk, start, stop` whose windows all occur under a smaller `doc_id`.

    Each walk's `words` must be joined by single spaces and contain 1 to `MAX_STEPS` windows.
    """
    texts = walks.select("walk", F.col("words").cast("binary"))
    steps = flat_map_rows(
        texts, partial(_steps, hasher), "edge long, next long, coordinate long"
    )
    paths = store(_compact_paths(store(_repeated_edges(steps))))
    occurrences = store(_spelled(steps.join(paths, "edge"), walks, hasher.window))

    first_seen = occurrences.filter(F.col("coordinate") == F.col("source")).select(
        "source", "doc_id", "spelling"
    )
    checked = occurrences.join(
        first_seen.toDF("source", "first_id", "first_spelling"), "source"
    )
    checked = store(
        checked.withColumn("agrees", F.col("spelling") == F.col("first_spelling")).drop(
            "first_spelling"
        )
    )
    duplicates = _later_visits(checked.filter("agrees"))
    collisions = checked.filter(~F.col("agrees")).select("source")
    if not collisions.isEmpty():
        ambiguous = occurrences.join(store(collisions.distinct()), "source")
        duplicates = duplicates.union(
            _later_visits(_resolve_hash_collisions(ambiguous, walks, hasher.window))
        )

    start = F.col("coordinate") % MAX_STEPS
    stop = start + F.col("edges") + hasher.window - 1
    return duplicates.select(F.shiftright("coordinate", _STEP_BITS), start, stop).toDF(
        "walk", "start", "stop"
    )


def _steps(hasher: WindowHasher, walk: int, words: bytes) -> tuple[np.ndarray, ...]:
    edges = hasher(words.split())
    return (
        edges,
        np.append(edges[1:], _END_OF_WALK),
        (walk << _STEP_BITS) + np.arange(len(edges)),
    )


def _repeated_edges(steps: DataFrame) -> DataFrame:
    """Return edges that occur more than once. `next` is the unique successor, or null where walks diverge."""
    edges = steps.groupBy("edge").agg(
        F.min("coordinate").alias("source"),
        F.count("*").alias("taken"),
        F.when(F.min("next") == F.max("next"), F.min("next")).alias("next"),
    )
    return edges.filter(F.col("taken") > 1)


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first `edge`, the `source` and the number of `edges` of each maximal non-branching path.

    An edge is merged with its `next` if both have the same count, since then no other walk enters there.
    Merged edges have consecutive sources, so a path runs from an edge with no merged predecessor to
    the next edge with no merged successor.
    """
    # Edges without a successor get an even placeholder join key, which matches no hash and avoids skew.
    successor = F.coalesce(
        F.nullif(F.col("next"), F.lit(_END_OF_WALK)), F.col("edge") - 1
    )
    predecessors = edges.select(
        successor.alias("edge"), "taken", F.col("source").alias("last")
    )
    joined = predecessors.join(edges.drop("next"), ["edge", "taken"], "full")
    endpoints = joined.filter(F.col("source").isNull() | F.col("last").isNull())

    position = F.coalesce("source", "last")
    lookahead_window = Window.partitionBy(F.shiftright(position, _STEP_BITS)).orderBy(
        position.desc()
    )
    length = F.min("last").over(lookahead_window) - F.col("source") + 1
    return endpoints.select("edge", "source", length.alias("edges")).filter(
        F.col("source").isNotNull()
    )


def _spelled(occurrences: DataFrame, walks: DataFrame, window: int) -> DataFrame:
    """Add each occurrence's `doc_id` and `spelling`, the SHA-256 digest of the words it covers."""
    by_walk = occurrences.groupBy(F.shiftright("coordinate", _STEP_BITS).alias("walk"))
    walk_occurrences = by_walk.agg(
        F.collect_list(F.struct("source", "coordinate", "edges")).alias("visits")
    )
    start = F.col("coordinate") % MAX_STEPS + 1
    word_count = F.col("edges") + window - 1
    digest = F.unhex(
        F.sha2(
            F.array_join(
                F.slice("words", start.cast("int"), word_count.cast("int")), " "
            ),
            256,
        )
    )
    return (
        walk_occurrences.join(walks, "walk")
        .select("doc_id", "visits", F.split("words", " ").alias("words"))
        .select("doc_id", "words", F.inline("visits"))
        .select("source", "coordinate", "edges", "doc_id", digest.alias("spelling"))
    )


def _resolve_hash_collisions(
    occurrences: DataFrame, walks: DataFrame, window: int
) -> DataFrame:
    """For paths with hash collisions, find each window's first document by the digest of its words."""
    coordinates = F.sequence("coordinate", F.col("coordinate") + F.col("edges") - 1)
    exploded = occurrences.select(
        "source", F.explode(coordinates).alias("coordinate"), F.lit(1).alias("edges")
    )
    digests = store(_spelled(exploded, walks, window))
    return digests.join(
        store(digests.groupBy("spelling").agg(F.min("doc_id").alias("first_id"))),
        "spelling",
    )


def _later_visits(occurrences: DataFrame) -> DataFrame:
    return occurrences.filter(F.col("doc_id") > F.col("first_id")).select(
        "coordinate", "edges"
    )
