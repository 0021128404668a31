"""Pack tokenized documents into training sequences with best-fit vector bin packing.

A sequence has capacity in three dimensions: tokens, documents, and attention cost, which is the sum
of its pieces' squared lengths under block-diagonal attention. Pieces are placed longest first, each
into the sequence that satisfies all three limits and minimizes the weighted norm of remaining capacity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.bpe import ID_TYPE
from tillstream.llm.frames import map_batches

DOCUMENTS_PER_SHARD = 10_000


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits, and the weight given to unused capacity in each dimension.

    `documents` and `attention` default to the maximum that the token limit allows.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> tuple[int, int, int]:
        max_documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            max_documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


class VectorBestFit:
    """Online best-fit packer that tracks the sequences with remaining capacity."""

    def __init__(self, capacity: Capacity):
        self._longest = capacity.longest_piece
        self._limits = np.array(capacity.limits)
        self._weights = np.array(capacity.weights) / self._limits.astype(float) ** 2
        self._room = np.zeros((3, 1), np.int64)
        self._open: list[int] = []
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset in it."""
        if not 1 <= length <= self._longest:
            raise ValueError(
                f"a piece must have 1 to {self._longest} tokens, not {length}"
            )
        demand = np.array([[length], [1], [length**2]])
        feasible_slots = np.flatnonzero(
            (self._room[:, : len(self._open)] >= demand).all(axis=0)
        )
        norms = self._weights @ (self._room[:, feasible_slots] - demand) ** 2.0
        slot = feasible_slots[norms.argmin()] if len(feasible_slots) else self._add()
        placement = self._open[slot], int(self._limits[0] - self._room[0, slot])
        self._room[:, slot] -= demand[:, 0]
        if not self._room[:, slot].all():
            self._room[:, slot], self._open[slot] = (
                self._room[:, len(self._open) - 1],
                self._open[-1],
            )
            self._open.pop()
        return placement

    def _add(self) -> int:
        slot = len(self._open)
        if slot == self._room.shape[1]:
            self._room = np.hstack([self._room, self._room])
        self._room[:, slot] = self._limits
        self._open.append(self.sequences)
        self.sequences += 1
        return slot


def split_into_pieces(
    encoded: DataFrame, capacity: Capacity = Capacity(), end_id: int = 0
) -> DataFrame:
    """Append `end_id` to each row's `token_ids` and split documents that exceed the sequence capacity.

    Every piece except a document's first has the maximum length. Returns `doc_id`, `piece` (zero-based),
    `start`, `length` and the piece's `token_ids`; other input columns are ignored. Null or empty
    `token_ids` yield one piece containing only `end_id`. Rows are split independently, even if their
    `doc_id` is duplicated or null.
    """
    id_size = ID_TYPE.itemsize
    max_length = capacity.longest_piece
    ids = F.concat(
        F.coalesce("token_ids", F.lit(b"")), F.lit(np.array(end_id, ID_TYPE).tobytes())
    )
    terminated = encoded.select("doc_id", ids.alias("ids")).withColumn(
        "last", (F.length("ids") / id_size).cast("long") - 1
    )
    stops = F.sequence(
        F.col("last") % max_length + 1, F.col("last") + 1, F.lit(max_length)
    )
    pieces = terminated.select(
        "doc_id", "ids", F.posexplode(stops).alias("piece", "stop")
    )
    length = F.least("stop", F.lit(max_length))
    start = F.col("stop") - length
    piece_ids = F.col("ids").substr(
        (start * id_size + 1).cast("int"), (length * id_size).cast("int")
    )
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        piece_ids.alias("token_ids"),
    )


def choose_shard_count(docs: DataFrame) -> int:
    """Return a shard count that keeps tasks small with negligible waste from underfilled final sequences."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_SHARD))


def pack_pieces(
    pieces: DataFrame, n_shards: int, capacity: Capacity = Capacity()
) -> DataFrame:
    """Assign each `doc_id, piece, length` row a `sequence_id` and an `offset`, with no gaps between pieces.

    Pieces are distributed round-robin over `n_shards` partitions, so even identical rows cause no skew,
    and each partition is packed independently. Pieces of equal length are ordered by id. Other columns
    are preserved, but existing `sequence_id` and `offset` columns are overwritten. Empty input yields
    an empty result.
    """
    sorted_pieces = pieces.repartition(n_shards).sortWithinPartitions(
        F.desc("length"), "doc_id", "piece"
    )
    base_sequence_id = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    unassigned = sorted_pieces.withColumns(
        {"sequence_id": base_sequence_id, "offset": F.lit(0).cast("long")}
    )
    return map_batches(unassigned, partial(_pack_shard, capacity), unassigned.schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `token_ids` and piece start `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id", ids.alias("token_ids"), F.col("pieces.offset").alias("offsets")
    )


def _pack_shard(
    capacity: Capacity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = VectorBestFit(capacity)
    for batch in batches:
        sequence_idx, offsets = np.array(
            [packer.place(length) for length in batch["length"].to_pylist()]
        ).T
        assignments = {
            "sequence_id": batch["sequence_id"].to_numpy() + sequence_idx,
            "offset": offsets,
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | assignments, batch.schema
        )
