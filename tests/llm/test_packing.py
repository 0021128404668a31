import math
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import packed
from tests.llm.corpora import table, with_clashing_columns
from tillstream.llm.packing import (
    Capacity,
    VectorBestFit,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)


def sample_document_lengths(count: int, max_length: int) -> list[int]:
    return sorted(
        (
            np.random.default_rng(0).lognormal(6.3, 1.1, count).astype(int) % max_length
            + 1
        ).tolist()
    )[::-1]


def make_encoded_docs(spark, rows: list[tuple]):
    return table(spark, rows, doc_id=pa.int64(), token_ids=pa.binary())


def assert_valid_packing(pieces: list, capacity: Capacity) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        lengths = [piece.length for piece in sequence]
        assert [piece.offset for piece in sequence] == [0, *accumulate(lengths)][:-1]
        assert np.less_equal(
            [sum(lengths), len(lengths), sum(n * n for n in lengths)], capacity.limits
        ).all()
    return sequences


def test_best_fit_minimizes_weighted_residual_capacity():
    capacity = Capacity(
        tokens=2048, documents=4, attention=1400**2, weights=(1.0, 0.5, 0.7)
    )
    packer = VectorBestFit(capacity)
    limits = np.array(capacity.limits)
    loads = []
    for length in sample_document_lengths(400, 1400):
        demand = np.array([length, 1, length**2])
        residuals = {
            n: 1 - (load + demand) / limits
            for n, load in enumerate(loads)
            if (load + demand <= limits).all()
        }
        norms = {
            n: np.dot(capacity.weights, residual**2)
            for n, residual in residuals.items()
        }
        sequence_id, offset = packer.place(length)
        if norms:
            assert norms[sequence_id] == pytest.approx(min(norms.values()))
        else:
            assert sequence_id == len(loads)
            loads.append(np.zeros(3, int))
        assert offset == loads[sequence_id][0]
        loads[sequence_id] += demand


def test_sequence_count_per_shard_is_near_lower_bound():
    packer = VectorBestFit(Capacity())
    lengths = sample_document_lengths(10_000, 2048)
    for length in lengths:
        packer.place(length)
    assert packer.sequences <= 1.001 * math.ceil(sum(lengths) / 2048)


def test_rejects_invalid_capacity_and_oversized_pieces():
    with pytest.raises(ValueError, match="at least 1"):
        Capacity(documents=0)
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        VectorBestFit(Capacity(attention=100)).place(11)


def test_splits_only_oversized_documents_with_remainder_in_first_piece(spark):
    rows = [
        (1, packed([1, 2, 3])),
        (2, packed([1, 2, 3, 4])),
        (3, packed([1, 2, 3, 4, 5, 6, 7])),
    ]
    rows += [(4, b""), (None, None)]
    expected = [
        (1, 0, 0, 4, packed([1, 2, 3, 0])),
        (2, 0, 0, 1, packed([1])),
        (2, 1, 1, 4, packed([2, 3, 4, 0])),
        (3, 0, 0, 4, packed([1, 2, 3, 4])),
        (3, 1, 4, 4, packed([5, 6, 7, 0])),
        (4, 0, 0, 1, packed([0])),
        (None, 0, 0, 1, packed([0])),
    ]
    assert_same_rows(
        split_into_pieces(make_encoded_docs(spark, rows), Capacity(tokens=4)).collect(),
        expected,
    )


def test_packs_edge_cases_within_all_limits_and_assembles_sequences(spark):
    capacity = Capacity(tokens=64, documents=5, attention=50**2)
    rows = [(n, packed([n] * (n * 7 % 90))) for n in range(1, 60)] + [
        (7, packed([7]))
    ] * 40
    rows += [(None, None), (None, b""), (99, packed(list(range(30_000))))]
    docs = with_clashing_columns(
        make_encoded_docs(spark, rows).toDF("doc_id", "own")
    ).drop("token_ids")
    pieces = split_into_pieces(docs.withColumnRenamed("own", "token_ids"), capacity)
    packed_df = pack_pieces(pieces.withColumn("offset", pieces.token_ids), 3, capacity)

    result = packed_df.coalesce(1).collect()
    assert_same_rows([row[:5] for row in result], pieces.collect())
    assert len({row.sequence_id >> 32 for row in result if row.doc_id == 7}) == 3
    expected = [
        (
            sequence_id,
            b"".join(piece.token_ids for piece in sequence),
            [piece.offset for piece in sequence],
        )
        for sequence_id, sequence in assert_valid_packing(result, capacity).items()
    ]
    assert_same_rows(assemble_sequences(packed_df).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(split_into_pieces(make_encoded_docs(spark, [])), 1).collect() == []
    )
