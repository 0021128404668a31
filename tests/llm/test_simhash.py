from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import simhash, simhash_groups
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tillstream.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_masks_cover_all_differences_at_hamming_distance(distance):
    masks = np.array(covering_masks(distance)).view(np.uint64)
    differences = np.array(
        [sum(bits) for bits in combinations([1 << n for n in range(64)], distance)],
        np.uint64,
    )
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize("words", [0, 1, 3, 4, 5, 70_000])
def test_fingerprint_matches_reference_simhash(words):
    text = random_text(words, words).replace("w1", "É W").replace(" w2", "\x0b\nw2")
    assert fingerprint(text.encode(), 4) % 2**64 == simhash(text)


def test_groups_match_brute_force_with_skewed_buckets_edge_cases_and_clashing_columns(
    spark,
):
    shared_text = random_text(1, 150)
    rows = [(n, f"{shared_text} {random_text(n, n % 4)}") for n in range(120)] + [
        (n, random_text(n, 30)) for n in range(120, 200)
    ]
    rows += edge_case_rows(1000, shared_text)
    groups = near_duplicate_groups(
        with_clashing_columns(documents(spark, rows)), block_rows=8
    ).collect()

    expected = simhash_groups(rows)
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups],
        expected,
    )
    component_fingerprints = [bits for _, bits, label in expected if label == 0]
    assert (
        max((a ^ b).bit_count() for a, b in combinations(component_fingerprints, 2)) > 4
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (random_text(seed, 40) for seed in range(4))
    rows = [
        (2, a),
        (1, a.upper()),
        (3, b),
        (3, b),
        (4, b),
        (3, c),
        (None, d),
        (None, d),
        (None, a),
        (6, ""),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).select("doc_id", "text", "root")
    assert_same_rows(
        deduped_df.collect(),
        [
            (*row, "mine")
            for row in [(1, a.upper()), (3, b), (3, c), (None, d), (5, None)]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
