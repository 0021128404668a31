import random

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import remove_repeated_windows, split_words
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    table,
    with_clashing_columns,
)
from tillstream.llm import de_bruijn
from tillstream.llm.substring_dedup import remove_repeated_spans


def assert_matches_brute_force(
    result: list, input_rows: list[tuple], window: int
) -> None:
    actual = [
        (row.doc_id, " ".join(split_words(row.text)), row.n_words, row.n_removed)
        for row in result
    ]
    assert_same_rows(actual, remove_repeated_windows(input_rows, window))


def test_span_removal_matches_brute_force_with_edge_cases_and_clashing_columns(spark):
    passage = random_text(1, 50)
    short_text = random_text(2, 49)
    long_text = random_text(3, 3000)
    rows = [
        (1, f" first  {passage}\t{short_text} one\n"),
        (2, f"a  b {passage}\nc d {short_text} two"),
        (3, f"e {passage.replace(' ', '  ')} f {passage.upper()}"),
        (4, long_text),
        (5, f"{long_text[2000:9000]} changed {long_text[9000:]}"),
        (6, f"{random_text(4, 60)} {random_text(4, 60)}"),
        (7, "la " * 3000),
        (8, "la " * 50),
        (9, f"same id {random_text(5, 70)}"),
        (9, f"{random_text(5, 70)} other text"),
        (10, random_text(5, 70)),
        *edge_case_rows(100, passage),
    ]
    result = remove_repeated_spans(
        with_clashing_columns(documents(spark, rows))
    ).collect()

    assert_matches_brute_force(result, rows, 50)
    texts = {row.doc_id: row.text for row in result}
    assert (texts[1], texts[2], texts[8]) == (
        rows[0][1],
        f"a  b\nc d {short_text} two",
        "",
    )
    assert (texts[100], texts[101], texts[102]) == (None, "", " \n\t\r\n")
    assert {row.spans for row in result} == {"mine"}


@pytest.mark.parametrize("hash_bits", [63, 9])
def test_span_removal_is_exact_with_branches_cycles_and_hash_collisions(
    spark, hash_bits
):
    rng = random.Random(0)
    rows = [
        (rng.randrange(-30, 30), random_text(n, rng.randrange(60), vocabulary=3))
        for n in range(70)
    ]
    result = remove_repeated_spans(
        documents(spark, rows), window=7, hash_bits=hash_bits
    ).collect()
    assert_matches_brute_force(result, rows, 7)
    assert 0 < sum(row.n_removed for row in result) < sum(row.n_words for row in result)


def test_repeated_edges_compact_into_paths_that_end_at_branches(spark):
    walks = {
        0: [11, 13, 15, 17, 19, 21],
        1024: [31, 13, 15, 17, 19, 33],
        2048: [41, 17, 19],
    }
    transitions = [
        (edge, next_edge, start + offset)
        for start, edges in walks.items()
        for offset, (edge, next_edge) in enumerate(zip(edges, [*edges[1:], 0]))
    ]
    edges = de_bruijn._repeated_edges(
        table(
            spark, transitions, edge=pa.int64(), next=pa.int64(), coordinate=pa.int64()
        )
    )
    assert_same_rows(
        de_bruijn._compact_paths(edges).collect(), [(13, 1, 2), (17, 3, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
