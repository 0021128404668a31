import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_NAMES,
    edge_case_rows,
    random_text,
    table,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_valid_packing
from tillstream.llm.frames import store
from tillstream.llm.queries import SEQUENCE_CAPACITY, TRAINING_TOKENIZER

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_matches_brute_force(spark, corpus_dir, corpus_rows, monkeypatch):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df: stage_outputs.append(store(df)) or stage_outputs[-1],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    for docs in stage_outputs[:-1]:
        assert (
            docs.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        )
        assert docs.filter("n_chars != length(text)").isEmpty()
    identified, line_deduped, doc_deduped, span_deduped = (
        [row[:2] for row in docs.collect()] for docs in stage_outputs[:-1]
    )

    input_rows = [(doc["doc_id"], doc["text"]) for doc in corpus_rows["documents"]]
    assert_same_rows(
        identified, [row for row in input_rows if any(map(str.isalpha, row[1] or ""))]
    )
    assert_same_rows(
        line_deduped, [row[:2] for row in brute_force.remove_repeated_lines(identified)]
    )
    representative_ids = {
        label for *_, label in brute_force.simhash_groups(line_deduped)
    }
    assert_same_rows(
        doc_deduped, [row for row in line_deduped if row[0] in representative_ids]
    )
    normalized_rows = [
        (doc_id, " ".join(brute_force.split_words(text)))
        for doc_id, text in span_deduped
    ]
    assert_same_rows(
        normalized_rows,
        [row[:2] for row in brute_force.remove_repeated_windows(doc_deduped, 50)],
    )
    assert_same_rows(
        [piece[:5] for piece in pieces],
        brute_force.pieces(span_deduped, TRAINING_TOKENIZER),
    )
    assert_valid_packing(pieces, SEQUENCE_CAPACITY)
    assert (
        len(
            {
                frozenset(rows)
                for rows in (
                    input_rows,
                    identified,
                    line_deduped,
                    doc_deduped,
                    span_deduped,
                )
            }
        )
        == 5
    )


@pytest.mark.parametrize(
    ("name", "rows_left"), list(zip(STAGES, [9, 13, 5, 13, 68], strict=True))
)
def test_stage_handles_edge_cases_and_preserves_clashing_columns(
    spark, name, rows_left
):
    shared_text = random_text(1, 60)
    docs = with_clashing_columns(
        table(
            spark,
            [
                (1, shared_text, "xx"),
                (2, shared_text, "xx"),
                *edge_case_rows(3, shared_text),
            ],
            **COLUMNS,
        )
    )
    result = STAGES[name](spark, docs, "")
    rows = result.collect()
    assert len(rows) == rows_left
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes and {
            row[column] for row in rows for column in CLASHING_NAMES
        } == {"mine"}


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, name):
    assert STAGES[name](spark, store(table(spark, [], **COLUMNS)), "").collect() == []
