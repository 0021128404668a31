import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import table, with_clashing_columns
from tillstream.llm import ppm
from tillstream.llm.language_id import (
    LanguageModels,
    identify_languages,
    train_language_models,
)

SAMPLE = b"abracadabra, said the cadet; a bar, a car, a cab"
# Two synthetic languages.
SYLLABLES = {"ka": ["ka", "ki", "tu", "mo"], "ro": ["rö", "sch", "tu", "ei"]}


def build_context_tree(text: bytes, order: int) -> ppm.ContextTree:
    return ppm.ContextTree(
        *np.unique(
            np.concatenate([*ppm.iter_gram_chunks(text, order)]), return_counts=True
        ),
        order,
    )


def reference_code_length(training_text: bytes, text: bytes, order: int) -> float:
    training_text, text, context_counts = (
        b" " * order + training_text,
        b" " * order + text,
        defaultdict(Counter),
    )
    for pos in range(order, len(training_text)):
        for length in range(order + 1):
            context_counts[training_text[pos - length : pos]][training_text[pos]] += 1
    bits = 0.0
    for pos in range(order, len(text)):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts[text[pos - length : pos]]
                for length in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2((counts[text[pos]] or len(counts)) / total)
            if counts[text[pos]]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def make_language_text(lang: str, seed: int, n_words: int = 20) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def make_labelled_docs(spark, rows: list[tuple]):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_reference_across_chunk_boundaries(order, monkeypatch):
    monkeypatch.setattr(ppm, "STRETCH_BYTES", 7)
    texts = [b"a cadaver in a cabin", b"", "ünknown \x00\xff".encode(), SAMPLE]
    lengths = LanguageModels(
        order, {"x": build_context_tree(SAMPLE, order)}
    ).code_lengths(texts)
    assert lengths[:, 0].tolist() == pytest.approx(
        [reference_code_length(SAMPLE, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"abr", b" ca", b"zca", b"zzz"])
def test_context_probabilities_sum_to_one(context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-build_context_tree(SAMPLE, 3).bits(ngrams)).sum() == pytest.approx(
        1
    )


def test_classifies_unseen_and_edge_case_rows_by_text_only(spark):
    training_rows = [
        (n, make_language_text(lang, n), lang) for lang in SYLLABLES for n in range(20)
    ]
    models = train_language_models(
        make_labelled_docs(
            spark,
            [*training_rows, (None, None, "xx"), (1, "", "yy"), (2, "no label", None)],
        )
    )
    assert list(models.trees) == ["ka", "ro"]

    expected = {
        make_language_text("ka", 100, 3): "ka",
        make_language_text("ro", 101, 200_000): "ro",
        None: "und",
        "": "und",
        "12 ²!": "und",
    }
    rows = [(None, text, "ro") for text in expected] * 2
    result = identify_languages(
        with_clashing_columns(make_labelled_docs(spark, rows)), models
    ).collect()
    assert Counter((row.text, row.lang_pred, row.key) for row in result) == {
        (*e, "mine"): 2 for e in expected.items()
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.99 < row.score <= 1
        for row in result
    )


def test_breaks_ties_by_language_name(spark):
    docs = make_labelled_docs(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, train_language_models(docs)).collect()
    } == {("a", 0.5)}


def test_fully_pruned_tree_uses_eight_bits_per_byte(spark):
    models = train_language_models(
        make_labelled_docs(spark, [(1, make_language_text("ka", 1), "ka")]), max_grams=2
    )
    assert models.code_lengths([b"kaki"]).tolist() == [[32]]


def test_empty_training_set_identifies_no_language(spark):
    models = train_language_models(make_labelled_docs(spark, []))
    assert identify_languages(make_labelled_docs(spark, []), models).collect() == []
    assert (
        identify_languages(make_labelled_docs(spark, [(1, "words", None)]), models)
        .first()
        .lang_pred
        == "und"
    )
