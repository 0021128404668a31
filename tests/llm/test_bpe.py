import json
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.brute_force import reference_token_ids, library_tokenizer, packed
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tillstream.llm.bpe import BytePairTokenizer, decode_tokens, encode_texts
from tillstream.llm.queries import TRAINING_TOKENIZER, WORD_TOKENIZER

EDGE_CASE_FRAGMENTS = [
    *"' s t re ve m ll d S LL a aaa the 1 23 ٣ ² . !! _ é é İ Σ ΟΣ ǅ ß 漢 😀 \x00 ​ </w> <|".split(
        " "
    ),
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        "　",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.text(st.characters(codec="utf-8"), max_size=3),
    max_size=12,
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, TRAINING_TOKENIZER])
def named(request) -> tuple[str, BytePairTokenizer]:
    return request.param, BytePairTokenizer.load(request.param)


def assert_matches_library(
    name: str, tokenizer: BytePairTokenizer, texts: list[str]
) -> None:
    expected = [reference_token_ids(name, text) for text in texts]
    encoded = tokenizer.encode(texts)
    assert encoded == list(map(packed, expected))
    assert tokenizer.decode(encoded) == [
        library_tokenizer(name).decode(ids, False) for ids in expected
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=8))
def test_encode_and_decode_match_library_for_arbitrary_batches(named, texts):
    assert_matches_library(*named, texts)


def test_latin_character_normalization_and_classification_match_library(named):
    assert_matches_library(
        *named,
        [f"a{chr(codepoint)}b {chr(codepoint) * 2}1" for codepoint in range(0x400)],
    )


def test_encodes_long_texts_and_words_without_truncation(named):
    texts = [
        random_text(1, 60_000),
        "a" * 20_001,
        "ab" * 5_000,
        " " * 3_000 + "x",
        "thereinanother" * 1_000,
    ]
    assert_matches_library(*named, texts)


def test_splits_words_at_byte_pairs_absent_from_vocabulary(monkeypatch):
    tokenizer = BytePairTokenizer.load(TRAINING_TOKENIZER)
    fragments = []
    encode_fragments = tokenizer._encode_fragments

    def capture_fragments(
        data: np.ndarray, boundaries: np.ndarray, ends_word: np.ndarray
    ):
        fragments.extend(
            fragment.tobytes() for fragment in np.split(data, boundaries[1:-1])
        )
        return encode_fragments(data, boundaries, ends_word)

    monkeypatch.setattr(tokenizer, "_encode_fragments", capture_fragments)
    assert_matches_library(TRAINING_TOKENIZER, tokenizer, ["iraqzone"])
    assert fragments == [b"iraq", b"zone"]


def test_decoding_unknown_ids_and_invalid_utf8_matches_library(named):
    name, tokenizer = named
    ids = [300, 999_999, 160, 301]
    assert tokenizer.decode([packed(ids), b""]) == [
        library_tokenizer(name).decode(ids, False),
        "",
    ]


@pytest.mark.parametrize(
    "change", [{"normalizer": {"type": "NFKC"}}, {"decoder": {"type": "WordPiece"}}]
)
def test_rejects_unsupported_tokenizer_config(change):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TRAINING_TOKENIZER).read_text(
            encoding="utf-8"
        )
    )
    with pytest.raises(ValueError, match="supported"):
        BytePairTokenizer(config | change)


def test_edge_cases_round_trip_with_clashing_columns(spark):
    tokenizer = BytePairTokenizer.load(TRAINING_TOKENIZER)
    rows = edge_case_rows(0, "It's one<|endoftext|> text")
    result = decode_tokens(
        encode_texts(with_clashing_columns(documents(spark, rows)), tokenizer),
        tokenizer,
    )
    expected = [
        (i, packed(reference_token_ids(TRAINING_TOKENIZER, text)), text or "", "mine")
        for i, text in rows
    ]
    assert_same_rows(
        result.select("doc_id", "token_ids", "decoded", "ids").collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    tokenizer = BytePairTokenizer.load(WORD_TOKENIZER)
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
