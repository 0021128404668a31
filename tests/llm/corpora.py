"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate and output column names used by the operators.
CLASHING_NAMES = (
    "_ text_hash high low line key position n_lines n_dropped node root fingerprint component_id start stop spans "
    "words n_words n_removed token_ids decoded score evidence lang_pred piece length ids offset sequence_id row "
    "weights copies rank n_links kept payload digest size original clique"
).split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def table(spark: SparkSession, rows: list[tuple], **dtypes: pa.DataType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(dtypes, row)) for row in rows], pa.schema(dtypes)
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_rows(first_id: int, shared_text: str) -> list[tuple]:
    """Return null, empty, blank and very long texts, plus `shared_text` with duplicate ids and rows and a null id."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t\r\n"),
        (
            first_id + 3,
            f"{random_text(-1, 20_000)}\n{shared_text}\n{random_text(-2, 20_000)}",
        ),
        (first_id + 4, shared_text),
        (first_id + 4, shared_text),
        (first_id + 4, f"another text under that id\n{shared_text}"),
        (first_id + 5, "Ünï cödé 漢字 😀\x0bÉ\x85x"),
        (None, shared_text),
        (None, "a text of no id"),
        (None, None),
    ]
