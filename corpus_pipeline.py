"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input data directory.
All stages but the last preserve the input columns and pass extra columns through unchanged. Texts
are never truncated, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.frames import store
from tillstream.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_models,
)
from tillstream.llm.line_dedup import drop_repeated_lines
from tillstream.llm.packing import pack_pieces, choose_shard_count
from tillstream.llm.queries import (
    SEQUENCE_CAPACITY,
    is_training_row,
    read_table,
    training_pieces,
)
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.substring_dedup import remove_repeated_spans

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a top language score below `MIN_LANGUAGE_SCORE`.

    Models are trained on the documents' own labels, but predictions depend only on the text, so
    duplicate rows are kept or dropped together. If no model can be trained, all rows are dropped.
    """
    predictions = identify_languages(
        _pack_metadata(docs), train_language_models(docs.filter(is_training_row()))
    )
    identified = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _unpack_metadata(identified, is_changed=F.lit(False))


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by three or more ids from all but the largest id. Keeps all rows, even null or empty."""
    deduplicated = drop_repeated_lines(
        _pack_metadata(docs), min_documents=3, min_length=20
    )
    return _unpack_metadata(deduplicated, is_changed=F.col("n_dropped") > 0)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Null and blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also occur under a smaller id. Keeps all rows, even null or empty."""
    return _unpack_metadata(
        remove_repeated_spans(_pack_metadata(docs), window=50),
        is_changed=F.col("n_removed") > 0,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and sequence position. Null text yields only the EOS token."""
    packed = pack_pieces(
        training_pieces(docs), choose_shard_count(docs), SEQUENCE_CAPACITY
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", strip_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to the shared folder as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack everything except the text into a struct to avoid name collisions with operator output columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_metadata(packed_df: DataFrame, is_changed: Column) -> DataFrame:
    row = F.col("row")
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(row["n_chars"]),
    }
    return packed_df.select(
        *(
            updates.get(col, row[col]).alias(col)
            for col in packed_df.schema["row"].dataType.names
        )
    )
