"""Queries that run each corpus operator on a full stored table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import warc
from tillstream.llm.bpe import ID_TYPE, BytePairTokenizer, decode_tokens, encode_texts
from tillstream.llm.embedding_dedup import similar_vector_groups
from tillstream.llm.frames import text_or_empty
from tillstream.llm.language_id import identify_languages, train_language_models
from tillstream.llm.line_dedup import drop_repeated_lines
from tillstream.llm.maxscore import quantize, top_inner_products
from tillstream.llm.packing import (
    Capacity,
    split_into_pieces,
    pack_pieces,
    choose_shard_count,
)
from tillstream.llm.simhash import near_duplicate_groups
from tillstream.llm.substring_dedup import remove_repeated_spans
from tillstream.llm.toxicity import fit_toxicity_model, score_toxicity
from tillstream.llm.warc_files import CorruptArchiveError
from tillstream.session import new_shared_path

WORD_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_CAPACITY = Capacity(tokens=2048)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_training_row() -> Column:
    """Return a predicate for the 75% training split, hashed on `doc_id`. It is null for null ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 != 2


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines dropped per document and a digest of the remaining text."""
    docs = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), min_documents=3, min_length=20
    )
    return docs.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer.load(WORD_TOKENIZER)
    return decode_tokens(
        encode_texts(read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    ).select(
        "doc_id",
        (F.length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document how many words were removed as duplicates of earlier documents, and a digest of the rest."""
    docs = remove_repeated_spans(read_table(spark, data_dir, "documents"), window=50)
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by quantized inner product for each id divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(is_training_row())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", predicted.alias("predicted")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is the group's representative."""
    return similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_models(docs.filter(is_training_row()))
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and report each record read back."""
    raw_path = new_shared_path(spark)
    seekable_path = new_shared_path(spark)
    warc.write_archives(
        read_table(spark, data_dir, "pages"), raw_path, min_revisit_bytes=100
    )
    if (
        corrupt := warc.normalize_archives(spark, raw_path, seekable_path)
        .filter(F.col("damage").isNotNull())
        .first()
    ):
        raise CorruptArchiveError(f"{corrupt.source}: {corrupt.damage}")
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        warc.read_records(warc.read_index(spark, seekable_path))
        .withColumns(payload_stats)
        .drop("payload", "url")
    )
    return warc.resolve_revisits(records, list(payload_stats)).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    return pack_pieces(
        training_pieces(docs).drop("token_ids"),
        choose_shard_count(docs),
        SEQUENCE_CAPACITY,
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces that fit a training sequence, with token ids and their checksum."""
    pieces = split_into_pieces(
        encode_texts(docs, BytePairTokenizer.load(TRAINING_TOKENIZER)),
        SEQUENCE_CAPACITY,
        end_id=0,
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def _is_held_out() -> Column:
    return F.coalesce(~is_training_row(), F.lit(False)).alias("held_out")
