"""Deduplicate boilerplate lines across documents, using only Spark SQL functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import (
    DOC_KEY_COLUMNS,
    WHITE_SPACE,
    keyed_texts,
    store,
    text_or_empty,
    enrich_documents,
)

# A single 64-bit hash would have collisions among the lines of a web-scale corpus.
_LINE_HASH_COLUMNS = ["high", "low"]


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove lines found in `min_documents` or more documents from all but the one with the largest id.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z; those shorter than
    `min_length` code points are always kept. Returns each input row with the remaining `text`, plus
    `n_lines` and `n_dropped`, which replace any existing columns with those names.

    A null or empty text counts as one empty line and is left unchanged. Rows that share an id count as
    one document. Rows with a null id do not count towards `min_documents`, but still have repeated lines
    removed. Texts are never truncated, and an empty input produces an empty result.
    """
    dropped = _dropped_positions(store(_hashed_lines(docs, min_length)), min_documents)
    return enrich_documents(docs, store(dropped), _reassemble_text)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    line = F.col("line")
    # `lower` is much faster than `translate`, and is equivalent for ASCII-only lines.
    is_ascii = F.octet_length(line) == F.length(line)
    dedup_key = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        keyed_texts(docs)
        .select(
            *DOC_KEY_COLUMNS, F.posexplode(_split_lines()).alias("position", "line")
        )
        .withColumn("line", F.btrim(line, F.lit(WHITE_SPACE)))
        .filter(F.length(line) >= min_length)
        .withColumn("key", dedup_key)
        .select(
            *DOC_KEY_COLUMNS,
            "position",
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low")
        )
    )


def _dropped_positions(lines: DataFrame, min_documents: int) -> DataFrame:
    counts = lines.groupBy(_LINE_HASH_COLUMNS).agg(
        F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper")
    )
    repeated = store(counts.filter(F.col("holders") >= min_documents))
    lines_to_drop = lines.join(repeated, _LINE_HASH_COLUMNS).filter(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    return lines_to_drop.groupBy(DOC_KEY_COLUMNS).agg(
        F.collect_set("position").alias("positions")
    )


def _reassemble_text(fact: Column) -> Column:
    dropped = F.coalesce(fact["positions"], F.array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        remaining_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped),
            lambda i: lines[i],
        )
        return F.struct(
            F.when(F.size(dropped) > 0, F.array_join(remaining_lines, "\n"))
            .otherwise(F.col("text"))
            .alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(dropped).cast("long").alias("n_dropped"),
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(_split_lines()), build_result)[0]
