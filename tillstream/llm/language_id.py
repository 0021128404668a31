"""Language identification: predict the language whose PPM context tree encodes a text in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import batch_by_size, factorize
from tillstream.llm.frames import (
    BATCH_BYTES,
    make_batch_udf,
    map_batches,
    record_batch,
    store,
    text_bytes,
    with_struct_fields,
)
from tillstream.llm.ppm import MAX_ORDER, STRETCH_BYTES, ContextTree, iter_gram_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_GRAM_COUNTS_SCHEMA = "lang string, gram long, count long"
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)


@dataclass(frozen=True)
class LanguageModels:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the code length in bits of each full text, with one row per text and one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for rows, chunks in _gram_batches(texts, self.order):
            gram_indices, unique_grams = factorize(np.concatenate(chunks))
            offsets = np.cumsum([0, *map(len, chunks[:-1])])
            for lang_idx, tree in enumerate(self.trees.values()):
                np.add.at(
                    lengths[:, lang_idx],
                    rows,
                    np.add.reduceat(
                        tree.bits(unique_grams).take(gram_indices), offsets
                    ),
                )
        return lengths


def train_language_models(
    docs: DataFrame, order: int = 4, max_grams: int = 500_000
) -> LanguageModels:
    """Count the byte n-grams of every `text` with a non-null `lang`, and build one context tree per language.

    N-grams that occur less than once per `max_grams` bytes of their language are pruned, so a tree has at
    most `max_grams` leaves regardless of corpus size. Duplicate rows are counted each time they occur.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    )
    partial_counts = map_batches(
        labelled, partial(_count_grams, order), _GRAM_COUNTS_SCHEMA
    )
    counts = store(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = dict(
        counts.groupBy("lang").sum("count").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} values")
    if not totals:
        return LanguageModels(order, {})

    lang_total = F.create_map(
        *(F.lit(part) for entry in totals.items() for part in entry)
    )[F.col("lang")]
    frequent_grams = counts.filter(F.col("count") >= lang_total / max_grams).toArrow()
    grams_by_lang = {
        lang: frequent_grams.filter(pc.field("lang") == lang) for lang in sorted(totals)
    }
    trees = {
        lang: ContextTree(grams["gram"].to_numpy(), grams["count"].to_numpy(), order)
        for lang, grams in grams_by_lang.items()
    }
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each document's language from its full `text`, adding `lang_pred`, `score` and `bits_per_byte`.

    The score is the posterior probability under a uniform prior over the trained languages; ties go to
    the first language by name. If the text is null or has no letters, or no language was trained, the
    result is `und` with score 0 and null `bits_per_byte`. Returns one row per input row regardless of
    the other columns, replacing any existing columns with these three names.
    """
    languages = list(models.trees)

    def select_language(
        text: bytes, lengths: np.ndarray
    ) -> tuple[str, float, float | None]:
        if not text or not languages:
            return UNDETERMINED, 0.0, None
        return (
            languages[lengths.argmin()],
            1 / np.exp2(lengths.min() - lengths).sum(),
            lengths.min() / len(text),
        )

    def predict(column: pa.Array) -> pa.Array:
        texts = column.fill_null(b"").to_pylist()
        return pa.array(
            map(select_language, texts, models.code_lengths(texts)), _PREDICTION_TYPE
        )

    predict_udf = make_batch_udf(docs.sparkSession, predict, _PREDICTION_TYPE)
    return with_struct_fields(
        docs, predict_udf(F.when(F.col("text").rlike(r"\p{L}"), text_bytes()))
    )


def _gram_batches(
    texts: list[bytes], order: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    chunks = (
        (row, chunk)
        for row, text in enumerate(texts)
        for chunk in iter_gram_chunks(text, order)
    )
    return batch_by_size(chunks, BATCH_BYTES + STRETCH_BYTES)


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for _, chunks in _gram_batches(
                batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist(), order
            ):
                grams, counts = np.unique(np.concatenate(chunks), return_counts=True)
                yield record_batch(
                    _GRAM_COUNTS_SCHEMA, pa.repeat(lang, len(grams)), grams, counts
                )
