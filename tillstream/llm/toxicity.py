"""Toxicity scoring with a k-nearest-neighbours (k-NN) classifier.

Toxicity depends on a few words, so nearest neighbours over the full vocabulary would only share a topic.
The TF-IDF vocabulary is therefore restricted to terms associated with the toxic label. Search within
that space is exact. Votes are weighted by similarity and calibrated on a held-out set.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.block_max import BlockMaxIndex, SparseVector
from tillstream.llm.frames import (
    make_batch_udf,
    map_batches,
    record_batch,
    store,
    text_bytes,
    with_struct_fields,
)
from tillstream.llm.terms import TermSpace, term_frequencies

_CALIBRATION_MODULUS = 5
# A term is selected if the lower bound of its toxic rate, at this many standard errors, exceeds this
# normalised lift: (rate - base rate) / (1 - base rate).
_STANDARD_ERRORS, _MIN_LEANING = 3.0, 0.1
# Minimum normalised lift of the observed rate. Without it, large training sets would admit common,
# weakly predictive terms, which slow down every search.
_MIN_OBSERVED_TOXIC_RATE = 0.45
# Long texts contain many terms by chance, so full weight requires one occurrence per this many words.
_WORDS_PER_FULL_USE = 200
# Repeated terms are rarely accidental, so repeats count up to this cap. A single toxic text is still not enough.
_MAX_USES_PER_TEXT, _MIN_TOXIC_TEXTS = 2, 2
# A neighbour's weight is its cosine similarity to this power. The base rate is a prior worth one exact match.
_SIMILARITY_EXPONENT = 3

_TERM_COUNTS_SCHEMA = "term string, uses double, toxic_uses double, toxic_texts double"
_POSTINGS_SCHEMA = (
    "doc_id long, is_toxic boolean, calibrates boolean, term long, weight double"
)
_EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.bool_()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "evidence": pa.list_(_EVIDENCE_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    space: TermSpace
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_is_toxic: np.ndarray
    toxic_share: float
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def judge(
        self, vector: SparseVector
    ) -> tuple[float, list[tuple[int, float, bool]]]:
        """Return a text's toxicity score and the id, similarity and label of each nearest neighbour."""
        raw_score, evidence = self.toxic_share, []
        if len(vector.terms):
            rows, similarities, _ = self.index.nearest(vector, self.neighbours)
            weights = similarities**_SIMILARITY_EXPONENT
            is_toxic = self.example_is_toxic[rows]
            raw_score = (weights[is_toxic].sum() + self.toxic_share) / (
                weights.sum() + 1
            )
            evidence = list(
                zip(
                    self.example_ids[rows].tolist(),
                    similarities.tolist(),
                    is_toxic.tolist(),
                )
            )
        return _logistic(self.slope * _log_odds(raw_score) + self.intercept), evidence


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a calibrated k-NN model on the documents labelled 0 or 1 in `labels(doc_id, toxic)`.

    Model size is limited to `max_examples` labelled ids, sampled by hash, and the `max_terms` most
    predictive terms. Document frequencies are computed over all of `docs`. Label rows with nulls are ignored,
    ids with conflicting labels are treated as toxic, and examples are deduplicated by id and by text.
    """
    examples = store(_sample_labelled_examples(docs, labels, max_examples))
    training = examples.filter(~F.col("calibrates"))
    calibration = examples.filter("calibrates")
    total_count, toxic_count = training.agg(
        F.count("*"), F.count_if("is_toxic")
    ).first()
    base_rate = (toxic_count + 0.1) / (total_count + 1)
    space = _build_term_space(docs, _select_toxic_terms(training, base_rate, max_terms))

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, terms, weights = space.postings(batch["text"])
        return record_batch(
            _POSTINGS_SCHEMA,
            *batch.drop_columns("text").take(rows).columns,
            terms,
            weights,
        )

    texts = examples.select(
        "doc_id", "is_toxic", "calibrates", text_bytes().alias("text")
    )
    postings = map_batches(
        texts, lambda batches: map(build_postings, batches), _POSTINGS_SCHEMA
    ).toArrow()
    uncalibrated = _build_model(
        space,
        postings.filter(~postings["calibrates"].to_numpy()),
        base_rate,
        neighbours,
    )
    raw_scores = (
        score_toxicity(calibration, uncalibrated).select("score", "is_toxic").toArrow()
    )
    slope, intercept = _fit_calibration(
        raw_scores["score"].to_numpy(), raw_scores["is_toxic"].to_numpy()
    )
    return replace(
        _build_model(space, postings, base_rate, neighbours),
        slope=slope,
        intercept=intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and `evidence`, its nearest labelled examples.

    Similarity ties go to the smaller id. A text with no vocabulary terms, including a null or empty
    one, gets no evidence and the calibrated base rate, which is 0.1 if there were no labels. Returns
    one row per input row, overwriting any existing `score` and `evidence` columns.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.judge, model.space.vectors(texts)), _PREDICTION_TYPE)

    return with_struct_fields(
        docs,
        make_batch_udf(docs.sparkSession, score_batch, _PREDICTION_TYPE)(text_bytes()),
    )


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("is_toxic")
    ).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max("is_toxic").alias("is_toxic")
    )
    sampled = labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    texts_by_id = texts.groupBy("doc_id", "is_toxic").agg(F.max("text").alias("text"))
    deduped = texts_by_id.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("is_toxic").alias("is_toxic")
    )
    return deduped.withColumn(
        "calibrates", F.pmod(F.hash("text"), F.lit(_CALIBRATION_MODULUS)) == 0
    )


def _select_toxic_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    """Return the terms most predictive of toxicity, ranked by the Wilson lower bound of their toxic rate."""
    partial_counts = map_batches(
        examples.select(text_bytes().alias("text"), "is_toxic"),
        _count_terms,
        _TERM_COUNTS_SCHEMA,
    )
    n = F.sum("uses")
    toxic = F.sum("toxic_uses")
    z = _STANDARD_ERRORS
    lower_bound = (
        toxic + z**2 / 2 - z * F.sqrt(toxic * (n - toxic) / n + z**2 / 4)
    ) / (n + z**2)
    term_stats = partial_counts.groupBy("term").agg(
        lower_bound.alias("share"),
        (toxic / n).alias("observed"),
        F.sum("toxic_texts").alias("texts"),
    )
    lower_bound_lift, observed_lift = (
        (F.col(name) - base_rate) / (1 - base_rate) for name in ("share", "observed")
    )
    is_predictive = (lower_bound_lift > _MIN_LEANING) & (
        observed_lift > _MIN_OBSERVED_TOXIC_RATE
    )
    candidates = term_stats.filter(is_predictive & (F.col("texts") >= _MIN_TOXIC_TEXTS))
    return [
        row.term
        for row in candidates.orderBy(F.desc("share"), "term")
        .limit(max_terms)
        .collect()
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        freqs = term_frequencies(batch["text"])
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[freqs.rows]
        density = np.minimum(
            1, freqs.counts * _WORDS_PER_FULL_USE / freqs.words_per_text[freqs.rows]
        )
        weights = density * np.minimum(freqs.counts, _MAX_USES_PER_TEXT)
        sums = (
            np.bincount(freqs.terms, values).astype(float)
            for values in (weights, weights * is_toxic, is_toxic)
        )
        yield record_batch(_TERM_COUNTS_SCHEMA, freqs.vocabulary, *sums)


def _build_term_space(docs: DataFrame, vocabulary: list[str]) -> TermSpace:
    def extract_term_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(
                "term long", term_frequencies(batch[0], vocabulary).terms
            )

    counts = (
        map_batches(docs.select(text_bytes()), extract_term_ids, "term long")
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        counts["term"].to_numpy(), counts["count"].to_numpy(), len(vocabulary)
    )
    return TermSpace(vocabulary, 1 + np.log((1 + docs.count()) / (1 + doc_freqs)))


def _build_model(
    space: TermSpace, postings: pa.Table, base_rate: float, neighbours: int
) -> ToxicityModel:
    postings = postings.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    ids, starts = np.unique(postings["doc_id"].to_numpy(), return_index=True)
    terms, weights = (
        np.split(postings[name].to_numpy(), starts)[1:] for name in ("term", "weight")
    )
    index = BlockMaxIndex(list(map(SparseVector, terms, weights)), space.dimensions)
    return ToxicityModel(
        space,
        index,
        ids,
        postings["is_toxic"].to_numpy()[starts],
        base_rate,
        neighbours,
    )


def _fit_calibration(
    raw_scores: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling on the scores' log odds. A weak prior keeps it near the identity for small samples."""
    features = np.column_stack([_log_odds(raw_scores), np.ones(len(raw_scores))])
    prior = np.array([1.0, 0.0])
    coefs = prior
    for _ in range(100):
        probs = _logistic(features @ coefs)
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - is_toxic) + coefs - prior)
        coefs = coefs - step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefs if coefs[0] > 0 else prior)


def _log_odds(probability):
    return np.log(probability / (1 - probability))


def _logistic(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))
