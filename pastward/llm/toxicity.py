"""Detect toxic passages as the maximal scoring segments of a text's word scores.

A word's score is its log-odds between toxic and clean documents, under a Dirichlet prior, minus a small penalty.
The cumulative score therefore decreases over clean text and increases over a toxic passage. The maximum scores that
clean text reaches by chance follow an extreme-value distribution (Karlin and Altschul, PNAS 1990), which determines
whether a passage is significant in a text of a given length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    first,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from pastward.llm.arrays import to_list_array, find_in_sorted, mix64, spread
from pastward.llm.bitmaps import overlap
from pastward.llm.segments import Segment, maximal_segments
from pastward.llm.tasks import (
    Columns,
    with_slicing,
    map_batches,
    map_text,
    split_text_batches,
    select_text_columns,
)
from pastward.llm.words import PUNCTUATION, Words, split_words
from pastward.session import materialize

_FOLDS = 4
_STEM_BYTES = 6
_WORD_COST = 0.05
# Abusive text is repetitive, so repeats count as evidence. Cap them per text so no single text makes a term toxic.
_MAX_REPEATS = 4
# Repeats are not independent, so the likelihood-ratio threshold is scaled up by this overdispersion factor.
_DISPERSION = 1.5
# Clean-text segments above this score are used to fit the extreme-value distribution.
_ISLAND_SCORE = 1.0
_SIGNIFICANT_E_VALUE = 0.05
_NEAR_DUPLICATE_THRESHOLD = 0.8
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "e_value": pa.float64(),
    }
)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word and of its stem. The stem is the fallback for rare words."""
    return words.hashes().view(np.int64), mix64(~words.heads(_STEM_BYTES)).view(
        np.int64
    )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the words and stems significantly associated with toxicity, and their log-odds."""

    terms: np.ndarray
    log_odds: np.ndarray

    def segments(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal scoring segments of each text."""
        words = split_words(texts, PUNCTUATION)
        word_scores, stem_scores = (
            np.append(self.log_odds, 0.0)[find_in_sorted(self.terms, terms)]
            for terms in _hash_terms(words)
        )
        scores = np.where(word_scores > 0, word_scores, stem_scores) - _WORD_COST
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            yield end - start, maximal_segments(scores[start:end])


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier based on segment scores.

    A clean text of n words is expected to have `rate * n * exp(-decay * x)` segments that score at least x.
    `weights` are the logistic regression coefficients that map a text's features to the log-odds that it is toxic.
    """

    lexicon: Lexicon
    decay: float = 1.0
    rate: float = 0.01
    weights: tuple[float, ...] = (0.0, 0.0, -5.0)

    def surprise(self, word_count: int, scores: np.ndarray) -> np.ndarray:
        """Return the negative log of each E-value, the expected number of chance segments scoring at least as high."""
        return self.decay * scores - math.log(self.rate * max(word_count, 1))

    def evidence(
        self, word_count: int, scores: np.ndarray
    ) -> tuple[float, float, float]:
        """Return the features: log1p of the total excess significance, log1p of the top `surprise`, and a bias term."""
        neg_log_e_values = self.surprise(word_count, scores)
        excess = np.maximum(neg_log_e_values + math.log(_SIGNIFICANT_E_VALUE), 0).sum()
        return math.log1p(excess), math.log1p(neg_log_e_values.max(initial=0)), 1.0

    def judge(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of `score`, the probability that the whole text is toxic, and its significant `passages`.

        Each passage has zero-based word offsets `start` and `end` (exclusive), a `score` and an `e_value`.
        Null and empty texts have no passages and get the baseline score of a text with no evidence of toxicity.
        """
        model = spark.sparkContext.broadcast(self)
        schema = "score double, passages array<struct<start: bigint, end: bigint, score: double, e_value: double>>"
        return map_text(
            spark, text, with_slicing(lambda texts: model.value._judge(texts)), schema
        )

    def _judge(self, texts: pa.Array) -> Columns:
        features, passages = [], []
        for word_count, segments in self.lexicon.segments(texts):
            scores = np.array([segment.score for segment in segments])
            features.append(self.evidence(word_count, scores))
            e_values = np.exp(-self.surprise(word_count, scores)).tolist()
            passages.append(
                [
                    (*segment, e)
                    for segment, e in zip(segments, e_values)
                    if e <= _SIGNIFICANT_E_VALUE
                ]
            )
        probabilities = _logistic(
            np.reshape(features, (-1, len(self.weights))) @ self.weights
        )
        return {
            "score": pa.array(probabilities),
            "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        }


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _drop_near_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Drop texts whose shingles have a Jaccard similarity of at least 0.8 with their MinHash bucket's `original`."""

    def is_near_duplicate(text: str, original: str) -> bool:
        shingles, bounds = split_words(
            pa.array([text, original]), PUNCTUATION
        ).shingles(5)
        text_shingles, original_shingles = map(
            np.unique, np.split(shingles, bounds[1:2])
        )
        shared_count = (
            overlap(text_shingles, original_shingles) if len(original_shingles) else 0
        )
        return shared_count >= _NEAR_DUPLICATE_THRESHOLD * (
            len(text_shingles) + len(original_shingles) - shared_count
        )

    for batch in batches:
        pairs = zip(batch["text"].to_pylist(), batch["original"].to_pylist())
        deduplicated = batch.filter(
            [
                original is None or not is_near_duplicate(text, original)
                for text, original in pairs
            ]
        )
        yield dict(zip(deduplicated.column_names, deduplicated.columns))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled texts, drop verified near-duplicates and assign cross-validation folds.

    Texts with the same minimum shingle hash form a MinHash bucket (`family`), which stays in one fold to avoid leakage.
    """
    doc_labels = labels.select(
        col("doc_id").cast("bigint"), (col("toxic").cast("int") == 1).alias("toxic")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sample = materialize(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            shingles, bounds = split_words(batch["text"], PUNCTUATION).shingles(5)
            min_hashes = np.minimum.reduceat(
                np.append(shingles, ~np.uint64(0)), bounds[:-1]
            )
            buckets = np.where(np.diff(bounds) > 0, min_hashes.view(np.int64), 0)
            yield {"family": buckets, "toxic": batch["toxic"], "text": batch["text"]}

    examples = select_text_columns(documents).join(broadcast(sample), "doc_id")
    examples = map_batches(
        examples, assign_buckets, "family bigint, toxic boolean, text string"
    )
    preceding_window = (
        Window.partitionBy("family", "toxic")
        .orderBy("text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    examples = examples.fillna("", ["text"]).withColumn(
        "original", first("text").over(preceding_window)
    )
    examples = map_batches(
        examples, _drop_near_duplicates, "family bigint, toxic boolean, text string"
    )
    return materialize(
        examples.select(
            pmod(xxhash64("family"), lit(_FOLDS)).alias("fold"), "toxic", "text"
        )
    )


def _sum_fold_counts() -> Column:
    return array(
        *(zeroifnull(F.sum(col("counts")[i])) for i in range(2 * _FOLDS))
    ).alias("counts")


def _term_counts(examples: DataFrame) -> DataFrame:
    """Return each `term` with its `counts` by fold and label."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], PUNCTUATION)
            occurrences = pa.table(
                {
                    "term": np.concatenate(_hash_terms(words)),
                    "text": np.tile(spread(words.counts)[0], 2),
                }
            )
            occurrences = occurrences.group_by(
                ["term", "text"], use_threads=False
            ).aggregate([([], "count_all")])
            capped_counts = np.minimum(
                occurrences["count_all"].to_numpy(), _MAX_REPEATS
            )
            fold_label_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
                zero_copy_only=False
            )
            terms, term_indices = np.unique(
                occurrences["term"].to_numpy(), return_inverse=True
            )
            counts = np.bincount(
                term_indices * 2 * _FOLDS + fold_label_indices[occurrences["text"]],
                capped_counts,
                len(terms) * 2 * _FOLDS,
            )
            yield {
                "term": terms,
                "counts": to_list_array(
                    counts.astype(np.int32), np.arange(len(terms) + 1) * 2 * _FOLDS
                ),
            }

    partial_counts = map_batches(
        examples, count_terms, "term bigint, counts array<int>"
    )
    return materialize(partial_counts.groupBy("term").agg(_sum_fold_counts()))


def _toxic_log_odds(
    counts: np.ndarray, totals: np.ndarray, vocab_size: int, prior: float
) -> np.ndarray:
    """Return posterior log-odds, or 0 for terms that fail a likelihood-ratio test corrected for vocabulary size."""
    if not totals.all():
        return np.zeros(len(counts))
    # The prior gives each term the same pseudo-count, split between the classes in proportion to their size.
    class_proportions = totals / totals.sum()
    rates = (counts + prior * class_proportions) / (
        totals + prior * class_proportions * vocab_size
    )
    log_odds = np.log(rates[:, 1] / rates[:, 0])
    expected = counts.sum(axis=1, keepdims=True) * class_proportions
    log_ratio = (
        counts * np.log(np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=1)
    is_significant = (
        (log_odds > 1)
        & (counts[:, 1] > _MAX_REPEATS)
        & (log_ratio > _DISPERSION * math.log(vocab_size + 2))
    )
    return np.where(is_significant, log_odds, 0.0)


def _build_lexicons(term_counts: DataFrame, prior: float) -> list[Lexicon]:
    """Build one lexicon per held-out fold, then one from all folds. Only significant terms reach the driver."""
    is_candidate = sum(col("counts")[2 * fold + 1] for fold in range(_FOLDS)) > 1
    totals, vocab_size = term_counts.agg(
        _sum_fold_counts(), count_if(is_candidate)
    ).first()
    train_masks = 1 - np.eye(_FOLDS + 1, _FOLDS, dtype=np.int64)
    totals = train_masks @ np.reshape(totals, (_FOLDS, 2))

    def select_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            counts = train_masks @ batch["counts"].flatten().to_numpy().reshape(
                -1, _FOLDS, 2
            )
            scores = np.array(
                [
                    _toxic_log_odds(counts[:, i], totals[i], vocab_size, prior)
                    for i in range(len(train_masks))
                ]
            )
            lexicon_ids, term_indices = np.nonzero(scores)
            yield {
                "lexicon": lexicon_ids,
                "term": batch["term"].take(term_indices),
                "log_odds": scores[lexicon_ids, term_indices],
            }

    selected = map_batches(
        term_counts.filter(is_candidate),
        select_terms,
        "lexicon int, term bigint, log_odds double",
    ).toArrow()
    lexicon_ids, terms, log_odds = (
        column.to_numpy() for column in selected.sort_by("term").columns
    )
    return [
        Lexicon(terms[lexicon_ids == i], log_odds[lexicon_ids == i])
        for i in range(len(train_masks))
    ]


def _fit_extreme_value_distribution(
    model: ToxicityModel, held_out_scores: DataFrame
) -> ToxicityModel:
    """Fit the extreme-value distribution to all high-scoring segments of the clean texts."""
    high_scores = F.filter("scores", lambda score: score > _ISLAND_SCORE)
    excess = aggregate(
        high_scores, lit(0.0), lambda acc, score: acc + score - _ISLAND_SCORE
    )
    sums = (
        zeroifnull(F.sum(column)) for column in (size(high_scores), excess, "words")
    )
    segment_count, excess, word_count = (
        held_out_scores.filter("NOT toxic").agg(*sums).first()
    )
    # True log-odds have a decay rate of 1. Shrink towards it so that a few chance segments cannot dominate the fit.
    decay = (segment_count + 11) / (excess + 11)
    return replace(
        model,
        decay=decay,
        rate=(segment_count + 1) * math.exp(decay * _ISLAND_SCORE) / (100 + word_count),
    )


def _calibrate(model: ToxicityModel, held_out_scores: DataFrame) -> ToxicityModel:
    """Fit a logistic regression to the labels. Executors first reduce each example's segments to three features."""
    feature_model = replace(model, lexicon=None)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            examples = zip(
                batch["words"].to_pylist(),
                batch["scores"].to_numpy(zero_copy_only=False),
            )
            yield {
                "toxic": batch["toxic"],
                "evidence": [feature_model.evidence(*example) for example in examples],
            }

    if not (
        rows := sorted(
            map_batches(
                held_out_scores,
                extract_features,
                "toxic boolean, evidence array<double>",
            ).collect()
        )
    ):
        return model
    targets, features = map(np.array, zip(*rows))
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = _logistic(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + 0.1 * np.eye(len(weights))
        weights += 0.5 * np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - 0.1 * weights
        )
    return replace(model, weights=tuple(weights.tolist()))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    prior: float = 1.0,
) -> ToxicityModel:
    """Train a model on the documents in `labels` (`doc_id`, `toxic`), where 1 is toxic and any other number is clean.

    At most `max_examples` labels are sampled by a hash of their id. Every term in the sample is tested, and `prior`
    is each term's Dirichlet pseudo-count. Calibration uses the out-of-fold scores of all segments in the sample.
    Labels containing nulls are ignored, and conflicting labels resolve to toxic. Without examples of both classes,
    the model detects no passages.
    """
    examples = _sample_examples(documents, labels, max_examples)
    *fold_lexicons, full_lexicon = _build_lexicons(_term_counts(examples), prior)
    broadcast_lexicons = documents.sparkSession.sparkContext.broadcast(fold_lexicons)

    def score_held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            for fold, lexicon in enumerate(broadcast_lexicons.value):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                results = list(lexicon.segments(held_out["text"]))
                scores = [
                    [segment.score for segment in segments] for _, segments in results
                ]
                yield {
                    "toxic": held_out["toxic"],
                    "words": [word_count for word_count, _ in results],
                    "scores": scores,
                }

    held_out_scores = materialize(
        map_batches(
            examples,
            score_held_out,
            "toxic boolean, words bigint, scores array<double>",
        )
    )
    broadcast_lexicons.unpersist()
    return _calibrate(
        _fit_extreme_value_distribution(ToxicityModel(full_lexicon), held_out_scores),
        held_out_scores,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the fields of `ToxicityModel.judge` for every input row, including duplicates.

    Texts are never truncated. Empty input produces empty output, and other columns are ignored.
    """
    prediction = model.judge(documents.sparkSession, col("text"))
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def remove_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, preserving all columns."""
    return documents.filter(
        model.judge(documents.sparkSession, col("text"))["score"] < threshold
    )
