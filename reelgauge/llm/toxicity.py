"""Logistic regression toxicity classifier trained with FTRL-Proximal (McMahan et al., 2013).

Features are hashed unigrams, bigrams and skip-grams. Per-coordinate learning rates allow rare slurs to be learned from
few examples, and L1 regularization keeps nearly all weights at exactly zero. The sparse model is small enough to
broadcast, so scoring takes one pass over the corpus without a shuffle.

FTRL is sequential, so training runs in a single task on a sample of labelled documents bounded by ``TrainingConfig``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reelgauge.llm.arrays import find_runs, split_batches_by_size
from reelgauge.llm.corpus import (
    restore_input_columns,
    readable_text,
    prefix_input_columns,
    hash_uniform,
)
from reelgauge.llm.words import extend, hash_words
from reelgauge.operators.joins import broadcast_if_small
from reelgauge.sizing import spread
from reelgauge.workspace import checkpoint

# Distances between the words of a pair feature: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)

# Use 40-bit feature hashes so that collisions with model features are rare, even for very long texts.
FEATURE_BITS = 40
INTERCEPT = -1

_BATCH_BYTES = 2**19
_FILTER_BITS = 22
_MAX_PASSES = 30


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for :func:`fit_toxicity`.

    ``sample_bytes`` bounds the expected sample size and is split evenly between the classes. ``min_documents`` is the
    minimum document frequency of a feature in the sample. ``updates`` is the target number of gradient updates. Each
    update masks a ``dropout`` fraction of the features to prevent co-adaptation. ``alpha`` and ``beta`` control the
    learning rates, and ``l1`` and ``l2`` the regularization. ``max_weights`` caps the model size to bound the broadcast.
    """

    sample_bytes: int = 24 * 2**20
    min_documents: int = 2
    updates: int = 40_000
    dropout: float = 0.5
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    max_weights: int = 2**18


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1, and return ``feature`` and ``weight``.

    Features come from the text only. Null labels and ids are ignored. Duplicate texts count once and are toxic if any
    copy is labelled toxic. A class that exceeds its half of the sample is downsampled by text hash, so the sample and
    its order do not depend on partitioning. The model is empty if no documents are labelled. The result is checkpointed.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select("doc_id", readable_text().alias("text")).withColumn(
        "draw", hash_uniform("text")
    )
    labelled = checkpoint(
        texts.select(
            "doc_id",
            "draw",
            F.greatest(F.octet_length("text"), F.lit(256)).alias("bytes"),
        )
        .distinct()
        .join(doc_labels, "doc_id")
        .groupBy("draw", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .filter(F.col("bytes") <= config.sample_bytes / 2)
    )
    class_bytes = dict(labelled.groupBy("toxic").sum("bytes").collect())
    sampling_rates = F.array(
        *[
            F.lit(config.sample_bytes / 2 / class_bytes.get(label, 1))
            for label in (0, 1)
        ]
    )
    sampled_ids = checkpoint(
        labelled.filter(F.col("draw") < sampling_rates[F.col("toxic")]).drop("bytes")
    )
    sample = (
        texts.join(broadcast_if_small(sampled_ids), ["doc_id", "draw"])
        .select("draw", "text", "toxic")
        .distinct()
    )
    single_group = sample.withColumn("part", F.lit(0)).groupBy("part")
    return checkpoint(
        single_group.applyInArrow(
            lambda table: _fit_sample(config, table), "feature long, weight double"
        )
    )


def toxicity_score(text: Column, model: DataFrame) -> Column:
    """Return the probability that ``text`` is toxic. Empty text uses only the intercept; an empty model gives 0.5."""
    weights = model.toArrow().sort_by("feature")
    broadcast_model = model.sparkSession.sparkContext.broadcast(
        (weights["feature"].to_numpy(), weights["weight"].to_numpy())
    )

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_score_texts(*broadcast_model.value, texts))

    return F.arrow_udf(score, DoubleType())(F.make_valid_utf8(text))


def score_toxicity(
    docs: DataFrame, model: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity ``score`` for each row's full ``text``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null text is treated as empty. Rows are scored independently, including duplicates and rows with null ids. Existing
    ``score`` and ``predicted`` columns are overwritten, and others pass through. Empty input gives an empty result.
    """
    scored = prefix_input_columns(
        spread(docs), toxicity_score(F.col("text"), model).alias("score")
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return restore_input_columns(
        scored.withColumn("predicted", predicted), "score", "predicted"
    )


def drop_toxic(docs: DataFrame, model: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(toxicity_score(F.col("text"), model) < threshold)


def _extract_feature_hashes(
    texts: pa.Array,
) -> tuple[Iterator[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return an iterator of (text indices, hashes) for each feature type, and the word count of each text."""
    words, word_counts = hash_words(texts)
    text_idx = np.repeat(np.arange(len(texts)), word_counts)

    def iter_ngrams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield text_idx, words
        for distance in PAIR_DISTANCES:
            same_text = text_idx[:-distance] == text_idx[distance:]
            yield text_idx[distance:][same_text], extend(
                words[:-distance] + np.uint64(distance), words[distance:]
            )[same_text]

    return (
        (idx, (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64))
        for idx, hashes in iter_ngrams()
    ), word_counts


class _FeatureVectorizer:
    """Converts texts to sparse vectors over a sorted ``vocabulary`` of feature hashes."""

    def __init__(self, vocabulary: np.ndarray) -> None:
        self._known = np.append(vocabulary, 2**FEATURE_BITS)
        self._may_be_known = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_known[vocabulary % 2**_FILTER_BITS] = True

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted COO arrays (text index, coordinate, value), with sublinear term frequency and length scaling."""
        feature_groups, word_counts = _extract_feature_hashes(texts)
        entries = []
        for text_idx, features in feature_groups:
            candidates = self._may_be_known[
                features & (2**_FILTER_BITS - 1)
            ].nonzero()[0]
            coordinates = self._known.searchsorted(features[candidates])
            is_known = self._known[coordinates] == features[candidates]
            entries.append(
                (text_idx[candidates] * len(self._known) + coordinates)[is_known]
            )
        entries = np.sort(np.concatenate(entries))
        run_starts, counts = find_runs(entries)
        text_idx, coordinates = np.divmod(entries[run_starts], len(self._known))
        return (
            text_idx,
            coordinates,
            np.sqrt(counts) * (200 / (word_counts[text_idx] + 20)) ** 0.25,
        )


def _score_texts(
    features: np.ndarray, weights: np.ndarray, texts: pa.Array
) -> np.ndarray:
    vectorizer = _FeatureVectorizer(features)
    margins = [np.zeros(0)]
    for batch in split_batches_by_size(
        [pa.record_batch({"text": texts})], _BATCH_BYTES, "text"
    ):
        text_idx, coordinates, values = vectorizer.of(batch["text"])
        margins.append(np.bincount(text_idx, weights[coordinates] * values, len(batch)))
    return (
        1
        + np.tanh((np.concatenate(margins) + weights[features == INTERCEPT].sum()) / 2)
    ) / 2


def _fit_sample(config: TrainingConfig, sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("draw")
    labels = sample["toxic"].to_numpy()
    batches = list(split_batches_by_size(sample.to_batches(), _BATCH_BYTES, "text"))
    vocabulary = _frequent_features(batches, config.min_documents)
    vectorizer = _FeatureVectorizer(vocabulary)
    examples = []
    for batch in batches:
        text_idx, coordinates, values = vectorizer.of(batch["text"])
        splits = text_idx.searchsorted(np.arange(1, len(batch)))
        examples += zip(
            np.split(coordinates.astype(np.int32), splits),
            np.split(values.astype(np.float32), splits),
        )

    feature_scales = _naive_bayes_scaling(examples, labels, len(vocabulary))
    for index, (coordinates, values) in enumerate(examples):
        is_informative = feature_scales[coordinates] > 0
        examples[index] = (
            coordinates[is_informative],
            (values * feature_scales[coordinates])[is_informative],
        )
    weights = ftrl_proximal(examples, labels, len(vocabulary), config) * np.append(
        feature_scales, 1
    )

    top_idx = np.argsort(-np.abs(weights), kind="stable")[
        : min(config.max_weights, np.count_nonzero(weights))
    ]
    return pa.table(
        {
            "feature": np.append(vocabulary, INTERCEPT)[top_idx],
            "weight": weights[top_idx],
        }
    )


def _frequent_features(batches: list[pa.RecordBatch], min_documents: int) -> np.ndarray:
    """Return the sorted features found in at least ``min_documents`` texts. Uses four hash buckets to save memory."""
    frequent = []
    for bucket in range(4):
        batch_features = []
        for batch in batches:
            entries = np.concatenate(
                [
                    (text_idx << FEATURE_BITS | features)[
                        features >> (FEATURE_BITS - 2) == bucket
                    ]
                    for text_idx, features in _extract_feature_hashes(batch["text"])[0]
                ]
            )
            entries.sort()
            batch_features.append(
                entries[find_runs(entries)[0]] & (2**FEATURE_BITS - 1)
            )
        features = np.concatenate(batch_features)
        features.sort()
        shifted = features[min_documents - 1 :]
        repeated = shifted[shifted == features[: len(shifted)]]
        frequent.append(repeated[find_runs(repeated)[0]])
    return np.concatenate(frequent)


def _naive_bayes_scaling(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return per-feature scale factors that increase with the naive Bayes log-count ratio (Wang and Manning, 2012).

    This upweights a few discriminative words relative to thousands of uninformative ones. Features that are not clearly
    more frequent in toxic texts are scaled to zero, so benign text cannot cancel out a toxic feature.
    """
    counts = np.zeros((2, num_features))
    for (coordinates, _), label in zip(examples, labels, strict=True):
        counts[label, coordinates] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log(counts / class_fractions + 4)
    return np.where(
        log_toxic - log_clean > 0.25, (log_toxic - log_clean) ** 2 / 4, 0
    ).astype(np.float32)


def ftrl_proximal(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit sparse (coordinates, values) examples and return ``num_features`` weights followed by the intercept."""
    # Per-coordinate accumulators: z is the gradient sum adjusted for proximal terms; n is the sum of squared gradients.
    z, sqrt_n = np.zeros((2, num_features + 1))

    def compute_weights(
        gradient_sums: np.ndarray, gradient_norms: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = gradient_sums.clip(-config.l1, config.l1) - gradient_sums
        return soft_thresholded / (
            (config.beta + gradient_norms) / config.alpha + config.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(min(math.ceil(config.updates / len(examples)), _MAX_PASSES)):
        for index in rng.permutation(len(examples)):
            coordinates, values = examples[index]
            draws = rng.random(len(values))
            # Always exempt one strong feature from dropout, or the model could only fit the label to spurious features.
            keep_mask = (draws >= config.dropout) | (
                values * (1 + draws) == (values * (1 + draws)).max(initial=0)
            )
            coordinates = np.append(coordinates[keep_mask], num_features)
            values = np.append(values[keep_mask], 1.0)
            old_sqrt_n = sqrt_n[coordinates]
            weights = compute_weights(z[coordinates], old_sqrt_n)
            gradients = (
                (1 + math.tanh(weights @ values / 2)) / 2 - labels[index]
            ) * values
            sqrt_n[coordinates] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradients**2)
            z[coordinates] += (
                gradients - (new_sqrt_n - old_sqrt_n) / config.alpha * weights
            )
    return compute_weights(z, sqrt_n)
