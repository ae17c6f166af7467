"""Predict a video's category from its text fields, duration and creator account.

The model is a sparse naive Bayes classifier. A category's base score is how often the account has used it, smoothed by
the global prior. Each of the video's features then adds its log lift for that category (a "vote"). Features, stored in
the ``clues`` table, are the duration bucket plus the words and Chinese character bigrams in the full title, description
and feed post. A feature is stored only for the categories it is significantly associated with, so scoring evaluates a
few candidate categories per video instead of all of them. The model is saved as three tables, so neither the vocabulary
nor the accounts have to fit in memory.

Votes per feature increase with the training set, so shuffling every video's votes would scale superlinearly with table
size. Instead, the most frequent features are broadcast and their votes are summed map-side. Only the rest are joined.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.operators.joins import skew_aware_join, might_contain
from reelgauge.session import run_concurrently
from reelgauge.sizing import fits_broadcast, size_of, spread, total_bytes
from reelgauge.sources import files
from reelgauge.workspace import checkpoint

# Predictions sort best first: cost is the negated score, and ties are broken by category name.
_PREDICTION_TYPE = "struct<cost: double, category: string>"
MODEL_TABLES = {
    "categories": "category string, size bigint, prior double",
    "accounts": f"owner_mid bigint, habits map<string, double>, usual {_PREDICTION_TYPE}",
    "clues": "clue string, votes array<struct<category: string, prior: double, weight: decimal(8, 6)>>, videos bigint",
}

# Scoring uses fixed-point weights (integer millionths), so sums are as exact as with decimals.
_WEIGHT_SCALE = 10**6
_VOTES_TYPE = "array<struct<category: string, log_prior: double, units: bigint>>"

# A feature votes for a category if its lift is at least 2 and its log-likelihood ratio reaches a level that occurs by
# chance in about 1 in 100,000 pairs.
MIN_LIFT = 2.0
MIN_EVIDENCE = 10.0

# Per-task memory limits: bytes of the broadcast feature table, and entries in the video-by-category score matrix.
BROADCAST_CLUE_BYTES = 64 * 2**20
MAX_SUMS = 2**21

_IDEOGRAPH = r"\x{4e00}-\x{9fff}\x{3400}-\x{4dbf}\x{20000}-\x{3ffff}"
_WORD = rf"[[^{_IDEOGRAPH}]&&[\p{{L}}\p{{N}}]]{{2,}}"
_CHARACTER_PAIR = rf"(?=([{_IDEOGRAPH}]{{2}}))"


class _FrequentFeatures(NamedTuple):
    """Feature votes in CSR layout: ``clues[i]`` maps to slice ``offsets[i]:offsets[i + 1]`` of the last three arrays."""

    clues: pa.StringArray
    offsets: np.ndarray
    categories: pa.DictionaryArray
    log_priors: np.ndarray
    units: np.ndarray


def _extract_features() -> Column:
    text = F.lower(F.concat_ws(" ", "title", "description", "dynamic"))
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    bigrams = F.regexp_extract_all(text, F.lit(_CHARACTER_PAIR), 1)
    duration_bucket = F.concat_ws(
        "", F.lit("length:"), F.floor(F.log2("duration")).cast("string")
    )
    return F.array_distinct(F.concat(words, bigrams, F.array(duration_bucket)))


def _account_category_history(labelled: DataFrame) -> DataFrame:
    weight = F.log1p(F.col("seen") / F.col("prior"))
    return (
        labelled.filter(F.col("owner_mid").isNotNull())
        .groupBy("owner_mid", "category", "prior")
        .agg(F.count("*").alias("seen"))
        .groupBy("owner_mid")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category", weight))).alias(
                "habits"
            ),
            F.min(F.struct((-F.log("prior") - weight).alias("cost"), "category")).alias(
                "usual"
            ),
        )
    )


def _compute_feature_votes(labelled: DataFrame, categories: DataFrame) -> DataFrame:
    features = spread(labelled, "aid").select(
        "category", F.explode(_extract_features()).alias("clue")
    )
    counts = features.groupBy("clue", "category").agg(F.count("*").alias("seen"))
    # Each window partition has at most one row per category, so frequent features do not cause skew.
    counts_with_totals = counts.withColumn(
        "videos", F.sum("seen").over(Window.partitionBy("clue"))
    )
    observed = F.col("seen")
    expected = F.col("videos") * F.col("prior")
    log_lift = F.log(observed / expected)
    # Store weights as decimals so that summation order cannot affect tie-breaking.
    vote = F.struct("category", "prior", log_lift.cast("decimal(8, 6)").alias("weight"))
    return (
        skew_aware_join(
            counts_with_totals, categories, ["category"], load="size", spread_by="clue"
        )
        .filter(observed >= MIN_LIFT * expected)
        .filter(observed * log_lift - observed + expected >= MIN_EVIDENCE)
        .groupBy("clue")
        .agg(F.collect_list(vote).alias("votes"), F.max("videos").alias("videos"))
    )


def train(stored: DataFrame, model_folder: str) -> None:
    """Train on the stored videos whose category is neither null nor empty, and save the model tables."""
    labelled = stored.filter(F.col("tname") != "").withColumnRenamed(
        "tname", "category"
    )
    category_counts = labelled.groupBy("category").agg(F.count("*").alias("size"))
    categories = checkpoint(
        category_counts.withColumn(
            "prior", F.col("size") / category_counts.agg(F.sum("size")).scalar()
        )
    )
    tables = {
        "categories": categories,
        "accounts": _account_category_history(
            skew_aware_join(
                labelled, categories, ["category"], load="size", spread_by="aid"
            )
        ),
        "clues": _compute_feature_votes(labelled, categories),
    }
    run_concurrently(
        stored.sparkSession,
        [partial(files.save, df, model_folder, name) for name, df in tables.items()],
    )


def _vote_struct(category: Column, prior: Column, weight: Column) -> Column:
    scaled_weight = (weight * _WEIGHT_SCALE).cast("long")
    return F.struct(
        category.alias("category"),
        F.log(prior).alias("log_prior"),
        scaled_weight.alias("units"),
    )


def _is_frequent_feature(clues: DataFrame) -> Column:
    """Return a predicate that selects the most frequent features, up to ``BROADCAST_CLUE_BYTES`` in total."""
    # Eight buckets per doubling of frequency, so at most a few hundred rows are collected.
    bucket = F.coalesce(F.floor(8 * F.log2("videos")), F.lit(0))
    remaining_bytes = BROADCAST_CLUE_BYTES
    for bucket_id, bucket_bytes in sorted(
        clues.groupBy(bucket).agg(total_bytes(clues)).collect(), reverse=True
    ):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return bucket > bucket_id
    return F.lit(True)


def _collect_frequent_features(frequent_df: DataFrame) -> _FrequentFeatures:
    votes = F.transform(
        "votes",
        lambda vote: _vote_struct(vote["category"], vote["prior"], vote["weight"]),
    )
    features, vote_lists = (
        column.combine_chunks()
        for column in frequent_df.select("clue", votes).toArrow().columns
    )
    categories, log_priors, scaled_weights = vote_lists.values.flatten()
    return _FrequentFeatures(
        features,
        vote_lists.offsets.to_numpy(),
        categories.dictionary_encode(),
        log_priors.to_numpy(),
        scaled_weights.to_numpy(),
    )


def _join_feature_votes(
    stored: DataFrame, clues: DataFrame, is_frequent: Column, maybe_duplicate: Column
) -> DataFrame:
    """Sum votes per ``aid`` over its infrequent features, or over all features where ``maybe_duplicate`` is true."""
    video_features = (
        spread(stored, "aid")
        .filter(F.col("aid").isNotNull())
        .select("aid", F.explode(_extract_features()).alias("clue"))
        .filter(maybe_duplicate | might_contain(clues.filter(~is_frequent), ["clue"]))
    )
    return (
        skew_aware_join(video_features, clues, ["clue"], spread_by="aid")
        .filter(maybe_duplicate | ~is_frequent)
        .select("aid", F.inline("votes"))
        .groupBy("aid", "category", "prior")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("aid")
        .agg(
            F.collect_list(
                _vote_struct(F.col("category"), F.col("prior"), F.col("weight"))
            ).alias("votes")
        )
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array, returning each element's parent row index and the elements."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _predict_from_votes(
    frequent: _FrequentFeatures,
    clues: pa.ListArray,
    votes: pa.ListArray,
    history: pa.ListArray,
) -> pa.Array:
    """Return each video's best prediction from its frequent features and joined ``votes``, or null if it has no votes."""
    joined_row_idx, joined_votes = _flatten_lists(votes)
    labels = (
        pa.concat_arrays(
            [frequent.categories.dictionary, joined_votes.field("category")]
        )
        .unique()
        .sort()
    )
    num_rows, num_labels = len(clues), len(labels)
    if not num_rows * num_labels:
        return pa.nulls(
            num_rows, pa.struct({"cost": pa.float64(), "category": labels.type})
        )
    if num_rows > 1 and num_rows * num_labels > MAX_SUMS:
        halves = slice(num_rows // 2), slice(num_rows // 2, num_rows)
        return pa.concat_arrays(
            [
                _predict_from_votes(frequent, clues[half], votes[half], history[half])
                for half in halves
            ]
        )

    sums = np.zeros((num_rows, num_labels), np.int64)
    log_priors = np.zeros(num_labels)
    label_idx = _lookup_indices(joined_votes.field("category"), labels)
    sums[joined_row_idx, label_idx], log_priors[label_idx] = joined_votes.field(
        "units"
    ), joined_votes.field("log_prior")

    label_idx = _lookup_indices(frequent.categories.dictionary, labels)[
        frequent.categories.indices.to_numpy()
    ]
    log_priors[label_idx] = frequent.log_priors
    row_idx, features = _flatten_lists(clues)
    feature_idx = _lookup_indices(features, frequent.clues)
    row_idx = row_idx[feature_idx >= 0]
    feature_idx = feature_idx[feature_idx >= 0]
    vote_idx = frequent.offsets[feature_idx]
    end_idx = frequent.offsets[feature_idx + 1]
    # Add one vote per feature in each iteration, so memory use does not grow with the number of votes per feature.
    while len(vote_idx):
        np.add.at(
            sums.reshape(-1),
            row_idx * num_labels + label_idx[vote_idx],
            frequent.units[vote_idx],
        )
        has_next = vote_idx + 1 < end_idx
        row_idx = row_idx[has_next]
        vote_idx = vote_idx[has_next] + 1
        end_idx = end_idx[has_next]

    costs = np.where(sums > 0, -(log_priors + sums / _WEIGHT_SCALE), np.inf)
    row_idx, history_entries = _flatten_lists(history)
    label_idx = _lookup_indices(history_entries.field("key"), labels)
    costs[row_idx[label_idx >= 0], label_idx[label_idx >= 0]] -= history_entries.field(
        "value"
    ).to_numpy()[label_idx >= 0]
    min_cost = costs.min(axis=1)
    best_label = labels.take(costs.argmin(axis=1))
    return pa.StructArray.from_arrays(
        [min_cost, best_label], ["cost", "category"], mask=pa.array(np.isinf(min_cost))
    )


def score(stored: DataFrame, model_folder: str) -> DataFrame:
    """Add ``predicted_tname`` using a saved model. It is null only if the training set was empty.

    The candidates are the categories that a video's features vote for, plus the account's top category or, failing that,
    the most frequent category overall. Videos are keyed by ``aid``: rows with the same ``aid`` have their votes
    combined, and rows with a null ``aid`` get no votes.
    """
    spark = stored.sparkSession
    categories, accounts, features = (
        spark.read.schema(schema).parquet(files.join_path(model_folder, name))
        for name, schema in MODEL_TABLES.items()
    )
    is_frequent = _is_frequent_feature(features)
    has_id = F.col("aid").isNotNull()
    frequent_broadcast = spark.sparkContext.broadcast(
        _collect_frequent_features(features.filter(is_frequent))
    )
    duplicate_ids = checkpoint(
        stored.filter(has_id).groupBy("aid").count().filter(F.col("count") > 1)
    )
    maybe_duplicate = (
        might_contain(duplicate_ids, ["aid"])
        if size_of(duplicate_ids)
        else F.lit(False)
    )

    videos = spread(stored, "aid") if fits_broadcast(accounts) else stored
    if size_of(duplicate_ids) or not features.filter(~is_frequent).isEmpty():
        videos = videos.join(
            _join_feature_votes(stored, features, is_frequent, maybe_duplicate),
            "aid",
            "left",
        )
    else:
        videos = videos.withColumn("votes", F.lit(None).cast(_VOTES_TYPE))

    @F.arrow_udf(_PREDICTION_TYPE)
    def predict_udf(
        video_features: pa.Array, votes: pa.Array, history: pa.Array
    ) -> pa.Array:
        return _predict_from_votes(
            frequent_broadcast.value, video_features, votes, history
        )

    prediction = predict_udf(
        F.when(has_id & ~maybe_duplicate, _extract_features()),
        "votes",
        F.map_entries("habits"),
    )
    majority_class = categories.agg(
        F.min(F.struct((-F.log("prior")).alias("cost"), "category"))
    ).scalar()
    return (
        skew_aware_join(videos, accounts, ["owner_mid"], spread_by="aid", how="left")
        .withColumn(
            "predicted_tname",
            F.least(prediction, F.coalesce("usual", majority_class))["category"],
        )
        .drop("votes", "habits", "usual")
    )
