from __future__ import annotations

import random

import numpy as np
import pytest

from reelgauge.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    ftrl_proximal,
    score_toxicity,
)
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
)


def labelled_texts(count):
    """Generate texts where every fifth contains a synthetic insult: a unigram, or a bigram or skip-gram of benign words."""
    rng, texts = random.Random(11), {}
    for doc_id in range(count):
        insult = rng.choice(
            [
                "Grobnik",
                "soggy biscuit",
                f"utter {random_text(rng, 1, 'v', 10**6)} turnip",
            ]
        )
        benign_words = rng.sample(["soggy", "biscuit", "utter", "turnip"], 2)
        parts = [*benign_words, insult] if doc_id % 5 == 0 else benign_words
        texts[doc_id] = " ".join(
            f"{random_text(rng, rng.randrange(4, 30))} {part}" for part in parts
        )
    return texts


def labels(spark, label_rows):
    return frame(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in label_rows],
        "doc_id long, toxic int",
    )


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(800)]
    dirty_label_rows = [(None, 1), (1, None), (2, 7), (5, 1), (10**6, 1)]
    return fit_toxicity(
        make_dirty_documents(spark, labelled_texts(1_200)),
        labels(spark, label_rows + dirty_label_rows),
    )


def test_model_is_sparse_and_classifies_held_out_texts(spark, model):
    scored_df = score_toxicity(
        documents(spark, labelled_texts(1_200)).filter("doc_id >= 800"), model
    )
    assert (
        sum(
            predicted != (doc_id % 5 == 0)
            for doc_id, predicted in collect_sorted_rows(
                scored_df, "doc_id", "predicted"
            )
        )
        <= 2
    )
    assert 3 < model.count() < 300


def test_scores_every_row_without_truncating_text(spark, model):
    filler = random_text(random.Random(12), 200_000, "x")
    docs = make_dirty_documents(
        spark,
        assign_doc_ids([*EDGE_CASE_TEXTS, filler]) | {99: filler + " grobnik," * 200},
    )
    scores = collect_sorted_rows(score_toxicity(docs, model), "score", "doc_id")
    assert len(scores) == docs.count() and 0 < scores[0][0] <= scores[-2][0] < 0.5
    assert scores[-1] == (pytest.approx(1, abs=0.1), 99)
    filtered_df = drop_toxic(docs, model)
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, len(scores) - 1)


def test_training_on_bounded_sample_is_independent_of_partitioning(spark, large_spark):
    def fit_weights(session, num_partitions):
        docs = documents(session, labelled_texts(2_000)).repartition(num_partitions)
        labels_df = labels(
            session, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(2_000)]
        )
        return collect_sorted_rows(
            fit_toxicity(
                docs, labels_df, TrainingConfig(sample_bytes=60_000, max_weights=4)
            )
        )

    weights = fit_weights(spark, 1)
    assert len(weights) == 4 and weights == fit_weights(large_spark, 5)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, {1: "grobnik", 2: None})
    assert (
        collect_sorted_rows(
            score_toxicity(docs, fit_toxicity(docs, labels(spark, []))),
            "score",
            "predicted",
        )
        == [(0.5, 0)] * 2
    )


def test_single_ftrl_update_matches_closed_form():
    example = np.array([0, 1]), np.array([4.0, 0.1])
    config = TrainingConfig(updates=1, dropout=0, alpha=0.5, beta=1, l1=0.25, l2=2)
    # The gradients are -2, -0.05 and -0.5; the second is within the L1 threshold, so its weight stays zero.
    assert ftrl_proximal([example], np.array([1]), 2, config) == pytest.approx(
        [1.75 / 8, 0, 0.25 / 5]
    )
