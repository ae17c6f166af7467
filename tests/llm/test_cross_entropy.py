from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from reelgauge.llm.cross_entropy import cross_entropy_difference
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
    tokenize,
)


def make_doc_ids(spark, ids):
    return frame(spark, [{"doc_id": doc_id} for doc_id in ids], "doc_id long")


def reference_losses(texts, target_ids, order, prior):
    """Yield leave-one-out losses, refitting the target and general n-gram models for each document."""
    word_counts = Counter(
        word for doc_id in target_ids for word in tokenize(texts[doc_id])
    )
    vocabulary = {word for word in word_counts if word_counts[word] >= 2} | {
        "<end>",
        "<other>",
    }
    tokens = {
        doc_id: (
            *[word if word in vocabulary else "<other>" for word in tokenize(text)],
            "<end>",
        )
        for doc_id, text in texts.items()
    }

    def compute_loss(doc_tokens, corpus, target_size):
        ngrams = [
            tokens[doc][i : i + n]
            for doc in corpus
            for n in range(1, order + 1)
            for i in ngram_offsets(doc, n)
        ]
        counts = Counter(ngrams)
        scale = target_size / sum(len(tokens[doc]) for doc in corpus)
        bits = 0
        for i in range(len(doc_tokens)):
            probability = (counts[doc_tokens[i : i + 1]] * scale + 1) / (
                target_size + len(vocabulary)
            )
            for start in range(i - 1, max(i - order, -1), -1):
                ngram_count = counts[doc_tokens[start : i + 1]] * scale
                context_count = counts[doc_tokens[start:i]] * scale
                probability = (ngram_count + prior * probability) / (
                    context_count + prior
                )
            bits -= math.log2(probability)
        return bits / len(doc_tokens)

    def ngram_offsets(doc_id, n):
        return range(len(tokens[doc_id]) - n + 1)

    for doc_id, doc_tokens in sorted(tokens.items()):
        target_size = sum(len(tokens[doc]) for doc in target_ids - {doc_id})
        losses = [
            compute_loss(doc_tokens, corpus - {doc_id}, target_size)
            for corpus in (target_ids, set(texts))
        ]
        yield doc_id, doc_id in target_ids, len(doc_tokens), doc_tokens.count(
            "<other>"
        ), *losses, losses[0] - losses[1]


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 2**20), (3, 6_000)])
def test_losses_match_leave_one_out_reference(spark, order, block_bytes):
    rng = random.Random(2)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *[random_text(rng, rng.randrange(80), vocabulary=60) for _ in range(30)]
            * 2,
        ]
    )
    target_ids = set(list(texts)[::3])
    target_df = make_doc_ids(spark, [*target_ids, *target_ids, None, 10**6])
    result = cross_entropy_difference(
        make_dirty_documents(spark, texts),
        target_df,
        order=order,
        prior=3.0,
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(result) == [
        pytest.approx(row, rel=1e-9)
        for row in reference_losses(texts, target_ids, order, 3.0)
    ]


def test_unlabeled_texts_with_target_word_order_score_lowest(spark):
    rng = random.Random(3)

    def make_sequential_text(step):
        start = rng.randrange(50)
        return " ".join(f"w{(start + step * i) % 50}" for i in range(60))

    texts = {
        doc_id: make_sequential_text(1 if doc_id < 60 else -1) for doc_id in range(150)
    }
    result = cross_entropy_difference(
        documents(spark, texts), make_doc_ids(spark, range(30))
    )
    scores = dict(collect_sorted_rows(result, "doc_id", "score"))
    assert (
        max(scores[doc_id] for doc_id in range(30, 60))
        < 0
        < min(scores[doc_id] for doc_id in range(60, 150))
    )


def test_empty_target_set_gives_zero_scores(spark):
    result = cross_entropy_difference(
        documents(spark, {1: "a b a b", 2: None}), make_doc_ids(spark, [])
    )
    assert collect_sorted_rows(result, "n_tokens", "score") == [(1, 0), (5, 0)]
