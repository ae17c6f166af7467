from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgauge.llm import near_dedup
from reelgauge.llm.bag_minhash import bag_minhash
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_doc_ids,
    random_text,
    connected_components,
    make_dirty_documents,
    tokenize,
)
from tests.metrics import count_shuffled_rows, collect_plan_metrics


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def signatures(bags, length):
    bag_indices, elements, weights = np.array(
        [(n, *entry) for n, bag in enumerate(bags) for entry in bag.items()]
    ).T
    return bag_minhash(elements.astype(np.uint64), weights, bag_indices, length)


def brute_force_duplicates(texts):
    def count_shingles(text):
        words = tokenize(text)
        return Counter(
            tuple(words[i : i + 5]) or (text or "")
            for i in range(max(len(words) - 4, 1))
        )

    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    return sorted(
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in connected_components(bags, edges).items()
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {2: 1}),
        ({1: 1}, {1: 3}),
        ({1: 700_000, 2: 1}, {1: 1_000_000, 3: 5}),
        ({n: 1 + n % 7 for n in range(300)}, {n: 1 + n % 5 for n in range(40, 320)}),
        (dict.fromkeys(range(90_000), 1), dict.fromkeys(range(10_000, 100_000), 1)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    first, second = signatures([one, other], 4_096)
    assert (first == second).mean() == pytest.approx(
        weighted_jaccard(Counter(one), Counter(other)), abs=0.025
    )
    assert (signatures([other], 4_096)[0] == second).all()


def borderline_corpus():
    rng = random.Random(5)
    template = random_text(rng, 120)
    passage = random_text(rng, 100)
    edit_chain = [random_text(rng, 150)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    distinct_words = [f"d{i}" for i in range(54)]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *edit_chain,
            *[apply_random_edits(rng, template, 1 + i % 4) for i in range(60)],
            *[f"{passage} {random_text(rng, num_words)}" for num_words in range(6, 40)],
            *[" ".join(distinct_words[:num_words]) for num_words in (54, 44, 35)],
            *["la di da " * repeats for repeats in (10, 11, 30)],
            *[random_text(rng, 30).upper() + "!", random_text(rng, 20_000)] * 2,
            "ONE.",
            "?",
        ]
    )


def test_clusters_match_brute_force(large_spark):
    texts = borderline_corpus()
    assert collect_sorted_rows(
        near_dedup.near_duplicates(make_dirty_documents(large_spark, texts))
    ) == brute_force_duplicates(texts)


def test_tiled_comparison_alone_matches_brute_force(spark, monkeypatch):
    original_pairs_with_centres = near_dedup._pairs_with_centres
    monkeypatch.setattr(
        near_dedup,
        "_pairs_with_centres",
        lambda *args: original_pairs_with_centres(*args).limit(0),
    )
    monkeypatch.setattr(near_dedup, "_TILE_ROWS", 7)
    texts = borderline_corpus()
    assert collect_sorted_rows(
        near_dedup.near_duplicates(documents(spark, texts))
    ) == brute_force_duplicates(texts)


def test_skips_pairwise_comparison_of_clusters_sharing_only_boilerplate(
    spark, monkeypatch
):
    candidate_counts = []
    original_pairs_across_classes = near_dedup._pairs_across_classes

    def record_candidate_count(candidates, similarity):
        candidate_counts.append(candidates.members.count())
        return original_pairs_across_classes(candidates, similarity)

    monkeypatch.setattr(near_dedup, "_pairs_across_classes", record_candidate_count)
    rng = random.Random(14)
    boilerplate = random_text(rng, 150)
    pages = [f"{boilerplate} {random_text(rng, 50)}" for _ in range(200)]
    docs = documents(
        spark,
        {doc_id: pages[doc_id // 2] + " end" * (doc_id % 2) for doc_id in range(400)},
    )
    assert collect_sorted_rows(
        near_dedup.near_duplicates(docs), "doc_id", "class_id"
    ) == [(n, n - n % 2) for n in range(400)]
    assert candidate_counts == [0]


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_verified = near_dedup._verified

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.select("doc_id", "other_id").distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", record_pair_count)
    rng = random.Random(6)
    template = random_text(rng, 200)
    docs = make_dirty_documents(
        spark,
        {doc_id: apply_random_edits(rng, template, 1) for doc_id in range(1_000)}
        | {1_000: "apart"},
    )
    deduped_df = near_dedup.drop_near_duplicates(docs)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df, "doc_id")) == (
        docs.columns,
        [(0,), (1_000,)],
    )
    assert sum(pair_counts) < 10 * 1_000


def test_shuffles_bucket_entries_once_when_broadcast_is_disabled(large_spark):
    rng = random.Random(3)
    texts = {doc_id: random_text(rng, 60) for doc_id in range(1_000)}
    docs = documents(large_spark, texts | {1_000: texts[0], 1_001: f"{texts[1]} end"})

    def assert_finds_both_duplicates():
        assert collect_sorted_rows(
            near_dedup.near_duplicates(docs).filter("NOT kept")
        ) == [(1_000, 0, False), (1_001, 1, False)]

    num_entries = len(texts) * near_dedup.SimilarityConfig().bands
    assert (
        num_entries
        <= count_shuffled_rows(large_spark, assert_finds_both_duplicates)
        < 1.5 * num_entries
    )


def test_counts_skewed_bucket_without_shuffling_it_to_one_task(spark):
    entries_df = spark.range(2_000).selectExpr(
        "id AS doc_id", "if(id < 1000, -1, id DIV 2) AS bucket"
    )
    result = near_dedup._with_bucket_sizes(entries_df)
    assert sum(collect_plan_metrics(result, "shuffleRecordsWritten")) == 1_000
    assert collect_sorted_rows(result) == [
        (n, -1, 1_000) if n < 1_000 else (n, n // 2, 2) for n in range(2_000)
    ]
    assert (
        collect_sorted_rows(
            near_dedup._with_bucket_sizes(entries_df.filter("doc_id < 0"))
        )
        == []
    )


def test_clusters_are_independent_of_skewed_bucket_detection(spark, monkeypatch):
    def pick_alternate_shared_buckets(entries_df):
        return [
            bucket
            for bucket, _ in collect_sorted_rows(
                entries_df.groupBy("bucket").count().filter("count > 1")
            )[::2]
        ]

    monkeypatch.setattr(near_dedup, "_crowded_buckets", pick_alternate_shared_buckets)
    texts = borderline_corpus()
    assert collect_sorted_rows(
        near_dedup.near_duplicates(make_dirty_documents(spark, texts))
    ) == brute_force_duplicates(texts)


def test_tiled_comparison_codegen_fits_jit_method_size_limit(
    spark, monkeypatch, capsys
):
    original_pairs_across_classes = near_dedup._pairs_across_classes

    def explain_codegen(*args):
        pairs_df = original_pairs_across_classes(*args).select("doc_id", "other_id")
        pairs_df.collect()
        pairs_df.explain("codegen")
        return pairs_df

    monkeypatch.setattr(near_dedup, "_pairs_across_classes", explain_codegen)
    texts = borderline_corpus()
    assert collect_sorted_rows(
        near_dedup.near_duplicates(make_dirty_documents(spark, texts))
    ) == brute_force_duplicates(texts)
    generated_code = capsys.readouterr().out
    assert "bit_count" in generated_code
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8_000
    )


def test_prunes_sketches_of_non_candidate_documents_before_shuffle(large_spark):
    texts_df = large_spark.range(2).selectExpr(
        "id AS doc_id", "'the same few words twice' AS text"
    )
    entries_df = texts_df.selectExpr(
        "doc_id", "7L AS bucket", "bigint(NULL) AS class", "2L AS members"
    )
    sketches_df = large_spark.range(20_000).selectExpr(
        "id AS doc_id", "array_repeat(id, 12) AS sketch"
    )

    def assert_both_candidates_have_profiles():
        candidates = near_dedup._find_candidates(
            entries_df,
            texts_df,
            sketches_df,
            near_dedup._ShingleProcessor(near_dedup.SimilarityConfig()),
        )
        assert collect_sorted_rows(candidates.profiles, "doc_id") == [(0,), (1,)]

    assert (
        count_shuffled_rows(large_spark, assert_both_candidates_have_profiles) < 2_000
    )
