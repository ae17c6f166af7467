from __future__ import annotations

import itertools
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelgauge.llm import exact_dedup
from tests.builders import collect_sorted_rows
from tests.llm.corpora import documents, assign_doc_ids, make_dirty_documents


def brute_force_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def test_duplicate_groups_match_brute_force(large_spark):
    block_texts = [
        "".join(blocks)
        for length in range(6)
        for blocks in itertools.product(["aaa", "aab"], repeat=length)
    ]
    edge_cases = [
        None,
        "",
        " \x0b\x0c\r\n",
        " ",
        "\x1c",
        "a",
        "a\0",
        "A",
        "é好🎬",
        "é 好\t🎬",
        " é好🎬\n",
        "aaaa",
    ]
    texts = assign_doc_ids(
        [
            *block_texts,
            *edge_cases,
            *["aaa aab " + " " * (i % 3) + "a" for i in range(200)],
        ]
    )
    result = exact_dedup.exact_duplicates(
        make_dirty_documents(large_spark, texts), block_bytes=3
    )
    assert collect_sorted_rows(result) == brute_force_duplicates(texts)


def test_hash_collisions_do_not_affect_groups(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    texts = assign_doc_ids(["abcd", "cdab", "abab", "ab cd", "ab"] * 10)
    assert collect_sorted_rows(
        exact_dedup.exact_duplicates(documents(spark, texts), block_bytes=2)
    ) == brute_force_duplicates(texts)


def test_compares_long_texts_in_full_and_preserves_columns(spark):
    long_prefix = "word " * 200_000
    docs = make_dirty_documents(
        spark, {1: long_prefix + "a", 2: long_prefix + "b", 3: long_prefix + " a"}
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs, block_bytes=2**18)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df, "doc_id")) == (
        docs.columns,
        [(2,), (3,)],
    )


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError, match="at least one byte"):
        exact_dedup.exact_duplicates(documents(spark, {}), block_bytes=0)
