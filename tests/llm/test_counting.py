from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelgauge.llm.arrays import list_array, mix64
from reelgauge.llm.counting import (
    MAX_FAN_OUT,
    DocumentBlocks,
    _ShuffleStage,
    with_unit_weights,
)
from reelgauge.llm.words import hash_words
from tests.llm.corpora import documents, random_text, tokenize


@pytest.mark.parametrize(
    "max_partners", [MAX_FAN_OUT, 5, 3], ids=["direct", "one relay", "two relays"]
)
def test_computes_global_word_counts_with_one_text_shuffle(spark, capsys, max_partners):
    rng = random.Random(1)
    texts = {
        doc_id: random_text(rng, rng.randrange(90)) + " the" * 30
        for doc_id in range(80)
    } | {80: ""}

    def lookup_counts(block, get_totals):
        word_hashes, lengths = hash_words(block["text"])
        counts, is_first = get_totals(word_hashes).T
        first_seen_counts = np.zeros(len(block), np.int64)
        first_seen_counts[0] = len(set(word_hashes[is_first == 1]))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "counts": list_array(counts, lengths),
                "firsts": first_seen_counts,
            }
        )

    blocks = replace(
        DocumentBlocks.of(documents(spark, texts), block_bytes=2_000),
        max_partners=max_partners,
    )
    counted_blocks = blocks.counting(
        lambda block: with_unit_weights(hash_words(block["text"])[0]),
        blocks_per_shard=3,
    )
    result = counted_blocks.map(
        lookup_counts, "doc_id long, counts array<long>, firsts long"
    )
    rows = result.collect()
    expected = Counter(tokenize(" ".join(texts.values())))
    assert blocks.count > 10
    assert {row.doc_id: row.counts for row in rows} == {
        doc_id: [expected[word] for word in tokenize(text)]
        for doc_id, text in texts.items()
    }
    assert sum(row.firsts for row in rows) == len(expected)
    result.explain()
    assert re.search(r"ReusedExchange \[doc_id", capsys.readouterr().out)


@pytest.mark.parametrize("texts", [0, 1, 90])
def test_multi_stage_shuffle_preserves_totals_and_first_block_flags(spark, texts):
    rng = random.Random(2)
    docs = documents(
        spark,
        {
            doc_id: random_text(rng, doc_id) + " the" * 9 * doc_id
            for doc_id in range(texts)
        },
    )

    def extract_weighted_words(block):
        word_hashes = hash_words(block["text"])[0]
        return word_hashes, np.tile([1, 2**33], (len(word_hashes), 1))

    def lookup_totals(block, get_totals):
        word_hashes, lengths = hash_words(block["text"])
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "totals": list_array(get_totals(word_hashes).ravel(), 3 * lengths),
            }
        )

    def collect_totals(blocks):
        return dict(
            blocks.counting(extract_weighted_words)
            .map(lookup_totals, "doc_id long, totals array<long>")
            .collect()
        )

    single_stage_blocks = DocumentBlocks.of(docs, block_bytes=8_000)
    assert collect_totals(
        replace(single_stage_blocks, max_partners=3)
    ) == collect_totals(single_stage_blocks)


@pytest.mark.parametrize(
    "blocks", [1, 2, MAX_FAN_OUT, MAX_FAN_OUT + 1, 33_000_000, MAX_FAN_OUT**2 + 1]
)
def test_block_fan_out_is_bounded_at_any_corpus_size(blocks):
    stage = _ShuffleStage.first(blocks, blocks, MAX_FAN_OUT)
    assert stage.partners * stage.span >= blocks
    assert (
        len(stage.requests(0, *with_unit_weights(mix64(np.arange(400_000)))))
        <= stage.partners
        <= MAX_FAN_OUT
    )
