from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelgauge.llm.hilbert import hilbert_index
from reelgauge.llm.packing import assemble_sequences, pack_documents
from reelgauge.llm.tokens import Encoder, read_vocabulary
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary(TOKENIZER_PATH))


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.sampled_from([" ", "  ", "\n", "'s", "the", "<|endoftext|>"])
    ).map("".join)
)
def test_token_ids_match_tokenizers_library(encoder, library_ids, text):
    assert encoder.encode(text).tolist() == library_ids(text)


@pytest.mark.parametrize(
    "text",
    ["it's  a\n long 文 " * 15_000, " " * 250_000 + "x y"],
    ids=["words", "spaces"],
)
def test_encodes_long_texts_without_truncation(encoder, library_ids, text):
    assert encoder.encode(text).tolist() == library_ids(text)


def test_supports_word_level_bpe_tokenizer():
    path = TOKENIZER_PATH.replace("byte_bpe_50k", "word_bpe_49k")
    expected = (
        Tokenizer.from_file(path).encode("Some Words", add_special_tokens=False).ids
    )
    assert Encoder(read_vocabulary(path)).encode("Some Words").tolist() == expected


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_packing_fills_sequences_and_round_trips_every_row(large_spark, library_ids):
    rng = random.Random(9)
    docs = make_dirty_documents(
        large_spark,
        assign_doc_ids(
            [random_text(rng, rng.randrange(1, 60)) for _ in range(60)]
            + EDGE_CASE_TEXTS
        ),
    )
    pieces_df = pack_documents(docs, TOKENIZER_PATH, separator_id=1, sequence_length=64)
    sequences_df = assemble_sequences(pieces_df, padding_id=7, sequence_length=64)
    sequence_ids, lengths, token_buffers = zip(
        *collect_sorted_rows(sequences_df, "sequence_id", "length", "ids"), strict=True
    )
    tokens = np.frombuffer(b"".join(token_buffers), "<u4").reshape(-1, 64)
    assert sequence_ids == tuple(range(len(tokens))) and set(lengths[:-1]) == {64}
    assert (tokens[-1, lengths[-1] :] == 7).all()

    reconstructed = defaultdict(list)
    for (
        doc_id,
        copy,
        start,
        length,
        doc_tokens,
        sequence_id,
        offset,
        _,
    ) in collect_sorted_rows(pieces_df):
        assert start == len(reconstructed[doc_id, copy, doc_tokens])
        reconstructed[doc_id, copy, doc_tokens] += tokens[
            sequence_id, offset : offset + length
        ].tolist()
    assert all(
        doc_tokens == len(ids) for (*_, doc_tokens), ids in reconstructed.items()
    )
    expected = [
        (doc_id, [*library_ids(text), 1])
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert sorted(
        [(key[0], ids) for key, ids in reconstructed.items()], key=str
    ) == sorted(expected, key=str)


def test_packing_groups_by_topic_and_separates_duplicates(spark):
    rng = random.Random(10)
    topics = ["river", "engine", "sonata", "glacier"]
    docs = documents(
        spark,
        {doc_id: random_text(rng, 80, topics[doc_id % 4], 9) for doc_id in range(120)},
    )

    def get_packing_order(df):
        first_pieces_df = pack_documents(df, TOKENIZER_PATH, separator_id=1).filter(
            "start = 0"
        )
        return [
            doc_id
            for *_, doc_id in collect_sorted_rows(
                first_pieces_df, "sequence_id", "offset", "doc_id"
            )
        ]

    baseline_order = get_packing_order(docs)
    assert sum(a % 4 == b % 4 for a, b in itertools.pairwise(baseline_order)) > 100
    assert get_packing_order(docs.union(docs).repartition(5)) == baseline_order * 2
