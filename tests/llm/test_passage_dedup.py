from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgauge.llm.passage_dedup import remove_repeated_passages
from reelgauge.llm.suffix_array import suffix_array
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_doc_ids,
    random_text,
    make_dirty_documents,
)


def reference_passage_dedup(texts, length):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab", b"abab", b"aab" * 3])
    ).map(b"".join)
    | st.binary()
)
def test_suffix_array_matches_naive_sort(text):
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_suffix_array_handles_long_repetitive_text():
    previous, text = b"a", b"ab"
    while len(text) < 4_000:
        previous, text = text, text + previous
    text += random_text(random.Random(7), 1_000).encode() * 2
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (100, {}),
        (100, {"block_bytes": 20_000, "array_bytes": 3_000}),
        (7, {"array_bytes": 20_000}),
        (1, {}),
    ],
)
def test_passage_dedup_matches_sliding_window_reference(spark, length, sizes):
    rng = random.Random(8)
    passage = random_text(rng, 60, stem="é")
    long_text = random_text(rng, 16_000)
    boundary_text = "".join(rng.choices("abcdefgh", k=100))
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *[
                f"{random_text(rng, rng.randrange(30))} {passage} {random_text(rng, rng.randrange(30))}"
                for _ in range(40)
            ],
            *[passage] * 30,
            *[
                boundary_text,
                f"<{boundary_text}>",
                boundary_text[:99],
                boundary_text[:50],
                boundary_text[50:],
                "\0" * 101,
                "x" + "\0" * 99,
            ],
            *[
                long_text,
                apply_random_edits(rng, long_text, 40),
                random_text(rng, 40) * 3,
            ],
        ]
    )
    result = (
        remove_repeated_passages(make_dirty_documents(spark, texts), length, **sizes)
        .drop("text")
        .toArrow()
    )
    actual = [tuple(row.values()) for row in result.sort_by("doc_id").to_pylist()]
    assert actual == list(reference_passage_dedup(texts, length))


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    result = remove_repeated_passages(
        documents(spark, {1: "abcé", 2: "abcè!"}), min_bytes=4
    )
    assert collect_sorted_rows(result, "doc_id", "kept", "text")[1] == (
        2,
        b"\xa8!",
        "\N{REPLACEMENT CHARACTER}!",
    )
