"""Helpers for building small test corpora. All words, pages and insults in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!!",
    "one",
    "Ünï çödé 🎬 好吃的饺子，再见",
    "a" * 3_000,
    "ab " * 700,
    "\0 x",
]

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = "row block name bytes copies rate draw first kept position _salt _block _rows _row a.b".split()


def random_text(
    rng: random.Random, num_words: int, stem: str = "w", vocabulary: int = 400
) -> str:
    return " ".join(
        f"{stem}{int(vocabulary * rng.random() ** 2)}" for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Key the texts by shuffled IDs that include the minimum and maximum long values."""
    texts = list(texts)
    ids = [-(2**63), 2**63 - 1, *range(-3, len(texts))][: len(texts)]
    return dict(zip(random.Random(0).sample(ids, len(ids)), texts, strict=True))


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    return frame(spark, rows, "doc_id long, text string, source string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[F.create_map(F.lit(1), F.lit(name)).alias(name) for name in CLASHING_NAMES],
    )


def make_dirty_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build the documents plus a duplicate row, a duplicate ID with null text, a null ID and clashing columns."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    dirty_df = documents(spark, {doc_id: text, None: text}).union(
        documents(spark, {doc_id: None})
    )
    return with_clashing_columns(documents(spark, texts).union(dirty_df))


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
