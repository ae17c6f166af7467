"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the tables in :data:`SCHEMAS`. When an operator returns text or token ids, its query reports their
sizes and checksums instead, for comparison between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.llm import (
    cross_entropy,
    embedding_dedup,
    exact_dedup,
    html_text,
    mixing,
    near_dedup,
    packing,
    passage_dedup,
    sharding,
    toxicity,
)
from reelgauge.llm.corpus import select_document_texts, text_or_empty
from reelgauge.sizing import spread
from reelgauge.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>, label int",
    "pages": "page_id long, url string, html string",
}

NUM_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
SEPARATOR_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the standard tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack_documents(docs, path, separator_id=SEPARATOR_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference against those labelled high quality; lower is better."""
    high_quality = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy.cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), high_quality
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more were added. The shard key is ``doc_id``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size = F.octet_length(text_or_empty()).cast("long") + 1
    digest = F.struct(size.alias("size"), F.crc32(text_or_empty()).alias("text_crc32"))
    return sharding.assign_shards(
        docs.select("doc_id", digest.alias("digest")), NUM_SHARDS, content="digest"
    ).select(
        "doc_id",
        "digest.*",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    return embedding_dedup.embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose multisets of five-word shingles have a weighted Jaccard similarity of at least 0.8."""
    return near_dedup.near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans removed from each document by deduplicating 100-byte substrings across the corpus."""
    return passage_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_text.extract_main_text(
        spread(read_corpus_table(spark, data_dir, "pages"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and include a digest of the normalized text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    digest = F.sha2(exact_dedup.remove_whitespace(F.col("text")), 256).alias(
        "text_sha256"
    )
    return exact_dedup.exact_duplicates(docs).join(
        select_document_texts(docs).select("doc_id", digest), "doc_id"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    pieces = pack_for_training(read_corpus_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
