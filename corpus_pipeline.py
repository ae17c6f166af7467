"""Build packed training sequences from raw documents: filter, deduplicate (exact and near), mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All but the last preserve the schema of ``docs``. The operators in
:mod:`reelgauge.llm` define how nulls, empty and long texts, ties and duplicate rows are handled; empty input produces
empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelgauge.llm.exact_dedup import drop_exact_duplicates
from reelgauge.llm.mixing import mix_sources
from reelgauge.llm.near_dedup import drop_near_duplicates
from reelgauge.llm.queries import (
    pack_for_training,
    read_corpus_table,
    train_toxicity_model,
)
from reelgauge.llm.toxicity import drop_toxic
from reelgauge.session import build_session
from reelgauge.sources import files
from reelgauge.workspace import releasing, scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or more, using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the first. Also drops null ids."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so that each source is weighted by the square root of its size. Upsampled documents keep their id."""
    return mix_sources(docs, numbered=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the segments of the training sequences with their ids."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final stage.

    Each result is written as Parquet to ``<output>/<stage>``, which must not exist yet, and read back for the next
    stage. If ``output`` is omitted, results go to a temporary directory that lasts until the Spark application ends.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing():
            docs = files.save(stage(spark, docs, sf_dir), output, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    arguments = parser.parse_args()
    pieces = run(build_session(), arguments.data, arguments.output)
    pieces.selectExpr(
        "max(sequence_id) + 1 AS sequences", "sum(length) AS tokens"
    ).show()
