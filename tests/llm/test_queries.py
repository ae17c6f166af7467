"""Tests for the built-in corpus queries and the pipeline, using sample, null-valued and empty tables."""

from __future__ import annotations

import random
import re
import zlib
from functools import partial
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from reelgauge.llm import queries
from reelgauge.session import run_concurrently
from reelgauge.sources.tables import table_path
from tests.builders import arrow_table, collect_sorted_rows
from tests.comparison import assert_same_table
from tests.llm.corpora import apply_random_edits, random_text, with_clashing_columns

PER_ROW_QUERIES = [
    queries.cross_entropy_scores,
    queries.document_shards,
    queries.embedding_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.page_texts,
    queries.exact_duplicates,
    queries.packed_pieces,
    queries.toxicity_scores,
]


def write_corpus(data_dir, **tables):
    for name, schema in queries.SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), StructType.fromDDL(schema)),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def row_counts(spark, jobs, data_dir):
    return run_concurrently(
        spark,
        [
            partial(lambda job: job(spark, data_dir).toArrow().num_rows, job)
            for job in jobs
        ],
    )


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.embedding_duplicates]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    reference_sql = (
        files("reelgauge.llm") / "sql" / f"{query.__name__}.sql"
    ).read_text()
    with duckdb.connect() as connection:
        for name in queries.SCHEMAS:
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        assert_same_table(
            query(spark, sample_dir).toArrow(),
            connection.sql(reference_sql).to_arrow_table(),
        )


def test_empty_tables_return_no_rows(spark, tmp_path):
    jobs = [corpus_pipeline.run, queries.mixed_documents, *PER_ROW_QUERIES]
    assert row_counts(spark, jobs, write_corpus(tmp_path)) == [0] * len(jobs)


def test_row_with_null_values_returns_one_row(spark, tmp_path):
    null_tables = dict.fromkeys(
        queries.SCHEMAS, [{"doc_id": 1, "vec_id": 1, "page_id": 1}]
    )
    assert row_counts(
        spark, PER_ROW_QUERIES, write_corpus(tmp_path, **null_tables)
    ) == [1] * len(PER_ROW_QUERIES)
    assert collect_sorted_rows(
        queries.document_shards(spark, str(tmp_path)), "size", "text_crc32", "slot"
    ) == [(1, 0, 0)]


def test_queries_tolerate_invalid_utf8(spark, tmp_path):
    data_dir = write_corpus(tmp_path, labels=[{"doc_id": 3, "toxic": 1, "quality": 1}])
    # Deliberately corrupted text.
    invalid_utf8 = pa.array([b"caf\xe9 \xff"]).view(pa.string())
    pq.write_table(
        pa.table({"doc_id": [3], "text": invalid_utf8}),
        table_path(data_dir, "documents"),
    )
    pq.write_table(
        pa.table({"page_id": [3], "html": invalid_utf8}), table_path(data_dir, "pages")
    )
    jobs = [job for job in PER_ROW_QUERIES if job is not queries.embedding_duplicates]
    assert row_counts(spark, jobs, data_dir) == [1] * len(jobs)


def test_sharding_plan_has_no_python_operators(spark, sample_dir, capsys):
    shards_df = queries.document_shards(spark, sample_dir)
    assert all(
        grown_shard in (shard, 8)
        for shard, grown_shard in collect_sorted_rows(shards_df, "shard", "grown_shard")
    )
    shards_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_toxicity_classifier_is_accurate_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_df = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    rows = collect_sorted_rows(
        scored_df.where("held_out"), "doc_id", "toxic", "predicted"
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, *_ in rows)
    toxic_preds, clean_preds = (
        [predicted for _, label, predicted in rows if label == class_label]
        for class_label in (1, 0)
    )
    assert sum(toxic_preds) > 0.85 * len(toxic_preds) and sum(clean_preds) < 0.01 * len(
        clean_preds
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(13)
    # "Grobnik" is a made-up insult.
    texts = [
        random_text(rng, 80) + " grobnik" * 2 * (doc_id % 10 == 0)
        for doc_id in range(200)
    ]
    texts += [texts[1] + " ", texts[2], apply_random_edits(rng, texts[3], 1), None, ""]
    docs = [
        {"doc_id": n, "text": text, "source": "web" if n % 9 else None}
        for n, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 10 == 0)} for doc_id in range(150)
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*docs, docs[5], {"text": "no id"}], labels=labels
    )

    pieces_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    clean_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    )
    assert {tuple(df.columns) for df in stage_dfs} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }
    assert set(clean_ids) == {None, *range(205)} - set(range(0, 200, 10))
    assert exact_dedup_ids == sorted(set(clean_ids) - {None, 1, 201, 204})
    assert near_dedup_ids == sorted(set(exact_dedup_ids) - {202})
    assert set(mixed_ids) < set(near_dedup_ids) and len(mixed_ids) > len(set(mixed_ids))
    assert collect_sorted_rows(pieces_df.where("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in mixed_ids
    ]


def test_stages_preserve_extra_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[{"doc_id": 1, "text": "word"}])
    docs = with_clashing_columns(
        queries.read_corpus_table(spark, data_dir, "documents")
    )
    results = run_concurrently(
        spark,
        [partial(stage, spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES],
    )
    assert [result.columns for result in results[:-1]] == [docs.columns] * 4
    assert results[-1].count() == 1
