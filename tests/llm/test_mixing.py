from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from reelgauge.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_doc_ids, make_dirty_documents


def sources(spark):
    """Build 9,000 web documents of 10 bytes, 900 book documents of 100 bytes and 100 null-source documents of 10 bytes."""
    source_expr = "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' END"
    text_expr = f"repeat('x', IF({source_expr} = 'books', 99, 9))"
    return spark.range(10_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"{source_expr} AS source"
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            [
                math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
                for k in range(4_000)
            ]
            if mean
            else [1]
        )
        return bisect_right(list(accumulate(pmf)), probability)

    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.37, 0.5, 0.9, 0.999999)
        for mean in (0.0, 1e-3, 1.0, 7.5, 3_000.0)
    ]
    df = frame(
        spark, [{"p": p, "mean": mean} for p, mean in cases], "p double, mean double"
    )
    actual = collect_sorted_rows(
        df.withColumn("count", poisson_quantile(F.col("p"), F.col("mean")))
    )
    assert actual == [(*case, reference_quantile(*case)) for case in cases]


def test_derives_rates_from_weights_or_temperature(spark):
    rates_df = repetition_rates(
        sources(spark), {"web": 1, None: 3, "absent": 5}, epochs=2
    )
    assert dict(collect_sorted_rows(rates_df, "source", "rate")) == pytest.approx(
        {"web": 181 / 180, "books": 0, None: 271.5}
    )
    shares = dict(
        collect_sorted_rows(repetition_rates(sources(spark)), "source", "target_share")
    )
    assert (
        shares["web"] == shares["books"] == pytest.approx(math.sqrt(90) * shares[None])
    )
    with pytest.raises(ValueError, match="not negative"):
        repetition_rates(sources(spark), {"web": -1})


def test_mix_matches_weights_and_shuffles_deterministically(spark, large_spark):
    weights = {"web": 0.5, "books": 0.4, None: 0.1}
    mixed_rows = mix_sources(sources(spark), weights).toArrow().to_pylist()
    byte_shares = Counter()
    for row in mixed_rows:
        byte_shares[row["source"]] += (len(row["text"]) + 1) / 181_000
    assert byte_shares == pytest.approx(weights, rel=0.1)

    copies = Counter(row["doc_id"] for row in mixed_rows)
    assert sum(doc_id not in copies for doc_id in range(9_000)) == pytest.approx(
        9_000 / math.e, rel=0.05
    )
    assert {(row["doc_id"], row["copy"]) for row in mixed_rows} == {
        (doc_id, n) for doc_id in copies for n in range(copies[doc_id])
    }
    assert mixed_rows == sorted(mixed_rows, key=lambda row: row["shuffle_key"])
    assert {row["source"] for row in mixed_rows[:200]} == set(weights)
    assert (
        mix_sources(sources(large_spark).repartition(5), weights).toArrow().to_pylist()
        == mixed_rows
    )
    assert (
        mix_sources(sources(spark), weights, seed=1).first().doc_id
        != mixed_rows[0]["doc_id"]
    )


def test_upsamples_tiny_source_thousands_of_times(spark):
    docs = sources(spark).filter("doc_id < 3000 OR doc_id = 9999")
    copies = [
        copy for (copy,) in collect_sorted_rows(mix_sources(docs, {None: 1}), "copy")
    ]
    assert copies == list(range(len(copies))) and len(copies) == pytest.approx(
        3_001, rel=0.1
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    texts = assign_doc_ids(EDGE_CASE_TEXTS)
    docs = make_dirty_documents(spark, texts).withColumn("copy", F.lit("mine"))
    mixed_df = mix_sources(docs, epochs=20, numbered=False)
    assert mixed_df.columns == docs.columns
    assert set(collect_sorted_rows(mixed_df, "doc_id", "text", "copy")) == {
        (*document, "mine") for document in texts.items()
    }
