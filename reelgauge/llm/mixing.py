"""Mix sources to target weights using Poisson resampling.

A source that is underrepresented relative to its weight gets a repetition rate above one, and vice versa. Each
document's copy count is drawn from a Poisson distribution with that mean, using inverse transform sampling on a hash
of its id. The output therefore matches the weights in expectation and is deterministic: task retries and reruns
produce the same copies in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.corpus import (
    restore_input_columns,
    deduplicate_by_id,
    prefix_input_columns,
    text_or_empty,
    hash_uniform,
)
from reelgauge.operators.joins import (
    skew_aware_join,
    null_safe_join,
    with_summary_columns,
)
from reelgauge.session import create_small_dataframe
from reelgauge.sizing import shuffle_partitions
from reelgauge.workspace import checkpoint

# Copies of a heavily upsampled document are generated in chunks of this size, spread across tasks.
COPIES_PER_TASK = 1024


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space to avoid underflow for a large mean. The sum is truncated at ten standard deviations
    plus twenty above the mean, where the remaining tail mass is below double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc.mass + F.exp(acc.log_term)
        next_log_term = acc.log_term + F.log(mean / count)
        next_acc = F.struct(
            count.alias("n"), cdf.alias("mass"), next_log_term.alias("log_term")
        )
        return F.when(cdf <= probability, next_acc).otherwise(acc)

    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int"))
    initial = F.struct(
        F.lit(0).alias("n"),
        F.lit(0.0).alias("mass"),
        (-mean).cast("double").alias("log_term"),
    )
    return F.aggregate(counts, initial, add_term, lambda acc: acc.n)


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``documents``, ``bytes``, ``target_share`` and repetition ``rate`` of each ``source``.

    Shares are measured in UTF-8 bytes, plus one byte per document for its separator. ``weights`` need not sum to one.
    Sources missing from ``weights`` get a zero share, and the weight of a source with no documents is redistributed.
    Without ``weights``, each source is weighted by its size to the power of ``1 / temperature``. The target size of
    the mix is ``epochs`` times that of the corpus.
    """
    if (
        not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
        or not temperature > 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature above zero"
        )
    size_bytes = F.sum(F.octet_length(text_or_empty()) + 1)
    sources = docs.groupBy("source").agg(
        F.count("*").alias("documents"), size_bytes.alias("bytes")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("bytes", 1 / temperature))
    else:
        weights_df = create_small_dataframe(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
        sources = null_safe_join(sources, weights_df, ["source"], "left")
    sources = checkpoint(sources)
    totals = sources.agg(
        F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight")
    )
    target_share = F.coalesce(F.try_divide("weight", "all_weight"), F.lit(0.0))
    rate = target_share * epochs * F.col("all_bytes") / F.col("bytes")
    columns = [
        "source",
        "documents",
        "bytes",
        target_share.alias("target_share"),
        rate.alias("rate"),
    ]
    return checkpoint(with_summary_columns(sources, totals).select(*columns))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Upsample or downsample each source to its target share from :func:`repetition_rates`, and shuffle the result.

    Each output row is one copy of a document with all its columns. If ``numbered`` is set, rows also get a zero-based
    ``copy`` index and a ``shuffle_key`` in [0, 1), overwriting input columns with those names. The output is globally
    ordered by that key, with ties broken by id and copy. A null source is treated as a separate source, and null text
    is sized as empty. Rows with a null id are dropped and the rest are deduplicated by id. Empty input returns an
    empty result.
    """
    docs = deduplicate_by_id(docs)
    rates = repetition_rates(docs, weights, temperature, epochs)
    prefixed = prefix_input_columns(docs, "doc_id", "source")
    with_rates = skew_aware_join(
        prefixed, rates, ["source"], load="documents", spread_by="doc_id"
    )
    hash_inputs = (F.lit(seed), F.col("doc_id").cast("long"))
    with_counts = with_rates.withColumn(
        "copies", poisson_quantile(hash_uniform(*hash_inputs), F.col("rate"))
    )

    chunk_starts = F.when(
        F.col("copies") > 0,
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_TASK)),
    )
    chunks = with_counts.withColumn("first", F.explode(chunk_starts))
    if not rates.filter(F.col("rate") > COPIES_PER_TASK).isEmpty():
        is_skewed = F.col("copies") > COPIES_PER_TASK
        chunks = chunks.filter(~is_skewed).union(
            chunks.filter(is_skewed).repartition(
                shuffle_partitions(docs), "doc_id", "first"
            )
        )
    chunk_end = F.least(F.col("first") + COPIES_PER_TASK, F.col("copies")) - 1
    copies = chunks.withColumn("copy", F.explode(F.sequence("first", chunk_end)))

    # The key is uniformly distributed, so partition bounds are known without the sampling pass of a global sort.
    num_partitions = shuffle_partitions(docs)
    shuffled = (
        copies.withColumn("shuffle_key", hash_uniform(*hash_inputs, "copy"))
        .repartitionById(
            num_partitions, F.floor(F.col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key", "doc_id", "copy")
    )
    return (
        restore_input_columns(shuffled, "copy", "shuffle_key")
        if numbered
        else restore_input_columns(shuffled)
    )
