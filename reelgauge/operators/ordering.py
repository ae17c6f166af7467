"""Exact running totals, ranks, medians and top-k that never sort a whole group in one task.

A plain window sends each group to a single task, which fails under skew, such as one category holding a third of all
videos. These operators range-partition each group into blocks of adjacent values. Blocks are processed in parallel,
and only one summary row per block is combined across the group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelgauge.functions.numbers import log_bucket
from reelgauge.operators.joins import skew_aware_join
from reelgauge.sizing import fits_one_task, shuffle_partitions, size_of
from reelgauge.workspace import checkpoint

_BYTES_PER_STEP = 8 * 2**20

# The median search counts values in blocks about 2% wide, then splits the middle block 2,048 ways.
_COARSE_STEPS = 32
_FINE_STEPS = 65_536


def range_buckets(materialized_df: DataFrame, value: Column) -> Column:
    """Bucket an ascending ``value`` into blocks for :func:`with_running_aggregates`; more data gives finer blocks."""
    return log_bucket(
        value,
        steps_per_doubling=min(
            max(size_of(materialized_df) // _BYTES_PER_STEP, 8), 4_096
        ),
    )


def with_running_aggregates(
    df: DataFrame,
    values: Mapping[str, Column],
    *,
    by: Sequence[str],
    order: Sequence[Column],
    block: Column | None,
    aggregate: Callable[[Column], Column] = F.sum,
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates of ``values``, partitioned by ``by`` and ordered by ``order``.

    Each name in ``values`` gets three columns: ``name`` up to and including the current row and its ties,
    ``name_tied`` over only that row and its ties, and ``name_overall`` over the group. ``aggregate`` must be able to
    merge its own partial results, as sum, min and max can.

    ``block`` must be non-decreasing along ``order``, nulls last. With a block, ``df`` is read twice unless
    ``totals_from`` provides a cheaper source of the same rows. Without one, this is a plain window for small inputs.
    """
    value_cols = {name: F.col(name) for name in values}

    def aggregate_over(window: WindowSpec, suffix: str = "") -> dict[str, Column]:
        return {
            name + suffix: aggregate(column).over(window)
            for name, column in value_cols.items()
        }

    def running_and_tied_aggregates(window: WindowSpec) -> dict[str, Column]:
        return aggregate_over(window) | aggregate_over(
            window.rangeBetween(Window.currentRow, Window.currentRow), "_tied"
        )

    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    if block is None:
        group_window = Window.partitionBy(*by).orderBy(*order)
        return df.withColumns(values).withColumns(
            running_and_tied_aggregates(group_window)
            | aggregate_over(group_window.rowsBetween(*unbounded_frame), "_overall")
        )

    bucketed = df.withColumns({**values, "_block": block})
    cross_block_window = Window.partitionBy(*by).orderBy(F.asc_nulls_last("_block"))
    prefix_aggs = aggregate_over(
        cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        (
            bucketed
            if totals_from is None
            else totals_from.withColumns({**values, "_block": block})
        )
        .groupBy(*by, "_block")
        .agg(*[aggregate(column).alias(name) for name, column in value_cols.items()])
        .withColumns(
            prefix_aggs
            | aggregate_over(
                cross_block_window.rowsBetween(*unbounded_frame), "_overall"
            )
            | {"_carried": F.lit(True)}
        )
    )

    # Prepend the aggregate of all preceding blocks to each block as an extra row, which avoids a join.
    block_window = Window.partitionBy("_block", *by).orderBy(
        F.asc_nulls_last("_carried"), *order
    )
    overall_aggs = {
        f"{name}_overall": F.first(f"{name}_overall").over(block_window)
        for name in values
    }
    return (
        bucketed.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(running_and_tied_aggregates(block_window) | overall_aggs)
        .filter(F.col("_carried").isNull())
        .drop("_block", "_carried")
    )


def ranking_order(measure: str, name: str) -> list[Column]:
    """Return the sort order for all rankings: ``measure`` descending, then ``name`` by code point, nulls last."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(name)]


def with_rank(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Sort by ``measure`` descending, adding the rank ``place`` and the total ``<measure>_overall``.

    The ``name`` column breaks ties and must be unique.
    """
    checkpointed = checkpoint(df)
    values = {"place": F.lit(1), "_sum": F.col(measure)}
    block = (
        None
        if fits_one_task(checkpointed)
        else range_buckets(checkpointed, -F.col(measure))
    )
    ranked = with_running_aggregates(
        checkpointed, values, by=[], order=ranking_order(measure, name), block=block
    )
    overall = F.col("_sum_overall").alias(f"{measure}_overall")
    return ranked.select(*df.columns, F.col("place").cast("int"), overall).orderBy(
        "place"
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number as ``place``.

    Spark's window group limit keeps only ``k`` rows per group and input partition before the shuffle, but applies only
    up to a configured threshold. For larger ``k``, a salted first stage does the pruning.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")

    def take_top_k(input_df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn("place", row_number).filter(F.col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df, *by, F.pmod(F.hash(*df.columns), F.lit(shuffle_partitions(df)))
        )
    return take_top_k(df, *by)


def value_rank_stats(
    df: DataFrame,
    value: str,
    counts: Mapping[str, Column],
    *,
    by: Sequence[str] = (),
    within: str,
) -> DataFrame:
    """Compute rank statistics for each distinct non-null ``value`` in its group ``by`` and subgroup ``within``.

    Returns one row per group, subgroup and value. Each aggregate in ``counts`` is accumulated in ascending value order,
    giving the three columns of :func:`with_running_aggregates` for both ``group_<name>`` and ``subgroup_<name>``.
    """
    value_counts = checkpoint(
        df.groupBy(value, *by, within).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
    )
    block = range_buckets(value_counts, F.col(value))
    rank_stats = value_counts
    for level, keys in (("subgroup", [*by, within]), ("group", by)):
        values = {f"{level}_{name}": F.col(name) for name in counts}
        rank_stats = with_running_aggregates(
            rank_stats,
            values,
            by=keys,
            order=[F.asc(value)],
            block=block,
            totals_from=value_counts,
        )
    return rank_stats


def exact_median(
    df: DataFrame,
    value: str,
    *,
    by: Sequence[str],
    spread_by: str,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each group's ``value_count``, exact ``median`` of the non-null values, and sums of ``totals``.

    The first pass counts values per coarse block to locate the two middle values. The second pass shuffles only the
    blocks containing them, a few percent of the rows. ``spread_by`` names the column used to salt skewed groups.
    """
    totals = totals or {}
    bucketed = df.withColumn("_coarse", log_bucket(F.col(value), _COARSE_STEPS))
    block_stats = bucketed.groupBy(*by, "_coarse").agg(
        F.count(value).alias("_in_block"),
        *[F.sum(column).alias(name) for name, column in totals.items()],
    )

    running_window = Window.partitionBy(*by).orderBy("_coarse")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_stats.withColumns(
        {
            "_before": F.sum("_in_block").over(running_window) - F.col("_in_block"),
            "value_count": F.sum("_in_block").over(group_window),
            **{name: F.sum(name).over(group_window) for name in totals},
        }
    )

    def contains_median(offset: str, count: str) -> str:
        """Build a SQL predicate: do the ``count`` values after the first ``offset`` include either middle value?"""
        return f"{offset} <= value_count DIV 2 AND {offset} + {count} >= (value_count + 1) DIV 2"

    median_blocks = checkpoint(
        block_offsets.filter(contains_median("_before", "_in_block"))
    )
    values = bucketed.select(*by, "_coarse", value, spread_by)
    median_block_rows = skew_aware_join(
        values, median_blocks, ["_coarse", *by], spread_by=spread_by
    )
    candidates = checkpoint(
        median_block_rows.groupBy(
            *by, "_coarse", "_before", "value_count", *totals, value
        ).agg(F.count(value).alias("_ties"))
    )
    block = None if fits_one_task(candidates) else log_bucket(F.col(value), _FINE_STEPS)
    return (
        with_running_aggregates(
            candidates,
            {"_upto": F.col("_ties")},
            by=[*by, "_coarse"],
            order=[F.asc(value)],
            block=block,
        )
        .filter(contains_median("_before + _upto - _ties", "_ties"))
        .groupBy(*by, "value_count", *totals)
        .agg(F.avg(value).alias("median"))
    )
