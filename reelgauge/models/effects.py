"""Estimate creator and category effects on views using ridge regression with one coefficient for each."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelgauge.functions.numbers import constant_array, log_scale
from reelgauge.operators.joins import skew_aware_join, null_safe_join
from reelgauge.session import create_small_dataframe
from reelgauge.workspace import checkpoint, materialize

# Up to this many categories, the solver keeps per-category vectors in driver memory, as Spark ML does for coefficients.
CATEGORIES_IN_MEMORY = 100_000
MAX_ITERATIONS = 1_000

# Both solvers converge to the unique solution up to rounding error, so the choice of solver does not affect results.
TOLERANCE = 1e-10


class Effects(NamedTuple):
    """Fitted effects keyed by ``creator`` and by ``category``, each with ``video_count`` and ``effect`` columns."""

    creators: DataFrame
    categories: DataFrame


def conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by Jacobi-preconditioned conjugate gradient (Hestenes and Stiefel, 1952)."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    sq_norm = residual @ direction
    stop_threshold = TOLERANCE**2 * sq_norm
    for _ in range(MAX_ITERATIONS):
        if sq_norm <= stop_threshold:
            return solution
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        sq_norm, previous_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / previous_sq_norm * direction
    raise ArithmeticError(
        f"the effects did not converge in {MAX_ITERATIONS} iterations"
    )


def _sum_over_cells(term: Callable[[Column], Column]) -> Column:
    """Sum ``term`` over a creator's ``cells`` array."""
    return F.aggregate("cells", F.lit(0.0), lambda acc, cell: acc + term(cell))


def _solve_by_elimination(
    cells: DataFrame, categories: list[Row], penalty: float
) -> Effects:
    """Eliminate the creator effects, which have a closed form given the category effects, and solve for the latter.

    The reduced system (the Schur complement) is solved by matrix-free conjugate gradient. Each creator is stored as a
    row with one cell per category they publish in, so a matrix-vector product is one pass over the creators and
    shuffles only partial sums.
    """
    indexed_rows = [(*category, index) for index, category in enumerate(categories)]
    category_index = create_small_dataframe(
        cells.sparkSession,
        indexed_rows,
        "category string, video_count bigint, index int",
    )
    creators = checkpoint(
        skew_aware_join(
            cells, category_index, ["category"], load="video_count", spread_by="creator"
        )
        .groupBy("creator")
        .agg(
            F.sum("n").alias("video_count"),
            F.sort_array(F.collect_list(F.struct("index", "n", "y"))).alias("cells"),
        )
    )
    n = F.col("n")
    penalised_count = F.col("video_count") + penalty

    def sum_by_category(creator_level: Column, *terms: Column) -> np.ndarray:
        """Sum each term by category. Terms can reference ``creator_level`` as the ``level`` column."""
        exploded = creators.withColumn("level", creator_level).select(
            "video_count", "level", F.inline("cells")
        )
        rows = exploded.groupBy("index").agg(*[F.sum(term) for term in terms]).collect()
        return np.array(sorted(rows), dtype=float).reshape(-1, len(terms) + 1).T[1:]

    def category_contribution(category_effects: np.ndarray) -> Column:
        values = constant_array(category_effects)
        return (
            _sum_over_cells(lambda cell: cell["n"] * F.get(values, cell["index"]))
            / penalised_count
        )

    def matvec(direction: np.ndarray) -> np.ndarray:
        [correction] = sum_by_category(
            category_contribution(direction), n * F.col("level")
        )
        return category_diagonal * direction - correction

    category_diagonal = np.array(
        [category.video_count + penalty for category in categories]
    )
    creator_mean = _sum_over_cells(lambda cell: cell["y"]) / penalised_count
    rhs, diagonal_correction = sum_by_category(
        creator_mean, F.col("y") - n * F.col("level"), n * (n / penalised_count)
    )
    solution = conjugate_gradient(matvec, rhs, category_diagonal - diagonal_correction)
    return Effects(
        creators.select(
            "creator",
            "video_count",
            (creator_mean - category_contribution(solution)).alias("effect"),
        ),
        category_index.select(
            "category",
            "video_count",
            F.get(constant_array(solution), "index").alias("effect"),
        ),
    )


def _solve_by_alternation(
    cells: DataFrame, categories: DataFrame, penalty: float
) -> Effects:
    """Solve by alternating least squares. This takes more passes, but keeps both sets of effects distributed."""

    def refit(group_col: str, join_key: str, other_effects: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            cells, other_effects, [join_key], load="video_count", spread_by=group_col
        )
        effect = F.sum(F.col("y") - F.col("n") * F.col("effect")) / (
            F.sum("n") + penalty
        )
        return materialize(
            joined.groupBy(group_col).agg(
                F.sum("n").alias("video_count"), effect.alias("effect")
            ),
            "effects",
        )

    categories = checkpoint(categories.withColumn("effect", F.lit(0.0)))
    for _ in range(MAX_ITERATIONS):
        creators = refit("creator", "category", categories)
        refitted = refit("category", "creator", creators)
        comparison = null_safe_join(
            refitted,
            categories.select("category", F.col("effect").alias("before")),
            ["category"],
        )
        max_delta, total, count = comparison.selectExpr(
            "max(abs(effect - before))", "sum(effect)", "count(*)"
        ).first()
        if max_delta <= TOLERANCE:
            return Effects(creators, refitted)
        # Shifting a constant from all categories to all creators changes only the penalty. Apply the optimal shift
        # directly, since alternation alone would need thousands of iterations to reach it.
        creator_total, creator_count = creators.selectExpr(
            "sum(effect)", "count(*)"
        ).first()
        categories = refitted.withColumn(
            "effect",
            F.col("effect") - (total - creator_total) / (count + creator_count),
        )
    raise ArithmeticError(
        f"the effects did not converge in {MAX_ITERATIONS} iterations"
    )


def fit_effects(observations: DataFrame, penalty: float) -> Effects:
    """Fit ``y = mean + creator effect + category effect``, adding ``penalty`` times each squared effect to the loss.

    The observations are scanned once and aggregated to one row (a cell) per creator and category.
    """
    sums = checkpoint(
        observations.groupBy("creator", "category").agg(
            F.count("*").alias("n"), F.sum("y").alias("y")
        )
    )
    totals = checkpoint(
        sums.groupBy("category").agg(
            F.sum("n").alias("video_count"), F.sum("y").alias("y")
        )
    )
    [(category_count, mean)] = totals.selectExpr(
        "count(*)", "coalesce(sum(y) / sum(video_count), 0)"
    ).collect()
    cells = sums.withColumn("y", F.col("y") - F.col("n") * mean)
    categories = totals.drop("y")
    if category_count > CATEGORIES_IN_MEMORY:
        return _solve_by_alternation(cells, categories, penalty)
    return _solve_by_elimination(cells, categories.collect(), penalty)


def creator_category_effects(videos: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Estimate the multiplicative effect of each creator and each category on views, controlling for the other.

    The model is fitted to log10 views. ``penalty`` shrinks creators and categories with few videos towards a factor of 1.
    """
    viewed = videos.filter(F.col("view_count") > 0).withColumn(
        "y", log_scale(F.col("view_count"))
    )
    observations = viewed.withColumnsRenamed(
        {"owner_name": "creator", "tname": "category"}
    )
    effects = fit_effects(observations, penalty)

    def to_view_factors(df: DataFrame, kind: str) -> DataFrame:
        factor = F.pow(10.0, "effect").alias("view_factor")
        return df.select(
            F.lit(kind).alias("kind"), F.col(kind).alias("name"), "video_count", factor
        )

    return to_view_factors(effects.creators, "creator").unionByName(
        to_view_factors(effects.categories, "category")
    )
