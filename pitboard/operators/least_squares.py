"""Distributed ridge regression with one coefficient per id, for models too large for a single machine."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.operators.combine import union_all
from pitboard.operators.skew import join_aggregated, with_group_aggregates
from pitboard.sources.workspace import (
    materialize_with_metrics,
    pin,
    stage,
    make_iteration_stager,
)

_MAX_ITERATIONS = 1000


def fit_two_way_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Fit ``outcome = row effect + column effect`` with an L2 penalty on all effects.

    ``cells`` has the ``count`` and ``total`` of the outcomes per ``row`` and ``column``. Returns
    the row effects and the column effects, each with ``id``, ``count`` and ``effect``.

    Row effects follow from column effects in closed form, so only the latter are solved iteratively.
    The normal equations are strictly diagonally dominant with margin ``penalty``. By Varah's bound,
    the error in any effect is at most the largest residual divided by ``penalty``, so ``tolerance``
    is a guaranteed error bound.
    """
    row_totals = F.expr("sum(count) AS row_count"), F.expr("sum(total) AS row_total")
    cells = with_group_aggregates(pin(cells), ["row"], *row_totals)
    cells = stage(
        cells.withColumn("share", F.col("count") / (F.col("row_count") + penalty))
    )
    column_system = cells.groupBy(F.col("column").alias("id")).agg(
        (F.expr("sum(count * (1 - share))") + penalty).alias("diagonal"),
        F.expr("sum(total - share * row_total) AS target"),
    )

    def matvec(vector: DataFrame) -> DataFrame:
        cell_values = cells.join(vector.toDF("column", "value"), "column")
        row_sums = cell_values.groupBy("row").agg(
            F.expr("sum(count * value) AS row_sum")
        )
        cell_terms = join_aggregated(cell_values, row_sums, ["row"]).selectExpr(
            "column AS id", "count * value - share * row_sum AS term"
        )
        return cell_terms.union(vector.select("id", F.col("value") * penalty))

    solution = conjugate_gradient(
        column_system, matvec, max_residual=tolerance * penalty
    )
    fitted = cells.join(solution.toDF("column", "effect"), "column")
    count_agg = F.expr("sum(count) AS count")
    row_effect = F.expr("sum(total - count * effect)") / (F.sum("count") + penalty)
    return (
        fitted.groupBy(F.col("row").alias("id")).agg(
            count_agg, row_effect.alias("effect")
        ),
        fitted.groupBy(F.col("column").alias("id")).agg(
            count_agg, F.expr("first(effect) AS effect")
        ),
    )


def conjugate_gradient(
    system: DataFrame, matvec: Callable[[DataFrame], DataFrame], max_residual: float
) -> DataFrame:
    """Solve a symmetric positive definite system, returning ``id`` and ``solution``.

    ``system`` has each unknown's ``id``, its ``diagonal`` entry (the Jacobi preconditioner) and its
    right-hand side, ``target``. ``matvec`` maps a vector (``id``, ``value``) to rows (``id``, ``term``)
    that sum to the matrix-vector product.

    Each iteration takes one pass: inner products are collected as observed metrics while the state is
    written, and those of the next residual are derived from them algebraically.
    """
    state = system.selectExpr(
        "id",
        "diagonal",
        "0D AS solution",
        "target AS residual",
        "target / diagonal AS direction",
    )
    stage_next = make_iteration_stager(system.sparkSession)
    for _ in range(_MAX_ITERATIONS):
        terms = union_all([state, matvec(state.selectExpr("id", "direction AS value"))])
        state, metrics = materialize_with_metrics(
            stage_next,
            terms.groupBy("id").agg(
                *(F.sum(name).alias(name) for name in terms.columns if name != "id")
            ),
            largest=F.expr("zeroifnull(max(abs(residual)))"),
            curvature=F.expr("sum(direction * term)"),
            residuals=F.expr("sum(residual * residual / diagonal)"),
            mixed=F.expr("sum(residual * term / diagonal)"),
            terms=F.expr("sum(term * term / diagonal)"),
        )
        if metrics["largest"] <= max_residual:
            return state.select("id", "solution")
        alpha = metrics["residuals"] / metrics["curvature"]
        beta = max(
            1
            + alpha
            * (alpha * metrics["terms"] - 2 * metrics["mixed"])
            / metrics["residuals"],
            0.0,
        )
        residual = F.col("residual") - alpha * F.col("term")
        state = state.select(
            "id",
            "diagonal",
            (F.col("solution") + alpha * F.col("direction")).alias("solution"),
            residual.alias("residual"),
            (residual / F.col("diagonal") + beta * F.col("direction")).alias(
                "direction"
            ),
        )
    raise ArithmeticError(f"no convergence within {_MAX_ITERATIONS} iterations")
