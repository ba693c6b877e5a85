"""Two-way effects model that separates driver performance from team performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.models.finishes import get_comparable_finishes
from pitboard.operators.combine import union_all
from pitboard.operators.least_squares import fit_two_way_effects
from pitboard.plans.championship import Championship


def driver_team_effects(
    spark: SparkSession, data_dir: str, penalty: float = 20.0, tolerance: float = 0.003
) -> DataFrame:
    """Estimate driver and team effects on finishing position, scaled from 0.5 (first) to -0.5 (last).

    Ridge regression models each finish as the sum of the two effects. ``penalty`` shrinks an effect
    towards 0, equivalent to adding that many average finishes. Every effect is within ``tolerance``
    of the exact solution.
    """
    finishes = get_comparable_finishes(
        Championship.read(spark, data_dir), "constructor_id"
    )
    pair_stats = finishes.groupBy(
        F.expr("driver_id AS row"), F.expr("constructor_id AS column")
    ).agg(
        F.expr("count(*) AS count"), F.expr("sum(0.5 - ahead / (field - 1)) AS total")
    )
    return union_all(
        effects.selectExpr(
            f"'{kind}' AS kind", "id AS entity_id", "count AS entries", "effect"
        )
        for kind, effects in zip(
            ("driver", "constructor"),
            fit_two_way_effects(pair_stats, penalty, tolerance),
            strict=True,
        )
    )
