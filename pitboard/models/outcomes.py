"""Models that predict a starter's race outcome from pre-race features."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.functions.rules import is_podium, is_retirement
from pitboard.models.linear import LAST_TRAINING_YEAR, fit_logistic_regression
from pitboard.plans.championship import ENTRY_KEYS, SEASON_KEYS, Championship
from pitboard.sources.workspace import materialize_with_metrics, stage

# Missing grid positions and pit lane starts are flagged and imputed with this position.
_BACK_OF_GRID = 20
_GRID_FEATURES = {
    "no_grid": "double(grid IS NULL)",
    "pit_lane": "double(coalesce(grid < 1, false))",
    "log_grid": f"ln(if(grid >= 1, grid, {_BACK_OF_GRID}))",
    "grid_place": f"double(least(if(grid >= 1, grid, NULL), {_BACK_OF_GRID}))",
}


class TrackRecord(NamedTuple):
    """Feature spec for the historical outcome rate per ``keys``, over strictly earlier periods.

    The rate is smoothed towards the base rate, equivalent to adding ``prior_entries`` average entries.
    """

    keys: Sequence[str]
    period: str
    prior_entries: int


_DRIVER_SEASON = ["driver_id", *SEASON_KEYS]
_PODIUM_RECORDS = {
    "driver_form": TrackRecord(_DRIVER_SEASON, "round", 3),
    "driver_history": TrackRecord(["driver_id"], "year", 10),
    "team_history": TrackRecord(["constructor_id"], "year", 20),
}
_RETIREMENT_RECORDS = {
    "team_form": TrackRecord(["constructor_id", *SEASON_KEYS], "round", 30),
    "team_history": TrackRecord(["constructor_id"], "year", 30),
    "driver_history": TrackRecord(["driver_id"], "year", 60),
    "circuit_history": TrackRecord(["circuit_id"], "year", 100),
}


def podium_probability_model(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict podium probabilities after the training years from grid, form, and driver and team history."""
    entries = Championship.read(spark, data_dir).entries(outcome=is_podium())
    return predict_outcomes(entries, _PODIUM_RECORDS, last_training_year).toDF(
        *ENTRY_KEYS, "podium", "probability"
    )


def retirement_risk_model(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict retirement probabilities after the training years from grid and team, driver and circuit history."""
    entries = Championship.read(spark, data_dir).entries(outcome=is_retirement())
    return predict_outcomes(entries, _RETIREMENT_RECORDS, last_training_year).toDF(
        *ENTRY_KEYS, "retired", "risk"
    )


def predict_outcomes(
    entries: DataFrame, specs: Mapping[str, TrackRecord], last_training_year: int
) -> DataFrame:
    """Train on the boolean ``outcome`` up to ``last_training_year`` and predict ``probability`` for later entries."""
    keys = sorted(
        {
            *ENTRY_KEYS,
            "year",
            *(key for spec in specs.values() for key in (*spec.keys, spec.period)),
        }
    )
    is_training = F.col("year") <= last_training_year
    entries, metrics = materialize_with_metrics(
        stage,
        entries.select(*keys, "grid", "outcome"),
        entries=F.count_if(is_training),
        hits=F.count_if(is_training & F.col("outcome")),
    )
    base_rate = (metrics["hits"] + 1) / (metrics["entries"] + 2)

    examples = entries.withColumns(
        {name: F.expr(feature) for name, feature in _GRID_FEATURES.items()}
    )
    for name, spec in specs.items():
        examples = _add_track_record_feature(examples, entries, name, spec, base_rate)
    features = [*_GRID_FEATURES, *specs]
    examples = stage(examples.select(*ENTRY_KEYS, "year", "outcome", *features))
    probability = fit_logistic_regression(
        examples.filter(is_training), features, "outcome"
    )
    return examples.filter(~is_training).select(
        *ENTRY_KEYS, "outcome", probability.alias("probability")
    )


def _add_track_record_feature(
    examples: DataFrame,
    entries: DataFrame,
    name: str,
    spec: TrackRecord,
    base_rate: float,
) -> DataFrame:
    """Add the log-odds of the smoothed historical outcome rate, rounded to one decimal place."""
    history_window = (
        Window.partitionBy(*spec.keys)
        .orderBy(spec.period)
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def log_odds(total: Column, positives: Column) -> Column:
        positives = (
            F.zeroifnull(positives.over(history_window))
            + spec.prior_entries * base_rate
        )
        total = F.zeroifnull(total.over(history_window)) + spec.prior_entries
        return F.rint(10 * F.log(positives / (total - positives))) / 10

    if spec.keys == _DRIVER_SEASON:
        # A driver has at most one entry per race of a season, so the window needs no pre-aggregation.
        return examples.withColumn(name, log_odds(F.count("*"), F.count_if("outcome")))
    grain = [*spec.keys, spec.period]
    period_counts = entries.groupBy(grain).agg(
        F.expr("count(*) AS starts"), F.expr("count_if(outcome) AS hits")
    )
    return examples.join(
        period_counts.select(
            *grain, log_odds(F.sum("starts"), F.sum("hits")).alias(name)
        ),
        grain,
    )
