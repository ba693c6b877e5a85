"""Test models against brute-force implementations or by their accuracy on held-out years."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from pitboard.models.clusters import driver_career_clusters
from pitboard.models.effects import driver_team_effects
from pitboard.models.elo import driver_elo_ratings
from pitboard.models.forecast import season_points_forecast
from pitboard.models.lineage import constructor_lineage_inference
from pitboard.models.outcomes import podium_probability_model, retirement_risk_model
from pitboard.plans.networks import constructor_transfer_pagerank
from tests.support.brute_force import roc_auc, log_loss
from tests.support.compare import assert_same_rows
from tests.support.tables import Dataset, write_tables

OUTCOME_MODELS = [
    (
        podium_probability_model,
        "podium",
        "coalesce(position <= 3, false)",
        "probability",
    ),
    (retirement_risk_model, "retired", "coalesce(position_text = 'R', false)", "risk"),
]

HALF_SEASONS_SQL = """
    SELECT
        series_id, year, driver_id, sum(points) FILTER (place <= races // 2) AS early_points,
        sum(points) AS final_points, any_value(races / (races // 2)) AS stretch
    FROM entries JOIN (
        SELECT
            race_id, count(*) OVER (PARTITION BY series_id, year) AS races,
            row_number() OVER (PARTITION BY series_id, year ORDER BY round, race_id) AS place
        FROM all_races
    ) USING (race_id)
    GROUP BY series_id, year, driver_id
    HAVING early_points IS NOT NULL"""


def _drop_column(rows, column):
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def _fields(dataset):
    """Return classified entries grouped by race, excluding races with fewer than two."""
    entries_by_race = defaultdict(list)
    for entry in dataset.query(
        "SELECT race_id, year, driver_id, constructor_id, position FROM entries"
    ):
        if entry["position"] is not None:
            entries_by_race[entry["race_id"]].append(entry)
    return [entries for entries in entries_by_race.values() if len(entries) > 1]


def _with_altered_results(dataset, folder, race_filter):
    """Return a dataset with modified results for the races that match the SQL filter clause."""
    race_ids = {
        row["race_id"]
        for row in dataset.query(f"SELECT race_id FROM all_races {race_filter}")
    }
    overrides = {"position": "1", "position_text": "R", "points": "99"}
    results = [
        row | overrides if row["race_id"] in race_ids else row
        for row in dataset.raw("race_results")
    ]
    return Dataset(
        dataset.spark,
        write_tables(folder, races=dataset.raw("races"), race_results=results),
    )


def _assert_elo_matches_brute_force(dataset):
    races = _fields(dataset)
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for year in sorted({entries[0]["year"] for entries in races}):
        deltas_by_driver = defaultdict(list)
        for entries in (entries for entries in races if entries[0]["year"] == year):
            rating = np.array([ratings[entry["driver_id"]] for entry in entries])
            position = np.array([entry["position"] for entry in entries])
            residuals = (np.sign(position - position[:, None]) + 1) / 2 - 1 / (
                1 + 10 ** ((rating - rating[:, None]) / 400)
            )
            for entry, total in zip(entries, residuals.sum(axis=1), strict=True):
                deltas_by_driver[entry["driver_id"]].append(
                    16 / (len(entries) - 1) * total
                )
        for driver, deltas in deltas_by_driver.items():
            ratings[driver] += float(sum(deltas))
            expected.append(
                {
                    "year": year,
                    "driver_id": driver,
                    "races": len(deltas),
                    "rating": ratings[driver],
                }
            )
    assert_same_rows(dataset.run(driver_elo_ratings), expected)


def test_elo_ratings_match_brute_force(dataset):
    _assert_elo_matches_brute_force(dataset)


def test_elo_compares_all_pairs_in_large_races(spark, tmp_path):
    races = [
        {"race_id": id_, "series_id": 1, "year": 2000 + id_, "round": 1}
        for id_ in range(3)
    ]
    positions = np.random.default_rng(0).integers(1, 300, size=1200)
    results = [
        {
            "result_id": id_,
            "race_id": id_ % 3,
            "driver_id": id_ // 3,
            "constructor_id": 1,
            "position": str(position),
        }
        for id_, position in enumerate(positions)
    ]
    _assert_elo_matches_brute_force(
        Dataset(spark, write_tables(tmp_path, races=races, race_results=results))
    )


def test_effects_approximate_exact_ridge_solution(dataset):
    finishes = [
        (
            ("driver", entry["driver_id"]),
            ("constructor", entry["constructor_id"]),
            0.5 - num_ahead / (len(entries) - 1),
        )
        for entries in _fields(dataset)
        for entry in entries
        for num_ahead in [
            sum(other["position"] < entry["position"] for other in entries)
        ]
    ]
    counts = Counter(entity for finish in finishes for entity in finish[:2])
    entity_index = {entity: i for i, entity in enumerate(counts)}
    matrix = 20 * np.eye(len(entity_index))
    target = np.zeros(len(entity_index))
    for driver, team, outcome in finishes:
        indices = [entity_index[driver], entity_index[team]]
        matrix[np.ix_(indices, indices)] += 1
        target[indices] += outcome
    expected = [
        {
            "kind": kind,
            "entity_id": id_,
            "entries": counts[kind, id_],
            "effect": float(effect),
        }
        for (kind, id_), effect in zip(
            entity_index, np.linalg.solve(matrix, target), strict=True
        )
    ]
    assert_same_rows(dataset.run(driver_team_effects), expected, tolerance=0.003)


def test_pagerank_matches_twenty_power_iterations(dataset):
    careers = dataset.query("""
        SELECT list(constructor_id ORDER BY year) AS teams
        FROM (
            SELECT driver_id, year, constructor_id FROM entries GROUP BY driver_id, year, constructor_id
            QUALIFY row_number() OVER (PARTITION BY driver_id, year ORDER BY count(*) DESC, constructor_id) = 1
        )
        GROUP BY driver_id""")
    edges = [
        (src, dst)
        for career in careers
        for src, dst in pairwise(career["teams"])
        if src != dst
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    teams = [
        row["constructor_id"]
        for row in dataset.query("SELECT DISTINCT constructor_id FROM entries")
    ]
    scores = {team: 1 / len(teams) for team in teams}
    for _ in range(20):
        dangling_mass = sum(
            score for team, score in scores.items() if not out_degree[team]
        )
        contributions = {team: dangling_mass / len(teams) for team in teams}
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            team: 0.15 / len(teams) + 0.85 * contributions[team] for team in teams
        }
    expected = [
        {
            "constructor_id": team,
            "moves_in": in_degree[team],
            "moves_out": out_degree[team],
            "score": scores[team],
        }
        for team in teams
    ]
    assert_same_rows(
        dataset.run(constructor_transfer_pagerank), expected, tolerance=1e-14
    )


@pytest.mark.parametrize(
    ("model", "label", "rule", "score"), OUTCOME_MODELS, ids=["podium", "retirement"]
)
class TestOutcomeModels:
    def test_predicts_valid_probability_for_every_holdout_entry(
        self, dataset, model, label, rule, score
    ):
        rows = dataset.run(model)
        expected = dataset.query(
            f"SELECT race_id, driver_id, {rule} AS {label} FROM entries WHERE year >= 2022"
        )
        assert_same_rows(_drop_column(rows, score), expected)
        assert all(0 < row[score] < 1 for row in rows)

    def test_predicts_one_half_without_training_data(
        self, messy, model, label, rule, score
    ):
        assert {row[score] for row in messy.run(model, last_training_year=1900)} == {
            0.5
        }

    def test_no_leakage_from_current_or_future_races(
        self, sample, tmp_path, model, label, rule, score
    ):
        altered = _with_altered_results(
            sample, tmp_path, "WHERE (year, round) >= (2022, 4)"
        )
        race_ids = {
            row["race_id"]
            for row in sample.query(
                "SELECT * FROM all_races WHERE (year, round) <= (2022, 4)"
            )
        }
        before, after = (
            [row for row in data.run(model) if row["race_id"] in race_ids]
            for data in (sample, altered)
        )
        assert before
        assert_same_rows(
            _drop_column(after, label), _drop_column(before, label), tolerance=1e-6
        )


def test_podium_model_beats_base_rate_log_loss(sample):
    predictions = pd.DataFrame(sample.run(podium_probability_model))
    (baseline,) = sample.query(
        "SELECT avg(coalesce(position <= 3, false)::INT) AS rate FROM entries WHERE year <= 2021"
    )
    assert log_loss(predictions.podium, predictions.probability) <= 0.85 * log_loss(
        predictions.podium, baseline["rate"]
    )


def test_retirement_model_meets_auc_and_calibration_thresholds(large_sample):
    predictions = pd.DataFrame(large_sample.run(retirement_risk_model))
    assert roc_auc(predictions.retired.to_numpy(), predictions.risk.to_numpy()) >= 0.60
    assert predictions.risk.mean() == pytest.approx(
        predictions.retired.mean(), abs=0.03
    )


def test_forecast_is_finite_for_every_early_season_holdout_driver(dataset):
    rows = dataset.run(season_points_forecast)
    expected = dataset.query(
        f"SELECT * EXCLUDE (stretch) FROM ({HALF_SEASONS_SQL}) WHERE year >= 2022"
    )
    assert_same_rows(_drop_column(rows, "forecast"), expected)
    assert all(np.isfinite(row["forecast"]) for row in rows)


def test_forecast_beats_linear_extrapolation_baseline(large_sample):
    df = pd.DataFrame(large_sample.run(season_points_forecast)).merge(
        pd.DataFrame(large_sample.query(HALF_SEASONS_SQL))
    )
    error = df.forecast - df.final_points
    baseline_error = df.early_points * df.stretch - df.final_points
    assert (error**2).mean() < (baseline_error**2).mean()


def test_forecast_ignores_second_half_of_holdout_seasons(sample, tmp_path):
    late_filter = """WHERE year >= 2022 QUALIFY 2 * row_number() OVER (PARTITION BY series_id, year ORDER BY round, race_id)
        > count(*) OVER (PARTITION BY series_id, year)"""
    before, after = (
        data.run(season_points_forecast)
        for data in (sample, _with_altered_results(sample, tmp_path, late_filter))
    )
    assert_same_rows(
        _drop_column(after, "final_points"),
        _drop_column(before, "final_points"),
        tolerance=1e-6,
    )


def test_assigns_cluster_to_every_experienced_driver(dataset):
    rows = dataset.run(driver_career_clusters)
    expected = dataset.query("""
        SELECT
            driver_id, count(*) AS entries, count(*) FILTER (position = 1) / count(*) AS win_rate,
            count(*) FILTER (position <= 3) / count(*) AS podium_rate,
            count(*) FILTER (position IS NULL) / count(*) AS unclassified_rate
        FROM entries GROUP BY driver_id HAVING count(*) >= 10""")
    assert_same_rows(_drop_column(rows, "cluster"), expected)
    assert {row["cluster"] for row in rows} <= set(range(5))


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_career_clusters_converge_with_low_inertia(request, data):
    drivers = pd.DataFrame(request.getfixturevalue(data).run(driver_career_clusters))
    features = np.c_[
        drivers[["win_rate", "podium_rate", "unclassified_rate"]],
        np.log(drivers.entries),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = drivers.cluster.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()


def test_lineages_follow_retained_drivers_without_branching(any_spark, tmp_path):
    line_ups = {
        2000: {1: [1, 2], 5: [5, 6], 7: [7, 8], 20: [20, 21]},
        # Team 1 becomes 2. Team 6 hires from team 5, which stays active. Team 7 withdraws; 8 is unrelated.
        2001: {2: [1, 2], 5: [9, 10], 6: [5, 6], 8: [11, 12], 20: [20, 21]},
        # After a one-year gap, team 2 becomes 3 and retains one driver, and team 20 splits into 21 and 22.
        2003: {3: [1, 13], 5: [9, 10], 21: [20, 22], 22: [21, 23]},
    }
    entries = [
        (year, team, driver)
        for year, teams in line_ups.items()
        for team in teams
        for driver in teams[team]
    ]
    folder = write_tables(
        tmp_path,
        races=[
            {"race_id": year, "series_id": 1, "year": year, "round": 1}
            for year in line_ups
        ],
        constructors=[
            {"constructor_id": 1, "name": "Apex"},
            {"constructor_id": 3, "name": "Comet"},
        ],
        race_results=[
            {
                "result_id": index,
                "race_id": year,
                "constructor_id": team,
                "driver_id": driver,
                "position": str(driver),
            }
            for index, (year, team, driver) in enumerate(entries)
        ],
    )
    teams = {
        row["constructor_id"]: row
        for row in Dataset(any_spark, folder).run(constructor_lineage_inference)
    }
    links = {
        team: (row["predecessor_id"], row["continuity"])
        for team, row in teams.items()
        if row["predecessor_id"]
    }
    assert links == {2: (1, 1.0), 3: (2, 0.5), 21: (20, 0.5)}
    assert [
        teams[3][name] for name in ("lineage_id", "lineage", "generation", "wins")
    ] == [1, "Apex", 3, 1]
    assert [teams[team]["lineage_wins"] for team in (1, 2, 3, 5)] == [3, 3, 3, 0]


def test_lineages_count_each_team_and_win_once(dataset):
    rows = dataset.run(constructor_lineage_inference)
    expected = dataset.query(
        "SELECT constructor_id, count(*) FILTER (position = 1) AS wins FROM entries GROUP BY 1"
    )
    assert_same_rows(
        [
            {"constructor_id": row["constructor_id"], "wins": row["wins"]}
            for row in rows
        ],
        expected,
    )
    lineages = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["generation"]):
        lineages[row["lineage_id"]].append(row)
    for root_id, chain in lineages.items():
        assert chain[0]["constructor_id"] == root_id
        assert {row["lineage_wins"] for row in chain} == {
            sum(row["wins"] for row in chain)
        }
        for parent, child in pairwise(chain):
            assert (
                child["predecessor_id"] == parent["constructor_id"]
                and child["first_year"] > parent["last_year"]
            )
