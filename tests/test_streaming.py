"""Tests for streaming jobs with out-of-order input, restarts, and mid-batch failures."""

from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from pitboard import Championship
from pitboard.cli import main
from pitboard.config import BATCH_BYTES
from pitboard.sources.files import Files
from pitboard.streaming import countries, dashboards, results, standings
from tests.support.compare import assert_same_rows
from tests.support.document import summary
from tests.support.tables import Dataset, collect_rows, write_rows, write_tables

TABLE_JOBS = {
    countries.CountryFormWindows: countries.stream_country_form_windows,
    countries.CountrySeasonStats: countries.stream_country_season_stats,
    results.MissingStandingsAlerts: results.stream_missing_standings_alerts,
    results.PublicationSessions: results.stream_publication_sessions,
    results.ResultsIngest: results.stream_results_ingest,
    standings.FinalDriverStandings: standings.stream_final_driver_standings,
    standings.RaceLeaderboards: standings.stream_race_leaderboards,
}


def _create_job(kind, dataset: Dataset, folder: Path):
    data = Championship.read(dataset.spark, dataset.folder)
    return kind(dataset.spark, data, str(folder / "inbox"), str(folder))


def _write_batch(folder: Path, feed: str, rows) -> None:
    input_dir = folder / "inbox" / feed
    write_rows(input_dir / f"{len(list(input_dir.glob('*')))}.parquet", feed, rows)


def _write_third_of_feeds(
    kind, dataset: Dataset, folder: Path, split_index: int
) -> None:
    for feed in kind.feeds:
        rows = dataset.raw(feed)
        Random(feed).shuffle(rows)
        _write_batch(folder, feed, rows[split_index::3])


def _get_file_mtimes(folder: Path, pattern: str) -> set[tuple[Path, int]]:
    return {(file, file.stat().st_mtime_ns) for file in folder.glob(pattern)}


def _make_feed_row(id_: int, race_id: int, published_at: datetime) -> dict:
    """Build a row compatible with every feed's schema."""
    ids = dict.fromkeys(
        ["result_id", "driver_standing_id", "constructor_standing_id"], id_
    )
    return ids | {
        "race_id": race_id,
        "driver_id": 1,
        "constructor_id": 1,
        "points": "1",
        "published_at": published_at,
    }


@contextmanager
def _interrupt_after(monkeypatch, owner: type, step: str):
    """Fail a micro-batch after the given method returns, before its checkpoint is committed."""
    original_method = getattr(owner, step)

    def run_and_raise(*args):
        original_method(*args)
        raise InterruptedError("stopped mid-batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped mid-batch"
    ):
        patch.setattr(owner, step, run_and_raise)
        yield


def _interrupt_after_first_write(monkeypatch):
    return _interrupt_after(monkeypatch, Files, "create")


def test_ingest_deduplicates_redelivered_results(messy, tmp_path):
    for split_index in (0, 1, 0, 2):
        _write_third_of_feeds(results.ResultsIngest, messy, tmp_path, split_index)
        main(
            ["follow", "results", messy.folder, str(tmp_path / "inbox"), str(tmp_path)]
        )
    stored_df = _create_job(results.ResultsIngest, messy, tmp_path).current()
    assert_same_rows(
        collect_rows(stored_df), messy.expected(results.stream_results_ingest)
    )


def test_correction_promotes_driver_into_top_ten(spark, tmp_path):
    dataset = Dataset(
        spark, write_tables(tmp_path / "tables", races=[{"race_id": 1, "year": 2020}])
    )
    job = _create_job(standings.RaceLeaderboards, dataset, tmp_path)
    initial_rows = [
        {"driver_standing_id": id_, "race_id": 1, "driver_id": id_, "points": str(id_)}
        for id_ in range(1, 12)
    ]

    def ingest_and_get_ranking(rows):
        _write_batch(tmp_path, "driver_standings", rows)
        job.catch_up()
        return [row["driver_id"] for row in collect_rows(job.current().orderBy("rank"))]

    assert ingest_and_get_ranking(initial_rows) == list(range(11, 1, -1))
    assert ingest_and_get_ranking(
        [initial_rows[-1] | {"driver_standing_id": 99, "points": "0"}]
    ) == list(range(10, 0, -1))


@pytest.mark.parametrize(
    "kind",
    [
        dashboards.DashboardRefresh,
        results.MissingStandingsAlerts,
        results.PublicationSessions,
        standings.FinalDriverStandings,
        standings.RaceLeaderboards,
    ],
)
def test_incremental_batch_rewrites_only_affected_season_partition(
    spark, tmp_path, kind
):
    years = {1: 2024, 2: 2005, 3: 2015, 4: 2024}
    races = [
        {"race_id": id_, "series_id": 1, "year": year, "round": id_}
        for id_, year in years.items()
    ]
    job = _create_job(
        kind, Dataset(spark, write_tables(tmp_path / "tables", races=races)), tmp_path
    )
    snapshots = []
    for race_ids in ([1, 2, 3], [4]):
        for feed_index, feed in enumerate(kind.feeds):
            dates = {
                id_: datetime(years[id_], 6, 1 + 3 * feed_index, tzinfo=timezone.utc)
                for id_ in race_ids
            }
            _write_batch(
                tmp_path,
                feed,
                [_make_feed_row(id_, id_, date) for id_, date in dates.items()],
            )
        job.catch_up()
        snapshots.append(_get_file_mtimes(tmp_path, "*/rows-*/part=*/*.parquet"))
    assert len({file.parent.name for file, _ in snapshots[0]}) == 3
    assert len({file.parent.name for file, _ in snapshots[0] ^ snapshots[1]}) == 1


def test_sessions_and_alerts_span_year_boundary(spark, tmp_path):
    dataset = Dataset(spark, write_tables(tmp_path / "tables"))
    midnight = datetime(2021, 1, 1, tzinfo=timezone.utc)
    early = midnight - timedelta(minutes=15)
    late = midnight + timedelta(minutes=15)
    _write_batch(
        tmp_path,
        "race_results",
        [
            _make_feed_row(1, 1, early),
            _make_feed_row(2, 1, late),
            _make_feed_row(3, 2, early),
        ],
    )
    deadline = timedelta(hours=48)
    _write_batch(
        tmp_path,
        "driver_standings",
        [_make_feed_row(1, 1, early + deadline), _make_feed_row(2, 2, late + deadline)],
    )
    sessions = _create_job(results.PublicationSessions, dataset, tmp_path)
    alerts = _create_job(results.MissingStandingsAlerts, dataset, tmp_path)
    sessions.catch_up()
    alerts.catch_up()
    assert sorted(
        (row["race_id"], row["result_rows"]) for row in collect_rows(sessions.current())
    ) == [(1, 2), (2, 1)]
    assert [row["result_id"] for row in collect_rows(alerts.current())] == [3]


def test_large_input_is_split_into_micro_batches(spark, messy, tmp_path):
    kind = standings.FinalDriverStandings
    dataset = Dataset(spark.newSession(), messy.folder)
    dataset.spark.conf.set(BATCH_BYTES.key, "1")
    for split_index in range(3):
        _write_third_of_feeds(kind, dataset, tmp_path, split_index)
    job = _create_job(kind, dataset, tmp_path)
    job.catch_up()
    assert len(list(tmp_path.glob("progress/*/commits/[0-9]*"))) == 3
    assert_same_rows(
        collect_rows(job.current()),
        dataset.expected(standings.stream_final_driver_standings),
    )


def _make_one_race_per_series(spark, folder: Path, series_ids: range) -> Dataset:
    races = [
        {"race_id": id_, "series_id": id_, "year": 2020, "round": 1}
        for id_ in series_ids
    ]
    drivers = [
        {"driver_id": 1, "forename": "Bo", "surname": "Roy", "nationality": "French"}
    ]
    return Dataset(spark, write_tables(folder / "tables", races=races, drivers=drivers))


def test_many_series_share_one_partition_and_are_published_by_executors(
    spark, tmp_path, monkeypatch
):
    series_ids = range(0, 400, 40)
    renamed_paths = []
    rename = Files.rename
    monkeypatch.setattr(
        Files,
        "rename",
        lambda *args, **kwargs: renamed_paths.append(args[2])
        or rename(*args, **kwargs),
    )
    job = _create_job(
        dashboards.DashboardRefresh,
        _make_one_race_per_series(spark, tmp_path, series_ids),
        tmp_path,
    )
    _write_batch(
        tmp_path, "race_results", [_make_feed_row(id_, id_, None) for id_ in series_ids]
    )
    job.catch_up()
    assert dict(
        job.current().select("series_id", "country_points").collect()
    ) == dict.fromkeys(series_ids, 1)
    assert not [path for path in renamed_paths if "series_id=" in path]
    assert len(list(tmp_path.glob("delivered_rows/rows-*/part=*"))) == 1


def test_dashboard_without_layout_metadata_keeps_narrow_partition_ranges(
    spark, tmp_path, monkeypatch
):
    dataset = _make_one_race_per_series(spark, tmp_path, range(40, 41))
    _write_batch(tmp_path, "race_results", [_make_feed_row(1, 40, None)])
    with monkeypatch.context() as patch:
        patch.setattr(dashboards, "_SERIES_PER_RANGE", 32)
        _create_job(dashboards.DashboardRefresh, dataset, tmp_path).catch_up()
    (tmp_path / "series_dashboards" / "_OPENED").write_text("")
    _write_batch(tmp_path, "race_results", [_make_feed_row(2, 40, None)])
    (job := _create_job(dashboards.DashboardRefresh, dataset, tmp_path)).catch_up()
    assert job.current().first().country_points == 2
