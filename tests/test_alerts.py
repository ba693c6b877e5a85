"""Tests for how much the missing-standings alert job shuffles."""

from datetime import datetime, timedelta, timezone

from pitboard import Championship
from pitboard.sources.versioned import VersionedTable
from pitboard.streaming.results import MissingStandingsAlerts
from tests.support.tables import write_rows


def _make_published_rows(id_column: str, hours: list[int]) -> list[dict]:
    start = datetime(2020, 6, 1, tzinfo=timezone.utc)
    base_row = {"race_id": 1, "driver_id": 1}
    return [
        base_row | {id_column: hour, "published_at": start + timedelta(hours=hour)}
        for hour in hours
    ]


def test_detects_standings_gaps_with_one_shuffle_per_feed(
    strained_spark, tmp_path, monkeypatch, capsys
):
    job = MissingStandingsAlerts(
        strained_spark, Championship({}), str(tmp_path / "inbox"), str(tmp_path)
    )
    feeds = {
        "race_results": _make_published_rows(
            "result_id", [51, 52, 105, 110, 111, 111, 251, 252, 301]
        ),
        "driver_standings": _make_published_rows(
            "driver_standing_id", [100, 100, 110, 300]
        ),
    }
    for feed, rows in feeds.items():
        write_rows(tmp_path / "inbox" / feed / "0.parquet", feed, rows)
    original_commit = VersionedTable._commit
    monkeypatch.setattr(
        VersionedTable,
        "_commit",
        lambda *args, **kwargs: args[2].explain() or original_commit(*args, **kwargs),
    )

    job.catch_up()

    assert sorted(row.result_id for row in job.current().collect()) == [
        51,
        111,
        251,
        301,
    ]
    plans = capsys.readouterr().out
    assert plans.count("Exchange hashpartitioning(") - plans.count("REBALANCE") == 2
    assert "Generate" not in plans
