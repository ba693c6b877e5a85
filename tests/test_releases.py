"""Test release artifacts: document diffs and per-series source bundles."""

import hashlib
import json
import re
from pathlib import Path
from pitboard.jobs.bundles import series_source_bundles
from pitboard.jobs.releases import compare_documents, dashboard_release_diff
from pitboard.sources.files import Files
from pitboard.sources.schemas import DASHBOARD_FACTS, DASHBOARD_INPUTS, SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.document import flatten_document


def _diff_documents(*documents):
    old, new = (
        {leaf.pop("path"): tuple(leaf.values()) for leaf in flatten_document(doc)}
        for doc in documents
    )
    for path in old.keys() | new.keys():
        if old.get(path) != new.get(path):
            change_type = (
                "added"
                if path not in old
                else "removed" if path not in new else "changed"
            )
            yield path, change_type, *old.get(path, [None] * 3), *new.get(
                path, [None] * 3
            )


def _serialize_csv(table, rows):
    def format_field(value):
        if isinstance(value, str) and value != "\\N":
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    columns = [
        name for name in SCHEMAS[table] if name not in ("series_id", "published_at")
    ]
    header = re.sub("_(.)", lambda match: match[1].upper(), ",".join(columns))
    lines = [
        ",".join(format_field(row[name]) for name in columns)
        for row in sorted(rows, key=lambda row: row[columns[0]])
    ]
    return len(rows), "".join(f"{line}\n" for line in [header, *lines]).encode()


def _build_expected_bundles(dataset):
    tables = {table: dataset.raw(table) for table in DASHBOARD_INPUTS}
    for series_id in {race["series_id"] for race in tables["races"]}:
        race_ids = {
            race["race_id"]
            for race in tables["races"]
            if race["series_id"] == series_id
        }
        bundle = {
            name: [row for row in tables[name] if row["race_id"] in race_ids]
            for name in ("races", *DASHBOARD_FACTS)
        }
        for table, key in (
            ("drivers", "driver_id"),
            ("constructors", "constructor_id"),
        ):
            referenced_ids = {
                row.get(key) for fact in DASHBOARD_FACTS for row in bundle[fact]
            }
            bundle[table] = [row for row in tables[table] if row[key] in referenced_ids]
        for table, rows in bundle.items():
            yield series_id, f"{table.removeprefix('race_')}.csv", *_serialize_csv(
                table, rows
            )


def _assert_bundles_match(dataset, folder):
    expected = list(_build_expected_bundles(dataset))
    manifest = [
        tuple(row.values())
        for row in dataset.run(series_source_bundles, output_dir=str(folder))
    ]
    assert_same_rows(
        manifest,
        [
            (*metadata, len(data), hashlib.sha256(data).hexdigest())
            for *metadata, data in expected
        ],
    )
    written = {
        file.relative_to(folder / "series_bundles"): file.read_bytes()
        for file in folder.rglob("*.csv")
    }
    assert written == {
        Path(f"series_id={series_id}", name): data
        for series_id, name, _, data in expected
    }


def test_diff_compares_leaves_by_type_exact_text_and_numeric_tolerance(spark, tmp_path):
    decomposed = "e\N{COMBINING ACUTE ACCENT}"
    headers = {
        "old": {
            "a/~": [1, "é", "1", 5, 7, None],
            "gone": [1],
            "same": {"x": 1, "y": None},
        },
        "new": {
            "same": {"y": None, "x": 1.0},
            "a/~": [1.0000005, decomposed, 1, 5.00001],
            "gone": [],
        },
    }
    for name, header in headers.items():
        (tmp_path / name).write_text(
            json.dumps(header)[:-1] + ',"animation_data":{\n}}\n'
        )
    changes_df = compare_documents(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert dict(changes_df.select("path", "change").collect()) == {
        **dict.fromkeys(["/a~1~0/1", "/a~1~0/2", "/a~1~0/3"], "changed"),
        **dict.fromkeys(["/a~1~0/4", "/a~1~0/5", "/gone/0"], "removed"),
        "/gone": "added",
    }


def test_bundles_match_expected_bytes_and_are_overwritten_on_rerun(
    small_sample, empty, tmp_path
):
    _assert_bundles_match(small_sample, tmp_path)
    _assert_bundles_match(empty, tmp_path)


def test_tasks_write_bundle_files_without_driver_side_renames(
    messy, tmp_path, monkeypatch
):
    renamed_paths, rename = [], Files.rename
    monkeypatch.setattr(
        Files,
        "rename",
        lambda *args, **kwargs: renamed_paths.append(args[2])
        or rename(*args, **kwargs),
    )
    _assert_bundles_match(messy, tmp_path)
    assert not renamed_paths


def test_bundles_match_on_unmounted_storage(messy, tmp_path, monkeypatch):
    monkeypatch.setattr(Files, "mounted_path", lambda *_: None)
    _assert_bundles_match(messy, tmp_path)
