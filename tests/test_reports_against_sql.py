"""Test that each report with reference SQL matches that query's schema and rows on sample, messy and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from pitboard.catalog import get_reference_sql, reports
from tests.support.compare import assert_same_rows
from tests.support.tables import Dataset

REPORTS_WITH_SQL = {
    name: report for name, report in reports().items() if get_reference_sql(report)
}


def _run_spark_and_duckdb(dataset: Dataset, name: str) -> tuple[pa.Table, pa.Table]:
    report = REPORTS_WITH_SQL[name]
    return report(dataset.spark, dataset.folder).toArrow(), dataset.execute(
        get_reference_sql(report)
    )


@pytest.fixture(scope="module")
def outcomes(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since a single job on data this small leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            _run_spark_and_duckdb, request.getfixturevalue(case["data"]), case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_report_matches_reference_sql(outcomes, data, name):
    actual, expected = outcomes[data, name].result()
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    assert len(actual) or data == "empty"
