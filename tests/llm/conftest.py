import os
from collections import Counter
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from pitboard.catalog import Report
from pitboard.llm.corpus import read_documents
from tests.llm.support import (
    to_multiset,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support.tables import Dataset


class Corpus(NamedTuple):
    folder: str
    docs: DataFrame
    rows: list[tuple]

    def by_sql(self, report: Report) -> Counter:
        return to_multiset(
            [
                row.values()
                for row in Dataset(self.docs.sparkSession, self.folder).expected(report)
            ]
        )


@pytest.fixture(scope="session", params=["odd", "empty", "sample"])
def corpus(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Corpus:
    if request.param == "sample":
        data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    else:
        data_dir = str(tmp_path_factory.mktemp(request.param))
        rows = make_edge_case_rows() if request.param == "odd" else []
        with_conflicting_columns(table(spark, rows)).write.parquet(
            f"{data_dir}/documents.parquet"
        )
    docs = read_documents(spark, data_dir)
    return Corpus(data_dir, docs, [tuple(row[:5]) for row in docs.collect()])
