"""Tests for built-in queries against DuckDB reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from barmill.plans.directory import discover_queries
from tests.comparison import (
    STATEMENTS,
    assert_same_rows,
    get_sql_schema,
    rows_of,
    run_sql,
)

QUERIES = discover_queries()
DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple, Future]]:
    """Run the selected queries concurrently, since a small query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> tuple[list[tuple[str, str]], list[dict]]:
        result_df = QUERIES[name](spark, data_dir)
        return result_df.dtypes, rows_of(result_df)

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query_matches_reference_sql(name, folder, results, request):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(data_dir, STATEMENTS[name])
    schema, rows = results[name, folder].result()
    assert_same_rows(rows, expected)
    assert schema == get_sql_schema(data_dir, STATEMENTS[name])
    assert expected or folder == "empty_dir"


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_query_without_reference_sql_handles_edge_case_and_empty_tables(
    name, folder, results
):
    _, rows = results[name, folder].result()
    assert rows or folder == "empty_dir"


@pytest.mark.parametrize(
    "wrong", [[{"x": 1.00001}], [{"x": None}], [{"y": 1.0}], [{"x": 1.0}] * 2]
)
def test_assert_same_rows_detects_mismatch(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows([{"x": 1.0}], wrong)
