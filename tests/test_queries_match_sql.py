"""Test that queries with reference SQL match DuckDB's results and that all queries handle empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from faultline.plans import sql
from faultline.plans.index import get_queries
from tests.compare import assert_same_rows, connect_duckdb

SQL_STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return get_queries()[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(request, results, name, tables):
    connection = connect_duckdb(request.getfixturevalue(tables))
    assert_same_rows(
        results[name, tables].result(), connection.sql(SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("tables", ["empty_tables"])
@pytest.mark.parametrize("name", sorted(get_queries().keys() - SQL_STATEMENTS.keys()))
def test_query_without_reference_sql_handles_empty_tables(results, name, tables):
    result = results[name, tables].result().to_pylist()
    if name.endswith("_thresholds"):
        assert {
            row["dimension"]: (row["entities"], row["threshold"]) for row in result
        } == {
            "ip": (0, 0.3),
            "url": (0, 0.5),
        }
    else:
        assert result == []
