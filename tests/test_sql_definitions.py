"""Tests that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from strainline.operators.ordering import GROUP_ROWS_SETTING
from strainline.plans.catalog import get_named_queries, load_sql_definitions
from tests.building import SMALL_TASK_ROWS, write_warehouse
from tests.comparing import assert_tables_equal, run_sql_definition

# Queries that raise on empty input, mapped to the expected error message.
INSUFFICIENT_DATA_ERRORS = {
    "chronological_split": "at least 20",
    "median_impute": "No training row",
}


@pytest.fixture(scope="module")
def warehouses(sample, hostile, tmp_path_factory) -> dict[str, str]:
    empty_warehouse = write_warehouse(tmp_path_factory.mktemp("empty"))
    return {"sample": sample, "hostile": hostile, "empty": empty_warehouse}


@pytest.fixture(scope="module")
def results(request, spark, warehouses):
    """Run the selected tests' queries concurrently; one small query leaves most cores idle."""
    small_task_session = spark.newSession()
    small_task_session.conf.set(GROUP_ROWS_SETTING, SMALL_TASK_ROWS)

    def run_query(name: str, data: str):
        session = small_task_session if data == "hostile" else spark
        return get_named_queries()[name](session, warehouses[data]).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("name", load_sql_definitions())
def test_query_matches_sql_definition(results, warehouses, name, data):
    if data == "empty" and name in INSUFFICIENT_DATA_ERRORS:
        with pytest.raises(ValueError, match=INSUFFICIENT_DATA_ERRORS[name]):
            results[name, data].result()
    else:
        assert_tables_equal(
            results[name, data].result(), run_sql_definition(warehouses[data], name)
        )
