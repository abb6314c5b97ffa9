"""Compare each query's result with that of an equivalent DuckDB SQL query."""

from functools import partial

import pytest
from flatledger.queries.catalogue import QUERIES
from flatledger.runtime import run_in_parallel
from tests.comparison import find_first_difference

_MAX_CONCURRENT_QUERIES = 6


def run_queries(spark, data_dir: str, query_names: list[str]) -> dict:
    """Return each query's result or exception. Queries run concurrently, as one small query leaves most cores idle."""

    def run_batch(batch: list[str]) -> dict:
        results = {}
        for name in batch:
            try:
                results[name] = QUERIES[name](spark, data_dir).toArrow()
            except Exception as error:
                results[name] = error
        return results

    batch_results = run_in_parallel(
        spark,
        *(
            partial(run_batch, query_names[start::_MAX_CONCURRENT_QUERIES])
            for start in range(_MAX_CONCURRENT_QUERIES)
        )
    )
    return {
        name: result
        for batch_result in batch_results
        for name, result in batch_result.items()
    }


def get_selected_query_names(request, test_name: str) -> list[str]:
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    return [
        item.callspec.params["name"]
        for item in module_items
        if item.originalname == test_name
    ]


def get_query_result(results: dict, query_name: str):
    if isinstance(results[query_name], Exception):
        raise results[query_name]
    return results[query_name]


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_folder):
    return run_queries(
        spark, sample_folder, get_selected_query_names(request, "test_sample_tables")
    )


@pytest.fixture(scope="module")
def on_awkward(request, splitting_spark, awkward_folder):
    return run_queries(
        splitting_spark,
        awkward_folder,
        get_selected_query_names(
            request, "test_awkward_tables_with_large_groups_split"
        ),
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_folder):
    return run_queries(
        spark, empty_folder, get_selected_query_names(request, "test_empty_tables")
    )


def test_queries_do_not_leak_persisted_rdds(spark, on_awkward):
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_comparison_detects_value_mismatches_and_duplicates():
    rows = [{"a": 1, "b": 0.1}, {"a": None, "b": 0.2}]
    assert not find_first_difference(rows, [rows[1], {"a": 1, "b": 0.1 + 1e-16}])
    assert find_first_difference(rows, [rows[1], {"a": 1, "b": 0.1001}])
    assert find_first_difference(rows, [*rows, rows[1]])
