"""Check that each named query with reference SQL matches it on typical, edge-case and empty datasets."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import (
    QUERIES,
    assert_matches_sql,
    large_data_paths,
    get_reference_sql,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def compare_all(spark, request) -> Callable[..., dict[str, Future]]:
    """Compare the selected queries in a thread pool, since scheduling overhead dominates small queries."""

    def run_comparisons(
        test_func: Callable, data_dir: str, force_large_paths: bool = False
    ) -> dict[str, Future]:
        def compare_query(name: str) -> None:
            assert_matches_sql(
                QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
            )

        selected_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_func
        ]
        with (
            large_data_paths(spark) if force_large_paths else nullcontext()
        ), ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(compare_query, name) for name in selected_names}

    return run_comparisons


@pytest.fixture(scope="module")
def on_usual_rows(compare_all, small):
    return compare_all(test_usual_rows, small)


@pytest.fixture(scope="module")
def on_odd_rows(compare_all, odd):
    return compare_all(
        test_odd_rows_on_the_paths_of_large_data, odd, force_large_paths=True
    )


@pytest.fixture(scope="module")
def on_no_rows(compare_all, empty):
    return compare_all(test_no_rows, empty)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_usual_rows(on_usual_rows, name):
    on_usual_rows[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_odd_rows_on_the_paths_of_large_data(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_no_rows(on_no_rows, name):
    on_no_rows[name].result()
