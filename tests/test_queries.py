"""Test catalog queries against their reference SQL or brute-force implementations."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from coterie.queries import catalog, get_reference_sql
from tests.expected import ExpectedResults
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    get_physical_plan,
    recorded_plans,
)

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(ExpectedResults, name)]
QUERIES_WITHOUT_REFERENCE = [
    name for name in QUERIES if name not in QUERIES_WITH_SQL + QUERIES_WITH_BRUTE_FORCE
]


@pytest.fixture(scope="module")
def folders(odd_folder, empty_folder):
    return {
        "generated": get_data_dir("sf0.001"),
        "odd": odd_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def written_plans(large_scale_spark):
    with recorded_plans(large_scale_spark) as plans:
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, large_scale_spark, folders, written_plans):
    """Run the selected queries concurrently, since one query on small tables leaves cores idle.

    The edge-case ("odd") dataset uses the large-graph plans so that both plan types are covered.
    """

    def run_query(name, dataset):
        result_df = QUERIES[name](
            large_scale_spark if dataset == "odd" else spark, folders[dataset]
        )
        return result_df, result_df.collect()

    selected_cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
def test_matches_brute_force(results, folders, name, tables):
    _, rows = results[name, tables].result()
    assert_rows_equal(rows, getattr(ExpectedResults(folders[tables]), name)())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
def test_matches_sql(results, folders, name, tables):
    result_df, rows = results[name, tables].result()
    assert_matches_sql(result_df.dtypes, rows, get_reference_sql(name), folders[tables])


@pytest.mark.parametrize("name", QUERIES_WITHOUT_REFERENCE)
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_query_without_reference_handles_dirty_and_empty_input(results, name, tables):
    _, rows = results[name, tables].result()
    assert bool(rows) == (tables == "odd")
    assert all(row[-1] is not None and row[-1] == row[-1] for row in rows)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["odd"])
def test_plans_use_only_jvm_operators_and_equi_joins(
    results, written_plans, name, tables
):
    """Check the plans of the result and of all tables written by the time the query finishes."""
    result_df, _ = results[name, tables].result()
    assert "BroadcastExchange" not in get_physical_plan(result_df)
    written_plans.append(get_physical_plan(result_df))
    while written_plans:
        plan = written_plans.pop()
        for operator in ("Cartesian", "NestedLoop", "Python", "Pandas"):
            assert operator not in plan
        # Only hub slice counts may be broadcast, as they are bounded by the partition count.
        assert "BroadcastExchange" not in plan or "slices#" in plan
