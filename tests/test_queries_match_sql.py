"""Tests that every query with a single correct result matches its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from reeltally.plans.registry import QUERIES
from tests.event_log import record_execution
from tests.support import assert_same_table, run_sql

FIXED_ROW_COUNTS = {
    "build_derived_tables": 8,
    "choose_segment_count": 5,
    "compare_recommenders": 4,
    "dataset_integrity_report": 13,
}


def get_reference_sql(name: str) -> str | None:
    sql_module = import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, f"{name.upper()}_SQL", None)


def run_selected_queries(request, spark, folder):
    """Run the selected tests' queries concurrently, since each one leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_query(name):
        return QUERIES[name](spark, str(folder)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        names = [
            test.callspec.params["name"] for test in tests if hasattr(test, "callspec")
        ]
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def plans():
    """Physical plans of every query step run on `odd_data`, populated by `on_odd_data`."""
    return []


@pytest.fixture(scope="module")
def on_odd_data(request, spark, odd_data, plans):
    with record_execution(spark) as metrics:
        results = run_selected_queries(request, spark, odd_data)
    plans.extend(metrics.plans)
    return results


@pytest.fixture(scope="module")
def on_empty_data(request, spark, empty_data):
    return run_selected_queries(request, spark, empty_data)


@pytest.mark.parametrize("name", list(filter(get_reference_sql, QUERIES)))
def test_query_matches_reference_sql(on_odd_data, odd_data, name):
    actual = on_odd_data[name].result()
    assert actual.num_rows > 0
    assert_same_table(
        actual, run_sql(get_reference_sql(name), odd_data).to_arrow_table()
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_returns_rows(on_odd_data, name):
    assert on_odd_data[name].result().num_rows > 0


def test_plans_avoid_cartesian_products_and_unbounded_single_partition_shuffles(
    on_odd_data, plans
):
    assert len(plans) >= len(on_odd_data)
    for plan in plans:
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
        ), plan
        nodes = re.split(r"\n\n\(\d+\) ", plan)
        for child, node in zip(nodes, nodes[1:]):
            if "Arguments: SinglePartition" in node:
                assert re.match(
                    r"\w*Aggregate.*Keys: \[\]|LocalLimit", child, re.DOTALL
                ), plan


@pytest.mark.parametrize("name", list(QUERIES))
def test_query_runs_on_empty_tables(on_empty_data, name):
    assert on_empty_data[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
