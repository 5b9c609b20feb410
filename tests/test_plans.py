"""Compare each built-in plan with its reference SQL on typical, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.comparing import assert_same_rows, run_query
from wayline.plans import all_plans, get_reference_sql

PLANS = all_plans()
WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]

# Maps each dataset fixture to the Spark session fixture that reads it.
SESSION_FIXTURES = {
    "tiny_dir": "spark",
    "awkward_dir": "strained",
    "empty_dir": "spark",
}

Case = tuple[str, str]


def _run_plan(session: SparkSession, name: str, data_dir: str) -> pa.Table:
    return PLANS[name](session, data_dir).toArrow()


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[Case, Future]]:
    """Run the selected cases concurrently, since job scheduling dominates the run time at this data size."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            _run_plan,
            request.getfixturevalue(SESSION_FIXTURES[case["dataset"]]),
            case["name"],
            request.getfixturevalue(case["dataset"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("dataset", SESSION_FIXTURES)
def test_plan_matches_reference_sql(request, results, dataset, name):
    expected = run_query(
        request.getfixturevalue(dataset), get_reference_sql(PLANS[name])
    )
    assert_same_rows(results[name, dataset].result(), expected)
    if dataset == "awkward_dir":
        assert expected.num_rows, "the awkward dataset gives this plan nothing to do"


@pytest.mark.parametrize("name", sorted(PLANS.keys() - WITH_SQL))
@pytest.mark.parametrize("dataset", ["empty_dir"])
def test_plan_without_sql_returns_typed_empty_result(results, dataset, name):
    result = results[name, dataset].result()
    assert result.num_rows == 0
    assert pa.null() not in result.schema.types


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_docstring(name):
    assert PLANS[name].__doc__
