"""Check that every plan with an equivalent SQL query returns exactly that query's result.

Each plan runs on sample data, on empty tables, and on edge-case data with skewed keys salted and broadcasts disabled.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paymart.plans import all_plans, equivalent_sql
from tests.support import STRESS_SETTINGS, assert_matches_sql, session_settings

PLANS = all_plans()
STATEMENTS = equivalent_sql()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark):
    """Return the data folder and a completed future per selected plan. The jobs are small, so they run concurrently."""
    folder = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    plan_names = [
        case["name"] for case in selected_cases if case["outcomes"] == request.param
    ]
    settings = STRESS_SETTINGS if request.param == "awkward_dir" else {}
    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return folder, {
            name: pool.submit(lambda plan: plan(spark, folder).toArrow(), PLANS[name])
            for name in plan_names
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_equivalent_sql(outcomes, name):
    folder, futures = outcomes
    assert_matches_sql(futures[name].result(), folder, STATEMENTS[name])
