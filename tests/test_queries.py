"""Test every built-in query against equivalent SQL, a brute-force reference or a property check."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from stationwise.plans import sizes
from stationwise.queries import all_queries, equivalent_sql
from tests import brute_force, open_results
from tests.compare import assert_matches_sql, assert_same_rows

# Session and data fixtures for each scenario. "crowded" disables broadcast joins and lowers
# the hot-key threshold to a few rows, which exercises the plans for very large tables.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "crowded": ("without_broadcast", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def check_query(
    name: str, spark: SparkSession, data_dir: str, needs_rows: bool
) -> None:
    result = all_queries()[name](spark, data_dir)
    if sql := equivalent_sql().get(name):
        assert_matches_sql(result, data_dir, sql)
    elif hasattr(brute_force, name):
        assert_same_rows(result, getattr(brute_force, name)(data_dir))
    else:
        getattr(open_results, name)(result, data_dir)
    assert not needs_rows or result.collect(), "an empty result proves little"


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Run a scenario's selected checks concurrently, as each mostly waits on query planning."""
    spark, data_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["outcomes"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.param == "crowded":
            patch.setattr(sizes, "ROWS_PER_GROUP", 5)
            patch.setattr(sizes, "VALUES_PER_GROUP", 5)
        scenario_args = (spark, data_dir, request.param != "empty")
        yield {
            name: pool.submit(check_query, name, *scenario_args)
            for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_queries())
def test_query(outcomes: dict[str, Future], name: str) -> None:
    outcomes[name].result()
