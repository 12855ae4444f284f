"""Check that every query expressible in SQL returns the same rows as its SQL definition.

The hostile dataset runs with auto-broadcast disabled to exercise the plans used for large inputs.
The sample and empty datasets run with the default plans.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from counterfoil.queries.catalog import QUERIES
from counterfoil.queries.definitions import load_definition
from tests.support import disable_auto_broadcast, assert_matches_sql, write_extracts

# Queries with no SQL equivalent, mapped to their expected row count on empty tables.
QUERIES_WITHOUT_SQL = {
    "approx_billed_entities": 0,
    "approx_correction_quantiles": 0,
    "batch_auto_run": 1,
    "batch_force_commit": 1,
    "correction_risk": 0,
    "live_store_reports": 22,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def comparisons(request, spark):
    """Compare the selected queries with SQL on one dataset and return completed futures by name.

    Planning dominates small queries, so they run concurrently; streaming queries run serially.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        test.callspec.params
        for test in request.session.items
        if hasattr(test, "callspec")
    ]
    query_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare_with_sql(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_definition(name)
        )

    conf_context = (
        disable_auto_broadcast(spark) if request.param == "hostile" else nullcontext()
    )
    with conf_context, ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(
        1
    ) as stream_pool:
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                compare_with_sql, name
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_hostile_and_empty_tables(
    spark, hostile_dir, empty_dir, name
):
    assert QUERIES[name](spark, hostile_dir).collect()
    assert len(QUERIES[name](spark, empty_dir).collect()) == QUERIES_WITHOUT_SQL[name]
