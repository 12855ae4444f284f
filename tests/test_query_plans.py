"""Tests for the physical query plans used for large inputs."""

import re
from unittest.mock import patch

import pytest

from counterfoil.operators import state
from counterfoil.plans.commit import commit_batch
from counterfoil.plans.log import read_logged_batch
from counterfoil.plans.preview import preview_batch
from counterfoil.queries.catalog import QUERIES
from counterfoil.sources.ledger import SNAPSHOT, SUBMISSIONS
from tests.support import (
    NOW,
    disable_auto_broadcast,
    make_journal_row,
    overwrite_table,
    get_executed_plan,
)


def find_file_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with disable_auto_broadcast(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    "name", ["journal_weekly", "journal_by_period", "deferral_split"]
)
def test_recognitions_are_scanned_and_parsed_once_with_filter_pushdown(
    spark, sample_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    [scan] = find_file_scans(plan, "revenue_recognitions")
    assert (
        "GreaterThanOrEqual(start_date,2024-04-01)" in scan and "created_at" not in scan
    )
    assert plan.count("AS _first_try") == 1 + len(
        find_file_scans(plan, "billing_lines")
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_large_journal_broadcasts_only_routes_cities_and_hot_keys(spark, sample_dir):
    plan = get_executed_plan(QUERIES["journal_weekly"](spark, sample_dir))
    broadcast_join_keys = re.findall(r"BroadcastHashJoin \[.*\], \[([a-z_]+)", plan)
    assert set(broadcast_join_keys) == {"pincode", "city_id", "_key"}
    assert re.search(r"hashpartitioning\(entity_id#\d+L, entity_type#\d+, _salt", plan)


@pytest.mark.parametrize(
    "name", ["journal_weekly", "financial_events", "corrections_detail"]
)
def test_no_table_is_sampled_twice(spark, sample_dir, name):
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "sample", autospec=True, side_effect=dataframe_cls.sample
    ) as sample_spy:
        QUERIES[name](spark, sample_dir)
    sampled_files = [
        file for call in sample_spy.call_args_list for file in call.args[0].inputFiles()
    ]
    assert len(sampled_files) == len(set(sampled_files)) > 0


def test_snapshot_state_diff_shuffles_each_side_once(spark, sample_dir):
    plan = get_executed_plan(QUERIES["snapshot_state_diff"](spark, sample_dir))
    assert plan.count("Exchange") == 2


def test_next_batch_actions_prunes_descriptive_columns(spark, sample_dir):
    assert "remarks" not in get_executed_plan(
        QUERIES["next_batch_actions"](spark, sample_dir)
    )


def test_rebuild_from_log_shuffles_once_without_hot_keys(spark, sample_dir):
    plan = get_executed_plan(
        state.rebuild_from_log(SUBMISSIONS.read(spark, sample_dir), NOW)
    )
    assert plan.count("Exchange") == 1


def test_batch_does_not_read_earlier_batch_partitions(store):
    store.publish({SUBMISSIONS: {"B_20250101_001": "submissions/no-such-folder"}})
    overwrite_table(store, SNAPSHOT, [make_journal_row(dr=1)])
    preview_batch(store, NOW)
    assert read_logged_batch(store, commit_batch(store, NOW).batch_id).count() == 1
