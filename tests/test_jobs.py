"""Tests that the setup, refresh, log, health check and backfill jobs are safe to rerun."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from counterfoil.plans import log, outbox, setup
from counterfoil.plans.backfill import backfill
from counterfoil.plans.cycle import refresh_and_submit
from counterfoil.plans.health import check_health
from counterfoil.plans.preview import BatchError
from counterfoil.plans.refresh import refresh_snapshot
from counterfoil.queries.definitions import load_definition
from counterfoil.sources.billing import read_billing
from counterfoil.sources.ledger import (
    ALL_TABLES,
    AUDIT,
    OUTBOX,
    SNAPSHOT,
    STATE,
    SUBMISSIONS,
)
from counterfoil.sources.store import Store
from tests.support import (
    NOW,
    SimulatedCrash,
    assert_matches_sql,
    collect_multiset,
    make_journal_row,
    overwrite_table,
    make_df,
    make_state_row,
    make_log_row,
    stopping_before,
    write_extracts,
)


def list_table_parts(store):
    store.reload()
    return [store.parts(table) for table in ALL_TABLES]


def test_setup_is_idempotent(store, sample_dir):
    def run_setup(run_time):
        setup.create_stores(store, run_time)
        setup.load_installation(store, sample_dir)
        return list_table_parts(store)

    assert run_setup(NOW) == run_setup(NOW + timedelta(days=1))


def test_invalid_row_aborts_entire_installation_load(store, tmp_path):
    extracts_dir = write_extracts(
        tmp_path / "export",
        journal_snapshot=[make_journal_row(dr=1)],
        submissions=[make_log_row(1, "ORIGINAL", vertical=None)],
    )
    with pytest.raises(Exception, match="submissions.vertical must not be null"):
        setup.load_installation(store, extracts_dir)
    assert not any(list_table_parts(store))


def test_failed_refresh_preserves_previous_snapshot(spark, store, sample_dir):
    overwrite_table(store, SNAPSHOT, [make_journal_row(dr=1)])
    billing = read_billing(spark, sample_dir)
    failing_expr = F.expr("IF(id > 1000, raise_error('unreadable'), city_id)")
    recognitions_df = billing.revenue_recognitions.withColumn("city_id", failing_expr)
    with pytest.raises(Exception, match="unreadable"):
        refresh_snapshot(
            store, replace(billing, revenue_recognitions=recognitions_df), NOW
        )
    store.reload()
    assert collect_multiset(store.read(SNAPSHOT), "dr") == {(1,): 1}


def test_second_cycle_on_unchanged_billing_submits_nothing(spark, store, sample_dir):
    setup.link_installation(store, sample_dir)
    billing = read_billing(spark, sample_dir)
    assert not refresh_and_submit(store, billing, NOW).isEmpty()
    snapshot = collect_multiset(store.read(SNAPSHOT))
    assert refresh_and_submit(store, billing, NOW).isEmpty()
    assert collect_multiset(store.read(SNAPSHOT)) == snapshot


def test_append_deduplicates_by_key_against_existing_log_only(spark, store):
    existing_row = make_log_row(1, "ORIGINAL", dr=1, store_id=None)
    overwrite_table(store, SUBMISSIONS, [existing_row])
    duplicate_key_row = make_log_row(1, "ORIGINAL", dr=2, store_id="")
    new_row = existing_row | {"correction_period": NOW.date()}
    incoming_df = make_df(spark, SUBMISSIONS, [duplicate_key_row, new_row, new_row])
    assert [log.append_rows(store, incoming_df)[1] for _ in range(2)] == [2, 0]
    assert collect_multiset(
        log.read_logged_batch(store, "B0001"), "dr", "store_id"
    ) == {(1, None): 3}


def test_upload_overwrites_only_its_own_batch(store):
    edge_case_row = make_log_row(
        1, "ORIGINAL", code="007", remarks='"é"\nline', store_id=""
    )
    other_rows = [
        make_log_row(1, "RESTATEMENT"),
        make_log_row(2, "REVERSAL", store_id=None),
    ]
    overwrite_table(store, SUBMISSIONS, [edge_case_row, *other_rows])
    for batch_id in ("B0001", "B0002", "B0001"):
        outbox.write_upload(store, batch_id)
    assert collect_multiset(
        store.read(OUTBOX), "code_number", "remarks", "store_id"
    ) == {
        ("007", '"é"\nline', ""): 1,
        ("3004010", None, None): 1,
    }


def test_merge_batch_is_idempotent(store):
    restatements = [
        make_log_row(2, "RESTATEMENT", dr=5),
        make_log_row(2, "RESTATEMENT", code="lost"),
    ]
    overwrite_table(
        store, SUBMISSIONS, [make_log_row(1, "ORIGINAL", dr=3), *restatements]
    )
    overwrite_table(store, STATE, [make_state_row(1), make_state_row(2)])
    for run_time in (NOW, NOW + timedelta(days=1)):
        log.merge_batch(store, "B0002", run_time)
    assert collect_multiset(store.read(STATE), "cum_dr", "updated_at") == {(5, NOW): 1}
    with pytest.raises(BatchError, match="later B0002"):
        log.merge_batch(store, "B0001", NOW)


@pytest.mark.parametrize(
    "batch_id, reason",
    [("B_20241028_001", "would undo"), ("B_20260150_001", "no rows")],
)
def test_merge_into_loaded_installation_rejects_stale_or_unknown_batch(
    store, sample_dir, batch_id, reason
):
    setup.load_installation(store, sample_dir)
    parts_before = list_table_parts(store)
    with pytest.raises(BatchError, match=reason):
        log.merge_batch(store, batch_id, NOW)
    assert list_table_parts(store) == parts_before
    log.merge_batch(store, "B_20260105_001", NOW)
    assert log.list_merged_batches(store) == ["B_20260105_001"]


def test_merge_orders_batches_by_date_not_id(store):
    earlier_row = make_log_row(1, "ORIGINAL", batch_id="Z")
    later_row = make_log_row(2, "ORIGINAL", dr=2, batch_id="A")
    overwrite_table(store, SUBMISSIONS, [earlier_row, later_row])
    overwrite_table(store, STATE, [make_state_row(1, last_batch_id="Z")])
    log.merge_batch(store, "A", NOW)
    assert collect_multiset(store.read(STATE), "cum_dr") == {(2,): 1}
    with pytest.raises(BatchError, match="later A"):
        log.merge_batch(store, "Z", NOW)


def test_rebuild_overwrites_existing_state_only_with_replace_flag(store):
    overwrite_table(store, SUBMISSIONS, [make_log_row(1, "ORIGINAL", dr=5)] * 2)
    overwrite_table(store, STATE, [make_state_row(1)])
    with pytest.raises(log.StateNotEmpty):
        log.rebuild_state(store, NOW)
    assert tuple(log.rebuild_state(store, NOW, replace=True)) == (1, 5, 0, 5)


def test_health_check_writes_report_without_modifying_store(spark, store, tmp_path):
    overwrite_table(
        store, SNAPSHOT, [make_journal_row(dr=1), make_journal_row(None, cr=1)]
    )
    parts_before = list_table_parts(store)
    check_results = check_health(store, NOW.date(), str(tmp_path / "report")).collect()
    assert [row.check_name for row in check_results if not row.passed] == [
        "snapshot_null_codes"
    ]
    assert (
        spark.read.parquet(str(tmp_path / "report/snapshot_null_codes"))
        .first()
        .total_cr
        == 1
    )
    assert list_table_parts(store) == parts_before


def test_backfill_produces_same_log_after_repeated_crashes(spark, store, sample_dir):
    billing = read_billing(spark, sample_dir)
    run_dates = [date(2025, 10, 6), date(2026, 1, 12)]
    # Crash every two steps: after the preview, mid-commit, after the commit, and in the second run.
    for _ in range(4):
        with stopping_before(3), pytest.raises(SimulatedCrash):
            backfill(Store(spark, store.root), billing, run_dates)
    store.reload()
    first_run, second_run = (
        backfill(store, billing, run_dates).orderBy("run_date").collect()
    )

    assert_matches_sql(
        store.read(SUBMISSIONS), sample_dir, load_definition("late_correction_run")
    )
    assert collect_multiset(store.read(AUDIT), "status") == {("COMMITTED",): 2}
    assert first_run.state_rows == first_run.original_rows > 0
    assert (
        second_run.state_rows
        == first_run.state_rows + second_run.original_rows - second_run.reversal_rows
    )
    with pytest.raises(BatchError, match="would undo"):
        backfill(store, billing, [date(2025, 1, 1)])


def test_backfill_rejects_run_dates_before_existing_batches(spark, store, sample_dir):
    setup.link_installation(store, sample_dir)
    with pytest.raises(BatchError, match="would undo"):
        backfill(store, read_billing(spark, sample_dir), [date(2025, 1, 1)])
