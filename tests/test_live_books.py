"""Tests for reports, views and the outbox on a live store."""

from datetime import timedelta

import pytest

from counterfoil.plans import outbox
from counterfoil.plans.commit import commit_batch
from counterfoil.plans.preview import BatchError, preview_batch
from counterfoil.plans.setup import load_installation, publish_views
from counterfoil.queries.reports import REPORTS, UnsuitableQuery, run_report
from counterfoil.queries.runs import live_store_reports
from counterfoil.queries.trial import RUN_TIME
from counterfoil.sources.ledger import OUTBOX, SNAPSHOT, SUBMISSIONS
from counterfoil.sources.store import ConcurrentModificationError, Store
from tests.support import (
    NOW,
    SimulatedCrash,
    collect_multiset,
    make_journal_row,
    overwrite_table,
    make_df,
    make_state_row,
    make_log_row,
    stopping_before,
    write_extracts,
)


def test_views_and_reports_reflect_commit_from_another_job(spark, store, tmp_path):
    overwrite_table(store, SNAPSHOT, [make_journal_row(dr=5)])
    publish_views(store)
    assert spark.table("pending_changes").count() == 1

    writer_store = Store(spark, store.root)
    preview_batch(writer_store, NOW)
    batch_id = commit_batch(writer_store, NOW).batch_id
    assert spark.sql("SELECT * FROM pending_changes").isEmpty()
    assert collect_multiset(spark.table("batch_summary"), "batch_id", "total_dr") == {
        (batch_id, 5): 1
    }
    run_report(store, "batch_detail", out=str(tmp_path / "detail"), batch_id=batch_id)
    assert collect_multiset(spark.read.parquet(str(tmp_path / "detail")), "dr") == {
        (5,): 1
    }
    assert run_report(store, "period_totals", since=NOW.date()).isEmpty()


def test_all_reports_run_on_store_without_publishing(store, sample_dir):
    load_installation(store, sample_dir)
    with stopping_before(1):
        for name in REPORTS:
            run_report(store, name).first()
    with pytest.raises(UnsuitableQuery, match="takes batch_id, not since"):
        run_report(store, "batch_detail", since=NOW.date())
    with pytest.raises(UnsuitableQuery, match="folder of extracts"):
        run_report(store, "batch_commit")


def test_control_totals_before_and_after_commit(spark, tmp_path):
    snapshot_rows = [
        make_journal_row(code, dr, refreshed_at=RUN_TIME)
        for code, dr in (("raised", 7), ("new", 20))
    ]
    submitted_debits = (("raised", 5), ("gone", 100))
    extracts_dir = write_extracts(
        tmp_path,
        journal_snapshot=snapshot_rows,
        delta_state=[make_state_row(dr, code=code) for code, dr in submitted_debits],
        submissions=[
            make_log_row(1, "ORIGINAL", code=code, dr=dr)
            for code, dr in submitted_debits
        ],
    )
    expected = {
        "batch_summary": [(1, 105), (2, 134)],
        "corrections_detail": [(0, 0), (1, 7)],
        "reversals_history": [(0, 0), (1, 0)],
        "period_totals": [(1, 105), (1, 132)],
        "pending_changes": [(3, -78), (0, 0)],
        "outbound_entries": [(2, 105), (5, 127)],
        "trial_balance": [(2, 105), (3, 27)],
        "sent_vs_state": [(0, 0), (0, 0)],
        "pending_totals": [(3, -78), (3, 0)],
        "batch_detail": [(0, 0), (4, 29)],
        "snapshot_freshness": [(1, 1), (1, 0)],
    }
    assert collect_multiset(live_store_reports(spark, extracts_dir)) == {
        (stage, name, *totals): 1
        for name, stage_totals in expected.items()
        for stage, totals in zip(("before", "after"), stage_totals)
    }


def test_sent_batch_is_removed_from_outbox_atomically_and_never_requeued(spark, store):
    special_chars_id = "a/b=%é "
    rows = [make_log_row(1, "ORIGINAL", dr=2)] * 2 + [
        make_log_row(2, "RESTATEMENT", dr=9)
    ]
    rows += [
        make_log_row(3, "REVERSAL", cr=3, batch_id=batch_id)
        for batch_id in (special_chars_id, "")
    ]
    log_df = make_df(spark, SUBMISSIONS, rows)
    stale_store = Store(spark, store.root)
    assert outbox.queue_rows(store, log_df) == ["", "B0001", special_chars_id]

    with pytest.raises(BatchError, match="B0002"):
        outbox.mark_sent(store, ["B0001", "B0002"], NOW)
    with stopping_before(1), pytest.raises(SimulatedCrash):
        outbox.mark_sent(store, ["B0001"], NOW)
    assert Store(spark, store.root).read(OUTBOX).count() == 4

    tomorrow = NOW + timedelta(days=1)
    outbox.mark_sent(store, ["B0001"], NOW)
    outbox.mark_sent(store, ["B0001", special_chars_id], tomorrow)
    assert outbox.queue_rows(store, log_df) == []
    with pytest.raises(ConcurrentModificationError):
        outbox.queue_rows(stale_store, log_df)
    with pytest.raises(BatchError, match="sent already"):
        outbox.write_upload(store, "B0001")
    assert collect_multiset(outbox.get_upload_status(store)) == {
        ("B0001", "SENT", NOW, 2, 4, 0, 0): 1,
        (special_chars_id, "SENT", tomorrow, 1, 0, 3, 0): 1,
        ("", "QUEUED", None, 1, 0, 3, 1): 1,
    }
