"""Tests that commits are atomic and exactly-once under failures, crashes and concurrent writers."""

from datetime import timedelta

import pytest

from counterfoil.plans.commit import (
    Commit,
    commit_batch,
    force_commit,
    resume_commit,
    roll_back,
    verify_commit,
)
from counterfoil.plans.cycle import run_unattended
from counterfoil.plans.log import merge_batch, rebuild_state
from counterfoil.plans.preview import (
    BatchError,
    allocate_batch_id,
    get_last_allocation,
    get_open_batch,
    preview_batch,
)
from counterfoil.sources.ledger import (
    AUDIT,
    EXCLUDED,
    OUTBOX,
    PREVIEW,
    SNAPSHOT,
    STATE,
    SUBMISSIONS,
)
from counterfoil.sources.store import ConcurrentModificationError, Store
from tests.support import (
    NOW,
    SimulatedCrash,
    collect_multiset,
    make_journal_row,
    overwrite_table,
    make_state_row,
    make_log_row,
    stopping_before,
)

BATCH_ID = "B_20260115_001"
OLD_STATE = {
    ("changed", 5, "B0001"): 1,
    ("gone", 9, "B0001"): 1,
    ("same", 1, "B0001"): 1,
}
NEW_STATE = {
    ("changed", 7, BATCH_ID): 1,
    ("new", 7, BATCH_ID): 1,
    ("same", 1, "B0001"): 1,
}


@pytest.fixture
def books(store):
    """Return a store whose next batch is balanced and has one row of each type."""
    overwrite_table(
        store,
        SNAPSHOT,
        [
            make_journal_row("same", dr=1),
            make_journal_row("changed", dr=7),
            make_journal_row("new", dr=7),
        ],
    )
    overwrite_table(
        store, STATE, [make_state_row(dr, code=code) for code, dr, _ in OLD_STATE]
    )
    return store


def reopen_store(store):
    return Store(store.spark, store.root)


def read_committed_state(store):
    """Reopen the store and return its state, log and outbox row counts, and audit statuses."""
    store = reopen_store(store)
    return (
        collect_multiset(store.read(STATE), "code_number", "cum_dr", "last_batch_id"),
        store.read(SUBMISSIONS).count(),
        store.read(OUTBOX).count(),
        [row.status for row in store.read(AUDIT).orderBy("audit_id").collect()],
    )


def test_readers_see_only_status_changes_until_commit_publishes_atomically(books):
    batch = preview_batch(books, NOW)
    assert read_committed_state(books) == (OLD_STATE, 0, 0, ["PENDING"])
    commit = Commit.begin(books, batch, NOW)
    commit.prepare_log_rows()
    assert read_committed_state(books) == (OLD_STATE, 0, 0, ["IN_PROGRESS"])
    commit.finish()
    assert commit_batch(books, NOW) is None
    assert read_committed_state(books) == (NEW_STATE, 4, 3, ["COMMITTED"])

    report = verify_commit(books)
    assert (report.state_balance.state_rows, report.state_balance.imbalance) == (3, 15)
    assert [run.batch_id for run in report.newest_runs] == [BATCH_ID]


def test_commit_uses_stored_preview_after_snapshot_changes(books):
    preview_batch(books, NOW)
    overwrite_table(books, SNAPSHOT, [])
    commit_batch(reopen_store(books), NOW)
    assert read_committed_state(books) == (NEW_STATE, 4, 3, ["COMMITTED"])


def test_new_preview_overwrites_previous_and_reports_staleness_and_excluded_rows(books):
    preview_batch(books, NOW)
    overwrite_table(
        books,
        SNAPSHOT,
        [
            make_journal_row(
                dr=1, organization_id=None, refreshed_at=NOW - timedelta(days=1)
            )
        ],
    )
    batch = preview_batch(books, NOW)
    assert collect_multiset(books.read(PREVIEW), "batch_id", "row_type") == {
        ("B_20260115_002", "REVERSAL"): 3
    }
    assert (batch.is_fresh, batch.excluded_rows) == (False, 1)
    assert collect_multiset(books.read(EXCLUDED), "missing_columns") == {
        ("organization_id",): 1
    }


@pytest.mark.parametrize("step", [1, 2, 3])
def test_commit_recovers_from_crash_at_any_step(books, step):
    preview_batch(books, NOW)
    with stopping_before(step), pytest.raises(SimulatedCrash):
        commit_batch(books, NOW)
    assert read_committed_state(books)[:3] == (OLD_STATE, 0, 0)
    reopened_store = reopen_store(books)
    committed_batch = resume_commit(reopened_store, NOW) or commit_batch(
        reopened_store, NOW
    )
    assert (committed_batch.batch_id, committed_batch.record["committed_rows"]) == (
        BATCH_ID,
        4,
    )
    assert read_committed_state(books) == (NEW_STATE, 4, 3, ["COMMITTED"])
    assert get_last_allocation(reopened_store).first().batch_id == BATCH_ID


def test_commit_fails_and_rolls_back_if_state_changed_since_preview(books):
    preview_batch(books, NOW)
    books.publish({STATE: books.write(STATE, books.read(STATE))})
    with pytest.raises(BatchError, match="state has changed"):
        commit_batch(books, NOW)
    assert read_committed_state(books) == (OLD_STATE, 0, 0, ["FAILED"])
    assert "state has changed" in books.read(AUDIT).first().error_message
    assert books.read(PREVIEW).isEmpty() and get_open_batch(books) is None

    preview_batch(books, NOW)
    assert commit_batch(books, NOW).batch_id == "B_20260115_002"


def test_rollback_preserves_special_characters_in_error_message(books):
    # Synthetic error message with quotes, escapes and placeholders that SQL could interpret.
    message = "it's ${spark.app.name}, :status, \\' and\n%s" * 100
    preview_batch(books, NOW)
    roll_back(books, NOW, message)
    assert books.read(AUDIT).first().error_message == message


def test_concurrent_commit_is_rejected_and_resume_fences_original_writer(books):
    batch = preview_batch(books, NOW)
    concurrent_store = reopen_store(books)
    first_commit = Commit.begin(books, batch, NOW)
    first_commit.prepare_log_rows()
    with pytest.raises(ConcurrentModificationError):
        commit_batch(concurrent_store, NOW)
    for operation in (commit_batch, preview_batch):
        with pytest.raises(BatchError, match="resume"):
            operation(reopen_store(books), NOW)

    resume_commit(reopen_store(books), NOW)
    with pytest.raises(ConcurrentModificationError):
        first_commit.run()
    assert read_committed_state(books) == (NEW_STATE, 4, 3, ["COMMITTED"])


def test_rolled_back_commit_does_not_affect_next_batch(books):
    aborted_commit = Commit.begin(books, preview_batch(books, NOW), NOW)
    roll_back(books, NOW, "took too long")
    preview_batch(books, NOW)
    with pytest.raises(ConcurrentModificationError):
        aborted_commit.run()
    assert read_committed_state(books) == (OLD_STATE, 0, 0, ["FAILED", "PENDING"])


def test_commit_skips_rows_already_in_log(books):
    overwrite_table(
        books,
        SUBMISSIONS,
        [make_log_row(1, "ORIGINAL", code="new", dr=999, batch_id=BATCH_ID)],
    )
    preview_batch(books, NOW)
    assert commit_batch(books, NOW).record["committed_rows"] == 3
    assert read_committed_state(books) == (NEW_STATE, 4, 3, ["COMMITTED"])


def test_correction_preserves_created_at(store):
    created_at = NOW - timedelta(days=30)
    overwrite_table(
        store,
        STATE,
        [
            make_state_row(1, created_at=created_at),
            make_state_row(2, created_at=NOW - timedelta(days=1)),
        ],
    )
    overwrite_table(
        store, SNAPSHOT, [make_journal_row(dr=4), make_journal_row("new", dr=5)]
    )
    preview_batch(store, NOW)
    commit_batch(store, NOW)
    timestamps = collect_multiset(
        store.read(STATE), "cum_dr", "created_at", "updated_at"
    )
    assert timestamps == {(4, created_at, NOW): 1, (5, NOW, NOW): 1}


def test_batch_sequence_increments_and_resets_daily(store):
    audit_row = {
        "audit_id": 1,
        "batch_id": "B_20260115_998",
        "submission_date": NOW.date(),
    }
    overwrite_table(store, AUDIT, [audit_row])
    assert get_last_allocation(store).isEmpty()
    batch_ids = [
        allocate_batch_id(reopen_store(store), NOW + timedelta(days=days))
        for days in (0, 0, 1)
    ]
    assert batch_ids == ["B_20260115_999", "B_20260115_1000", "B_20260116_001"]


def test_batch_id_allocation_considers_sequence_numbers_up_to_nine_digits(store):
    audit_row = {"audit_id": 1, "submission_date": NOW.date()}
    sequence_numbers = ("999", "1000", "1234567890")
    overwrite_table(
        store,
        AUDIT,
        [
            audit_row | {"batch_id": f"B_20260115_{number}"}
            for number in sequence_numbers
        ],
    )
    assert allocate_batch_id(store, NOW) == "B_20260115_1001"


def test_unattended_run_commits_valid_batch_then_skips_when_unchanged(books):
    assert run_unattended(books, NOW).status == "COMMITTED"
    empty_batch = run_unattended(books, NOW)
    assert empty_batch.record["error_message"] == "nothing has changed"
    assert read_committed_state(books) == (NEW_STATE, 4, 3, ["COMMITTED", "SKIPPED"])
    with pytest.raises(BatchError):
        force_commit(books, empty_batch.batch_id, NOW)


@pytest.mark.parametrize(
    "repair",
    [
        lambda store: merge_batch(store, "B0001", NOW),
        lambda store: rebuild_state(store, NOW, True),
    ],
    ids=["merge", "rebuild"],
)
def test_unattended_run_reports_all_skip_reasons(books, repair):
    overwrite_table(
        books,
        SUBMISSIONS,
        [make_log_row(1, "ORIGINAL", code=code, dr=dr) for code, dr, _ in OLD_STATE],
    )
    audit_row = {"audit_id": 1, "batch_id": "B0001", "submission_date": NOW.date()}
    overwrite_table(books, AUDIT, [audit_row | {"status": "IN_PROGRESS"}])
    overwrite_table(books, SNAPSHOT, [make_journal_row(dr=-1, refreshed_at=None)])
    reasons = [
        "the snapshot was not refreshed on the run date",
        "debits and credits differ by 16.0000",
        "negative amounts in 1 of the rows to send",
    ]
    skip_message = run_unattended(books, NOW).record["error_message"]
    assert skip_message.split("; ") == [*reasons, "the commit of B0001 never finished"]
    repair(books)
    assert run_unattended(books, NOW).record["error_message"].split("; ") == reasons


def test_skipped_batch_requires_force_commit_with_matching_id(books):
    tomorrow = NOW + timedelta(days=1)
    batch = run_unattended(books, tomorrow)
    assert read_committed_state(books) == (OLD_STATE, 0, 0, ["SKIPPED"])
    with pytest.raises(BatchError, match="force"):
        commit_batch(books, tomorrow)
    with pytest.raises(BatchError):
        force_commit(books, "B_20260116_002", tomorrow)
    forced_batch = force_commit(reopen_store(books), batch.batch_id, tomorrow)
    assert forced_batch.record["error_message"].startswith(
        "forced although the snapshot"
    )
    assert read_committed_state(books)[1:] == (4, 3, ["COMMITTED"])
