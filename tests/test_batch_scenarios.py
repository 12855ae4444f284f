"""Scenario tests for the entries that successive batches submit as a store's snapshot changes."""

from collections import Counter
from datetime import date, timedelta

import pytest

from counterfoil.model import BUSINESS_KEY
from counterfoil.operators import diff, reconcile, state
from counterfoil.plans.commit import commit_batch
from counterfoil.plans.log import read_logged_batch
from counterfoil.plans.preview import preview_batch
from counterfoil.sources.ledger import SNAPSHOT, STATE, SUBMISSIONS
from tests.support import (
    MONDAY,
    NOW,
    amount,
    collect_multiset,
    make_journal_row,
    overwrite_table,
)

PRIOR_PERIOD_START = date(2024, 10, 7)


def commit_snapshot(store, snapshot_rows, **options):
    """Overwrite the snapshot, commit the resulting batch and return its logged rows."""
    overwrite_table(store, SNAPSHOT, snapshot_rows)
    batch = preview_batch(store, NOW, **options)
    commit_batch(store, NOW)
    return read_logged_batch(store, batch.batch_id)


def get_amounts_by_account(df, row_type):
    matching_rows = df.where(df.row_type == row_type).collect()
    assert len({row.code_number for row in matching_rows}) == len(matching_rows)
    return {row.code_number: (row.dr, row.cr) for row in matching_rows}


def make_rent_entries(gross, revenue, **overrides):
    return [
        make_journal_row("3004010", dr=gross, **overrides),
        make_journal_row("1001010", cr=revenue, **overrides),
    ]


def make_taxed_rent_entries(revenue, **overrides):
    tax = revenue * 9 // 100
    tax_entries = [
        make_journal_row(code, cr=tax, **overrides) for code in ("3006270", "3006310")
    ]
    return make_rent_entries(revenue + 2 * tax, revenue, **overrides) + tax_entries


def assert_stores_consistent(store):
    log_df = store.read(SUBMISSIONS)
    state_df = store.read(STATE)
    columns = (*BUSINESS_KEY, "cum_dr", "cum_cr", "last_batch_id")
    assert collect_multiset(
        state.rebuild_from_log(log_df, NOW), *columns
    ) == collect_multiset(state_df, *columns)
    assert diff.get_changed_keys(store.read(SNAPSHOT), state_df).isEmpty()
    assert reconcile.sent_vs_state(log_df, state_df).isEmpty()


def test_initial_load_no_op_correction_reversal_and_reinsert(store):
    subscription_fields = {"city_id": 20, "vertical": "SUBSCRIPTION"}
    subscriptions = [
        make_journal_row("3004080", dr=5000, **subscription_fields),
        make_journal_row("1001020", cr=4237.29, **subscription_fields),
    ]

    initial_df = commit_snapshot(
        store, make_rent_entries(10000, 8474.58) + subscriptions
    )
    header_columns = (
        "row_type",
        "batch_id",
        "cycle_start",
        "cycle_end",
        "reference_batch_id",
    )
    assert collect_multiset(initial_df, *header_columns) == {
        ("ORIGINAL", "B_20260115_001", MONDAY, MONDAY, None): 4
    }

    assert commit_snapshot(
        store, make_rent_entries(10000, 8474.58, remarks="reworded") + subscriptions
    ).isEmpty()

    correction_df = commit_snapshot(
        store, make_rent_entries(10500, 8898.31) + subscriptions
    )
    expected_restatements = {
        "3004010": (10500, None),
        "1001010": (None, amount("8898.31")),
    }
    expected_deltas = {"3004010": (500, None), "1001010": (None, amount("423.73"))}
    assert get_amounts_by_account(correction_df, "RESTATEMENT") == expected_restatements
    assert get_amounts_by_account(correction_df, "CORRECTION_DELTA") == expected_deltas
    assert collect_multiset(
        correction_df, "start_date", "correction_period", "reference_batch_id"
    ) == {
        (MONDAY, None, "B_20260115_001"): 2,
        (NOW.date(), MONDAY, "B_20260115_001"): 2,
    }

    reversal_df = commit_snapshot(store, make_rent_entries(10500, 8898.31))
    assert get_amounts_by_account(reversal_df, "REVERSAL") == {
        "3004080": (0, 5000),
        "1001020": (amount("4237.29"), 0),
    }

    reinserted_df = commit_snapshot(
        store, make_rent_entries(10500, 8898.31) + subscriptions
    )
    assert collect_multiset(reinserted_df, "row_type", "reference_batch_id") == {
        ("ORIGINAL", None): 2
    }
    assert_stores_consistent(store)


def test_prior_period_correction_posts_to_latest_new_period(store):
    commit_snapshot(store, make_rent_entries(3000, 2542.37, start=PRIOR_PERIOD_START))
    correction_df = commit_snapshot(
        store,
        make_rent_entries(3200, 2711.86, start=PRIOR_PERIOD_START)
        + make_rent_entries(1, 1),
    )
    expected_deltas = {"3004010": (200, None), "1001010": (None, amount("169.49"))}
    assert get_amounts_by_account(correction_df, "CORRECTION_DELTA") == expected_deltas
    date_columns = (
        "start_date",
        "end_date",
        "correction_period",
        "cycle_start",
        "cycle_end",
    )
    assert collect_multiset(
        correction_df.where("row_type = 'CORRECTION_DELTA'"), *date_columns
    ) == {
        (
            MONDAY,
            MONDAY + timedelta(days=6),
            PRIOR_PERIOD_START,
            PRIOR_PERIOD_START,
            MONDAY,
        ): 2
    }


def test_decrease_posts_to_opposite_side_and_increase_to_same_side(store):
    commit_snapshot(store, make_taxed_rent_entries(5000))
    decrease_deltas = get_amounts_by_account(
        commit_snapshot(store, make_taxed_rent_entries(4000)), "CORRECTION_DELTA"
    )
    assert decrease_deltas == {
        "3004010": (None, 1180),
        "1001010": (1000, None),
        "3006270": (90, None),
        "3006310": (90, None),
    }
    increase_deltas = get_amounts_by_account(
        commit_snapshot(store, make_taxed_rent_entries(5000)), "CORRECTION_DELTA"
    )
    assert increase_deltas == {
        code: (cr, dr) for code, (dr, cr) in decrease_deltas.items()
    }
    assert_stores_consistent(store)


def test_cycle_types_verticals_taxes_and_deferral_legs_have_distinct_keys(store):
    cycle_types = ("Normal_billing_cycle", "Swap", "VAS", "MTP", "Penalty")
    sales_verticals = [
        f"{product_line} Sales - {channel}"
        for product_line in ("New", "Refurb")
        for channel in ("D2C", "Store")
    ]
    verticals = ("SUBSCRIPTION", "Sale-B2B", *sales_verticals)
    credit_note_entries = make_taxed_rent_entries(100, cycle_type="Credit_Note")
    deferral_fields = {"cycle_type": "Deferral"}
    recognition_fields = deferral_fields | {"start": MONDAY + timedelta(days=7)}
    snapshot_rows = [
        *(
            row
            for cycle_type in cycle_types
            for row in make_taxed_rent_entries(10000, cycle_type=cycle_type)
        ),
        *(row | {"dr": row["cr"], "cr": row["dr"]} for row in credit_note_entries),
        *(row for name in verticals for row in make_rent_entries(7, 7, vertical=name)),
        *make_rent_entries(11800, 10000, city_id=60),
        make_journal_row("3006350", cr=1800, city_id=60),
        make_journal_row("1001010", dr=3737.70, **deferral_fields),
        make_journal_row("4006020", cr=3737.70, **deferral_fields),
        make_journal_row("4006020", dr=3737.70, **recognition_fields),
        make_journal_row("1001010", cr=3737.70, **recognition_fields),
    ]
    submitted_df = commit_snapshot(store, snapshot_rows)
    columns = (*BUSINESS_KEY, "dr", "cr")
    assert collect_multiset(submitted_df, *columns) == Counter(
        tuple(row[name] for name in columns) for row in snapshot_rows
    )
    entry_totals_df = submitted_df.groupBy(
        "city_id", "vertical", "cycle_type", "start_date"
    ).sum("dr", "cr")
    assert all(row["sum(dr)"] == row["sum(cr)"] for row in entry_totals_df.collect())


def test_aggregates_rows_by_key_and_normalizes_missing_store_id(store):
    same_key_rows = [
        make_journal_row(dr=5, store_id=None),
        make_journal_row(cr=5, store_id=""),
    ]
    submitted_df = commit_snapshot(
        store, [*same_key_rows, make_journal_row(dr=1, city_id=None)]
    )
    assert collect_multiset(submitted_df, "store_id", "dr", "cr") == {("", 5, 5): 1}
    assert_stores_consistent(store)


@pytest.mark.parametrize(("delta_rule", "credit"), [("per_side", 100), ("net", 200)])
def test_debit_to_credit_change_follows_delta_rule(store, delta_rule, credit):
    commit_snapshot(store, [make_journal_row(dr=100)])
    correction_df = commit_snapshot(
        store, [make_journal_row(cr=100)], delta_rule=delta_rule
    )
    assert get_amounts_by_account(correction_df, "CORRECTION_DELTA") == {
        "3004010": (None, credit)
    }
