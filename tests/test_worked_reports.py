"""Check reports on small synthetic datasets against hand-calculated results."""

import json
from collections import Counter
from datetime import date

import pytest

from counterfoil.queries.catalog import QUERIES
from tests.support import (
    MONDAY,
    amount,
    collect_multiset,
    make_journal_row,
    make_state_row,
    make_log_row,
    write_extracts,
)

SERVICE = "VALUE_ADDED_SERVICE"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))

# Pincode 1 has one fulfilment centre per vertical, pincode 2 has two rental centres,
# and pincode 3 has one centre with no organization.
ROUTES = [
    {
        "pincode": pincode,
        "vertical": vertical,
        "dispatch_fc_id": fc_id,
        "organization_id": org_id,
    }
    for pincode, vertical, fc_id, org_id in (
        ("1", "RENTAL", 10, "O1"),
        ("1", "SALE", 11, "O1"),
        ("1", "SUBSCRIPTION", 12, "O1"),
        ("2", "RENTAL", 20, "O2"),
        ("2", "RENTAL", 21, "O2"),
        ("3", "RENTAL", 30, None),
    )
]
ORDERS = [{"id": id_, "source": "WEB", "pincode": str(id_)} for id_ in (1, 2, 3, 4)]
ORDERS.append({"id": 5, "source": "CALL_CENTRE", "pincode": "1"})


def make_entity(
    id_,
    kind="ITEM",
    vertical="RENTAL",
    state="ACTIVE",
    parent=(None, None),
    **overrides
):
    base_fields = {"id": id_, "entity_type": kind, "vertical": vertical, "state": state}
    return base_fields | dict(zip(("parent_id", "parent_type"), parent)) | overrides


ENTITIES = [
    *(make_entity(id_, order_id=id_) for id_ in (1, 2, 3, 4)),
    make_entity(5, vertical="SALE", line_of_product="BUY_NEW", order_id=5),
    make_entity(6, vertical="SALE", line_of_product="BUY_NEW", order_id=1),
    make_entity(7, state="CANCELLED", order_id=1),
    make_entity(8, order_id=99),
    make_entity(1, "PLAN", None, order_id=1),
    make_entity(1, SERVICE, parent=(6, "ITEM")),
    make_entity(2, SERVICE, parent=(2, "ITEM")),
    make_entity(3, SERVICE, parent=(7, "ITEM")),
    make_entity(4, SERVICE, parent=(1, "ATTACHMENT")),
    make_entity(5, SERVICE, state=None, parent=(1, "ITEM")),
    make_entity(1, "PENALTY", parent=(7, "ITEM")),
    make_entity(2, "PENALTY", parent=(6, "ITEM")),
    make_entity(3, "PENALTY", parent=(1, "PLAN")),
    make_entity(4, "PENALTY", "SUBSCRIPTION", parent=(1, "PLAN")),
    make_entity(5, "PENALTY", "SALE", parent=(6, "ITEM")),
]


def make_recognition(
    id_, entity_id=1, kind="ITEM", taxable=100, total=118, igst=(0.18, 18), **overrides
):
    tax = {"breakup": {"igst": dict(zip(("rate", "amount"), igst))}}
    monetary_components = {"taxableAmount": taxable, "postTaxAmount": total, "tax": tax}
    return {
        "id": id_,
        "city_id": 1,
        "accountable_entity_id": entity_id,
        "accountable_entity_type": kind,
        "external_reference_type": "ORDER",
        "state": "RECOGNISED",
        "start_date": MONDAY,
        "end_date": MONDAY,
        "monetary_components": json.dumps(monetary_components),
    } | overrides


def make_settlement_reference(settlement_id):
    return {
        "external_reference_type": "SETTLEMENT",
        "external_reference_id": settlement_id,
    }


def make_settlement_product(
    settlement_id, entity_id=1, kind="ITEM", category="MIN_TENURE_PENALTY"
):
    product = {"product_entity_id": entity_id, "product_entity_type": kind}
    return {"settlement_id": settlement_id, "settlement_category": category} | product


def make_refund_tables(**amounts):
    billing_line = make_recognition(
        1, line_kind="OUTSTANDING_SETTLEMENT", credit_note_id=50, **amounts
    )
    return {
        "billing_lines": [billing_line],
        "credit_notes": [{"id": 50, "issue_date": MONDAY}],
    }


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, recognitions=(), **extra_tables):
        base_tables = {
            "pincode_routes": ROUTES,
            "customer_orders": ORDERS,
            "order_entities": ENTITIES,
        }
        data_dir = write_extracts(
            tmp_path / name,
            revenue_recognitions=recognitions,
            **base_tables,
            **extra_tables
        )
        return QUERIES[name](spark, data_dir)

    return run_report


def test_service_inherits_vertical_and_route_from_billable_parent(report):
    actual = collect_multiset(
        report("billable_services"), "entity_id", "vertical", "dispatch_fc_id"
    )
    assert actual == Counter(
        [(1, "New Sales - D2C", 11), (2, "RENTAL", 20), (2, "RENTAL", 21)]
    )


def test_penalty_inherits_route_from_eligible_parent_in_any_state(report):
    assert collect_multiset(
        report("billable_penalties"), "entity_id", "vertical", "dispatch_fc_id"
    ) == Counter(
        [
            (1, "RENTAL", 10),
            (2, "RENTAL", 11),
            (3, "RENTAL", None),
            (4, "SUBSCRIPTION", 12),
        ]
    )


def test_cycle_type_uses_first_matching_rule(report):
    cases = [
        (SERVICE, "SWAP", "Swap"),
        ("PENALTY", "SWAP", "Swap"),
        (SERVICE, "RETURN", "VAS"),
        (SERVICE, None, SERVICE),
        ("PENALTY", "RETURN", "MTP"),
        ("PENALTY", "SETTLEMENT", "MTP"),
        ("PENALTY", "ORDER", "Penalty"),
        ("PLAN", "PLAN_CANCELLATION", "MTP"),
        ("ITEM", "SETTLEMENT", "Normal_billing_cycle"),
        ("ITEM", None, "Normal_billing_cycle"),
    ]
    recognitions = [
        make_recognition(
            id_,
            kind=kind,
            external_reference_type=reference_type,
            external_reference_id=7,
        )
        for id_, (kind, reference_type, _) in enumerate(cases)
    ]
    products = [
        make_settlement_product(7, kind="PENALTY"),
        make_settlement_product(7, category="DAMAGE"),
        make_settlement_product(8),
    ]
    events_df = report("recognition_events", recognitions, settlement_products=products)
    assert collect_multiset(events_df, "source_id", "cycle_type") == Counter(
        enumerate(case[2] for case in cases)
    )


def test_unposted_revenue_assigns_first_matching_reason(report):
    recognitions = [
        make_recognition(1, 99, taxable=1, state="CANCELLED"),
        make_recognition(2, 99, taxable=2, start_date=None),
        make_recognition(3, 7, taxable=3),
        make_recognition(4, 5, taxable=4, city_id=None),
        make_recognition(5, 3, taxable=5, city_id=None),
        make_recognition(6, 1, taxable=6, city_id=None),
        make_recognition(7, 2, taxable=7),
        make_recognition(8, 1, taxable=None),
    ]
    assert collect_multiset(report("unposted_revenue", recognitions)) == {
        (JANUARY, "not_live", 1, 1): 1,
        (None, "before_cutoff", 1, 2): 1,
        (JANUARY, "no_entity", 1, 3): 1,
        (JANUARY, "no_vertical", 1, 4): 1,
        (JANUARY, "no_organization", 1, 5): 1,
        (JANUARY, "no_city", 1, 6): 1,
        (JANUARY, "posted", 2, 7): 1,
    }


def test_unrouted_revenue_reports_reason_per_destination(report):
    recognitions = [make_recognition(id_, id_) for id_ in (1, 3, 4, 8)] + [
        make_recognition(9, 4, start_date=MARCH)
    ]
    assert collect_multiset(report("unrouted_revenue", recognitions)) == {
        ("3", "RENTAL", "no_organization", 1, 100, MONDAY, MONDAY): 1,
        ("4", "RENTAL", "no_route", 2, 200, MONDAY, MARCH): 1,
        (None, "RENTAL", "no_pincode", 1, 100, MONDAY, MONDAY): 1,
    }


def test_event_is_unbalanced_when_gap_exceeds_one_cent(report):
    recognitions = [
        make_recognition(1),
        make_recognition(2, total=118.01),
        make_recognition(3, total=117.98),
        make_recognition(4, total=None),
    ]
    result_df = report(
        "unbalanced_events", recognitions, **make_refund_tables(total=120)
    )
    assert collect_multiset(result_df, "source_id", "computed_total", "gap") == Counter(
        [(3, 118, amount("-0.02")), (4, 118, -118), (50, 118, 2)]
    )


def test_double_counted_revenue_detects_duplicates_and_join_fanout(report):
    recognitions = [
        make_recognition(1),
        make_recognition(2, 2, taxable=None),
        *[make_recognition(3, 2, **make_settlement_reference(7))] * 2,
    ]
    result_df = report(
        "double_counted_revenue",
        recognitions,
        settlement_products=[make_settlement_product(7, 2)] * 3,
    )
    assert collect_multiset(result_df) == Counter(
        [(2, 2, 1, 2, None), (3, 12, 2, 2, 1100)]
    )


def test_deferred_revenue_rolls_forward_through_months_without_activity(report):
    # The cycle is 59.5 days (60 minus 0.5 for January). The current period covers
    # 30.5 of them, which is 610 of the 1,190 taxable amount.
    recognition = make_recognition(1, taxable=1190, start_date=JANUARY, end_date=MARCH)
    assert collect_multiset(
        report("deferred_revenue_rollforward", [recognition]).drop(
            "city_id", "vertical"
        )
    ) == {
        (JANUARY, 0, 580, 0, 580): 1,
        (FEBRUARY, 580, 0, 0, 580): 1,
        (MARCH, 580, 0, 580, 0): 1,
    }


def test_unmapped_tax_rates_include_refund_only_rates(report):
    recognitions = [
        make_recognition(1),
        make_recognition(2, igst=(0.07, 7)),
        make_recognition(3, igst=(None, 7)),
    ]
    assert collect_multiset(
        report(
            "unmapped_tax_rates", recognitions, **make_refund_tables(igst=(0.33, 33))
        )
    ) == {
        ("igst", amount("0.07"), False, 1, 7, 0): 1,
        ("igst", amount("0.07"), True, 1, 7, 0): 1,
        ("igst", amount("0.33"), False, 1, 0, 33): 1,
    }


def test_unmapped_tax_totals_match_postings_with_null_code(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rates_df = QUERIES["unmapped_tax_rates"](spark, data_dir)
    postings_df = QUERIES["journal_postings"](spark, data_dir).where(
        "code_number IS NULL"
    )
    totals = tuple(
        rates_df.selectExpr("sum(charged_total)", "sum(refunded_total)").first()
    )
    assert totals == tuple(
        postings_df.selectExpr("sum(cr)", "sum(dr)").first()
    ) and all(totals)


# One key is submitted at 100, then restated to 150 and 120. Another is submitted and reversed.
LOG = [
    make_log_row(1, "ORIGINAL", dr=100, store_id=None),
    make_log_row(1, "ORIGINAL", code="gone", cr=40),
    make_log_row(2, "RESTATEMENT", 1, dr=150, store_id=""),
    make_log_row(
        2,
        "CORRECTION_DELTA",
        1,
        dr=50,
        store_id="",
        start=MARCH,
        correction_period=MONDAY,
    ),
    make_log_row(3, "REVERSAL", 1, code="gone", dr=40, cr=0),
    make_log_row(4, "RESTATEMENT", 2, dr=120, store_id=""),
    make_log_row(
        4,
        "CORRECTION_DELTA",
        2,
        cr=30,
        store_id="",
        start=APRIL,
        correction_period=MONDAY,
    ),
]


def test_corrections_detail_reports_original_and_restated_amounts(report):
    orphan_delta = make_log_row(5, "CORRECTION_DELTA", dr=1, correction_period=MONDAY)
    result_df = report("corrections_detail", submissions=[*LOG, LOG[0], orphan_delta])
    columns = (
        "correction_batch_id",
        "original_dr",
        "delta_dr",
        "delta_cr",
        "restated_dr",
    )
    assert collect_multiset(result_df, *columns) == {
        ("B0002", 100, 50, None, 150): 2,
        ("B0004", 150, None, 30, 120): 1,
        ("B0005", None, 1, None, None): 1,
    }


def test_trial_balance_counts_delta_in_its_posting_period(report):
    assert collect_multiset(
        report("trial_balance", submissions=LOG).drop("organization_id")
    ) == {
        ("3004010", JANUARY, 0, 100, 0, 100): 1,
        ("3004010", MARCH, 100, 50, 0, 150): 1,
        ("3004010", APRIL, 150, 0, 30, 120): 1,
        ("gone", JANUARY, 0, 40, 40, 0): 1,
    }


def test_state_timeline_replays_each_batch_and_deduplicates_rows(report):
    assert collect_multiset(
        report("state_timeline", submissions=LOG * 2).drop("submission_date")
    ) == Counter(
        [
            ("B0001", 2, 100, 40),
            ("B0002", 2, 150, 40),
            ("B0003", 1, 150, 0),
            ("B0004", 1, 120, 0),
        ]
    )


def test_drift_is_reported_when_state_differs_from_latest_logged_amount(report):
    state = [
        make_state_row(150, store_id=""),
        make_state_row(0, 40, code="gone"),
        make_state_row(9, code="never logged"),
    ]
    result_df = report("state_history_drift", submissions=LOG, delta_state=state)
    assert collect_multiset(result_df, "code_number", "logged_dr", "state_dr") == {
        ("3004010", 120, 150): 1
    }


def test_latest_committed_audit_record_is_reconciled_with_log(report):
    columns = (
        "audit_id",
        "batch_id",
        "status",
        "committed_rows",
        "total_dr",
        "total_cr",
    )
    records = [
        (1, "B0001", "COMMITTED", 9, 0, 0),
        (2, "B0001", "COMMITTED", 2, 100, 40),
        (3, "B0002", "COMMITTED", 2, 200, 0),
        (4, "B0003", "COMMITTED", 5, 40, 0),
        (5, "B0004", "FAILED", 2, 0, 30),
        (6, "B0005", "COMMITTED", 1, 1, 1),
    ]
    audit_rows = [dict(zip(columns, record)) for record in records]
    result_df = report("audit_vs_log", submissions=LOG, batch_audit=audit_rows).orderBy(
        "batch_id"
    )
    expected_findings = [
        "agrees",
        "totals_differ",
        "rows_differ",
        "not_committed",
        "not_logged",
    ]
    assert [row.finding for row in result_df.collect()] == expected_findings


def test_negative_amounts_are_detected_in_snapshot_next_batch_and_sent_rows(report):
    result_df = report(
        "negative_amounts",
        journal_snapshot=[
            make_journal_row("netted", dr=-1),
            make_journal_row("netted", dr=3),
            make_journal_row("new", -2, -2),
        ],
        delta_state=[make_state_row(-4, code="gone")],
        submissions=[
            make_log_row(1, "ORIGINAL", cr="-0.0001"),
            make_log_row(1, "RESTATEMENT", dr=-9),
        ],
    )
    assert collect_multiset(
        result_df, "found_in", "batch_id", "code_number", "dr", "cr"
    ) == {
        ("snapshot", None, "netted", -1, None): 1,
        ("snapshot", None, "new", -2, -2): 1,
        ("next_batch", "B_20260112_001", "new", -2, -2): 1,
        ("next_batch", "B_20260112_001", "gone", 0, -4): 1,
        ("sent", "B0001", "3004010", None, amount("-0.0001")): 1,
    }
