"""Example-based tests for the journal posting rules."""

import json
from collections import Counter
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from counterfoil.functions.periods import PERIODS
from counterfoil.operators import partitioning
from counterfoil.operators.journal import (
    build_journal,
    build_journals_by_period,
    build_past_journals,
    sort_journal,
)
from counterfoil.queries.journal import journal_weekly
from counterfoil.rules import JournalRules
from tests.support import amount, collect_multiset, make_billing, get_executed_plan

DAY = date(2025, 3, 5)
RUN_DATES = [date(2025, month, 1) for month in (4, 7, 10)]
RENTED, SOLD = 1, 2


def make_money_json(taxable, post_tax, **taxes):
    breakup = {
        tax: {"rate": rate, "amount": tax_amount}
        for tax, (rate, tax_amount) in taxes.items()
    }
    document = {
        "taxableAmount": taxable,
        "postTaxAmount": post_tax,
        "tax": {"breakup": breakup},
    }
    return json.dumps(document)


def make_recognition(entity_id=RENTED, **overrides):
    return {
        "id": 1,
        "city_id": 1,
        "accountable_entity_id": entity_id,
        "accountable_entity_type": "ITEM",
        "state": "RECOGNISED",
        "start_date": DAY,
        "end_date": DAY,
        "monetary_components": make_money_json(
            10000, 11800, cgst=(0.09, 900), sgst=(0.09, 900)
        ),
    } | overrides


def make_billing_data(spark, *recognitions, **extra_tables):
    """Build billing data from the given records for one order with a rented and a sold item."""
    item = {"entity_type": "ITEM", "state": "ACTIVE", "order_id": 1}
    return make_billing(
        spark,
        revenue_recognitions=recognitions,
        order_entities=[
            item | {"id": RENTED, "vertical": "RENTAL"},
            item | {"id": SOLD, "vertical": "SALE", "line_of_product": "BUY_NEW"},
        ],
        customer_orders=[
            {
                "id": 1,
                "source": "WEB",
                "user_details": '{"displayId": "A+B"}',
                "pincode": "01",
            }
        ],
        pincode_routes=[
            {"pincode": "01", "vertical": vertical, "organization_id": "O1"}
            for vertical in ("RENTAL", "SALE")
        ],
        cities=[{"id": 1, "name": "Ashby"}],
        **extra_tables,
    )


def collect_journal_lines(billing, *extra_columns, **rules):
    journal_df = sort_journal(build_journal(billing, JournalRules(**rules)))
    return list(
        map(
            tuple,
            journal_df.select("code_number", "dr", "cr", *extra_columns).collect(),
        )
    )


def test_charge_debits_receivable_and_credits_revenue_and_taxes(spark):
    common_fields = (date(2025, 3, 3), date(2025, 3, 9), "rental, Mar-2025")
    assert collect_journal_lines(
        make_billing_data(spark, make_recognition()),
        "particulars",
        "start_date",
        "end_date",
        "remarks",
    ) == [
        ("3004010", 11800, None, "Trade Receivables - Rental", *common_fields),
        ("1001010", None, 10000, "Revenue - Rental", *common_fields),
        ("3006270", None, 900, "Output CGST 9%", *common_fields),
        ("3006310", None, 900, "Output SGST 9%", *common_fields),
    ]


def test_missing_tax_rate_is_derived_and_rounded_to_whole_percent(spark):
    money_json = make_money_json(
        10000, 12050, cgst=(0, 250), sgst=(0, 0), igst=("", 1800)
    )
    tax_lines = collect_journal_lines(
        make_billing_data(spark, make_recognition(monetary_components=money_json))
    )[2:]
    assert tax_lines == [(None, None, 250), ("3006350", None, 1800)]


def test_cycle_spanning_month_end_defers_and_releases_next_month_revenue(spark):
    recognition = make_recognition(
        start_date=date(2025, 3, 28),
        end_date=date(2025, 4, 27),
        monetary_components=make_money_json(6000, 6000),
    )
    deferred_amount = amount("5311.48")
    billing_date = date(2025, 3, 28)
    release_date = date(2025, 4, 1)
    assert [
        line[:4]
        for line in collect_journal_lines(
            make_billing_data(spark, recognition), "start_date", period="day"
        )
    ] == [
        ("1001010", deferred_amount, None, billing_date),
        ("4006020", None, deferred_amount, billing_date),
        ("3004010", 6000, None, billing_date),
        ("1001010", None, 6000, billing_date),
        ("4006020", deferred_amount, None, release_date),
        ("1001010", None, deferred_amount, release_date),
    ]


def test_credit_note_swaps_debit_and_credit_unless_disabled(spark):
    refunded_line = make_recognition(
        line_kind="OUTSTANDING_SETTLEMENT",
        credit_note_id=7,
        monetary_components=make_money_json(50, 50),
    )
    billing = make_billing_data(
        spark,
        billing_lines=[refunded_line, refunded_line | {"id": 2}],
        credit_notes=[{"id": 7, "issue_date": DAY}],
    )
    assert collect_journal_lines(billing) == [
        ("3004010", None, 50),
        ("1001010", 50, None),
    ]
    assert collect_journal_lines(billing, flip_credit_notes=False) == [
        ("3004010", 50, None),
        ("1001010", None, 50),
    ]


def test_b2b_customer_list_determines_accounts_and_mirror_rows(spark):
    billing = make_billing_data(
        spark, make_recognition(SOLD, monetary_components=make_money_json(50, 50))
    )
    assert collect_journal_lines(billing, b2b_customers=()) == [
        ("3004030", 50, None),
        ("1001050", None, 50),
    ]
    assert collect_journal_lines(billing, b2b_customers=("other", "A+B")) == [
        ("3004020", 50, None),
        ("1001150", None, 50),
        ("3004020", None, 50),
        ("1001150", 50, None),
    ]


def test_early_recognition_uses_ledger_timezone_and_applies_to_rentals_not_sales(spark):
    billing = make_billing_data(
        spark,
        make_recognition(id=1, recognised_at=datetime(2025, 3, 1, 18, 29)),
        make_recognition(id=2, recognised_at=datetime(2025, 3, 1, 18, 30)),
        make_recognition(SOLD, id=3, recognised_at=datetime(2025, 3, 1)),
        make_recognition(id=4, start_date=date(2025, 3, 4)),
    )
    journal_lines = collect_journal_lines(
        billing, "start_date", period="day", cutoff=DAY
    )
    debits = [(code, start_date.day) for code, dr, _, start_date in journal_lines if dr]
    assert debits == [("3004010", 1), ("3004010", 2), ("3004030", 5)]


def test_settlement_join_multiplies_duplicate_counts_without_row_explosion(spark):
    recognition = make_recognition(
        external_reference_type="SETTLEMENT", external_reference_id=5
    )
    settlement = {
        "settlement_id": 5,
        "settlement_category": "MIN_TENURE_PENALTY",
        "product_entity_id": RENTED,
        "product_entity_type": "ITEM",
    }
    billing = make_billing_data(
        spark, *[recognition] * 20_000, settlement_products=[settlement] * 50_000
    )
    assert collect_journal_lines(billing, "cycle_type")[0] == (
        "3004010",
        11800 * 10**9,
        None,
        "MTP",
    )


def test_periods_align_with_calendar_boundaries(spark):
    leap_day = date(2028, 2, 29)
    journals_df = build_journals_by_period(
        make_billing_data(spark, make_recognition(start_date=leap_day)), PERIODS
    )
    assert collect_multiset(
        journals_df.where("dr > 0"), "period_type", "start_date", "end_date"
    ) == Counter(
        [
            ("day", leap_day, leap_day),
            ("week", date(2028, 2, 28), date(2028, 3, 5)),
            ("month", date(2028, 2, 1), leap_day),
            ("quarter", date(2028, 1, 1), date(2028, 3, 31)),
            ("year", date(2028, 1, 1), date(2028, 12, 31)),
        ]
    )


def test_unknown_period_is_rejected(spark):
    with pytest.raises(ValueError, match="fortnight"):
        JournalRules(period="fortnight")
    with pytest.raises(ValueError, match="fortnight"):
        build_journals_by_period(make_billing_data(spark), ["day", "fortnight"])


def test_journal_is_sorted_by_city_date_cycle_type_and_vertical(spark, sample_dir):
    rows = journal_weekly(spark, sample_dir).collect()
    sort_columns = ("city_name", "start_date", "cycle_type", "vertical")
    sort_keys = [
        [(row[name] is None, row[name]) for name in sort_columns] for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_each_past_journal_is_aggregated_in_separate_partitions(spark):
    late_row = make_recognition(id=2, created_at=datetime(2025, 5, 1))
    cancelled_row = make_recognition(
        id=3, state="CANCELLED", updated_at=datetime(2025, 8, 1)
    )
    journals_df = build_past_journals(
        make_billing_data(spark, make_recognition(), late_row, cancelled_row), RUN_DATES
    )
    final_stage_plan = get_executed_plan(journals_df).partition("Exchange")[0]
    assert "posexplode" in final_stage_plan
    rows = journals_df.withColumn("partition", F.spark_partition_id()).collect()
    receivables = sorted(
        (row.run_date, row.dr) for row in rows if row.code_number == "3004010"
    )
    assert receivables == list(zip(RUN_DATES, (23600, 35400, 23600)))
    partition_date_pairs = {(row.partition, row.run_date) for row in rows}
    assert (
        len({partition for partition, _ in partition_date_pairs})
        == len(partition_date_pairs)
        == len(RUN_DATES)
    )


@pytest.mark.parametrize(
    ("build", "journals"),
    [
        (build_journal, 1),
        (partial(build_journals_by_period, periods=PERIODS), len(PERIODS)),
        (partial(build_past_journals, run_dates=RUN_DATES), len(RUN_DATES)),
    ],
    ids=["weekly", "by_period", "past"],
)
def test_journal_partitions_stay_small_for_large_billing_input(
    spark, monkeypatch, build, journals
):
    num_cities, legs_per_entry = 2000, 4
    billing = make_billing_data(
        spark,
        *(
            make_recognition(id=city_id, city_id=city_id)
            for city_id in range(num_cities)
        ),
    )
    original_input_bytes = partitioning._input_bytes
    monkeypatch.setattr(
        partitioning, "_input_bytes", lambda df: 1000 * original_input_bytes(df)
    )
    partition_sizes = collect_multiset(build(billing), F.spark_partition_id())
    assert partition_sizes.total() == journals * num_cities * legs_per_entry
    assert max(partition_sizes.values()) < num_cities * legs_per_entry / 8
