"""Queries for the double-entry journal and its intermediate stages."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from counterfoil.model import ROUTE_COLUMNS
from counterfoil.operators import deferrals
from counterfoil.operators.entities import IS_B2B
from counterfoil.operators.events import financial_events, build_revenue_events
from counterfoil.operators.journal import (
    build_journal,
    build_journals_by_period,
    sort_journal,
    with_city_name,
)
from counterfoil.operators.postings import IS_MIRROR, build_postings
from counterfoil.operators.totals import (
    IS_DEFERRAL,
    LEDGER_GRAIN,
    LEDGER_TOTALS,
    aggregate_daily_totals,
)
from counterfoil.rules import DEFAULT_RULES, JournalRules
from counterfoil.sources.billing import Billing, read_billing


def journal_weekly(
    spark: SparkSession, data_dir: str, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Build the sorted journal. `rules` sets its period, cut-off date and B2B customers."""
    return sort_journal(build_journal(read_billing(spark, data_dir), rules))


def journal_by_period(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = ("day", "month", "quarter", "year"),
    rules: JournalRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the journal for each of `periods` (by default: day, month, quarter and year)."""
    return build_journals_by_period(read_billing(spark, data_dir), periods, rules).drop(
        "row_order", "sub_order"
    )


def journal_plain_sides(
    spark: SparkSession, data_dir: str, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Build the weekly journal without the credit note debit/credit swap or B2B reversals."""
    rules = replace(rules, flip_credit_notes=False, reverse_b2b=False)
    return build_journal(read_billing(spark, data_dir), rules).drop(
        "row_order", "sub_order"
    )


def ledger_aggregate(
    spark: SparkSession, data_dir: str, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate events by day, city, centre, vertical, cycle type and tax accounts."""
    billing = read_billing(spark, data_dir)
    return with_city_name(
        _compute_charge_totals(billing, rules), billing.cities
    ).selectExpr(*LEDGER_GRAIN, f"{IS_B2B} AS is_b2b", "city_name", *LEDGER_TOTALS)


def journal_postings(
    spark: SparkSession, data_dir: str, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Build daily receivable, revenue and tax postings, swapping debit/credit for credit notes."""
    billing = read_billing(spark, data_dir)
    rules = replace(rules, reverse_b2b=False)
    return _prepend_city_name(
        build_postings(_compute_charge_totals(billing, rules), rules), billing
    )


def b2b_reversal_postings(
    spark: SparkSession, data_dir: str, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Build the reversal postings that offset charges to B2B customers."""
    billing = read_billing(spark, data_dir)
    totals = aggregate_daily_totals(
        build_revenue_events(billing, rules, weighted=True).where(IS_B2B)
    )
    return _prepend_city_name(build_postings(totals, rules).where(IS_MIRROR), billing)


def deferral_split(
    spark: SparkSession, data_dir: str, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Split each billing cycle that crosses a month end into current and deferred amounts."""
    events = build_revenue_events(read_billing(spark, data_dir), rules)
    return deferrals.get_deferred_cycles(events).selectExpr(
        "source_id",
        "city_id",
        "vertical",
        "recognised_date",
        "release_date",
        *ROUTE_COLUMNS,
        "total_days",
        "base_amount",
        "current_amount",
        "deferred_amount",
    )


def deferral_postings(
    spark: SparkSession, data_dir: str, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Build the four postings that defer revenue and release it in the cycle's last month."""
    billing = read_billing(spark, data_dir)
    cycles = build_revenue_events(billing, rules, weighted=True).where(
        deferrals.CROSSES_MONTH_END
    )
    return _prepend_city_name(
        build_postings(aggregate_daily_totals(cycles).where(IS_DEFERRAL)), billing
    )


def deferred_revenue_rollforward(
    spark: SparkSession, data_dir: str, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Build a monthly roll-forward of the deferred revenue liability per city and vertical."""
    events = build_revenue_events(read_billing(spark, data_dir), rules, weighted=True)
    return deferrals.build_roll_forward(deferrals.get_deferred_cycles(events))


def _compute_charge_totals(billing: Billing, rules: JournalRules) -> DataFrame:
    events = financial_events(billing, rules, weighted=True)
    return aggregate_daily_totals(events).where(f"NOT {IS_DEFERRAL}")


def _prepend_city_name(postings: DataFrame, billing: Billing) -> DataFrame:
    return with_city_name(postings, billing.cities).selectExpr(
        "city_name", *postings.columns
    )
