"""Build the journal: postings aggregated by period, in the external ledger's schema."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.functions.expressions import aliased_columns
from counterfoil.functions.periods import month_label, period_end, period_start
from counterfoil.operators.events import IS_WITHDRAWN, financial_events
from counterfoil.operators.joins import join_dimension
from counterfoil.operators.partitioning import estimate_task_count
from counterfoil.operators.postings import POSTING_SCOPE, build_postings
from counterfoil.operators.totals import aggregate_daily_totals, reaggregate_totals
from counterfoil.rules import DEFAULT_RULES, JournalRules
from counterfoil.sources.billing import Billing
from counterfoil.sources.ledger import JOURNAL_COLUMNS

_JOURNAL_SORT_COLUMNS = (
    "city_name",
    "start_date",
    "cycle_type",
    "vertical",
    "row_order",
    "sub_order",
)


def build_journal(billing: Billing, rules: JournalRules = DEFAULT_RULES) -> DataFrame:
    """Build the journal for all billing since the cutoff, including `row_order` and `sub_order`."""
    return aggregate_postings(
        _with_period_bounds(build_all_postings(billing, rules), rules.period),
        billing.cities,
    )


def build_journals_by_period(
    billing: Billing, periods: Sequence[str], rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Build one journal per `period_type` in a single pass over the billing data."""
    period_exprs = [
        f"'{period}', {period_start('recognised_date', period)},"
        f" {period_end('recognised_date', period)}"
        for period in dict.fromkeys(periods)
    ]
    period_postings = build_all_postings(
        billing, rules, journals=len(period_exprs)
    ).selectExpr(
        "*",
        f"stack({len(period_exprs)}, {', '.join(period_exprs)}) AS (period_type, start_date, end_date)",
    )
    return aggregate_postings(period_postings, billing.cities, by=("period_type",))


def build_past_journals(
    billing: Billing, run_dates: Sequence[date], rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Build the journal as of the start of each `run_date` in a single pass over the billing data.

    A record is valid from the first run after its creation to the last run before its withdrawal.
    Events are aggregated per validity range, and only those totals are replicated for each run.
    Each run has its own partitions, so adding runs doesn't increase task size.
    """
    date_literals = [f"DATE '{run_date}'" for run_date in sorted(set(run_dates))]

    def count_started_runs(timestamp_column: str) -> str:
        """Return SQL for the number of runs started by the timestamp, or 0 if it is null."""
        when_clauses = [
            f"WHEN date({timestamp_column}) >= {literal} THEN {run_count}"
            for run_count, literal in enumerate(date_literals, 1)
        ]
        return f"CASE {' '.join(reversed(when_clauses))} ELSE 0 END"

    validity_columns = ("first_run", "end_run")
    first_run_expr = f"{count_started_runs('created_at')} AS first_run"
    end_run_expr = f"IF({IS_WITHDRAWN}, {count_started_runs('updated_at')}, {len(date_literals)}) AS end_run"
    recognitions = (
        billing.revenue_recognitions.where("state IS NOT NULL")
        .selectExpr("*", first_run_expr, end_run_expr)
        .withColumn("state", F.lit("RECOGNISED"))
    )
    credit_notes = billing.credit_notes.selectExpr(
        "*", first_run_expr, f"{len(date_literals)} AS end_run"
    )
    visible_billing = replace(
        billing,
        revenue_recognitions=recognitions.where("first_run < end_run"),
        credit_notes=credit_notes.where("first_run < end_run"),
    )
    run_dates_expr = (
        f"slice(array({', '.join(date_literals)}), first_run + 1, end_run - first_run)"
    )
    tasks_per_run = _estimate_tasks_per_journal(billing)
    partition_id_expr = f"(first_run + runs_on) * {tasks_per_run} + pmod(hash({', '.join(POSTING_SCOPE)}), {tasks_per_run})"
    run_totals = (
        _aggregate_billing_totals(visible_billing, rules, by=validity_columns)
        .selectExpr("*", f"posexplode({run_dates_expr}) AS (runs_on, run_date)")
        .selectExpr("*", f"{partition_id_expr} AS task")
        .repartitionById(len(date_literals) * tasks_per_run, "task")
    )
    # Grouping by `task` avoids further shuffles. Run and scope determine it, so it splits no group.
    run_key = ("run_date", "task")
    postings = build_postings(
        reaggregate_totals(run_totals, by=run_key), rules, run_key
    )
    return aggregate_postings(
        _with_period_bounds(postings, rules.period), billing.cities, by=run_key
    ).drop("task")


def build_all_postings(
    billing: Billing, rules: JournalRules = DEFAULT_RULES, journals: int = 1
) -> DataFrame:
    """Build daily postings for charges, credit notes, B2B mirror entries and deferrals.

    Totals are repartitioned by scope to avoid shuffling the many postings derived from them. The
    partition count scales with `journals`, the number of journals to be built from the result.
    """
    num_partitions = journals * _estimate_tasks_per_journal(billing)
    return build_postings(
        _aggregate_billing_totals(billing, rules).repartition(
            num_partitions, *POSTING_SCOPE
        ),
        rules,
    )


def aggregate_postings(
    postings: DataFrame, cities: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum postings per account, leg and period. A debit or credit with no postings stays null."""
    leg_columns = ("code_number", "particulars", "row_order", "sub_order")
    totals = postings.groupBy(
        *by, *POSTING_SCOPE, *leg_columns, "start_date", "end_date"
    ).agg(
        *aliased_columns(
            dr="CAST(sum(dr) AS DECIMAL(18, 2))", cr="CAST(sum(cr) AS DECIMAL(18, 2))"
        )
    )
    remarks_expr = f"concat(lower(vertical), ', ', {month_label('start_date')})"
    return (
        with_city_name(totals, cities)
        .selectExpr("*", f"{remarks_expr} AS remarks")
        .selectExpr(*by, *JOURNAL_COLUMNS, "row_order", "sub_order")
    )


def sort_journal(journal: DataFrame) -> DataFrame:
    """Sort a journal by city, period, cycle type and vertical, with each entry's legs in order."""
    sorted_journal = journal.orderBy(*map(F.asc_nulls_last, _JOURNAL_SORT_COLUMNS))
    return sorted_journal.drop("row_order", "sub_order")


def with_city_name(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `city_name`, which is null for an unknown city."""
    city_names = cities.selectExpr("id AS city_id", "name AS city_name")
    return join_dimension(df, city_names, ("city_id",))


def _aggregate_billing_totals(
    billing: Billing, rules: JournalRules, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events into daily totals: a few rows per scope and day, regardless of input size."""
    return aggregate_daily_totals(
        financial_events(billing, rules, weighted=True, carry=by), by
    )


def _estimate_tasks_per_journal(billing: Billing) -> int:
    return estimate_task_count(
        billing.revenue_recognitions, billing.billing_lines, billing.credit_notes
    )


def _with_period_bounds(postings: DataFrame, period: str) -> DataFrame:
    return postings.selectExpr(
        "*",
        f"{period_start('recognised_date', period)} AS start_date",
        f"{period_end('recognised_date', period)} AS end_date",
    )
