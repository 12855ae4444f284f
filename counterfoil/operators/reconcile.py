"""Reconciliation checks across billing, the submission log, the state and the audit table."""

from pyspark.sql import DataFrame

from counterfoil.functions.accounts import tax_code
from counterfoil.functions.amounts import difference, total
from counterfoil.functions.expressions import aliased_columns
from counterfoil.functions.money import REVENUE, TAX
from counterfoil.functions.tax import stated_or_implied_rate
from counterfoil.model import (
    BUSINESS_KEY,
    ENTITY_KEY,
    IS_SENT,
    SETS_AMOUNT,
    TAXES,
    BALANCE_TOLERANCE,
)
from counterfoil.operators.diff import aggregate_state_by_key
from counterfoil.operators.entities import classify_entities, with_route_counts
from counterfoil.operators.events import (
    ACCOUNTABLE_ENTITY_EXPRS,
    IS_WITHDRAWN,
    Lookups,
    build_charges,
    filter_active_recognitions,
    parse_amounts_and_join_entities,
)
from counterfoil.operators.state import get_latest_versions
from counterfoil.rules import DEFAULT_RULES, JournalRules
from counterfoil.sources.billing import Billing


def unposted_revenue(
    billing: Billing, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize all recognitions by month and outcome: posted, or the first exclusion reason."""
    recognitions = billing.revenue_recognitions.selectExpr(
        "*", *ACCOUNTABLE_ENTITY_EXPRS
    )
    entities = with_route_counts(
        classify_entities(billing, rules), billing.pincode_routes
    )
    return (
        parse_amounts_and_join_entities(recognitions, entities, how="left")
        .selectExpr(
            "trunc(start_date, 'month') AS month",
            f"""CASE
                WHEN state IS NULL OR {IS_WITHDRAWN} THEN 'not_live'
                WHEN start_date IS NULL OR start_date < DATE '{rules.cutoff}' THEN 'before_cutoff'
                WHEN routes IS NULL THEN 'no_entity'
                WHEN vertical IS NULL THEN 'no_vertical'
                WHEN NOT has_organization THEN 'no_organization'
                WHEN city_id IS NULL THEN 'no_city'
                ELSE 'posted'
            END AS outcome""",
            "taxable_amount",
        )
        .groupBy("month", "outcome")
        .agg(
            *aliased_columns(
                recognition_count="count(*)",
                taxable_total=total("taxable_amount", places=2),
            )
        )
    )


def unrouted_revenue(
    billing: Billing, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize unroutable revenue by destination and the reason the route lookup failed."""
    active_recognitions = filter_active_recognitions(
        billing.revenue_recognitions, rules
    ).selectExpr("*", *ACCOUNTABLE_ENTITY_EXPRS)
    entities = with_route_counts(
        classify_entities(billing, rules), billing.pincode_routes
    )
    unrouted_entities = entities.where("NOT has_organization").selectExpr(
        *ENTITY_KEY,
        "pincode",
        "route_vertical",
        """CASE
            WHEN pincode IS NULL THEN 'no_pincode'
            WHEN NOT has_route THEN 'no_route'
            ELSE 'no_organization'
        END AS reason""",
    )
    return (
        parse_amounts_and_join_entities(active_recognitions, unrouted_entities)
        .groupBy("pincode", "route_vertical", "reason")
        .agg(
            *aliased_columns(
                recognition_count="count(*)",
                revenue_total=total(REVENUE, places=2),
                first_billed="min(start_date)",
                last_billed="max(start_date)",
            )
        )
    )


def double_counted_revenue(
    billing: Billing, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Find recognitions posted more than once due to duplicates, or route or settlement fan-out.

    The fan-out is computed by multiplying counts, without materializing the repeated rows.
    """
    lookups = Lookups.of(billing, rules, weighted=True)
    return (
        with_route_counts(
            build_charges(billing.revenue_recognitions, lookups, rules), lookups.routes
        )
        .selectExpr("id AS source_id", "routes", "weight", f"{REVENUE} AS revenue")
        .groupBy("source_id")
        .agg(
            *aliased_columns(
                event_count="sum(routes * weight)",
                copies="count(*)",
                routes="max(routes)",
                revenue="max(CAST(revenue AS DECIMAL(18, 2)))",
            )
        )
        .where("event_count > 1")
        .selectExpr(
            "*",
            "CAST((event_count - 1) * revenue AS DECIMAL(28, 2)) AS overstated_amount",
        )
        .drop("revenue")
    )


def unbalanced_events(events: DataFrame) -> DataFrame:
    """Find events whose stated total differs from their taxable amount plus taxes."""
    return (
        events.selectExpr(
            "source_kind",
            "source_id",
            "city_id",
            "vertical",
            "cycle_type",
            "recognised_date",
            "coalesce(post_tax_amount, 0) AS stated_total",
            f"CAST(coalesce(taxable_amount, 0) + {TAX} AS DECIMAL(18, 2)) AS computed_total",
        )
        .selectExpr("*", "CAST(stated_total - computed_total AS DECIMAL(18, 2)) AS gap")
        .where(f"abs(gap) > {BALANCE_TOLERANCE}")
    )


def unmapped_tax_rates(events: DataFrame) -> DataFrame:
    """Summarize tax charged or refunded at rates with no mapped account, by tax and rate.

    `is_derived` flags a rate that was missing from billing and was inferred from the amounts.
    """
    is_refund = "cycle_type = 'Credit_Note'"
    stack_args = ", ".join(
        f"'{tax}', {tax}_used, NOT coalesce({tax}_rate <> 0, false), {tax}_amount,"
        f" {tax_code(tax, f'{tax}_used')}"
        for tax in TAXES
    )
    return (
        events.selectExpr(
            "*", *(f"{stated_or_implied_rate(tax)} AS {tax}_used" for tax in TAXES)
        )
        .selectExpr(
            "*",
            f"stack({len(TAXES)}, {stack_args}) AS (tax, rate, is_derived, amount, code)",
        )
        .where("code IS NULL AND amount > 0")
        .groupBy("tax", "rate", "is_derived")
        .agg(
            *aliased_columns(
                event_count="sum(weight)",
                charged_total=total("amount * weight", f"NOT {is_refund}", places=2),
                refunded_total=total("amount * weight", is_refund, places=2),
            )
        )
    )


def pending_totals(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Return three rows: snapshot totals, state totals, and the difference still to be sent."""
    amounts = snapshot.selectExpr("dr", "cr").unionByName(
        state.selectExpr("cum_dr", "cum_cr"), allowMissingColumns=True
    )
    exprs_by_source = {
        "Staging total": ("dr", "cr"),
        "State total (last committed)": ("cum_dr", "cum_cr"),
        "Difference (pending next batch)": ("dr - cum_dr", "cr - cum_cr"),
    }
    stack_args = ", ".join(
        f"'{source}', CAST({dr} AS DECIMAL(28, 2)), CAST({cr} AS DECIMAL(28, 2))"
        for source, (dr, cr) in exprs_by_source.items()
    )
    totals = amounts.agg(
        *aliased_columns(**{name: total(name) for name in amounts.columns})
    )
    return totals.selectExpr(
        f"stack({len(exprs_by_source)}, {stack_args}) AS (source, total_dr, total_cr)"
    )


def state_history_drift(submissions: DataFrame, state: DataFrame) -> DataFrame:
    """Find keys whose state amounts differ from their latest logged amounts."""
    latest_logged = get_latest_versions(
        submissions.where(SETS_AMOUNT), "cum_dr", "cum_cr", "city_name"
    )
    return (
        latest_logged.alias("logged")
        .join(aggregate_state_by_key(state).alias("state"), list(BUSINESS_KEY))
        .where("logged.cum_dr <> state.cum_dr OR logged.cum_cr <> state.cum_cr")
        .selectExpr(
            *BUSINESS_KEY,
            "logged.city_name",
            *(
                f"CAST({source}.cum_{side} AS DECIMAL(18, 2)) AS {source}_{side}"
                for source in ("logged", "state")
                for side in ("dr", "cr")
            ),
        )
    )


def sent_vs_state(submissions: DataFrame, state: DataFrame) -> DataFrame:
    """Find entries whose net amount sent to the ledger differs from the net amount in the state.

    A correction delta is attributed to the period it corrects, and stores only that period's start.
    """
    entry_key = (
        "code_number",
        "city_id",
        "vertical",
        "cycle_type",
        "organization_id",
        "store_id",
    )
    corrected_period = "IF(row_type = 'CORRECTION_DELTA', correction_period, NULL)"
    sent_amounts = submissions.where(IS_SENT).selectExpr(
        *entry_key,
        f"coalesce({corrected_period}, start_date) AS period_start",
        f"{difference('dr', 'cr')} AS sent",
    )
    state_amounts = state.selectExpr(
        *entry_key, "start_date AS period_start", "cum_dr - cum_cr AS held"
    )
    return (
        sent_amounts.unionByName(state_amounts, allowMissingColumns=True)
        .fillna("", "store_id")
        .groupBy(*entry_key, "period_start")
        .agg(*aliased_columns(sent_net=total("sent"), state_net=total("held")))
        .selectExpr("*", "CAST(sent_net - state_net AS DECIMAL(28, 4)) AS difference")
        .where(f"abs(difference) > {BALANCE_TOLERANCE}")
    )


def audit_vs_log(audit: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compare audited row counts and totals with the log, for each logged or committed batch.

    If a batch has multiple COMMITTED audit records, the latest one is used.
    """
    latest_record_expr = "max(struct(audit_id, committed_rows, total_dr, total_cr))"
    committed = audit.where("status = 'COMMITTED'")
    audit_totals = committed.groupBy("batch_id").agg(
        *aliased_columns(record=latest_record_expr)
    )
    log_totals = submissions.groupBy("batch_id").agg(
        *aliased_columns(
            logged_rows="count(*)",
            sent_dr=total("dr", IS_SENT),
            sent_cr=total("cr", IS_SENT),
        )
    )
    return audit_totals.join(log_totals, "batch_id", "full").selectExpr(
        "batch_id",
        """CASE
            WHEN record IS NULL THEN 'not_committed'
            WHEN logged_rows IS NULL THEN 'not_logged'
            WHEN NOT record.committed_rows <=> logged_rows THEN 'rows_differ'
            WHEN record.total_dr = sent_dr AND record.total_cr = sent_cr THEN 'agrees'
            ELSE 'totals_differ'
        END AS finding""",
        "CAST(record.committed_rows AS BIGINT) AS audited_rows",
        "logged_rows",
        "CAST(record.total_dr AS DECIMAL(28, 4)) AS audited_dr",
        "CAST(record.total_cr AS DECIMAL(28, 4)) AS audited_cr",
        "sent_dr",
        "sent_cr",
    )


def trial_balance(submissions: DataFrame) -> DataFrame:
    """Compute opening balance, movements and closing balance per organization, account and month.

    The running sum is over monthly totals, so each window partition has at most one row per month.
    """
    monthly_totals = (
        submissions.where(IS_SENT)
        .selectExpr("*", "trunc(start_date, 'month') AS month")
        .groupBy("organization_id", "code_number", "month")
        .agg(*aliased_columns(month_dr=total("dr"), month_cr=total("cr")))
    )
    running_window = "(PARTITION BY organization_id, code_number ORDER BY month)"
    return monthly_totals.selectExpr(
        "*",
        f"CAST(sum(month_dr - month_cr) OVER {running_window} AS DECIMAL(28, 4)) AS closing_balance",
    ).selectExpr(
        "organization_id",
        "code_number",
        "month",
        "CAST(closing_balance - month_dr + month_cr AS DECIMAL(28, 4)) AS opening_balance",
        "month_dr",
        "month_cr",
        "closing_balance",
    )
