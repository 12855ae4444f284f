"""Queries that transform billing extracts into financial events and check their data quality."""

from pyspark.sql import DataFrame, SparkSession

from counterfoil.functions.accounts import tax_account, tax_code
from counterfoil.functions.money import MONEY_COLUMNS, with_money_columns
from counterfoil.functions.tax import stated_or_implied_rate
from counterfoil.model import TAXES
from counterfoil.operators import checks, entities, events, reconcile
from counterfoil.sources.billing import (
    CUSTOMER_ORDERS,
    PINCODE_ROUTES,
    REVENUE_RECOGNITIONS,
    read_billing,
    read_checked_billing,
)


def source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the extract schemas before a refresh, and count missing values per column."""
    return checks.profile_column_completeness(
        vars(read_checked_billing(spark, data_dir))
    )


def billable_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable items, attachments and plans, with their vertical, B2B flag and centre."""
    return entities.get_billable_units(read_billing(spark, data_dir))


def billable_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value-added services of billable units, with the parent unit's vertical and centre."""
    return billable_entities(spark, data_dir).where(
        "entity_type = 'VALUE_ADDED_SERVICE'"
    )


def billable_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental and subscription penalties, with the parent unit's centre."""
    return billable_entities(spark, data_dir).where("entity_type = 'PENALTY'")


def billable_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all billable rental, sale and subscription entities, one row per entity and route."""
    return entities.get_billable_entities(read_billing(spark, data_dir))


def entity_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each billable entity to its receivable and revenue accounts."""
    return entities.with_accounts(
        entities.classify_entities(read_billing(spark, data_dir))
    )


def money_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts, financing discount and tax breakdown from each recognition's money JSON."""
    recognitions = REVENUE_RECOGNITIONS.read(spark, data_dir)
    return with_money_columns(recognitions).selectExpr("id", *MONEY_COLUMNS)


def tax_rate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recognition's tax rates and accounts, deriving missing rates from amounts."""
    return (
        money_components(spark, data_dir)
        .selectExpr(
            "id", *(f"{stated_or_implied_rate(tax)} AS {tax}_rate" for tax in TAXES)
        )
        .selectExpr(
            "*", *(f"{tax_code(tax, f'{tax}_rate')} AS {tax}_code" for tax in TAXES)
        )
        .selectExpr("*", *(f"{tax_account(tax).name} AS {tax}_name" for tax in TAXES))
    )


def recognition_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert active recognitions to classified, dated financial events."""
    return events.build_revenue_events(read_billing(spark, data_dir)).drop("weight")


def credit_note_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert credit notes to financial events via invoice cycles and outstanding settlements."""
    billing = read_billing(spark, data_dir)
    events_df = events.build_credit_note_events(
        billing.billing_lines, billing.credit_notes, events.Lookups.of(billing)
    )
    return events_df.drop("weight")


def financial_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine recognitions and credit notes into one event table, with their accounting week."""
    return events.with_week_bounds(
        events.financial_events(read_billing(spark, data_dir)).drop("weight")
    )


def unposted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise billed revenue that is not posted to the ledger, by month and reason."""
    return reconcile.unposted_revenue(read_billing(spark, data_dir))


def unrouted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pincodes without a valid route, and the revenue left unposted as a result."""
    return reconcile.unrouted_revenue(read_billing(spark, data_dir))


def unmapped_tax_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charged or refunded tax rates with no mapped account, which cause null account codes."""
    billing = read_billing(spark, data_dir)
    return reconcile.unmapped_tax_rates(events.financial_events(billing, weighted=True))


def unbalanced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billing records with inconsistent totals, which unbalance the journal."""
    return reconcile.unbalanced_events(
        events.financial_events(read_billing(spark, data_dir))
    )


def double_counted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recognitions posted to the journal more than once, and the overstated revenue."""
    return reconcile.double_counted_revenue(read_billing(spark, data_dir))


def route_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pincodes with multiple routes for one vertical, and count the affected orders."""
    return checks.find_route_fanout(
        PINCODE_ROUTES.read(spark, data_dir), CUSTOMER_ORDERS.read(spark, data_dir)
    )
