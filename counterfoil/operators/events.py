"""Financial events: recognitions and credit notes, classified, dated and tied to a centre."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from counterfoil.functions.expressions import aliased_columns
from counterfoil.functions.money import MONEY_COLUMNS, with_money_columns
from counterfoil.functions.periods import period_end, period_start
from counterfoil.model import ENTITY_KEY, ROUTE_COLUMNS
from counterfoil.operators.entities import classify_entities, with_routes
from counterfoil.operators.joins import skew_aware_join
from counterfoil.operators.partitioning import (
    HotKeys,
    detect_hot_keys,
    build_key_column,
)
from counterfoil.rules import DEFAULT_RULES, JournalRules
from counterfoil.session import run_concurrently
from counterfoil.sources.billing import Billing

EVENT_COLUMNS = (
    "source_kind",
    "source_id",
    "city_id",
    "vertical",
    "is_b2b",
    "cycle_type",
    "recognised_date",
    "billing_start_date",
    "billing_end_date",
    *MONEY_COLUMNS,
    *ROUTE_COLUMNS,
)

IS_WITHDRAWN = "state IN ('CANCELLED', 'INVALIDATED')"
ACCOUNTABLE_ENTITY_EXPRS = tuple(f"accountable_{name} AS {name}" for name in ENTITY_KEY)

_SETTLEMENT_KEY = ("settlement_id", *ENTITY_KEY)

# VAS is a value-added service, and MTP the charge for leaving before the minimum tenure.
_CYCLE_TYPE_EXPR = """CASE
    WHEN external_reference_type = 'SWAP' THEN 'Swap'
    WHEN entity_type = 'VALUE_ADDED_SERVICE'
        THEN IF(external_reference_type IS NULL, entity_type, 'VAS')
    WHEN external_reference_type IN ('RETURN', 'PLAN_CANCELLATION') OR exits > 0 THEN 'MTP'
    WHEN entity_type = 'PENALTY' THEN 'Penalty'
    ELSE 'Normal_billing_cycle'
END"""


@dataclass(frozen=True)
class Lookups:
    """What billing records are joined to.

    Attributes:
        entities: One row per billable entity.
        routes: The centres that serve each destination.
        exits: The settlement rows that charge for leaving early, each standing for `exits` of them.
        hot_exits: The settlements and entities that have very many of those rows.
    """

    entities: DataFrame
    routes: DataFrame
    exits: DataFrame
    hot_exits: HotKeys

    @classmethod
    def of(
        cls,
        billing: Billing,
        rules: JournalRules = DEFAULT_RULES,
        weighted: bool = False,
    ) -> "Lookups":
        """Derive the lookups from billing.

        Every matching settlement row repeats a recognition's event. If `weighted`, one row with
        that `weight` stands for the repeats, which suits totals. Otherwise all weights are 1.
        """
        products = billing.settlement_products.where(
            "settlement_category = 'MIN_TENURE_PENALTY'"
        )
        exits = products.selectExpr(
            "settlement_id",
            "product_entity_id AS entity_id",
            "product_entity_type AS entity_type",
            "1L AS exits",
        )
        if weighted:
            exits = exits.groupBy(*_SETTLEMENT_KEY).agg(
                *aliased_columns(exits="count(*)")
            )
        entities, hot_exits = run_concurrently(
            exits.sparkSession,
            lambda: classify_entities(billing, rules),
            lambda: (
                {}
                if weighted
                else detect_hot_keys(exits, build_key_column(*_SETTLEMENT_KEY))[0]
            ),
        )
        return cls(entities, billing.pincode_routes, exits, hot_exits)


def financial_events(
    billing: Billing,
    rules: JournalRules = DEFAULT_RULES,
    weighted: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """All events of both kinds, as `EVENT_COLUMNS` and `weight` (see `Lookups.of`).

    `carry` names further columns, of both the recognitions and the credit notes, to pass through.
    """
    lookups = Lookups.of(billing, rules, weighted)
    lines = billing.billing_lines
    notes = billing.credit_notes
    recognised, refunds = run_concurrently(
        lines.sparkSession,
        lambda: recognition_events(billing.revenue_recognitions, lookups, rules, carry),
        lambda: build_credit_note_events(lines, notes, lookups, rules, carry),
    )
    return recognised.unionByName(refunds)


def build_revenue_events(
    billing: Billing, rules: JournalRules = DEFAULT_RULES, weighted: bool = False
) -> DataFrame:
    """The events of `financial_events` that come from recognitions."""
    lookups = Lookups.of(billing, rules, weighted)
    return recognition_events(billing.revenue_recognitions, lookups, rules)


def filter_active_recognitions(
    recognitions: DataFrame, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """The recognitions that are in force and belong to these books."""
    return recognitions.where(
        f"NOT {IS_WITHDRAWN} AND start_date >= DATE '{rules.cutoff}'"
    )


def parse_amounts_and_join_entities(
    records: DataFrame,
    entities: DataFrame,
    hot: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Billing records with their money and their entity's columns.

    The JSON is parsed first, so that the join moves numbers. `hot` are the records' hot entities,
    if they are known already.
    """
    if hot is None:
        [hot] = detect_hot_keys(records, build_key_column(*ENTITY_KEY))
    priced = with_money_columns(records).drop("monetary_components")
    return skew_aware_join(priced, entities, ENTITY_KEY, how, hot)


def build_charges(
    recognitions: DataFrame, lookups: Lookups, rules: JournalRules
) -> DataFrame:
    """Live recognitions with their money, `cycle_type` and `weight`, joined to their entities."""
    live = filter_active_recognitions(recognitions, rules).selectExpr(
        "*",
        *ACCOUNTABLE_ENTITY_EXPRS,
        "IF(external_reference_type = 'SETTLEMENT', external_reference_id, NULL) AS settlement_id",
    )
    hot_entities, hot_settlements = detect_hot_keys(
        live, build_key_column(*ENTITY_KEY), build_key_column(*_SETTLEMENT_KEY)
    )
    billed = parse_amounts_and_join_entities(live, lookups.entities, hot_entities)
    settled = skew_aware_join(
        billed,
        lookups.exits,
        _SETTLEMENT_KEY,
        "left",
        hot_settlements,
        lookups.hot_exits,
    )
    return settled.select(
        "*", *aliased_columns(cycle_type=_CYCLE_TYPE_EXPR, weight="coalesce(exits, 1)")
    )


def recognition_events(
    recognitions: DataFrame,
    lookups: Lookups,
    rules: JournalRules = DEFAULT_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One event per live recognition, route of its entity and matching settlement row.

    A sale is booked on its start date. Rent is booked earlier if it was recognised earlier.
    """
    booked_on = (
        f"CAST(recognised_at + INTERVAL {rules.utc_offset_minutes} MINUTES AS DATE)"
    )
    return (
        with_routes(build_charges(recognitions, lookups, rules), lookups.routes)
        .selectExpr(
            "*",
            "'RECOGNITION' AS source_kind",
            "id AS source_id",
            f"""IF(
                vertical NOT IN ('RENTAL', 'SUBSCRIPTION'),
                start_date,
                least(start_date, {booked_on})
            ) AS recognised_date""",
            "start_date AS billing_start_date",
            "end_date AS billing_end_date",
        )
        .selectExpr(*EVENT_COLUMNS, "weight", *carry)
    )


def build_credit_note_events(
    billing_lines: DataFrame,
    credit_notes: DataFrame,
    lookups: Lookups,
    rules: JournalRules = DEFAULT_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One event per credit note and distinct charge that it refunds.

    A note refunds the invalidated, prepaid cycles of its invoice and the outstanding settlements
    that name it. Equal charges are merged before they meet the notes, so copies never multiply.
    """
    cutoff = f"DATE '{rules.cutoff}'"
    lines = billing_lines.where(
        f"""(line_kind = 'OUTSTANDING_SETTLEMENT' AND credit_note_id IS NOT NULL) OR (
            line_kind = 'INVOICE_CYCLE' AND state = 'INVALIDATED'
            AND revenue_recognition_type = 'DEFERRAL' AND start_date >= {cutoff}
        )"""
    ).selectExpr(
        "line_kind AS source_kind",
        "IF(line_kind = 'INVOICE_CYCLE', invoice_id, credit_note_id) AS link_id",
        "city_id",
        *ACCOUNTABLE_ENTITY_EXPRS,
        "monetary_components",
    )
    notes = credit_notes.selectExpr(
        "id AS source_id",
        "issue_date AS recognised_date",
        *carry,
        f"""stack(
            2,
            'INVOICE_CYCLE', invoice_id,
            'OUTSTANDING_SETTLEMENT', IF(issue_date >= {cutoff}, id, NULL)
        ) AS (source_kind, link_id)""",
    )
    link = ("source_kind", "link_id")
    (hot_entities, hot_lines), [hot_notes] = run_concurrently(
        lines.sparkSession,
        lambda: detect_hot_keys(
            lines, build_key_column(*ENTITY_KEY), build_key_column(*link)
        ),
        lambda: detect_hot_keys(notes, build_key_column(*link)),
    )
    refundable = (
        with_routes(
            parse_amounts_and_join_entities(lines, lookups.entities, hot_entities),
            lookups.routes,
        )
        .drop(*ENTITY_KEY, "ncemi_amount")
        .distinct()
    )
    return (
        skew_aware_join(refundable, notes, link, "inner", hot_lines, hot_notes)
        .selectExpr(
            "*",
            "'Credit_Note' AS cycle_type",
            "CAST(NULL AS DATE) AS billing_start_date",
            "CAST(NULL AS DATE) AS billing_end_date",
            "CAST(NULL AS DECIMAL(18, 2)) AS ncemi_amount",
        )
        .selectExpr(*EVENT_COLUMNS, "1L AS weight", *carry)
    )


def with_week_bounds(events: DataFrame) -> DataFrame:
    """Add the Monday and the Sunday of each event's accounting week."""
    return events.selectExpr(
        "*",
        f"{period_start('recognised_date', 'week')} AS week_start_date",
        f"{period_end('recognised_date', 'week')} AS week_end_date",
    )
