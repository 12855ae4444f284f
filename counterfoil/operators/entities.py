"""Resolve billable entities to their vertical and fulfilment centre.

Items, attachments and plans are *units*: they belong to an order. Services and penalties belong to
a unit. Every entity therefore has a *host* unit (itself or its parent), so a single join to the
host units resolves all entity types across all verticals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.functions.accounts import receivable_account, revenue_account
from counterfoil.functions.expressions import look_up, aliased_columns
from counterfoil.functions.json_text import field_is_one_of
from counterfoil.model import ENTITY_KEY, ROUTE_COLUMNS
from counterfoil.operators.joins import skew_aware_join, join_dimension
from counterfoil.operators.partitioning import (
    HotKeys,
    detect_hot_keys,
    build_key_column,
)
from counterfoil.rules import DEFAULT_RULES, JournalRules
from counterfoil.sources.billing import Billing

IS_B2B = "(vertical <=> 'Sale-B2B')"

# A sale's vertical combines its product line with its order's sales channel.
SALE_LINES = {"BUY_NEW": "New Sales", "BUY_REFURBISHED": "Refurb Sales"}
SALE_CHANNELS = {
    "ANDROID": "D2C",
    "IOS": "D2C",
    "MWEB": "D2C",
    "WEB": "D2C",
    "OFFLINE_STORE": "Store",
}

_IS_UNIT = "entity_type IN ('ITEM', 'ATTACHMENT', 'PLAN')"
_HOST_KEY_EXPRS = (
    f"IF({_IS_UNIT}, id, parent_id) AS host_id",
    f"""CASE
        WHEN {_IS_UNIT} THEN entity_type
        WHEN entity_type = 'VALUE_ADDED_SERVICE' THEN parent_type
        WHEN (vertical = 'SUBSCRIPTION') = (parent_type = 'PLAN') THEN parent_type
    END AS host_type""",
)
_DESTINATION_KEY = ("pincode", "route_vertical")
_ENTITY_COLUMNS = (*ENTITY_KEY, "vertical", "is_b2b", *ROUTE_COLUMNS)


def get_billable_entities(
    billing: Billing, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per billable entity and matching route."""
    routed = with_routes(classify_entities(billing, rules), billing.pincode_routes)
    return routed.selectExpr(*_ENTITY_COLUMNS)


def get_billable_units(
    billing: Billing, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Return the units in `get_billable_entities`. Each is its own host, which saves a join."""
    hosts = _get_host_units(billing, rules).where("host_is_billable")
    units = hosts.withColumnsRenamed(
        {
            "host_id": "entity_id",
            "host_type": "entity_type",
            "host_vertical": "vertical",
        }
    )
    return with_routes(units, billing.pincode_routes).selectExpr(*_ENTITY_COLUMNS)


def classify_entities(
    billing: Billing, rules: JournalRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per billable unit, service or penalty, with its vertical and destination.

    A service is billable if its parent is, and inherits the parent's vertical. A penalty is billed
    independently and inherits only the destination: from a plan for subscriptions, and from an item
    or attachment for rentals.
    """
    active_entities = billing.order_entities.where(f"""state <> 'CANCELLED' AND (
            {_IS_UNIT}
            OR entity_type = 'VALUE_ADDED_SERVICE'
            OR (entity_type = 'PENALTY' AND vertical IN ('RENTAL', 'SUBSCRIPTION'))
        )""").selectExpr("id AS entity_id", "entity_type", "vertical", *_HOST_KEY_EXPRS)
    hot_host_keys, hot_order_keys = detect_hot_keys(
        billing.order_entities,
        build_key_column(*_HOST_KEY_EXPRS),
        build_key_column("order_id", where=_IS_UNIT),
    )
    hosts = _get_host_units(billing, rules, hot_order_keys)
    return (
        skew_aware_join(
            active_entities, hosts, ("host_id", "host_type"), "left", hot_host_keys
        )
        .where("entity_type = 'PENALTY' OR host_is_billable")
        .selectExpr(
            *ENTITY_KEY,
            "IF(entity_type = 'PENALTY', vertical, host_vertical) AS vertical",
            *_DESTINATION_KEY,
        )
    )


def with_routes(entities: DataFrame, pincode_routes: DataFrame) -> DataFrame:
    """Left-join each row to every route to its destination. Unmatched rows get a null centre.

    A centre without an organization is unknown to the ledger, so its store and email are nulled.
    """
    routes = pincode_routes.selectExpr(
        "pincode",
        "vertical AS route_vertical",
        "dispatch_fc_id",
        "organization_id",
        "IF(organization_id IS NULL, NULL, store_id) AS store_id",
        "IF(organization_id IS NULL, NULL, organization_email_id) AS organization_email_id",
    )
    routed = join_dimension(entities, routes, _DESTINATION_KEY)
    return routed.drop(*_DESTINATION_KEY).selectExpr("*", f"{IS_B2B} AS is_b2b")


def with_route_counts(entities: DataFrame, pincode_routes: DataFrame) -> DataFrame:
    """Add route coverage flags and `routes`, each row's join fan-out in `with_routes`."""
    route_counts = pincode_routes.groupBy(
        "pincode", F.expr("vertical AS route_vertical")
    ).agg(*aliased_columns(routes="count(*)", organizations="count(organization_id)"))
    return join_dimension(entities, route_counts, _DESTINATION_KEY).selectExpr(
        *entities.columns,
        "routes IS NOT NULL AS has_route",
        "coalesce(routes, 1) AS routes",
        "coalesce(organizations, 0) > 0 AS has_organization",
    )


def with_accounts(entities: DataFrame) -> DataFrame:
    """Map each entity to its receivable and revenue accounts based on its vertical."""
    receivable = receivable_account()
    revenue = revenue_account()
    return entities.select(
        *ENTITY_KEY,
        "vertical",
        *aliased_columns(
            receivable_code=receivable.code,
            receivable_name=receivable.name,
            revenue_code=revenue.code,
            revenue_name=revenue.name,
        ),
    )


def _get_host_units(
    billing: Billing, rules: JournalRules, hot_order_keys: HotKeys | None = None
) -> DataFrame:
    """Return units in any state, since cancelled units are still needed to route penalties."""
    orders = billing.customer_orders.select(
        "pincode",
        *aliased_columns(
            order_id="id", has_order="true", channel=look_up("source", SALE_CHANNELS)
        ),
        field_is_one_of("user_details", "displayId", rules.b2b_customers).alias(
            "is_business"
        ),
    )
    units = billing.order_entities.where(_IS_UNIT).selectExpr(
        "id AS host_id",
        "entity_type AS host_type",
        "order_id",
        "state <> 'CANCELLED' AS is_live",
        "IF(entity_type = 'PLAN', 'SUBSCRIPTION', vertical) AS route_vertical",
        f"{look_up('line_of_product', SALE_LINES)} AS sale_line",
    )
    return skew_aware_join(
        units, orders, ("order_id",), "left", hot_order_keys
    ).selectExpr(
        "host_id",
        "host_type",
        *_DESTINATION_KEY,
        """is_live AND (
            host_type = 'PLAN'
            OR route_vertical = 'RENTAL'
            OR (route_vertical = 'SALE' AND has_order AND sale_line IS NOT NULL)
        ) AS host_is_billable""",
        """CASE
            WHEN route_vertical <> 'SALE' THEN route_vertical
            WHEN is_business THEN 'Sale-B2B'
            ELSE concat(sale_line, ' - ', channel)
        END AS host_vertical""",
    )
