"""Schemas and readers for the eight billing extracts that feed the journal."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from counterfoil.session import run_concurrently
from counterfoil.sources.tables import Table

REVENUE_RECOGNITIONS = Table(
    "revenue_recognitions",
    {
        "id": "bigint",
        "city_id": "bigint",
        "accountable_entity_id": "bigint",
        "accountable_entity_type": "string",
        "external_reference_type": "string",
        "external_reference_id": "bigint",
        "state": "string",
        "start_date": "date",
        "end_date": "date",
        "recognised_at": "timestamp_ntz",
        "monetary_components": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
)

BILLING_LINES = Table(
    "billing_lines",
    {
        "id": "bigint",
        "line_kind": "string",
        "invoice_id": "bigint",
        "credit_note_id": "bigint",
        "city_id": "bigint",
        "accountable_entity_id": "bigint",
        "accountable_entity_type": "string",
        "state": "string",
        "revenue_recognition_type": "string",
        "start_date": "date",
        "monetary_components": "string",
    },
)

CREDIT_NOTES = Table(
    "credit_notes",
    {
        "id": "bigint",
        "invoice_id": "bigint",
        "issue_date": "date",
        "created_at": "timestamp_ntz",
    },
)

SETTLEMENT_PRODUCTS = Table(
    "settlement_products",
    {
        "settlement_id": "bigint",
        "vertical": "string",
        "settlement_nature": "string",
        "settlement_category": "string",
        "product_entity_type": "string",
        "product_entity_id": "bigint",
        "from_date": "date",
        "to_date": "date",
    },
)

ORDER_ENTITIES = Table(
    "order_entities",
    {
        "id": "bigint",
        "entity_type": "string",
        "vertical": "string",
        "state": "string",
        "order_id": "bigint",
        "line_of_product": "string",
        "parent_id": "bigint",
        "parent_type": "string",
    },
)

CUSTOMER_ORDERS = Table(
    "customer_orders",
    {"id": "bigint", "source": "string", "user_details": "string", "pincode": "string"},
)

PINCODE_ROUTES = Table(
    "pincode_routes",
    {
        "pincode": "string",
        "vertical": "string",
        "dispatch_fc_id": "bigint",
        "organization_id": "string",
        "store_id": "string",
        "organization_email_id": "string",
    },
)

CITIES = Table("cities", {"id": "bigint", "name": "string"})

BILLING_TABLES = (
    REVENUE_RECOGNITIONS,
    BILLING_LINES,
    CREDIT_NOTES,
    SETTLEMENT_PRODUCTS,
    ORDER_ENTITIES,
    CUSTOMER_ORDERS,
    PINCODE_ROUTES,
    CITIES,
)


@dataclass(frozen=True)
class Billing:
    """The billing tables as DataFrames. Instantiate directly to read from a catalog or database."""

    revenue_recognitions: DataFrame
    billing_lines: DataFrame
    credit_notes: DataFrame
    settlement_products: DataFrame
    order_entities: DataFrame
    customer_orders: DataFrame
    pincode_routes: DataFrame
    cities: DataFrame


def read_billing(spark: SparkSession, data_dir: str) -> Billing:
    """Read a folder of extracts under the declared schemas. Nothing is scanned yet."""
    return Billing(
        **{table.name: table.read(spark, data_dir) for table in BILLING_TABLES}
    )


def read_checked_billing(spark: SparkSession, data_dir: str) -> Billing:
    """Like `read_billing`, but fail fast on a missing column or type mismatch."""
    run_concurrently(
        spark, *(partial(table.check, spark, data_dir) for table in BILLING_TABLES)
    )
    return read_billing(spark, data_dir)
