"""Double-entry postings. Each daily total is exploded into its legs without a shuffle."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from counterfoil.functions.accounts import (
    DEFERRED_REVENUE,
    Account,
    receivable_account,
    revenue_account,
    tax_account,
)
from counterfoil.model import TAXES
from counterfoil.operators.entities import IS_B2B
from counterfoil.operators.totals import IS_DEFERRAL
from counterfoil.rules import DEFAULT_RULES, JournalRules


class Leg(NamedTuple):
    """A journal entry line. All fields except `side` are SQL expressions over a daily total."""

    side: str
    account: Account
    amount: str
    dated: str = "recognised_date"
    posted_if: str = "true"


# Charge: the customer owes the gross amount, which is revenue plus output taxes.
CHARGE_LEGS = (
    Leg("dr", receivable_account(), "gross_total"),
    Leg("cr", revenue_account(), "taxable_total"),
    *(
        Leg("cr", tax_account(tax), f"{tax}_total", posted_if=f"{tax}_total > 0")
        for tax in TAXES
    ),
)

# Deferral: revenue is deferred on the billing date and released in the cycle's last month.
DEFERRAL_LEGS = (
    Leg("dr", revenue_account(), "deferred_total"),
    Leg("cr", DEFERRED_REVENUE, "deferred_total"),
    Leg("dr", DEFERRED_REVENUE, "deferred_total", dated="release_date"),
    Leg("cr", revenue_account(), "deferred_total", dated="release_date"),
)

IS_MIRROR = f"sub_order >= {len(CHARGE_LEGS)}"

# Columns that identify which books a posting belongs to.
POSTING_SCOPE = (
    "city_id",
    "organization_email_id",
    "store_id",
    "organization_id",
    "vertical",
    "cycle_type",
)


def build_postings(
    totals: DataFrame,
    rules: JournalRules = DEFAULT_RULES,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert daily totals into debit and credit rows.

    `row_order` is 1 for charges and 2 for deferrals. `sub_order` numbers the legs of an entry,
    followed by the mirror rows that reverse a B2B charge.
    """
    is_refund = "cycle_type = 'Credit_Note'"
    should_flip = f"({rules.flip_credit_notes} AND {is_refund})"
    should_mirror = (
        f"{rules.reverse_b2b} AND {IS_B2B} AND NOT ({is_refund} OR {IS_DEFERRAL})"
    )
    is_debit = f"leg.is_debit <> ({should_flip} OR is_mirror)"
    legs_expr = f"IF({IS_DEFERRAL}, {_legs_to_array_expr(DEFERRAL_LEGS)}, {_legs_to_array_expr(CHARGE_LEGS)})"
    return (
        totals.where(f"NOT {IS_DEFERRAL} OR deferred_total IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            *POSTING_SCOPE,
            f"posexplode({legs_expr}) AS (position, leg)",
        )
        .where("leg.is_posted")
        .selectExpr(
            "*",
            f"explode(IF({should_mirror}, array(false, true), array(false))) AS is_mirror",
        )
        .selectExpr(
            *passthrough_columns,
            *POSTING_SCOPE,
            "leg.dated AS recognised_date",
            "leg.code AS code_number",
            "leg.name AS particulars",
            f"IF({is_debit}, leg.amount, NULL) AS dr",
            f"IF({is_debit}, NULL, leg.amount) AS cr",
            f"IF({IS_DEFERRAL}, 2, 1) AS row_order",
            f"position + IF(is_mirror, {len(CHARGE_LEGS)}, 0) AS sub_order",
        )
    )


def _legs_to_array_expr(legs: Sequence[Leg]) -> str:
    structs = (f"""named_struct(
            'is_debit', {leg.side == 'dr'},
            'code', {leg.account.code},
            'name', {leg.account.name},
            'amount', {leg.amount},
            'dated', {leg.dated},
            'is_posted', {leg.posted_if}
        )""" for leg in legs)
    return f"array({', '.join(structs)})"
