"""The chart of accounts and SQL expressions for account lookups."""

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from counterfoil.functions.expressions import look_up

# Code and name of each vertical's receivable account.
RECEIVABLE_ACCOUNTS = {
    "RENTAL": ("3004010", "Rental"),
    "Sale-B2B": ("3004020", "B2B"),
    "New Sales - D2C": ("3004030", "New Sales"),
    "New Sales - Store": ("3004030", "New Sales"),
    "Refurb Sales - D2C": ("3004040", "Refurb Sales"),
    "Refurb Sales - Store": ("3004040", "Refurb Sales"),
    "SUBSCRIPTION": ("3004080", "Subscription"),
}

# Code and name of each vertical's revenue account.
REVENUE_ACCOUNTS = {
    "RENTAL": ("1001010", "Rental"),
    "SUBSCRIPTION": ("1001020", "Subscription"),
    "New Sales - Store": ("1001030", "New Sales - Store"),
    "Refurb Sales - Store": ("1001040", "Refurb Sales - Store"),
    "New Sales - D2C": ("1001050", "New Sales - D2C"),
    "Refurb Sales - D2C": ("1001060", "Refurb Sales - D2C"),
    "Sale-B2B": ("1001150", "B2B Sales"),
}

# Output tax account codes, keyed by tax and then by rate in percent.
OUTPUT_TAX_CODES = {
    "cgst": {"2.5": "3006250", "6": "3006260", "9": "3006270", "14": "3006280"},
    "sgst": {"2.5": "3006290", "6": "3006300", "9": "3006310", "14": "3006320"},
    "igst": {"5": "3006330", "12": "3006340", "18": "3006350", "28": "3006360"},
}

UNKNOWN_CODE = "0000000"
REVENUE_PREFIX = "1001"


class Account(NamedTuple):
    """SQL expressions for an account's code and name."""

    code: str
    name: str


DEFERRED_REVENUE = Account("'4006020'", "'Deferred Revenue'")


def receivable_account(vertical: str = "vertical") -> Account:
    """Look up the trade receivables account for a vertical."""
    return _account_for_vertical(vertical, RECEIVABLE_ACCOUNTS, "Trade Receivables")


def revenue_account(vertical: str = "vertical") -> Account:
    """Look up the revenue account for a vertical."""
    return _account_for_vertical(vertical, REVENUE_ACCOUNTS, "Revenue")


def tax_code(tax: str, rate: str) -> str:
    """Look up the account code for a rate given as a fraction; null if the rate is unmapped."""
    codes = {
        str(Decimal(percent) / 100): code
        for percent, code in OUTPUT_TAX_CODES[tax].items()
    }
    return look_up(rate, codes, key_type="DECIMAL(18, 6)")


def tax_account(tax: str) -> Account:
    """Look up the output tax account for the code in the `<tax>_code` column."""
    names = {
        code: f"Output {tax.upper()} {rate}%"
        for rate, code in OUTPUT_TAX_CODES[tax].items()
    }
    return Account(f"{tax}_code", look_up(f"{tax}_code", names))


def _account_for_vertical(
    vertical: str, accounts: Mapping[str, tuple[str, str]], group: str
) -> Account:
    codes = {key: code for key, (code, _) in accounts.items()}
    names = {key: f"{group} - {name}" for key, (_, name) in accounts.items()}
    return Account(
        look_up(vertical, codes, UNKNOWN_CODE),
        look_up(vertical, names, f"{group} - Unknown"),
    )
