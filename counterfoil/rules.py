"""Configuration for transforming billing records into journal rows."""

from dataclasses import dataclass
from datetime import date

from counterfoil.functions.periods import validate_period


@dataclass(frozen=True)
class JournalRules:
    """Accounting policy for one journal.

    Attributes:
        period: Time grain of a journal row: day, week, month, quarter or year.
        cutoff: Billing before this date belongs to the previous ledger and is excluded.
        b2b_customers: Display ids of the customers whose purchases post to the B2B accounts.
        flip_credit_notes: Swap debit and credit on credit notes, relative to the refunded charge.
        reverse_b2b: Offset B2B postings, except credit notes, with reversing entries.
        utc_offset_minutes: Offset of the ledger's time zone, in minutes ahead of UTC.
    """

    period: str = "week"
    cutoff: date = date(2024, 4, 1)
    b2b_customers: tuple[str, ...] = ("CUS-CORP-0042",)
    flip_credit_notes: bool = True
    reverse_b2b: bool = True
    utc_offset_minutes: int = 330

    def __post_init__(self) -> None:
        validate_period(self.period)
        if isinstance(self.b2b_customers, str):
            raise TypeError("b2b_customers takes a tuple of ids, not one string")


DEFAULT_RULES = JournalRules()
