"""Build batch rows from changed keys."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.functions.amounts import (
    IS_BALANCED,
    count_row_type,
    difference,
    first_positive,
    debit_credit_totals,
)
from counterfoil.functions.expressions import aliased_columns
from counterfoil.model import BUSINESS_KEY, DESCRIPTION_COLUMNS, IS_SENT
from counterfoil.operators.diff import CR_CHANGE, DR_CHANGE
from counterfoil.sources.ledger import PREVIEW

_NET_CHANGE = f"({DR_CHANGE} - {CR_CHANGE})"

# Debit and credit expressions for a correction, by rule. `per_side` posts an increase to the same
# side and a decrease to the opposite side; if both map to one side, only the increase is sent.
# `net` sends a single amount that always equals the net change.
DELTA_RULES = {
    "per_side": (
        first_positive(DR_CHANGE, f"-{CR_CHANGE}"),
        first_positive(CR_CHANGE, f"-{DR_CHANGE}"),
    ),
    "net": (first_positive(_NET_CHANGE), first_positive(f"-{_NET_CHANGE}")),
}
DEFAULT_DELTA_RULE = "per_side"

_LISTING_ORDER = ("ORIGINAL", "REVERSAL", "CORRECTION_DELTA", "RESTATEMENT")


@dataclass(frozen=True)
class BatchHeader:
    """Metadata shared by all rows of a batch, and the posting period for its corrections."""

    batch_id: str
    submission_date: date
    cycle_start: date | None
    cycle_end: date | None
    delta_start: date
    delta_end: date


def expand_changes(
    changes: DataFrame, delta_rule: str = DEFAULT_DELTA_RULE
) -> DataFrame:
    """Expand each changed key into one or two batch rows, keeping the key's original period."""
    if delta_rule not in DELTA_RULES:
        raise ValueError(
            f"unknown delta rule {delta_rule!r}; choose {' or '.join(DELTA_RULES)}"
        )
    delta_dr, delta_cr = DELTA_RULES[delta_rule]

    def amount_expr(current: str, reversal: str, delta: str) -> str:
        return f"""CASE row_type
            WHEN 'REVERSAL' THEN {reversal} WHEN 'CORRECTION_DELTA' THEN {delta} ELSE {current}
        END"""

    return changes.selectExpr(
        "*",
        """explode(CASE action
            WHEN 'ORIGINAL' THEN array('ORIGINAL')
            WHEN 'REVERSAL_ONLY' THEN array('REVERSAL')
            WHEN 'CORRECTION' THEN array('RESTATEMENT', 'CORRECTION_DELTA')
        END) AS row_type""",
    ).selectExpr(
        *BUSINESS_KEY,
        *DESCRIPTION_COLUMNS,
        "row_type",
        f"{amount_expr('cur_dr', 'old_cr', delta_dr)} AS dr",
        f"{amount_expr('cur_cr', 'old_dr', delta_cr)} AS cr",
        "last_batch_id AS reference_batch_id",
        "first_created_at",
    )


def summarize_batch(expanded: DataFrame, run_date: date) -> DataFrame:
    """Return one row with the periods, counts and sent totals of a batch.

    Closed periods aren't reopened: corrections are posted to the latest period among the batch's
    ORIGINAL rows, or to the run date if there are none.
    """

    def latest_original_date_expr(date_col: str) -> str:
        return f"coalesce(max(IF(row_type = 'ORIGINAL', {date_col}, NULL)), DATE '{run_date}')"

    return expanded.agg(
        *aliased_columns(
            cycle_start="min(start_date)",
            cycle_end="max(start_date)",
            delta_start=latest_original_date_expr("start_date"),
            delta_end=latest_original_date_expr("end_date"),
            preview_rows=f"count_if({IS_SENT})",
            original_rows=count_row_type("ORIGINAL"),
            reversal_rows=count_row_type("REVERSAL"),
            restatement_rows=count_row_type("RESTATEMENT"),
            correction_delta_rows=count_row_type("CORRECTION_DELTA"),
            **debit_credit_totals(where=IS_SENT),
        )
    ).selectExpr("*", f"{IS_BALANCED} AS is_balanced")


def apply_batch_header(expanded: DataFrame, header: BatchHeader) -> DataFrame:
    """Add the header to expanded rows, and move the deltas to their posting period."""
    is_delta = F.expr("row_type = 'CORRECTION_DELTA'")
    start = F.col("start_date")
    end = F.col("end_date")
    with_header = expanded.withColumns(
        {
            "correction_period": F.when(is_delta, start),
            "start_date": F.when(is_delta, header.delta_start).otherwise(start),
            "end_date": F.when(is_delta, header.delta_end).otherwise(end),
            "batch_id": F.lit(header.batch_id),
            "submission_date": F.lit(header.submission_date),
            "cycle_start": F.lit(header.cycle_start),
            "cycle_end": F.lit(header.cycle_end),
        }
    )
    return with_header.selectExpr(*PREVIEW.columns)


def sort_for_listing(df: DataFrame) -> DataFrame:
    """Sort a batch for display: originals, reversals, deltas, then the unsent restatements."""
    rank = F.expr(f"array_position(array{_LISTING_ORDER}, row_type)")
    sort_cols = ("city_name", "start_date", "cycle_type", "vertical", "code_number")
    return df.orderBy(rank, *map(F.asc_nulls_last, sort_cols))


def control_totals(df: DataFrame, by: str = "row_type", places: int = 4) -> DataFrame:
    """Return the count and totals of the rows sent to the ledger, grouped by the `by` column."""
    return (
        df.where(IS_SENT)
        .groupBy(by)
        .agg(
            *aliased_columns(row_count="count(*)", **debit_credit_totals(places=places))
        )
    )


def net_corrections(changes: DataFrame) -> DataFrame:
    """Compute corrections under both delta rules and flag where `per_side` misstates the change."""
    (net_dr, net_cr), (sent_dr, sent_cr) = DELTA_RULES["net"], DELTA_RULES["per_side"]
    amount_cols = aliased_columns(
        net_dr=net_dr, net_cr=net_cr, sent_dr=sent_dr, sent_cr=sent_cr
    )
    is_misstated = (
        f"{difference('sent_dr', 'sent_cr')} <> {difference('net_dr', 'net_cr')}"
    )
    return (
        changes.where("action = 'CORRECTION'")
        .select(*BUSINESS_KEY, *amount_cols)
        .selectExpr("*", f"{is_misstated} AS misstated")
    )
