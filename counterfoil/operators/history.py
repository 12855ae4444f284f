"""Queries and summaries over the submission log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.functions.amounts import count_row_type, debit_credit_totals, total
from counterfoil.functions.expressions import aliased_columns
from counterfoil.model import (
    IS_SENT,
    LOG_IDENTITY,
    REQUIRED_KEY,
    SETS_AMOUNT,
    BALANCE_TOLERANCE,
)
from counterfoil.operators.joins import skew_aware_join
from counterfoil.operators.partitioning import detect_hot_keys, build_key_column
from counterfoil.operators.state import BATCH_ORDER
from counterfoil.sources.ledger import JOURNAL_COLUMNS, SUBMISSIONS

_ACCOUNT_COLUMNS = ("code_number", "particulars", "city_name", "cycle_type", "vertical")


def get_latest_batch_id(submissions: DataFrame) -> str | None:
    """Return the ID of the latest logged batch, or None if the log is empty."""
    batches = submissions.select(*BATCH_ORDER)
    latest_batch = batches.orderBy(*map(F.desc, BATCH_ORDER)).first()
    return latest_batch.batch_id if latest_batch else None


def list_batch_ids(submissions: DataFrame) -> list[str]:
    """Return the logged batch IDs, oldest first.

    Collecting to the driver is safe because the number of batches doesn't grow with data volume.
    """
    batches = submissions.groupBy("batch_id").agg(
        *aliased_columns(submission_date="max(submission_date)")
    )
    return [batch_id for _, batch_id in sorted(batches.select(*BATCH_ORDER).collect())]


def filter_by_batch(submissions: DataFrame, batch_id: str | None) -> DataFrame:
    """Return one batch's rows. Predicate pushdown skips the files of other batches."""
    return submissions.where(F.col("batch_id") == F.lit(batch_id))


def find_unlogged_rows(delivery: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return delivered rows whose key is not in the log, ignoring amounts and descriptions."""
    null_safe_key_exprs = {
        "any_store_id": "coalesce(store_id, '')",
        "any_period": "coalesce(CAST(correction_period AS STRING), '')",
    }
    join_key = (*REQUIRED_KEY, *LOG_IDENTITY[:-1], *null_safe_key_exprs)
    logged_keys = (
        submissions.select("*", *aliased_columns(**null_safe_key_exprs))
        .select(*join_key)
        .distinct()
    )
    incoming = delivery.select("*", *aliased_columns(**null_safe_key_exprs))
    return skew_aware_join(incoming, logged_keys, join_key, "left_anti").selectExpr(
        *SUBMISSIONS.columns
    )


def outbound_entries(submissions: DataFrame) -> DataFrame:
    """Return all sent entries in the external ledger's schema."""
    return submissions.where(IS_SENT).selectExpr(*JOURNAL_COLUMNS)


def batch_detail(submissions: DataFrame, batch_id: str) -> DataFrame:
    """Return all rows of a batch, sorted by row type and account."""
    return (
        filter_by_batch(submissions, batch_id).selectExpr(
            "row_type",
            "code_number",
            "particulars",
            "dr",
            "cr",
            "city_name",
            "cycle_type",
            "vertical",
            "start_date",
            "reference_batch_id",
            "correction_period",
        )
        # The partition ID tiebreaker lets Spark split rows with equal sort keys across partitions.
        .orderBy(
            "row_type", "code_number", "city_name", "start_date", F.spark_partition_id()
        )
    )


def batch_summary(submissions: DataFrame) -> DataFrame:
    """Return row counts, totals and the signed imbalance per batch, including restatements."""
    return (
        submissions.groupBy("batch_id", "submission_date", "cycle_start", "cycle_end")
        .agg(
            *aliased_columns(
                original_count=count_row_type("ORIGINAL"),
                reversal_count=count_row_type("REVERSAL"),
                restatement_count=count_row_type("RESTATEMENT"),
                correction_delta_count=count_row_type("CORRECTION_DELTA"),
                total_rows="count(*)",
                **debit_credit_totals(),
            )
        )
        .selectExpr("*", "CAST(total_dr - total_cr AS DECIMAL(28, 4)) AS imbalance")
    )


def summarize_recent_batches(submissions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest batches with their row counts and totals sent to the external ledger."""

    def sum_sent_amounts(side: str) -> str:
        amount = f"IF(row_type = 'RESTATEMENT', NULL, coalesce({side}, 0))"
        return f"CAST(sum({amount}) AS DECIMAL(28, 2))"

    return (
        submissions.groupBy("batch_id", "submission_date")
        .agg(
            *aliased_columns(
                original_count=count_row_type("ORIGINAL"),
                reversal_count=count_row_type("REVERSAL"),
                correction_delta_count=count_row_type("CORRECTION_DELTA"),
                restatement_count=count_row_type("RESTATEMENT"),
                sent_dr=sum_sent_amounts("dr"),
                sent_cr=sum_sent_amounts("cr"),
            )
        )
        .orderBy(*map(F.desc, BATCH_ORDER))
        .limit(limit)
    )


def get_batch_breakdown(submissions: DataFrame) -> DataFrame:
    """Return row counts and totals per batch, row type, cycle type and vertical."""
    return submissions.groupBy("batch_id", "row_type", "cycle_type", "vertical").agg(
        *aliased_columns(row_count="count(*)", **debit_credit_totals(places=2))
    )


def summarize_by_row_type(submissions: DataFrame) -> DataFrame:
    """Return the row count, first and last submission dates and totals per row type."""
    return submissions.groupBy("row_type").agg(
        *aliased_columns(
            row_count="count(*)",
            first_submission="min(submission_date)",
            last_submission="max(submission_date)",
            **debit_credit_totals(places=2),
        )
    )


def period_totals(submissions: DataFrame) -> DataFrame:
    """Return gross, correction and reversal totals per period, vertical, city and cycle type."""
    category_filters = {
        "gross": SETS_AMOUNT,
        "correction": "row_type = 'CORRECTION_DELTA'",
        "reversal": "row_type = 'REVERSAL'",
    }
    agg_exprs = {
        f"{category}_{side}": total(side, where=predicate)
        for category, predicate in category_filters.items()
        for side in ("dr", "cr")
    }
    return submissions.groupBy("start_date", "vertical", "city_name", "cycle_type").agg(
        *aliased_columns(**agg_exprs)
    )


def account_totals(submissions: DataFrame) -> DataFrame:
    """Sum debits and credits per account, city, cycle type and vertical."""
    return submissions.groupBy(*_ACCOUNT_COLUMNS).agg(
        *aliased_columns(net_dr=total("dr"), net_cr=total("cr"))
    )


def find_accounts_with_balance(submissions: DataFrame) -> DataFrame:
    """Return accounts whose sent debits and credits differ.

    A balance is not necessarily an error: a valid ledger also has debit- or credit-only accounts.
    """
    return (
        account_totals(submissions.where("row_type <> 'RESTATEMENT'"))
        .where(f"abs(net_dr - net_cr) > {BALANCE_TOLERANCE}")
        .selectExpr(
            *_ACCOUNT_COLUMNS,
            "CAST(net_dr AS DECIMAL(28, 2)) AS net_dr",
            "CAST(net_cr AS DECIMAL(28, 2)) AS net_cr",
            "CAST(abs(net_dr - net_cr) AS DECIMAL(28, 4)) AS imbalance",
        )
    )


def reversals_history(submissions: DataFrame) -> DataFrame:
    """Return every reversal with the ID of the batch that last set the reversed amount."""
    return submissions.where("row_type = 'REVERSAL'").selectExpr(
        "batch_id",
        "submission_date",
        "code_number",
        "city_name",
        "vertical",
        "cycle_type",
        "start_date",
        "dr AS reversal_dr",
        "cr AS reversal_cr",
        "reference_batch_id AS original_batch_id",
    )


def corrections_detail(submissions: DataFrame) -> DataFrame:
    """Join each correction delta to its original and restated amounts.

    A delta stores only the start of the corrected period, so the end date is not in the join key.
    """
    entry_key = (
        "code_number",
        "city_id",
        "vertical",
        "cycle_type",
        "organization_id",
        "store_id",
    )
    normalized_log = submissions.fillna("", "store_id")
    is_delta = "row_type = 'CORRECTION_DELTA'"
    is_restatement = "row_type = 'RESTATEMENT'"
    hot_keys = detect_hot_keys(
        normalized_log,
        build_key_column(
            *entry_key, "correction_period", "reference_batch_id", where=is_delta
        ),
        build_key_column(*entry_key, "start_date", "batch_id", where=SETS_AMOUNT),
        build_key_column(*entry_key, "correction_period", "batch_id", where=is_delta),
        build_key_column(*entry_key, "start_date", "batch_id", where=is_restatement),
    )
    deltas = normalized_log.where(is_delta).selectExpr(
        *entry_key,
        "city_name",
        "batch_id AS correction_batch_id",
        "submission_date AS correction_date",
        "correction_period AS original_period",
        "start_date AS posted_to_period",
        "dr AS delta_dr",
        "cr AS delta_cr",
        "reference_batch_id AS original_batch_id",
    )
    detail = deltas
    for prefix, predicate, batch_column, (hot_delta_keys, hot_amount_keys) in (
        ("original", SETS_AMOUNT, "original_batch_id", hot_keys[:2]),
        ("restated", is_restatement, "correction_batch_id", hot_keys[2:]),
    ):
        amounts = normalized_log.where(predicate).selectExpr(
            *entry_key,
            "start_date AS original_period",
            f"batch_id AS {batch_column}",
            f"dr AS {prefix}_dr",
            f"cr AS {prefix}_cr",
        )
        join_key = (*entry_key, "original_period", batch_column)
        detail = skew_aware_join(
            detail, amounts, join_key, "left", hot_delta_keys, hot_amount_keys
        )
    return detail.selectExpr(
        "correction_batch_id",
        "correction_date",
        "code_number",
        "city_name",
        "vertical",
        "cycle_type",
        "original_period",
        "posted_to_period",
        "delta_dr",
        "delta_cr",
        "original_batch_id",
        "original_dr",
        "original_cr",
        "restated_dr",
        "restated_cr",
    )
