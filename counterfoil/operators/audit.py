"""Queries on the audit log of batch attempts and the batch id sequence.

An attempt starts as PENDING. A commit moves it through IN_PROGRESS to COMMITTED or FAILED. An
unattended run that declines to commit marks it SKIPPED.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The id of a day's n-th batch, e.g. B_20250316_001.
_BATCH_ID_EXPR = (
    "format_string('B_%s_%03d', replace(CAST(batch_date AS STRING), '-'), batch_seq)"
)


def batch_id_prefix(batch_date: date) -> str:
    """Return the batch id prefix for a date."""
    return f"B_{batch_date:%Y%m%d}_"


def get_next_ids(audit: DataFrame, control: DataFrame, batch_date: date) -> DataFrame:
    """Return one row with the next `audit_id`, and the day's next `batch_seq` and `batch_id`.

    A sequence number is never reused once the counter or an attempt of any status has recorded it.
    """
    id_pattern = rf"\A{batch_id_prefix(batch_date)}([0-9]{{3,9}})\z"
    audit_seqs = audit.selectExpr(
        "audit_id",
        f"CAST(nullif(regexp_extract(batch_id, r'{id_pattern}'), '') AS INT) AS used",
    )
    control_seqs = control.where(f"last_batch_date = DATE '{batch_date}'").selectExpr(
        "last_batch_seq AS used"
    )
    return (
        audit_seqs.unionByName(control_seqs, allowMissingColumns=True)
        .selectExpr(
            "coalesce(max(audit_id), 0) + 1 AS audit_id",
            f"DATE '{batch_date}' AS batch_date",
            "coalesce(max(used), 0) + 1 AS batch_seq",
        )
        .selectExpr("*", f"{_BATCH_ID_EXPR} AS batch_id")
    )


def last_allocation(control: DataFrame) -> DataFrame:
    """Return the last batch id allocated by the counter, with its date and sequence number."""
    return (
        control.where("last_batch_seq > 0")
        .selectExpr("last_batch_date AS batch_date", "last_batch_seq AS batch_seq")
        .selectExpr(f"{_BATCH_ID_EXPR} AS batch_id", "batch_date", "batch_seq")
    )


def recent_runs(audit: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recently started attempts, regardless of status."""
    return (
        audit.orderBy(F.desc_nulls_last("started_at"), F.desc("audit_id"))
        .limit(count)
        .selectExpr(
            "audit_id",
            "batch_id",
            "submission_date",
            "cycle_start",
            "cycle_end",
            "staging_rows",
            "original_rows",
            "reversal_rows",
            "correction_delta_rows",
            "restatement_rows",
            "committed_rows",
            "CAST(total_dr AS DECIMAL(18, 2)) AS total_dr",
            "CAST(total_cr AS DECIMAL(18, 2)) AS total_cr",
            "is_balanced",
            "status",
            "started_at",
            "committed_at",
            "error_message",
        )
    )


def failed_or_stuck_runs(audit: DataFrame) -> DataFrame:
    """Return the attempts that failed or never finished, even if a later one succeeded."""
    return audit.where("status IN ('FAILED', 'IN_PROGRESS')").selectExpr(
        "audit_id", "batch_id", "status", "started_at", "committed_at", "error_message"
    )


def unbalanced_commits(audit: DataFrame) -> DataFrame:
    """Return the batches that were committed despite failing the balance check."""
    return audit.where("status = 'COMMITTED' AND NOT is_balanced").selectExpr(
        "audit_id",
        "batch_id",
        "submission_date",
        "total_dr",
        "total_cr",
        "CAST(abs(total_dr - total_cr) AS DECIMAL(18, 4)) AS imbalance",
    )


def unfinished_batch_id(audit: DataFrame) -> str | None:
    """Return the latest commit's batch id if unfinished: its rows may be sent but not merged."""
    commits = audit.where("status IN ('COMMITTED', 'IN_PROGRESS')")
    latest = commits.orderBy(F.desc("audit_id")).select("batch_id", "status").first()
    return latest.batch_id if latest and latest.status == "IN_PROGRESS" else None


def last_commit_date(audit: DataFrame) -> date | None:
    """Return the latest submission date of a committed batch, or None if there is none."""
    return audit.where("status = 'COMMITTED'").agg(F.max("submission_date")).first()[0]
