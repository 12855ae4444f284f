"""Recurring jobs triggered by a scheduler."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from counterfoil.model import IS_NEGATIVE, IS_SENT
from counterfoil.operators import audit
from counterfoil.operators.batch import DEFAULT_DELTA_RULE
from counterfoil.plans.commit import commit_batch
from counterfoil.plans.log import list_merged_batches
from counterfoil.plans.preview import Batch, preview_batch
from counterfoil.plans.refresh import refresh_snapshot
from counterfoil.rules import DEFAULT_RULES, JournalRules
from counterfoil.sources.billing import Billing
from counterfoil.sources.ledger import AUDIT, OUTBOX, PREVIEW
from counterfoil.sources.store import Store

logger = logging.getLogger(__name__)


def refresh_and_submit(
    store: Store,
    billing: Billing,
    run_time: datetime,
    rules: JournalRules = DEFAULT_RULES,
    delta_rule: str = DEFAULT_DELTA_RULE,
) -> DataFrame:
    """Refresh the snapshot, commit any changes, and return the outbound rows."""
    refresh_snapshot(store, billing, run_time, rules)
    batch = preview_batch(store, run_time, delta_rule)
    commit_batch(store, run_time)
    return store.read(OUTBOX, [batch.batch_id])


def run_unattended(
    store: Store, run_time: datetime, delta_rule: str = DEFAULT_DELTA_RULE
) -> Batch:
    """Commit the next batch if it passes validation, and return it with its status.

    Otherwise, record the batch as SKIPPED with the reasons. Its preview stays in the store for
    manual review and, if approved, can be committed with `force_commit`.
    """
    batch = preview_batch(store, run_time, delta_rule)
    skip_reasons = _get_skip_reasons(store, batch)
    if not skip_reasons:
        return commit_batch(store, run_time)
    skipped = batch.updated(status="SKIPPED", error_message="; ".join(skip_reasons))
    tables = {AUDIT: skipped.write_audit(store)}
    if skipped.is_empty:
        store.publish(tables)
    else:
        skipped.keep_open(store, tables)
    logger.warning("%s skipped: %s", skipped.batch_id, skipped.record["error_message"])
    return skipped


def _get_skip_reasons(store: Store, batch: Batch) -> list[str]:
    reasons = []
    if not batch.is_fresh:
        reasons.append("the snapshot was not refreshed on the run date")
    if batch.is_empty:
        reasons.append("nothing has changed")
    if not batch.record["is_balanced"]:
        imbalance = abs(batch.record["total_dr"] - batch.record["total_cr"])
        reasons.append(f"debits and credits differ by {imbalance}")
    if (
        negative_count := store.read(PREVIEW)
        .where(f"{IS_SENT} AND {IS_NEGATIVE}")
        .count()
    ):
        reasons.append(f"negative amounts in {negative_count} of the rows to send")
    unfinished_id = audit.unfinished_batch_id(store.read(AUDIT))
    if unfinished_id is not None and unfinished_id not in list_merged_batches(store):
        reasons.append(f"the commit of {unfinished_id} never finished")
    return reasons
