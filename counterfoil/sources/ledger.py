"""Definitions of the tables that keep the external ledger in sync with the journal."""

from counterfoil.model import BUSINESS_KEY, DESCRIPTION_COLUMNS, REQUIRED_KEY
from counterfoil.sources.tables import Table

# Entry schema expected by the external ledger.
JOURNAL_COLUMNS = {
    "code_number": "string",
    "particulars": "string",
    "dr": "decimal(15,4)",
    "cr": "decimal(15,4)",
    "city_name": "string",
    "cycle_type": "string",
    "vertical": "string",
    "city_id": "bigint",
    "store_id": "string",
    "organization_id": "string",
    "organization_email_id": "string",
    "start_date": "date",
    "end_date": "date",
    "remarks": "string",
}

# Expected current contents of the ledger. Fully replaced on every refresh.
SNAPSHOT = Table(
    "journal_snapshot", {**JOURNAL_COLUMNS, "refreshed_at": "timestamp_ntz"}
)

# Append-only log of all rows from all batches.
SUBMISSIONS = Table(
    "submissions",
    {
        **JOURNAL_COLUMNS,
        "batch_id": "string",
        "submission_date": "date",
        "cycle_start": "date",
        "cycle_end": "date",
        "row_type": "string",
        "reference_batch_id": "string",
        "correction_period": "date",
    },
    required=(*REQUIRED_KEY, "batch_id", "submission_date", "row_type"),
)

# Cumulative ledger amounts per business key, so a batch never has to scan the history.
STATE = Table(
    "delta_state",
    {
        **{
            name: JOURNAL_COLUMNS[name]
            for name in (*BUSINESS_KEY, *DESCRIPTION_COLUMNS)
        },
        "cum_dr": "decimal(18,4)",
        "cum_cr": "decimal(18,4)",
        "last_batch_id": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    required=(*BUSINESS_KEY, "cum_dr", "cum_cr", "last_batch_id"),
)

# One record per batch attempt, as exported by an existing installation.
AUDIT_EXTRACT = Table(
    "batch_audit",
    {
        "audit_id": "bigint",
        "batch_id": "string",
        "submission_date": "date",
        "cycle_start": "date",
        "cycle_end": "date",
        "staging_rows": "int",
        "preview_rows": "int",
        "original_rows": "int",
        "reversal_rows": "int",
        "restatement_rows": "int",
        "correction_delta_rows": "int",
        "committed_rows": "int",
        "total_dr": "decimal(18,4)",
        "total_cr": "decimal(18,4)",
        "is_balanced": "boolean",
        "started_at": "timestamp_ntz",
        "committed_at": "timestamp_ntz",
        "status": "string",
        "error_message": "string",
    },
    required=("audit_id", "batch_id", "submission_date"),
)

# The stored audit log uses wider types to support batches of more than two billion rows.
_WIDENED_TYPES = {"int": "bigint", "decimal(18,4)": "decimal(28,4)"}
AUDIT = Table(
    AUDIT_EXTRACT.name,
    {
        name: _WIDENED_TYPES.get(dtype, dtype)
        for name, dtype in AUDIT_EXTRACT.columns.items()
    },
    AUDIT_EXTRACT.required,
)

# Single-row table holding the last allocated batch sequence number.
CONTROL = Table(
    "batch_control",
    {"last_batch_date": "date", "last_batch_seq": "int", "updated_at": "timestamp_ntz"},
    required=("last_batch_date", "last_batch_seq"),
)

# The staged batch awaiting commit. It records when each existing key was added to the state, which
# avoids a join at commit time.
PREVIEW = Table(
    "batch_preview",
    {**SUBMISSIONS.columns, "first_created_at": "timestamp_ntz"},
    SUBMISSIONS.required,
)

# Rows awaiting upload, partitioned by batch.
OUTBOX = Table("outbox", SUBMISSIONS.columns, SUBMISSIONS.required)

# Confirmed batch uploads, with control totals for the rows sent from the outbox.
UPLOADS = Table(
    "uploads",
    {
        "batch_id": "string",
        "sent_at": "timestamp_ntz",
        "row_count": "bigint",
        "total_dr": "decimal(28,4)",
        "total_cr": "decimal(28,4)",
    },
    required=("batch_id", "sent_at"),
)

# Snapshot rows that cannot be sent because their business key is incomplete.
EXCLUDED = Table("excluded_rows", {**JOURNAL_COLUMNS, "missing_columns": "string"})

# Tables imported from an existing installation.
INSTALLATION_TABLES = (SNAPSHOT, SUBMISSIONS, STATE, AUDIT)

ALL_TABLES = (*INSTALLATION_TABLES, CONTROL, PREVIEW, OUTBOX, UPLOADS, EXCLUDED)
