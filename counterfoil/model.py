"""Keys, column groups and predicates shared by the journal, the stores and the reports."""

from decimal import Decimal

# Columns that identify an entry in the external ledger. Only `store_id` is optional.
REQUIRED_KEY = (
    "code_number",
    "city_id",
    "vertical",
    "cycle_type",
    "start_date",
    "end_date",
    "organization_id",
)
BUSINESS_KEY = (*REQUIRED_KEY, "store_id")

# The business key as a select list. Null and '' both mean a missing `store_id`.
NORMALIZED_KEY = (*REQUIRED_KEY, "coalesce(store_id, '') AS store_id")

# Columns that identify a submission log row, together with its business key.
LOG_IDENTITY = ("batch_id", "row_type", "correction_period")

DESCRIPTION_COLUMNS = ("particulars", "city_name", "organization_email_id", "remarks")
ENTITY_KEY = ("entity_id", "entity_type")
ROUTE_COLUMNS = (
    "dispatch_fc_id",
    "organization_id",
    "store_id",
    "organization_email_id",
)

# Central, state and inter-state goods and services tax.
TAXES = ("cgst", "sgst", "igst")

# An ORIGINAL is a key's first submission and a REVERSAL cancels it. A changed amount produces a
# CORRECTION_DELTA, which is sent, and a RESTATEMENT, which only records the new full amount.
IS_SENT = "row_type IN ('ORIGINAL', 'REVERSAL', 'CORRECTION_DELTA')"
SETS_AMOUNT = "row_type IN ('ORIGINAL', 'RESTATEMENT')"
CHANGES_STATE = "row_type IN ('ORIGINAL', 'RESTATEMENT', 'REVERSAL')"

# The external ledger rejects rows with a negative debit or credit.
IS_NEGATIVE = "(dr < 0 OR cr < 0)"

# Maximum difference between debits and credits that still counts as balanced.
BALANCE_TOLERANCE = Decimal("0.01")
