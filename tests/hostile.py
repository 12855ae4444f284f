"""Generate fuzzed test data with nulls, duplicates, near matches and skewed keys.

Values are drawn from low-cardinality sets to force collisions that are rare in realistic data.
Only the extracts' guarantees are preserved: required columns are non-null and ids identify rows.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import amount, write_extracts

ENTITY_TYPES = ("ITEM", "ATTACHMENT", "PLAN", "VALUE_ADDED_SERVICE", "PENALTY")
VERTICALS = ("RENTAL", "SALE", "SUBSCRIPTION")
PINCODES = ("001", "01", "002", "003", "")
DATES = [
    date.fromisoformat(day)
    for day in (
        "2024-03-31 2024-04-01 2024-12-29 2024-12-31 2025-01-31 2025-02-01 2025-02-28 2025-06-30"
        " 2025-10-05"
    ).split()
]
TIMESTAMPS = [
    datetime.fromisoformat(timestamp)
    for timestamp in (
        "2024-03-30T18:29 2024-12-30T18:30 2025-01-01T00:00 2025-02-27T18:30 2025-03-31T23:59"
        " 2025-10-06T00:00 2025-11-02T01:30 2026-01-12T00:00"
    ).split()
]

# Edge cases: an id that sorts out of date order, an id used on two dates, and the next id to be
# allocated.
BATCHES = [
    *((f"B_202503{day:02}_001", date(2025, 3, day)) for day in range(1, 12)),
    ("B_20250311_002", date(2025, 3, 11)),
    ("A_manual", date(2025, 8, 1)),
    ("B_20260105_001", date(2025, 9, 1)),
    ("B_20260112_008", date(2025, 12, 1)),
    ("B_20260105_001", date(2026, 1, 5)),
]


class _FuzzRandom(random.Random):
    def maybe(self, *values):
        """Return a random choice from `values`, or None with 8% probability."""
        return None if self.random() < 0.08 else self.choice(values)

    def with_copies(self, rows):
        """Return the rows shuffled with duplicates, skewed so the first is about a third of them."""
        duplicated = (
            rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        self.shuffle(duplicated)
        return duplicated


def write_fuzzed_extracts(folder, seed):
    rng = _FuzzRandom(seed)
    return write_extracts(
        folder, **_generate_billing_rows(rng), **_generate_ledger_rows(rng)
    )


def _generate_money_json(rng):
    def fuzz_number(*values):
        value = rng.maybe(*values, *values, *values, "", "n/a")
        return str(value) if value is not None and rng.random() < 0.3 else value

    rates = (0, 0.025, 0.09, 0.18, 0.07)
    taxes = (0, 9, 2.5, -9, 18)
    payload = {
        "taxableAmount": fuzz_number(100, 6000, 999.995, -250.5, 0, 0.01),
        "postTaxAmount": fuzz_number(118, 7080, -1, 100.01),
        "discounts": [
            {
                "code": rng.maybe("NCEMI", "ncemi", "WELCOME", "BUNDLE"),
                "amount": fuzz_number(5, -0.005),
            }
            for _ in range(rng.randrange(7))
        ],
        "tax": {
            "breakup": {
                tax: {"rate": fuzz_number(*rates), "amount": fuzz_number(*taxes)}
                for tax in rng.sample(["cgst", "sgst", "igst"], rng.randrange(4))
            }
        },
        "note": 'a "quoted" 1, ]',
    }
    text = json.dumps(dict(rng.sample(list(payload.items()), rng.choice([4, 5, 5]))))
    return rng.maybe(*[text] * 12, text[:-1], "")


def _generate_billing_rows(rng):
    def make_entity_key():
        return rng.maybe(*range(1, 32)), rng.maybe(*ENTITY_TYPES, "ITEM", "item")

    def make_charge():
        entity_id, entity_type = make_entity_key()
        return {
            "city_id": rng.maybe(1, 2, 3, 9),
            "accountable_entity_id": entity_id,
            "accountable_entity_type": entity_type,
            "start_date": rng.maybe(*DATES),
            "monetary_components": _generate_money_json(rng),
        }

    recognitions = [
        make_charge()
        | {
            "id": id_,
            "external_reference_type": rng.maybe(
                "ORDER",
                "ORDER",
                "SETTLEMENT",
                "SETTLEMENT",
                "SWAP",
                "RETURN",
                "PLAN_CANCELLATION",
            ),
            "external_reference_id": rng.maybe(1, 2),
            "state": rng.maybe(
                "RECOGNISED", "PENDING", "cancelled", "CANCELLED", "INVALIDATED"
            ),
            "end_date": rng.maybe(*DATES),
            "recognised_at": rng.maybe(*TIMESTAMPS),
            "created_at": rng.maybe(*TIMESTAMPS),
            "updated_at": rng.maybe(*TIMESTAMPS),
        }
        for id_ in range(1200)
    ]
    settlements = [
        dict(zip(("product_entity_id", "product_entity_type"), make_entity_key()))
        | {
            "settlement_id": rng.maybe(1, 2),
            "settlement_category": rng.maybe(
                "MIN_TENURE_PENALTY", "MIN_TENURE_PENALTY", "DAMAGE"
            ),
        }
        for _ in range(120)
    ]
    entities = [
        {
            "id": id_,
            "entity_type": entity_type,
            "vertical": rng.maybe(*VERTICALS, "SALE"),
            "state": rng.maybe(
                "ACTIVE", "ACTIVE", "COMPLETED", "cancelled", "CANCELLED"
            ),
            "order_id": rng.maybe(*[1] * 10, *range(1, 22)),
            "line_of_product": rng.maybe(
                "BUY_NEW", "BUY_NEW", "BUY_REFURBISHED", "GIFT_CARD"
            ),
        }
        | dict(
            zip(
                ("parent_id", "parent_type"),
                rng.choice([(1, "ITEM"), make_entity_key(), make_entity_key()]),
            )
        )
        for entity_type in (*ENTITY_TYPES, "item")
        for id_ in range(1, 31)
    ]
    lines = [
        make_charge()
        | {
            "id": id_,
            "line_kind": kind,
            "invoice_id": rng.maybe(*range(8)),
            "credit_note_id": rng.maybe(*range(45)),
            "state": rng.maybe("INVALIDATED", "INVALIDATED", "OPEN"),
            "revenue_recognition_type": rng.maybe("DEFERRAL", "DEFERRAL", "ACCRUAL"),
        }
        for kind in ("INVOICE_CYCLE", "OUTSTANDING_SETTLEMENT", "OTHER")
        for id_ in range(100)
    ]

    # Give the most duplicated recognition and settlement rows the same join key.
    entities[0] |= {"state": "ACTIVE", "vertical": "RENTAL"}
    settlements[0] |= {
        "product_entity_id": 1,
        "product_entity_type": "ITEM",
        "settlement_id": 1,
    }
    settlements[0] |= {"settlement_category": "MIN_TENURE_PENALTY"}
    recognitions[0] |= {"accountable_entity_id": 1, "accountable_entity_type": "ITEM"}
    recognitions[0] |= {
        "external_reference_type": "SETTLEMENT",
        "external_reference_id": 1,
    }
    recognitions[0] |= {"state": "RECOGNISED", "start_date": DATES[2]}

    customers = (
        '{"displayId": "CUS-CORP-0042"}',
        '{"displayId": "CUS-\\u0043ORP-0042"}',
        '{"displayId": "CUS-CORP-0042"',
        '{"referrer": {"displayId": "CUS-CORP-0042"}, "displayId": "CUS-7"}',
        '{"displayId": "CUS-CORP-0042 "}',
        '{"displayid": "CUS-CORP-0042"}',
    )
    rebilled_lines = [line | {"id": -1 - line["id"]} for line in lines]
    return {
        "revenue_recognitions": rng.with_copies(recognitions),
        "settlement_products": rng.with_copies(settlements),
        "order_entities": entities,
        "billing_lines": rng.with_copies(lines) + rebilled_lines,
        "credit_notes": [
            {
                "id": id_,
                "invoice_id": rng.maybe(*[1] * 5, *range(9)),
                "issue_date": rng.maybe(*DATES),
                "created_at": rng.maybe(*TIMESTAMPS),
            }
            for id_ in range(40)
        ],
        "customer_orders": [
            {
                "id": id_,
                "source": rng.maybe("WEB", "IOS", "OFFLINE_STORE", "web"),
                "user_details": rng.maybe(*customers),
                "pincode": rng.maybe(*PINCODES, "999"),
            }
            for id_ in range(1, 21)
        ],
        "pincode_routes": [
            {
                "pincode": rng.maybe(*PINCODES),
                "vertical": rng.maybe(*VERTICALS),
                "dispatch_fc_id": rng.maybe(1, 2, 3),
                "organization_id": rng.maybe("O1", "O1", "O2", "", None),
                "store_id": rng.maybe("S1", "", None),
                "organization_email_id": rng.maybe(
                    "a@depot.example", "b@depot.example"
                ),
            }
            for _ in range(24)
        ],
        "cities": [{"id": 1, "name": "Ashby"}, {"id": 2, "name": "Ashby"}, {"id": 3}],
    }


def _generate_ledger_rows(rng):
    amounts = [amount(value) for value in (0, 100, 100, 100.0001, 0.005, -40, 250.25)]

    def make_journal_row(choose_key_value):
        start = choose_key_value(*DATES[2:6])
        return {
            "code_number": choose_key_value("1001010", "3004010"),
            "city_id": choose_key_value(1, 2),
            "vertical": choose_key_value("RENTAL"),
            "cycle_type": choose_key_value("Deferral", "VAS"),
            "start_date": start,
            "end_date": start and choose_key_value(start, start + timedelta(days=6)),
            "organization_id": choose_key_value("O1", "O1", ""),
            "store_id": rng.choice(["S1", "", None]),
            "particulars": rng.maybe("Revenue", "revenue", None),
            "city_name": rng.maybe("Ashby", "Ashby ", "Ａshby", "\U0001f3e0"),
            "organization_email_id": rng.maybe("a@depot.example", None),
            "remarks": rng.maybe("rental", 'by hand, "see note"\nnext line', ""),
            "dr": rng.maybe(*amounts, *[None] * 5),
            "cr": rng.maybe(*amounts, *[None] * 5),
        }

    def choose_non_null(*values):
        return rng.choice(values)

    def make_log_row():
        batch_id, submission_date = rng.choice(BATCHES)
        row_types = ["RESTATEMENT"] * 5 + [
            "ORIGINAL",
            "REVERSAL",
            "CORRECTION_DELTA",
        ] * 2
        return make_journal_row(choose_non_null) | {
            "batch_id": batch_id,
            "submission_date": submission_date,
            "cycle_start": rng.maybe(DATES[0]),
            "row_type": rng.choice([*row_types, "original"]),
            "reference_batch_id": rng.maybe(*(id_ for id_, _ in BATCHES)),
            "correction_period": rng.maybe(*DATES[2:6], None, None),
        }

    def make_state_row(journal_row):
        return journal_row | {
            "store_id": journal_row["store_id"] or "",
            "cum_dr": journal_row["dr"] or amounts[0],
            "cum_cr": journal_row["cr"] or amounts[0],
            "last_batch_id": rng.choice(BATCHES)[0],
            "created_at": rng.maybe(*TIMESTAMPS, None, None),
            "updated_at": rng.maybe(*TIMESTAMPS),
        }

    matching_rows = [
        make_journal_row(choose_non_null) | {"city_id": 3} for _ in range(20)
    ]
    snapshot = [
        make_journal_row(rng.maybe) | {"refreshed_at": rng.maybe(*TIMESTAMPS)}
        for _ in range(300)
    ]
    attempted_ids = [
        "B_20260112_007",
        "B_20260112_0099",
        "B_20260112_050\n",
        "b_20260112_060",
    ]
    return {
        "journal_snapshot": rng.with_copies(snapshot) + matching_rows,
        "delta_state": rng.with_copies(
            [make_state_row(make_journal_row(choose_non_null)) for _ in range(150)]
        )
        + [make_state_row(row) for row in matching_rows],
        "submissions": rng.with_copies([make_log_row() for _ in range(3000)]),
        "batch_audit": [
            {
                "audit_id": audit_id,
                "batch_id": batch_id,
                "submission_date": rng.choice(DATES),
                "committed_rows": rng.maybe(1, 2),
                "total_dr": rng.maybe(*amounts),
                "total_cr": rng.maybe(*amounts),
                "is_balanced": rng.maybe(True, False),
                "started_at": rng.maybe(*TIMESTAMPS[-2:], None),
                "status": rng.maybe(
                    "COMMITTED", "COMMITTED", "FAILED", "IN_PROGRESS", "failed"
                ),
            }
            for audit_id, batch_id in enumerate(
                attempted_ids + [id_ for id_, _ in BATCHES[:-2]]
            )
        ],
    }
