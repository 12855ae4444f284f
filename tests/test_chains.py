"""Tests for tracing correction chains to the batch that first submitted a key."""

from counterfoil.operators.chains import correction_chains
from counterfoil.sources.ledger import SUBMISSIONS
from tests.support import make_df, make_log_row


def collect_chain_roots(spark, rows):
    chains = correction_chains(make_df(spark, SUBMISSIONS, rows)).collect()
    return {
        int(row.batch_id[1:]): (int(row.root_batch_id[1:]), row.depth, row.is_complete)
        for row in chains
    }


def test_chains_end_at_original_or_unresolved_reference(spark):
    rows = [
        make_log_row(1, "ORIGINAL"),
        make_log_row(2, "RESTATEMENT", reference=1),
        make_log_row(3, "REVERSAL", reference=2),
        make_log_row(4, "ORIGINAL", reference=2),
        make_log_row(5, "RESTATEMENT", reference=3),
        make_log_row(6, "RESTATEMENT", reference=2),
        make_log_row(7, "RESTATEMENT", reference=8),
        make_log_row(8, "RESTATEMENT", reference=7),
        make_log_row(9, "RESTATEMENT", reference=9),
    ]
    assert collect_chain_roots(spark, rows) == {
        1: (1, 0, True),
        2: (1, 1, True),
        4: (4, 0, True),
        5: (5, 0, False),
        6: (1, 2, True),
        7: (7, 0, False),
        8: (7, 1, False),
        9: (9, 0, False),
    }


def test_long_interleaved_chains_resolve_to_their_roots(spark):
    restatements = [
        make_log_row(batch, "RESTATEMENT", reference=batch - 2)
        for batch in range(3, 1001)
    ]
    chain_roots = collect_chain_roots(
        spark, [make_log_row(1, "ORIGINAL"), make_log_row(2, "ORIGINAL"), *restatements]
    )
    assert chain_roots == {
        batch: (2 - batch % 2, (batch - 1) // 2, True) for batch in range(1, 1001)
    }
