"""Check that streams match batch results regardless of input order, micro-batching and restarts."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from counterfoil.model import BUSINESS_KEY
from counterfoil.queries.definitions import load_definition
from counterfoil.sources.billing import REVENUE_RECOGNITIONS, read_billing
from counterfoil.sources.ledger import STATE, SUBMISSIONS
from counterfoil.streaming import weekly_totals
from counterfoil.streaming.ingest import (
    ACCEPTED,
    QUARANTINE,
    read_ingested_recognitions,
    start_ingest,
    add_folder_and_compact,
)
from counterfoil.streaming.outbound import compute_feed_totals, start_outbound_feed
from counterfoil.streaming.state_upkeep import start_state_merge_stream
from counterfoil.streaming.weekly_totals import WEEKLY_TOTALS, start_weekly_totals
from tests.support import (
    MONDAY,
    make_arrow_table,
    assert_matches_sql,
    collect_multiset,
    overwrite_table,
    make_df,
    make_state_row,
    make_log_row,
)


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that writes one source file per Arrow table and runs a stream until idle."""

    def write_and_process(table, start_stream, *arrow_tables):
        source_dir = Path(table.path(tmp_path))
        source_dir.mkdir(exist_ok=True)
        for arrow_table in arrow_tables:
            pq.write_table(
                arrow_table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
            )
        start_stream(
            table.read_stream(spark, tmp_path, maxFilesPerTrigger=1)
        ).awaitTermination()

    return write_and_process


@pytest.fixture
def rough_ride(hostile_dir, inbox, store):
    """Return a function that streams randomly ordered rows as three files, restarting after two."""

    def run_with_restart(table, start_stream):
        rows = pq.read_table(table.path(hostile_dir))
        shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
        first, second, third = (
            rows.take(shuffled_indices[offset::3]) for offset in range(3)
        )
        inbox(table, start_stream, first, second)
        # Delete the checkpoint commit marker so Spark replays the last micro-batch on restart.
        for commit_file in ("1", ".1.crc"):
            Path(
                store.root.removeprefix("file:"), "_progress/commits", commit_file
            ).unlink()
        inbox(table, start_stream, third)

    return run_with_restart


def test_ingest_writes_each_recognition_exactly_once(
    spark, hostile_dir, store, rough_ride
):
    rough_ride(REVENUE_RECOGNITIONS, lambda stream_df: start_ingest(stream_df, store))
    assert_matches_sql(
        read_ingested_recognitions(store),
        hostile_dir,
        load_definition("stream_recognition_ingest"),
    )
    raw_columns = ("id", "monetary_components")
    quarantined = collect_multiset(store.read(QUARANTINE), *raw_columns)
    assert quarantined and quarantined <= collect_multiset(
        REVENUE_RECOGNITIONS.read(spark, hostile_dir), *raw_columns
    )


def test_micro_batch_folders_are_compacted(spark, store):
    for row_id in range(11):
        [folder] = store.write(
            ACCEPTED, make_df(spark, ACCEPTED, [{"id": row_id}])
        ).values()
        store.publish(
            {ACCEPTED: add_folder_and_compact(store, ACCEPTED, folder, merge_at=3)}
        )
    assert len(store.parts(ACCEPTED)) == 3
    assert collect_multiset(store.read(ACCEPTED), "id") == {
        (row_id,): 1 for row_id in range(11)
    }


def test_weekly_totals_count_each_row_exactly_once(
    spark, hostile_dir, store, rough_ride
):
    billing = read_billing(spark, hostile_dir)
    rough_ride(
        REVENUE_RECOGNITIONS,
        lambda stream_df: start_weekly_totals(stream_df, billing, store),
    )
    assert_matches_sql(
        store.read(WEEKLY_TOTALS), hostile_dir, load_definition("stream_weekly_totals")
    )


def test_streamed_state_matches_full_rebuild(hostile_dir, store, rough_ride):
    rough_ride(
        SUBMISSIONS, lambda stream_df: start_state_merge_stream(stream_df, store)
    )
    amounts_df = store.read(STATE).select(
        *BUSINESS_KEY, "cum_dr", "cum_cr", "last_batch_id"
    )
    assert_matches_sql(amounts_df, hostile_dir, load_definition("stream_state_upkeep"))


def test_outbound_feed_emits_each_sent_row_exactly_once(
    spark, hostile_dir, store, rough_ride
):
    rough_ride(
        SUBMISSIONS, lambda stream_df: start_outbound_feed(stream_df, store.root)
    )
    totals_df = compute_feed_totals(spark, store.root)
    assert_matches_sql(totals_df, hostile_dir, load_definition("stream_outbound_feed"))


def test_late_row_affects_only_its_key_and_week_partition(store, inbox):
    def merge_and_collect_state(*rows):
        arrow_table = make_arrow_table(SUBMISSIONS, rows)
        inbox(
            SUBMISSIONS,
            lambda stream_df: start_state_merge_stream(stream_df, store),
            arrow_table,
        )
        return {row.code_number: row for row in store.read(STATE).collect()}

    next_week_row = make_log_row(
        1, "ORIGINAL", code="later", start=MONDAY + timedelta(weeks=1)
    )
    initial = merge_and_collect_state(
        make_log_row(1, "ORIGINAL", code="a"),
        make_log_row(1, "ORIGINAL", code="b"),
        next_week_row,
    )
    next_week_partition = store.parts(STATE)["2025-01-13"]
    updated = merge_and_collect_state(make_log_row(2, "RESTATEMENT", code="a", dr=2))
    assert updated["a"].created_at == initial["a"].created_at < updated["a"].updated_at
    assert (updated["a"].cum_dr, updated["b"]) == (2, initial["b"])
    merge_and_collect_state(
        make_log_row(4, "REVERSAL", code="a"), make_log_row(4, "REVERSAL", code="b")
    )
    assert list(
        merge_and_collect_state(make_log_row(3, "RESTATEMENT", code="a", dr=3))
    ) == ["later"]
    assert store.parts(STATE) == {"2025-01-13": next_week_partition}


def test_micro_batches_rescan_no_billing_table_except_routes(
    spark, sample_dir, store, inbox
):
    billing = read_billing(spark, sample_dir)
    rows = pq.read_table(REVENUE_RECOGNITIONS.path(sample_dir))
    start_stream = partial(start_weekly_totals, billing=billing, store=store)
    with patch.object(
        weekly_totals, "add_events", wraps=weekly_totals.add_events
    ) as add_events_spy:
        inbox(REVENUE_RECOGNITIONS, start_stream, rows[-20:-10], rows[-10:])
    assert add_events_spy.call_count == 2
    for call in add_events_spy.call_args_list:
        scanned_tables = {
            Path(file).stem for file in call.args[1].inputFiles() if sample_dir in file
        }
        assert scanned_tables == {"pincode_routes"}


def test_state_merge_stream_rejects_batch_managed_state(spark, store, sample_dir):
    overwrite_table(store, STATE, [make_state_row(1)])
    with pytest.raises(ValueError, match="kept by batches"):
        start_state_merge_stream(SUBMISSIONS.read_stream(spark, sample_dir), store)
