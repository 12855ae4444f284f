"""Tests for the store, table schema validation and the shared work folder."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from counterfoil.session import run_concurrently, work_folder
from counterfoil.sources.billing import CITIES, read_checked_billing
from counterfoil.sources.files import Folder, TableOwner, materialize, scratch_table
from counterfoil.sources.ledger import SNAPSHOT, STATE
from counterfoil.sources.store import ConcurrentModificationError, Store
from counterfoil.sources.tables import SchemaMismatchError
from tests.support import (
    collect_multiset,
    make_journal_row,
    overwrite_table,
    make_df,
    make_state_row,
)


def test_reader_is_pinned_to_its_version_until_reload(spark, store):
    overwrite_table(store, SNAPSHOT, [make_journal_row(dr=1)])
    reader = Store(spark, store.root)
    overwrite_table(store, SNAPSHOT, [make_journal_row(dr=2)])
    store.write(SNAPSHOT, make_df(spark, SNAPSHOT, [make_journal_row(dr=3)]))
    assert collect_multiset(reader.read(SNAPSHOT), "dr") == {(1,): 1}
    reader.reload()
    assert collect_multiset(reader.read(SNAPSHOT), "dr") == {(2,): 1}
    assert collect_multiset(spark.read.parquet(*store.unused_folders()), "dr") == {
        (1,): 1,
        (3,): 1,
    }


def test_exactly_one_concurrent_write_to_same_entry_succeeds(spark, store):
    def try_publish(writer, writer_id):
        try:
            writer.publish({}, owner=writer_id)
        except ConcurrentModificationError:
            return None
        return writer_id

    attempts = [
        partial(try_publish, Store(spark, store.root), writer_id)
        for writer_id in range(1, 9)
    ]
    successful_ids = [
        writer_id for writer_id in run_concurrently(spark, *attempts) if writer_id
    ]
    store.reload()
    assert successful_ids == [store.note("owner")]


def test_concurrent_writes_to_different_entries_all_succeed(spark, store):
    writers = [
        partial(Store(spark, store.root).publish, {}, **{name: 1}) for name in "abcdef"
    ]
    run_concurrently(spark, *writers)
    store.reload()
    assert [store.note(name) for name in "abcdef"] == [1] * 6


def test_claim_does_not_overwrite_already_claimed_folder(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    assert [folder.claim("slot", "file", text) for text in ("first", "second")] == [
        True,
        False,
    ]
    assert folder.read_text("slot/file") == "first"


def test_write_rejects_not_null_violation_and_decimal_overflow(spark, store):
    with pytest.raises(Exception, match="delta_state.city_id must not be null"):
        overwrite_table(store, STATE, [make_state_row(city_id=None)])
    overflow_df = (
        make_df(spark, SNAPSHOT, [make_journal_row()])
        .drop("dr")
        .selectExpr("*", "100000000000.00 AS dr")
    )
    with pytest.raises(Exception, match="journal_snapshot.dr does not fit"):
        store.write(SNAPSHOT, overflow_df)
    assert store.read(STATE).isEmpty()


def test_extract_schema_mismatch_reports_column_names(spark, tmp_path, sample_dir):
    for extract in Path(sample_dir).glob("*.parquet"):
        if extract.stem != CITIES.name:
            (tmp_path / extract.name).symlink_to(extract)
    spark.sql("SELECT '1' AS id").write.parquet(CITIES.path(tmp_path))
    expected_message = "id is string, expected bigint; column name is missing"
    with pytest.raises(SchemaMismatchError, match=expected_message):
        read_checked_billing(spark, tmp_path)


def test_table_owner_deletes_only_its_own_tables(spark):
    with TableOwner() as owner:
        owned_df = owner.call(materialize, spark.range(3), "numbers")
        unowned_df = materialize(owned_df, "copy")
        folder = Path(urlparse(owned_df.inputFiles()[0]).path).parent
    assert not folder.exists() and unowned_df.count() == 3


def test_scratch_table_is_deleted_on_context_exit(spark):
    with scratch_table(spark.range(3), "numbers") as numbers_df:
        folder = Path(urlparse(numbers_df.inputFiles()[0]).path).parent
        assert numbers_df.count() == 3
    assert folder.parent.exists() and not folder.exists()


def test_work_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert work_folder(configured_session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(make_cluster_session({}), "job")
