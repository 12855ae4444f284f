"""End-to-end CLI tests covering operator workflows."""

from pathlib import Path

import pytest

from counterfoil import cli
from counterfoil.queries.catalog import QUERIES
from counterfoil.queries.definitions import load_definition
from counterfoil.sources.ledger import SNAPSHOT
from tests.support import assert_matches_sql, collect_multiset


@pytest.fixture
def run(spark, store, capsys, monkeypatch):
    """Provide a helper that runs a command on the store, checks its exit code and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, *args, exit_code=0):
        if command not in ("query", "queries"):
            args += ("--store", store.root, "--at", "2026-01-12T06:00")
        assert cli.main([command, *args]) == exit_code
        return capsys.readouterr().out

    return run_command


def test_migrate_existing_installation_and_force_skipped_batch(run, sample_dir):
    assert "outbound_entries" in run("setup", "--load", sample_dir)
    assert "state_history_drift" in run("health", exit_code=cli.EXIT_NEEDS_ATTENTION)
    run("rebuild", exit_code=cli.EXIT_NEEDS_ATTENTION)
    run("merge", "B_20260105_001")
    assert "B_20260112_002 is SKIPPED" in run(
        "auto", exit_code=cli.EXIT_NEEDS_ATTENTION
    )
    run("commit", exit_code=cli.EXIT_NEEDS_ATTENTION)
    upload_path = run("force", "B_20260112_002").partition("upload: file:")[2].strip()
    assert list(Path(upload_path).glob("*.parquet"))
    assert "ORIGINAL" in run("upload", "B_20260112_002")
    assert upload_path in run("unused")
    assert "QUEUED" in run("outbox")
    run("sent", "B_20260112_002")
    assert "SENT" in run("outbox") and "ORIGINAL" not in run("outbox", "--rows")
    run("upload", "B_20260112_002", exit_code=cli.EXIT_NEEDS_ATTENTION)
    run("merge", "B_20241028_001", exit_code=cli.EXIT_NEEDS_ATTENTION)


def test_rollback_then_commit_on_new_installation(run, store, sample_dir, tmp_path):
    options_file = tmp_path / "options"
    options_file.write_text("--period=month\n--cutoff=2025-12-01\n")
    run("refresh", "--data", sample_dir, f"@{options_file}")
    store.reload()
    assert set(
        collect_multiset(store.read(SNAPSHOT).selectExpr("day(start_date)").dropna())
    ) == {(1,)}
    assert "ORIGINAL" in run("preview")
    run("rollback", "--reason", "wrong cut-off")
    run("preview", "--delta-rule", "net", "--out", str(tmp_path / "preview"))
    assert "B_20260112_002 is PENDING" in run("status")
    assert "no batch" in run("resume")
    assert "B_20260112_002 is COMMITTED" in run("commit")
    assert "net_dr" in run("verify")
    store_args = ("--store", store.root)
    run(
        "query",
        "batch_detail",
        *store_args,
        "--batch-id=B_20260112_002",
        f"--out={tmp_path}/detail",
    )
    output_dfs = (
        store.spark.read.parquet(f"{tmp_path}/{name}") for name in ("preview", "detail")
    )
    previewed, committed = (
        collect_multiset(df, "code_number", "dr", "cr") for df in output_dfs
    )
    assert previewed and previewed == committed
    assert "true" in run(
        "query", "snapshot_freshness", *store_args, "--run-date=2026-01-12"
    )
    with pytest.raises(SystemExit):
        run("query", "trial_balance", *store_args, "--period=year")
    unlogged_batches_sql = (
        "SELECT * FROM batch_audit ANTI JOIN batch_summary USING (batch_id)"
    )
    assert "wrong cut-off" in run("sql", unlogged_batches_sql)


def test_backfill_then_full_cycle(run, sample_dir):
    assert "2025-01-01" in run(
        "backfill", "--data", sample_dir, "--delta-rule=net", "2025-01-01"
    )
    assert "B_20260112_001" in run("cycle", "--data", sample_dir)


@pytest.mark.parametrize("job", ["ingest", "totals", "state", "outbound"])
def test_stream_stops_after_processing_available_data(run, store, sample_dir, job):
    run("stream", job, "--data", sample_dir)
    assert list(Path(store.root.removeprefix("file:")).rglob("part-*.parquet"))


def test_journal_query_accepts_journal_rule_options(run, sample_dir):
    output = run("query", "journal_weekly", "--data", sample_dir, "--period=year")
    assert "2025-01-01|2025-12-31" in output


def test_every_query_is_documented():
    guide = (Path(__file__).parent.parent / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in guide] == []


def test_queries_can_be_listed_and_saved(run, spark, sample_dir, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(QUERIES)
    output_path = str(tmp_path / "result")
    run("query", "trial_balance", "--data", sample_dir, "--out", output_path)
    assert_matches_sql(
        spark.read.parquet(output_path), sample_dir, load_definition("trial_balance")
    )
