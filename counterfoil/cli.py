"""The command line: one subcommand per job, for a scheduler or for whoever approves batches."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from counterfoil.functions.periods import PERIODS
from counterfoil.operators import audit, batch
from counterfoil.plans import commit, cycle, log, outbox, preview, refresh, setup
from counterfoil.plans.backfill import backfill
from counterfoil.plans.health import check_health
from counterfoil.queries.catalog import QUERIES
from counterfoil.queries.reports import (
    REPORTS,
    UnsuitableQuery,
    validate_parameters,
    run_report,
)
from counterfoil.rules import DEFAULT_RULES, JournalRules
from counterfoil.session import build_session, work_folder
from counterfoil.sources.billing import (
    REVENUE_RECOGNITIONS,
    Billing,
    read_checked_billing,
)
from counterfoil.sources.ledger import ALL_TABLES, AUDIT, OUTBOX, PREVIEW, SUBMISSIONS
from counterfoil.sources.store import Store
from counterfoil.streaming.ingest import start_ingest
from counterfoil.streaming.outbound import start_outbound_feed
from counterfoil.streaming.state_upkeep import start_state_merge_stream
from counterfoil.streaming.weekly_totals import start_weekly_totals

# The exit code of a job that ran properly and found something that a person should look at.
EXIT_NEEDS_ATTENTION = 3

_MAX_DISPLAY_ROWS = 50

# The parameters of queries that have an option of the same name, and how each is read.
_QUERY_PARAMETERS = {
    "batch_id": str,
    "run_date": date.fromisoformat,
    "run_time": datetime.fromisoformat,
    "since": date.fromisoformat,
    "until": date.fromisoformat,
    "week": date.fromisoformat,
    "train_before": date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("counterfoil").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (preview.BatchError, log.StateNotEmpty) as refusal:
        logging.getLogger(__name__).error("%s", refusal)
        return EXIT_NEEDS_ATTENTION
    except UnsuitableQuery as mistake:
        parser.error(str(mistake))


def _setup(args: Namespace) -> None:
    """Create the stores, and load an exported installation into those that are empty."""
    store = _store(args)
    setup.create_stores(store, args.at)
    if args.load:
        setup.load_installation(store, args.load)
    _show(setup.build_inventory(store))


def _refresh(args: Namespace) -> None:
    """Replace the snapshot with a freshly computed journal."""
    refresh.refresh_snapshot(
        _store(args), _load_billing(args), args.at, _build_journal_rules(args)
    )


def _preview(args: Namespace) -> None:
    """Work out the next batch and keep it for approval."""
    store = _store(args)
    preview.preview_batch(store, args.at, args.delta_rule)
    _write_or_show(batch.sort_for_listing(store.read(PREVIEW)), args.out)
    _show(batch.control_totals(store.read(PREVIEW)))


def _commit(args: Namespace) -> None:
    """Commit the stored preview."""
    store = _store(args)
    _print_outcome(store, commit.commit_batch(store, args.at))


def _verify(args: Namespace) -> None:
    """Show the log's totals per account, the state's balance and the newest audit records."""
    _write_or_show(
        commit.verify_commit(_store(args)).account_totals.orderBy(
            "city_name", "vertical"
        ),
        args.out,
    )


def _resume(args: Namespace) -> None:
    """Finish a commit whose job was stopped."""
    store = _store(args)
    _print_outcome(store, commit.resume_commit(store, args.at))


def _rollback(args: Namespace) -> None:
    """Give up the open batch and record it as FAILED."""
    commit.roll_back(_store(args), args.at, args.reason)


def _auto(args: Namespace) -> int:
    """Commit the next batch unattended, or record why it was SKIPPED."""
    store = _store(args)
    outcome = cycle.run_unattended(store, args.at, args.delta_rule)
    _print_outcome(store, outcome)
    is_in_order = outcome.status == "COMMITTED" or (
        outcome.is_empty and outcome.is_fresh
    )
    return 0 if is_in_order else EXIT_NEEDS_ATTENTION


def _force(args: Namespace) -> None:
    """Commit a batch that an unattended run skipped."""
    store = _store(args)
    _print_outcome(store, commit.force_commit(store, args.batch_id, args.at))


def _cycle(args: Namespace) -> None:
    """Refresh the snapshot and commit whatever changed, without approval."""
    store, billing = _store(args), _load_billing(args)
    sent = cycle.refresh_and_submit(
        store, billing, args.at, _build_journal_rules(args), args.delta_rule
    )
    _show(batch.control_totals(sent, by="batch_id"))


def _backfill(args: Namespace) -> None:
    """Refresh and commit as of past dates, one after another."""
    runs = backfill(
        _store(args),
        _load_billing(args),
        args.dates,
        _build_journal_rules(args),
        args.delta_rule,
    )
    _show(runs.orderBy("run_date"))


def _upload(args: Namespace) -> None:
    """Write the upload of a logged batch again."""
    _show(
        batch.control_totals(outbox.write_upload(_store(args), args.batch_id), places=2)
    )


def _sent(args: Namespace) -> None:
    """Confirm that batches were uploaded, which takes them out of the outbox for good."""
    outbox.mark_sent(_store(args), args.batch_ids, args.at)


def _outbox(args: Namespace) -> None:
    """Show which batches are sent and which are waiting, or the waiting rows."""
    store = _store(args)
    status = outbox.get_upload_status(store).orderBy("status", "batch_id")
    _write_or_show(store.read(OUTBOX) if args.rows else status, args.out)


def _merge(args: Namespace) -> None:
    """Merge a batch into the state that was logged but never merged."""
    log.merge_batch(_store(args), args.batch_id, args.at)


def _rebuild(args: Namespace) -> None:
    """Derive the state from the whole submission log."""
    log.rebuild_state(_store(args), args.at, args.replace)


def _health(args: Namespace) -> int:
    """Check all stores, and write the offending rows to a new folder."""
    store = _store(args)
    folder = args.out or work_folder(store.spark, "health")
    verdicts = check_health(store, args.at.date(), folder)
    _show(verdicts)
    print(f"offending rows: {folder}")
    return 0 if verdicts.where("NOT passed").isEmpty() else EXIT_NEEDS_ATTENTION


def _status(args: Namespace) -> None:
    """Show the last allocated batch id, the latest attempts and the open batch."""
    store = _store(args)
    _show(preview.get_last_allocation(store))
    _show(audit.recent_runs(store.read(AUDIT)))
    _print_outcome(store, preview.get_open_batch(store))


def _unused(args: Namespace) -> None:
    """List the folders that no table refers to any more."""
    for folder in _store(args).unused_folders():
        print(folder)


def _sql(args: Namespace) -> None:
    """Run a Spark SQL query on the store's tables and the reconciliation views."""
    store = _store(args)
    setup.publish_views(store)
    for table in ALL_TABLES:
        store.read(table).createOrReplaceTempView(table.name)
    _write_or_show(store.spark.sql(args.statement), args.out)


def _query(args: Namespace) -> None:
    """Run a named report on a store, or a report or trial job on a folder of extracts."""
    query = QUERIES[args.name]
    rules = _build_journal_rules(args)
    given = {
        name: getattr(args, name) for name in _QUERY_PARAMETERS if getattr(args, name)
    }
    if rules != DEFAULT_RULES:
        given["rules"] = rules
    if args.data:
        validate_parameters(query, given)
        _write_or_show(query(build_session(), args.data, **given), args.out)
        return
    if "run_date" in inspect.signature(query).parameters:
        given.setdefault("run_date", date.today())
    _write_or_show(run_report(_store(args), args.name, **given), args.out)


def _queries(args: Namespace) -> None:
    """List the named reports and trial jobs. Those with a star also run on a store."""
    for name, query in QUERIES.items():
        print(f"{name:30} {'*' if name in REPORTS else ' '} {query.__doc__}")


def _stream(args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder of extracts."""
    store = _store(args)
    table = REVENUE_RECOGNITIONS if args.job in ("ingest", "totals") else SUBMISSIONS
    rows = table.read_stream(store.spark, args.data, maxBytesPerTrigger=args.max_bytes)
    if args.job == "ingest":
        stream = start_ingest(rows, store, args.every)
    elif args.job == "totals":
        stream = start_weekly_totals(
            rows, _load_billing(args), store, _build_journal_rules(args), args.every
        )
    elif args.job == "state":
        stream = start_state_merge_stream(rows, store, args.every)
    else:
        stream = start_outbound_feed(rows, store.root, args.every)
    stream.awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="counterfoil", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], int | None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        added = commands.add_parser(name, parents=shared, help=text, description=text)
        added.set_defaults(command=command)
        return added

    store, data, rules, delta, out = _build_parent_parsers()
    add(_setup, store).add_argument(
        "--load", metavar="FOLDER", help="an exported installation"
    )
    add(_refresh, store, data, rules)
    add(_preview, store, delta, out)
    add(_commit, store)
    add(_verify, store, out)
    add(_resume, store)
    add(_rollback, store).add_argument("--reason", required=True)
    add(_auto, store, delta)
    add(_force, store).add_argument("batch_id")
    add(_cycle, store, data, rules, delta)
    catch_up = add(_backfill, store, data, rules, delta)
    catch_up.add_argument("dates", nargs="+", type=date.fromisoformat)
    add(_upload, store).add_argument("batch_id")
    add(_sent, store).add_argument("batch_ids", nargs="+", metavar="batch_id")
    add(_outbox, store, out).add_argument(
        "--rows", action="store_true", help="the waiting rows"
    )
    add(_merge, store).add_argument("batch_id")
    add(_rebuild, store).add_argument(
        "--replace", action="store_true", help="even if it has rows"
    )
    add(_health, store, out)
    add(_status, store)
    add(_unused, store)
    add(_sql, store, out).add_argument("statement")
    query = add(_query, rules, out)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    source = query.add_mutually_exclusive_group(required=True)
    source.add_argument("--store", metavar="FOLDER", help="the root of the live store")
    source.add_argument("--data", metavar="FOLDER", help="a folder of extracts")
    for name, kind in _QUERY_PARAMETERS.items():
        query.add_argument(f"--{name.replace('_', '-')}", type=kind)
    add(_queries)
    stream = add(_stream, store, data, rules)
    stream.add_argument("job", choices=("ingest", "totals", "state", "outbound"))
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    stream.add_argument(
        "--max-bytes", type=int, default=2**38, help="input per micro-batch"
    )
    return parser


def _build_parent_parsers() -> list[ArgumentParser]:
    groups = store, data, rules, delta, out = [
        ArgumentParser(add_help=False) for _ in range(5)
    ]
    store.add_argument(
        "--store", required=True, metavar="FOLDER", help="the store's root"
    )
    store.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="run time; default now",
    )
    data.add_argument(
        "--data", required=True, metavar="FOLDER", help="a folder of extracts"
    )
    rules.add_argument("--period", choices=PERIODS, default=DEFAULT_RULES.period)
    rules.add_argument(
        "--cutoff", type=date.fromisoformat, default=DEFAULT_RULES.cutoff
    )
    rules.add_argument(
        "--b2b-customer", action="append", metavar="ID", help="may be repeated"
    )
    rules.add_argument(
        "--plain-sides",
        action="store_true",
        help="don't flip credit notes or mirror B2B charges",
    )
    delta.add_argument(
        "--delta-rule", choices=batch.DELTA_RULES, default=batch.DEFAULT_DELTA_RULE
    )
    out.add_argument(
        "--out", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )
    return groups


def _store(args: Namespace) -> Store:
    return Store(build_session(), args.store)


def _load_billing(args: Namespace) -> Billing:
    return read_checked_billing(build_session(), args.data)


def _build_journal_rules(args: Namespace) -> JournalRules:
    return JournalRules(
        period=args.period,
        cutoff=args.cutoff,
        b2b_customers=tuple(args.b2b_customer or DEFAULT_RULES.b2b_customers),
        flip_credit_notes=not args.plain_sides,
        reverse_b2b=not args.plain_sides,
    )


def _print_outcome(store: Store, outcome: preview.Batch | None) -> None:
    if outcome is None:
        print("no batch is waiting for this step")
        return
    print(f"{outcome.batch_id} is {outcome.status}")
    if upload := store.parts(OUTBOX).get(outcome.batch_id):
        print(f"upload: {store.location(upload)}")


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        _show(rows)
