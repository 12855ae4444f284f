"""Test data builders and result comparison helpers. All names and amounts are synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from counterfoil.sources.billing import BILLING_TABLES, Billing
from counterfoil.sources.ledger import AUDIT_EXTRACT, SNAPSHOT, STATE, SUBMISSIONS
from counterfoil.sources.store import Store

EXTRACTS = (*BILLING_TABLES, SNAPSHOT, SUBMISSIONS, STATE, AUDIT_EXTRACT)
NOW = datetime(2026, 1, 15, 6)
MONDAY = date(2025, 1, 6)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,4)": pa.decimal128(15, 4),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(28,4)": pa.decimal128(28, 4),
}


def amount(value):
    return None if value is None else Decimal(str(value))


def make_journal_row(code="3004010", dr=None, cr=None, start=MONDAY, **overrides):
    """Build a journal row covering one week."""
    return {
        "code_number": code,
        "particulars": f"Account {code}",
        "dr": amount(dr),
        "cr": amount(cr),
        "city_name": "Ashby",
        "cycle_type": "Normal_billing_cycle",
        "vertical": "RENTAL",
        "city_id": 10,
        "store_id": "S1",
        "organization_id": "O1",
        "start_date": start,
        "end_date": start + timedelta(days=6),
        "refreshed_at": NOW,
    } | overrides


def make_log_row(batch_number, row_type, reference=None, **values):
    """Build a submission log row for the given batch number."""
    header = {
        "batch_id": f"B{batch_number:04}",
        "submission_date": MONDAY + timedelta(days=batch_number),
        "row_type": row_type,
        "reference_batch_id": reference and f"B{reference:04}",
    }
    return header | make_journal_row(**values)


def make_state_row(dr=0, cr=0, **values):
    """Build a state table row."""
    return {
        "cum_dr": amount(dr),
        "cum_cr": amount(cr),
        "last_batch_id": "B0001",
    } | make_journal_row(**values)


def make_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    if not rows:
        return table.empty(spark)
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_billing(spark, **rows):
    return Billing(
        **{t.name: make_df(spark, t, rows.get(t.name, [])) for t in BILLING_TABLES}
    )


def overwrite_table(store, table, rows):
    """Overwrite a stored table with the given rows."""
    store.publish({table: store.write(table, make_df(store.spark, table, rows))})


def write_extracts(data_dir, **rows):
    """Write every extract as Parquet, leaving it empty unless rows are provided for it."""
    Path(data_dir).mkdir(exist_ok=True)
    for table in EXTRACTS:
        pq.write_table(
            make_arrow_table(table, rows.get(table.name, [])), table.path(data_dir)
        )
    return str(data_dir)


def collect_multiset(rows, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, rows.select(*columns or ["*"]).collect()))


def run_sql(data_dir, statement):
    """The column names and rows that DuckDB gives for a statement over a folder of extracts."""
    connection = duckdb.connect()
    for table in EXTRACTS:
        path = table.path(data_dir)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{file_pattern}'"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def assert_matches_sql(result_df, data_dir, statement):
    columns, expected_rows = run_sql(data_dir, statement)
    assert result_df.columns == columns
    actual = Counter(map(tuple, result_df.collect()))
    expected = Counter(expected_rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def disable_auto_broadcast(spark, extra_conf=None):
    """Disable automatic broadcast joins so Spark joins small inputs as it would large ones."""
    return settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} | (extra_conf or {})
    )


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException to bypass error handlers."""


@contextmanager
def stopping_before(step):
    """Raise SimulatedCrash just before the `step`-th publish within the block."""
    original_publish = Store.publish
    call_counter = count(1)

    def publish_or_crash(store, tables, **metadata):
        if next(call_counter) == step:
            raise SimulatedCrash
        original_publish(store, tables, **metadata)

    with patch.object(Store, "publish", publish_or_crash):
        yield


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
