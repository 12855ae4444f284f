"""Read ledger tables from either a live store or an exported installation."""

from pyspark.sql import DataFrame, SparkSession

from counterfoil.sources.ledger import AUDIT, AUDIT_EXTRACT, CONTROL
from counterfoil.sources.store import Store
from counterfoil.sources.tables import Table

# A store, or the path to an extract directory.
Books = Store | str


def read_books(spark: SparkSession, books: Books, table: Table) -> DataFrame:
    """Read a ledger table. Exports have narrower audit column types and no batch counter."""
    if isinstance(books, Store):
        return books.read(table)
    if table is CONTROL:
        return table.empty(spark)
    return (AUDIT_EXTRACT if table is AUDIT else table).read(spark, books)
