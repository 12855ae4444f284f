"""Run parameterized reports by name against a live store."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from counterfoil.queries import estimates, health, history, pending
from counterfoil.sources.store import Store

Query = Callable[..., DataFrame]


class UnsuitableQuery(ValueError):
    """Raised when a query does not support the given source or parameters."""


def discover_queries(*packages: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given query packages, keyed by name."""
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }


# Queries that only read ledger tables, so they accept either a store or an extract directory.
REPORTS = {
    name: query
    for name, query in discover_queries(pending, history, health, estimates).items()
    if "books" in inspect.signature(query).parameters
}


def validate_parameters(query: Query, parameters: dict[str, object]) -> None:
    """Raise `UnsuitableQuery` for unknown parameters, listing the accepted ones."""
    _, _, *accepted = inspect.signature(query).parameters
    if unknown := [name for name in parameters if name not in accepted]:
        accepted_names = ", ".join(accepted) or "no parameters"
        raise UnsuitableQuery(
            f"{query.__name__} takes {accepted_names}, not {', '.join(unknown)}"
        )


def run_report(
    store: Store, name: str, out: str | None = None, **parameters: object
) -> DataFrame:
    """Run a report on the latest store version, optionally writing the full result to `out`.

    The store is not modified.
    """
    if name not in REPORTS:
        raise UnsuitableQuery(
            f"{name} is no report on the books; run it on a folder of extracts"
        )
    validate_parameters(REPORTS[name], parameters)
    store.reload()
    report_df = REPORTS[name](store.spark, store, **parameters)
    if out is None:
        return report_df
    report_df.write.parquet(out)
    return store.spark.read.schema(report_df.schema).parquet(out)
