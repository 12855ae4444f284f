"""Registry of all ledger queries by name, used by the CLI."""

from counterfoil.queries import (
    billing,
    estimates,
    health,
    history,
    journal,
    pending,
    runs,
    streams,
)
from counterfoil.queries.reports import discover_queries

QUERIES = discover_queries(
    billing, journal, pending, runs, history, health, streams, estimates
)
