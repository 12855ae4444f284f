"""Small helpers for writing rules as Spark SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert `name="SQL expression"` pairs into aliased columns for `select` or `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def look_up(
    key_expr: str,
    mapping: Mapping[str, str],
    default: str | None = None,
    key_type: str = "STRING",
) -> str:
    """Look up `key_expr` in a mapping, inlined in the plan as a map literal to avoid a join."""
    pairs = (
        f"CAST({_quote_literal(key)} AS {key_type}), {_quote_literal(value)}"
        for key, value in mapping.items()
    )
    lookup_expr = f"try_element_at(map({', '.join(pairs)}), {key_expr})"
    return (
        lookup_expr
        if default is None
        else f"coalesce({lookup_expr}, {_quote_literal(default)})"
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
