"""Trace correction chains from a restated amount back to its original batch."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from counterfoil.functions.expressions import aliased_columns
from counterfoil.model import BUSINESS_KEY, NORMALIZED_KEY, SETS_AMOUNT
from counterfoil.operators.joins import skew_aware_join
from counterfoil.operators.partitioning import repartition_unless_skewed
from counterfoil.sources.files import materialize, scratch_table

_VERSION_KEY = (*BUSINESS_KEY, "batch_id")
_CHAIN_COLUMNS = ("root_batch_id", "depth", "is_complete", "next_batch_id")


def correction_chains(submissions: DataFrame) -> DataFrame:
    """Return the root batch and chain depth for each key and batch that set its amount.

    Nearly every version references its immediate predecessor, and a window over the key's versions
    (at most one row per batch) resolves all such links in one pass. References that skip a version
    are then resolved by pointer jumping, which doubles the distance covered with each join and
    only processes the keys that have such a reference.
    """
    chains = materialize(_follow_adjacent_links(submissions), "chains")
    unresolved = chains.where("is_tangled").select(*_VERSION_KEY, *_CHAIN_COLUMNS)
    resolved = chains.where("NOT is_tangled").select(*_VERSION_KEY, *_CHAIN_COLUMNS)
    return resolved.unionByName(_resolve_roots(unresolved)).drop("next_batch_id")


def _resolve_roots(chains: DataFrame) -> DataFrame:
    """Apply pointer jumping until every chain is resolved.

    Each iteration's scratch table is removed once the next is written.
    """
    with ExitStack() as stack:
        while not chains.where("next_batch_id IS NOT NULL").isEmpty():
            with stack.pop_all():
                chains = stack.enter_context(
                    scratch_table(_pointer_jump(chains), "chains")
                )
        return materialize(chains, "chains")


def _follow_adjacent_links(submissions: DataFrame) -> DataFrame:
    """Trace each version to the start of its contiguous run; `next_batch_id` may point earlier."""
    partition_clause = f"PARTITION BY {', '.join(BUSINESS_KEY)}"
    version_window = f"({partition_clause} ORDER BY batch_id)"
    versions = submissions.where(SETS_AMOUNT).selectExpr(
        *NORMALIZED_KEY, "batch_id", "row_type", "reference_batch_id"
    )
    linked = (
        repartition_unless_skewed(versions, BUSINESS_KEY)
        .groupBy(*_VERSION_KEY)
        .agg(
            *aliased_columns(
                is_original="bool_or(row_type = 'ORIGINAL')",
                cited="max(reference_batch_id)",
            )
        )
        .selectExpr(
            *_VERSION_KEY,
            "is_original",
            "IF(is_original, NULL, cited) AS parent",
            f"lag(batch_id) OVER {version_window} AS previous",
            f"row_number() OVER {version_window} AS place",
        )
    )
    run_start = """IF(parent = previous, NULL, struct(
        batch_id, place, is_original, IF(parent < previous, parent, NULL) AS parent
    ))"""
    return linked.selectExpr(
        "*",
        f"last({run_start}, true) OVER {version_window} AS start",
        f"count_if(parent < previous) OVER ({partition_clause}) > 0 AS is_tangled",
    ).selectExpr(
        *_VERSION_KEY,
        "start.batch_id AS root_batch_id",
        "place - start.place AS depth",
        "start.is_original AS is_complete",
        "start.parent AS next_batch_id",
        "is_tangled",
    )


def _pointer_jump(chains: DataFrame) -> DataFrame:
    """Extend each chain with that of the version it points to, or end it if there is none."""
    parent_chains = chains.selectExpr(
        *BUSINESS_KEY,
        "batch_id AS next_batch_id",
        f"struct({', '.join(_CHAIN_COLUMNS)}) AS onward",
    )
    return skew_aware_join(
        chains, parent_chains, (*BUSINESS_KEY, "next_batch_id"), "left"
    ).selectExpr(
        *_VERSION_KEY,
        "coalesce(onward.root_batch_id, root_batch_id) AS root_batch_id",
        "depth + coalesce(onward.depth + 1, 0) AS depth",
        "coalesce(onward.is_complete, is_complete) AS is_complete",
        "onward.next_batch_id",
    )
