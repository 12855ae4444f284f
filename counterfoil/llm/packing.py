"""Best-fit bin packing of pieces into training sequences, with an optimality gap per partition.

Each partition is packed with best-fit decreasing. Dual feasible functions give a lower bound on its
sequence count; a partition that meets the bound is optimal and final. In the other partitions,
pieces from underfilled sequences are pooled, repacked and checked against the pool's lower bound.
Pools that still have a gap reshuffle those sequences until the sequence count stops decreasing.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.llm.frames import hash_partition, workspace
from counterfoil.sources.files import materialize

_PLACEMENT_SCHEMA = "key long, length long, part long, sequence_id long, offset long, free long, gap long"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "gap")

# Maximum order of the Fekete and Schepers (2001) rounding functions to evaluate.
_MAX_DFF_ORDER = 20

# Number of rounds that merge pools pairwise, which bounds pool size. Later rounds repartition by hash.
_PAIRING_ROUNDS = 3


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    part_pieces: int = 2**15,
    exchanges: int | None = None,
) -> DataFrame:
    """Pack rows into sequences whose total `length` is at most `capacity`.

    Returns the input rows with `sequence_id`, `offset` (contiguous from 0) and `gap`, the number of
    sequences by which the row's final partition or pool exceeds its lower bound. Existing columns
    with these names are overwritten. Duplicate rows are packed individually. Raises `ValueError`
    if any length is null, below 1 or above the capacity.

    Args:
        part_pieces: Approximate number of pieces per partition. Pools are up to eight times larger.
        exchanges: Maximum number of repacking rounds across partitions with a gap. By default,
            rounds continue until no gap remains, all underfilled sequences are in a single pool, or
            a reshuffle fails to reduce the sequence count.
    """
    rows = pieces.drop(*_PLACEMENT_COLUMNS).select(
        F.monotonically_increasing_id().alias("key"),
        F.col("length").cast("long"),
        F.struct("*").alias("row"),
    )
    # Materialize so the generated keys stay stable across task retries.
    rows = materialize(rows, "pieces", compression="zstd")
    is_valid_length = F.col("length").between(1, capacity)
    n_rows, n_valid = rows.agg(F.count("*"), F.count_if(is_valid_length)).first()
    if n_valid < n_rows:
        raise ValueError(
            f"{n_rows - n_valid} pieces have no length from 1 to {capacity}"
        )

    with workspace(pieces.sparkSession, "packing") as save:
        n_partitions = max(math.ceil(n_rows / part_pieces), 1)
        pool = rows.select(
            "key",
            "length",
            hash_partition("key", F.lit(n_partitions)).alias("part"),
            F.col("key").alias("sequence_id"),
        )
        finished, n_input_sequences = [], n_rows
        for iteration in count():
            partitions = pool.groupBy("part")
            packed = save(
                partitions.applyInArrow(
                    lambda table: _repack(table, capacity), _PLACEMENT_SCHEMA
                )
            )
            needs_repack, is_first = (
                F.expr("gap > 0 AND free > 0"),
                F.col("offset") == 0,
            )
            count_exprs = map(
                F.count_if, (is_first, needs_repack & is_first, needs_repack)
            )
            n_sequences, n_open_sequences, n_open_pieces = packed.agg(
                *count_exprs
            ).first()
            no_improvement = (
                iteration > _PAIRING_ROUNDS and n_sequences == n_input_sequences
            )
            if (
                not n_open_sequences
                or n_partitions == 1
                or no_improvement
                or iteration == exchanges
            ):
                finished.append(packed)
                break
            if iteration < _PAIRING_ROUNDS:
                n_partitions, part = math.ceil(n_partitions / 2), F.expr("part DIV 2")
            else:
                n_partitions = math.ceil(
                    n_open_pieces / (part_pieces * 2**_PAIRING_ROUNDS)
                )
                part = F.pmod(
                    F.xxhash64("sequence_id", F.lit(iteration)), F.lit(n_partitions)
                )
            finished.append(packed.where(~needs_repack))
            pool, n_input_sequences = (
                packed.where(needs_repack).withColumn("part", part),
                n_open_sequences,
            )
        placements = materialize(
            reduce(DataFrame.union, finished).select("key", *_PLACEMENT_COLUMNS),
            "places",
        )
    return rows.join(placements, "key").select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into rows of `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first into the fullest bin that fits."""
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    free_mask, n_bins = (
        0,
        0,
    )  # Bit r of `free_mask` is set while some bin has exactly r units free.
    bins = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_mask |= 1 << (free_space - length)
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function maps lengths so that any items that fit in one bin still fit. The mapped
    total divided by the mapped capacity is therefore a lower bound. This takes the best bound from
    two families: rounding down to multiples of 1/k, and dropping items below a threshold while
    rounding items above `capacity - threshold` up to a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    orders = np.arange(1, _MAX_DFF_ORDER + 1)[:, None]
    quotients, remainders = np.divmod(sizes * (orders + 1), capacity)
    rounded_totals = (
        np.where(remainders == 0, sizes * orders, quotients * capacity) @ counts
    )
    rounding_bounds = -(-rounded_totals // (orders[:, 0] * capacity))

    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    cum_volume = np.cumsum(sizes * counts)
    cum_counts = np.cumsum(counts)
    medium_volume = cum_volume[capacity - thresholds] - cum_volume[thresholds - 1]
    threshold_bounds = (
        cum_counts[-1]
        - cum_counts[capacity - thresholds]
        - (-medium_volume // capacity)
    )
    return int(max(rounding_bounds.max(), threshold_bounds.max()))


def _repack(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition and compute its gap, keeping the previous packing if it has fewer sequences."""
    pieces = pieces.sort_by("key")
    keys = pieces["key"].to_numpy()
    lengths = pieces["length"].to_numpy()
    previous_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(best_fit_decreasing(lengths, capacity), previous_bins, key=np.max)

    order = np.argsort(bins, kind="stable")
    keys = keys[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = np.searchsorted(bins, bins)
    offsets = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "part": pieces["part"],
            "sequence_id": keys[bin_starts],
            "offset": offsets - offsets[bin_starts],
            "free": capacity - np.bincount(bins, lengths).astype(np.int64)[bins],
            "gap": np.full(
                len(keys), bins[-1] + 1 - bin_count_lower_bound(lengths, capacity)
            ),
        }
    )
