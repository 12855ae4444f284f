"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer, the smallest
hash of its fixed-length substrings, so equal windows have equal anchors. Consecutive windows that
share an anchor form a *segment*. Spark partitions segments by anchor. Each task processes a bounded
batch of anchors at a time: it builds a Burrows-Wheeler transform (BWT) per shard, merges them and
finds duplicates from the longest common prefixes (LCP). Anchors are only partition keys; matches
are always decided on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.llm.bwt import merge_transforms, transform
from counterfoil.llm.frames import (
    CheckpointFn,
    select_texts,
    text_variant_hash,
    workspace,
)
from counterfoil.llm.hashing import window_hashes
from counterfoil.llm.ragged import (
    Ragged,
    run_start_mask,
    split_batches_by_size,
    concat_ranges,
    true_runs,
    align_batches_to_groups,
)
from counterfoil.sources.files import materialize

_TEXT_KEY = ["doc_id", "variant"]
_PIECE_KEY = [*_TEXT_KEY, "offset"]
_PIECE_KEY_SCHEMA = "doc_id long, variant int, offset int"

_PIECE_BYTES = 2**17
_HASH_BATCH_BYTES = 2**16
_MERGE_BATCH_BYTES = 2**18
_SHARDS = 8


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    max_group_size: int = 1024,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    Texts are compared as UTF-8 bytes, and a match never crosses a document boundary. Occurrences
    may be in the same document and may overlap. All occurrences are removed, and duplicate rows
    count as separate occurrences.

    Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, as
    `start` and exclusive `end`), `kept` (the remaining bytes) and `row` (the input columns other
    than the text). Empty and short texts are unchanged. Long texts are processed in chunks.

    Args:
        max_group_size: Maximum number of segments per anchor sent to a task. Larger (skewed)
            groups are split by full-window hash, which gives the same result.
        whole_characters: Whether to remove an entire character if any of its bytes is removed.
    """
    if min_bytes < 1 or max_group_size < 1:
        raise ValueError("min_bytes and crowd must be positive")
    data = F.col("text").cast("binary").alias("data")
    with workspace(documents.sparkSession, "repeats") as checkpoint:
        chunks = _split_into_pieces(
            select_texts(documents).select("doc_id", text_variant_hash(), data),
            min_bytes,
        )
        matches = _find_repeated_spans(chunks, min_bytes, max_group_size, checkpoint)
        spans = matches.groupBy(*_TEXT_KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        spans = materialize(spans, "repeated-spans")

    other_columns = (
        documents[f"`{name}`"] for name in documents.columns if name != "text"
    )
    texts = select_texts(
        documents, text_variant_hash(), F.struct(*other_columns).alias("row")
    )
    with_spans = texts.join(spans.hint("merge"), _TEXT_KEY, "left").select(
        "doc_id",
        "row",
        data,
        F.sort_array(F.coalesce("spans", F.array())).alias("spans"),
    )
    with_spans = with_spans.withColumn("n_bytes", F.length("data").cast("long"))
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    deduplicated = with_spans.mapInArrow(remove_spans, with_spans.schema.toNullable())
    return deduplicated.select(
        "doc_id", "n_bytes", "spans", F.col("data").alias("kept"), "row"
    )


def deduplicate_substrings(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove duplicate substrings and drop documents that become empty as a result.

    Partially matched characters are removed entirely. `n_chars`, if present, is updated to match.
    """
    deduplicated = remove_repeats(documents, min_bytes, whole_characters=True)
    deduplicated = deduplicated.where("length(kept) > 0 OR n_bytes = 0")
    columns = {name: F.col("row")[name] for name in documents.columns if name != "text"}
    columns["text"] = F.col("kept").cast("string")
    if "n_chars" in columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.size("spans") > 0, length).otherwise(
            columns["n_chars"]
        )
    return deduplicated.select(
        *(columns[name].alias(name) for name in documents.columns)
    )


def _split_into_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, with each window in exactly one chunk."""
    offsets = F.sequence(F.lit(0), F.length("data") - window, F.lit(_PIECE_BYTES))
    chunk = F.substring("data", F.col("offset") + 1, F.lit(_PIECE_BYTES + window - 1))
    eligible = texts.where(F.length("data") >= window)
    return eligible.withColumn("offset", F.explode(offsets)).select(
        *_PIECE_KEY, chunk.alias("data")
    )


def _find_repeated_spans(
    chunks: DataFrame, window: int, max_group_size: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return possibly overlapping spans that together cover all duplicate windows.

    Segments with skewed anchors become the input chunks of the next level, which anchors on the
    full window. Groups that are still skewed are exact duplicates, resolved by the level after.
    """
    span_dfs = []
    for level in count():
        resolved_spans, candidates = _plan_level(
            chunks, window, level, max_group_size, checkpoint
        )
        segments = checkpoint(_extract_segments(chunks, candidates))
        partitioned = (
            segments.where("NOT crowded")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        matched_spans = partitioned.mapInArrow(
            partial(_match_segments, window=window),
            "doc_id long, variant int, start int, end int",
        )
        span_dfs += [resolved_spans, matched_spans]
        chunks = segments.where("crowded").select(*_PIECE_KEY, "data")
        if chunks.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)


def _plan_level(
    chunks: DataFrame,
    window: int,
    level: int,
    max_group_size: int,
    checkpoint: CheckpointFn,
) -> tuple[DataFrame, DataFrame]:
    """Return the exact-duplicate spans and the bounds (`cuts`) of candidate segments to compare.

    Candidates are segments whose anchor occurs more than once, since no others can contain a
    duplicate. Identical chunks are deduplicated so that only the first produces candidates.
    """
    anchor_bytes = window if level else (window + 1) // 2
    sketches = chunks.withColumn("digest", F.unhex(F.sha2("data", 256))).mapInArrow(
        partial(_sketch, window=window, anchor_bytes=anchor_bytes, seed=level),
        f"{_PIECE_KEY_SCHEMA}, digest binary, size int, "
        "cuts array<struct<anchor: long, start: int, size: int>>, "
        "tandems array<struct<start: int, end: int>>",
    )
    with workspace(chunks.sparkSession, "anchors") as checkpoint_anchors:
        with workspace(chunks.sparkSession, "sketches") as checkpoint_sketches:
            sketches = checkpoint_sketches(sketches)
            digest_groups = sketches.groupBy("digest").agg(
                F.count("*").alias("copies"),
                F.min(F.struct(*_PIECE_KEY)).alias("first"),
            )
            is_first = F.col("first").isNull() | (
                F.col("first") == F.struct(*_PIECE_KEY)
            )
            full_span = F.expr("array(struct(offset AS start, offset + size AS end))")
            duplicate_digests = checkpoint_sketches(digest_groups.where("copies > 1"))
            annotated = sketches.join(duplicate_digests, "digest", "left").select(
                *_PIECE_KEY,
                F.when(F.col("copies") > 1, full_span)
                .otherwise(F.col("tandems"))
                .alias("settled"),
                F.when(is_first, F.col("cuts")).alias("cuts"),
            )
            annotated = checkpoint_anchors(annotated)
        segments = annotated.select(*_PIECE_KEY, F.inline("cuts"))
        shared_anchors = checkpoint_anchors(
            segments.groupBy("anchor").count().where("count > 1")
        )
        segment = F.struct(
            "start",
            "size",
            "anchor",
            (F.col("count") > max_group_size).alias("crowded"),
        )
        candidates = segments.join(shared_anchors, "anchor").groupBy(*_PIECE_KEY)
        candidates = candidates.agg(F.sort_array(F.collect_set(segment)).alias("cuts"))
        return checkpoint(
            annotated.select(*_TEXT_KEY, F.inline("settled"))
        ), checkpoint(candidates)


def _extract_segments(chunks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Explode each chunk's candidate `cuts` into one row per segment, including its bytes."""
    segments = F.transform(
        "cuts",
        lambda segment: F.struct(
            (F.col("offset") + segment["start"]).alias("offset"),
            F.substring("data", segment["start"] + 1, segment["size"]).alias("data"),
            segment["anchor"].alias("anchor"),
            segment["crowded"].alias("crowded"),
        ),
    )
    return chunks.join(candidates, _PIECE_KEY).select(*_TEXT_KEY, F.inline(segments))


def _sketch(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's bytes with the anchors and bounds of its segments."""
    hashes_per_window = window - anchor_bytes + 1
    for batch in split_batches_by_size(batches, "data", _HASH_BATCH_BYTES):
        chunks = Ragged.of_bytes(batch["data"])
        hashes = window_hashes(chunks.values, anchor_bytes, seed)
        n_windows = chunks.lengths - window + 1
        windows = Ragged.of_lengths(
            concat_ranges(chunks.offsets[:-1], n_windows), n_windows
        )

        # Equal windows have their anchor at the same relative offset. Windows in a segment share
        # one absolute anchor position, so they are distinct, and a duplicate always implies a
        # second segment with that anchor.
        anchor_positions = _sliding_argmin(hashes, hashes_per_window)[windows.values]
        is_start = run_start_mask(anchor_positions)
        starts = windows.where(is_start)
        sizes = np.diff(np.flatnonzero(is_start), append=len(is_start)) + window - 1
        anchors = hashes[anchor_positions[is_start]].view(np.int64)
        extents = _tandem_extents(chunks.values, starts, sizes, anchors)

        keep_mask = extents > 0
        is_tandem = extents > sizes
        starts_in_chunk = (starts.values - chunks.offsets[starts.owners]).astype(
            np.int32
        )
        segments = starts.where(keep_mask).to_structs(
            anchor=anchors[keep_mask],
            start=starts_in_chunk[keep_mask],
            size=sizes[keep_mask].astype(np.int32),
        )
        starts_in_text = (starts_in_chunk + batch["offset"].to_numpy()[starts.owners])[
            is_tandem
        ]
        tandems = starts.where(is_tandem).to_structs(
            start=starts_in_text, end=starts_in_text + extents[is_tandem]
        )
        yield (
            batch.drop_columns("data")
            .append_column("size", pa.array(chunks.lengths, pa.int32()))
            .append_column("cuts", segments)
            .append_column("tandems", tandems)
        )


def _tandem_extents(
    data: np.ndarray, starts: Ragged, sizes: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return each segment's byte length including its tandem repeats, and 0 for those repeats.

    Periodic text produces one segment per repetition, but only the first is needed.
    """
    extents = sizes.astype(np.int32)
    first_idx = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(sizes) | run_start_mask(starts.owners)
    )
    last_idx = np.append(first_idx[1:], len(sizes)) - 1
    for first, last in zip(
        first_idx[last_idx > first_idx], last_idx[last_idx > first_idx]
    ):
        run = data[starts.values[first] : starts.values[last] + sizes[last]]
        period = starts.values[first + 1] - starts.values[first]
        if np.array_equal(run[period:], run[:-period]):
            extents[first], extents[first + 1 : last + 1] = len(run), 0
    return extents


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` values."""
    indices = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        right_is_smaller = values[step:] < values[:-step]
        indices = indices[:-step] + right_is_smaller * (
            indices[step:] - indices[:-step]
        )
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return indices


def _match_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by duplicate windows. Input segments must be sorted by anchor."""
    for batch in align_batches_to_groups(batches, "anchor"):
        group_starts = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
        byte_offsets = Ragged.of_bytes(batch["data"]).offsets[group_starts]
        bounds = group_starts[
            run_start_mask(byte_offsets // _MERGE_BATCH_BYTES)
        ].tolist()
        for start, end in pairwise([*bounds, len(batch)]):
            segments = batch.slice(start, end - start)
            encoded = segments["data"].dictionary_encode()
            codes = encoded.indices.to_numpy()
            distinct = Ragged.of_bytes(encoded.dictionary)
            is_repeated = _mark_repeated_windows(
                distinct, np.bincount(codes), window
            ).take(codes)
            starts, ends = true_runs(is_repeated)
            row_ids = starts.owners
            shift = (
                segments["offset"].to_numpy()[row_ids] - is_repeated.offsets[row_ids]
            )
            yield (
                segments.select(_TEXT_KEY)
                .take(row_ids)
                .append_column("start", pa.array(starts.values + shift, pa.int32()))
                .append_column("end", pa.array(ends + shift + window - 1, pa.int32()))
            )


def _mark_repeated_windows(strings: Ragged, counts: np.ndarray, window: int) -> Ragged:
    """Flag the start of every window that occurs more than once, weighting strings by `counts`."""
    byte_indices = strings.with_values(np.arange(len(strings.values)))
    shards, positions = [], []
    for shard in range(min(_SHARDS, len(strings))):
        shard_indices = byte_indices.take(np.arange(shard, len(strings), _SHARDS))
        shards.append(
            transform(shard_indices.with_values(strings.values[shard_indices.values]))
        )
        positions.append(np.append(shard_indices.values, -1)[shards[-1].places])
    interleave, lcp = merge_transforms(shards, window)
    positions = np.concatenate(positions)[interleave]

    row_ids = strings.owners
    is_window = strings.offsets[row_ids + 1] - byte_indices.values >= window
    occurrences = np.append(counts[row_ids] * is_window, 0)[positions]
    interval_ids = np.cumsum(lcp < window)
    is_repeated = np.zeros(len(strings.values), bool)
    is_repeated[positions[np.bincount(interval_ids, occurrences)[interval_ids] > 1]] = (
        True
    )
    return strings.with_values(is_repeated)


def _remove_spans(
    batches: Iterator[pa.RecordBatch], whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans where they overlap or touch, then remove the covered bytes."""
    for batch in split_batches_by_size(batches, "data"):
        texts, spans = Ragged.of_bytes(batch["data"]), batch["spans"].flatten()
        row_ids = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        starts = spans.field("start").to_numpy() + texts.offsets[row_ids]
        ends = spans.field("end").to_numpy() + texts.offsets[row_ids]
        if whole_characters:
            is_continuation = np.append(texts.values >> 6 == 0b10, False)
            is_continuation[texts.offsets] = False
            while is_continuation[starts].any() or is_continuation[ends].any():
                starts, ends = (
                    starts - is_continuation[starts],
                    ends + is_continuation[ends],
                )
        max_ends = np.maximum.accumulate(ends)
        is_start = run_start_mask(row_ids) | (starts > np.roll(max_ends, 1))
        row_ids, starts, ends = (
            row_ids[is_start],
            starts[is_start],
            max_ends[np.roll(is_start, -1)],
        )

        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        n_removed = np.bincount(row_ids, ends - starts, len(batch)).astype(np.int64)
        remaining = Ragged.of_lengths(
            texts.values[keep_mask], texts.lengths - n_removed
        )
        starts, ends = (
            (pos - texts.offsets[row_ids]).astype(np.int32) for pos in (starts, ends)
        )
        merged_spans = Ragged.of_lengths(
            row_ids, np.bincount(row_ids, minlength=len(batch))
        )
        merged_spans = merged_spans.to_structs(start=starts, end=ends)
        columns = dict(zip(batch.column_names, batch.columns))
        yield pa.record_batch(
            columns | {"data": remaining.to_binary(), "spans": merged_spans}
        )
