"""k-nearest-neighbour (kNN) toxicity classifier that returns the neighbours as evidence.

Abuse is usually a few words in an otherwise ordinary text, so kNN over the full vocabulary would
match on topic. The vocabulary is therefore limited to *cues*: words associated with toxicity in the
labelled examples. Each text is represented as a TF-IDF vector over the cues, plus a text-specific
length dimension that down-weights isolated cues. Long texts are also scored in overlapping windows
and take the maximum vote, so surrounding text cannot dilute an abusive passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterfoil.llm.block_max import BlockMaxIndex, SparseRows
from counterfoil.llm.frames import CheckpointFn, select_texts, workspace
from counterfoil.llm.hashing import ngram_hashes, span_hashes, word_spans
from counterfoil.llm.ragged import (
    Ragged,
    run_start_mask,
    find_sorted,
    groups,
    split_batches_by_size,
    concat_ranges,
    align_batches_to_groups,
)
from counterfoil.llm.training import Calibration, labelled_sample
from counterfoil.sources.files import materialize

_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_OTHER_SEPARATORS = r"[^\pL\pM\pN\x00-\x7F]"

# Calibration uses out-of-fold votes: the vocabulary and index both exclude the example's fold.
_FOLDS = 5

# Minimum Jaccard similarity of word bigrams for two examples to count as near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.8

# Minimum fraction of toxic examples for a cue, and roughly how many words may pass by chance.
_CUE_PRECISION = 0.85
_CHANCE_CUES = 8

# Squared weight that each word adds to a text's length dimension.
_WORD_MASS = 0.5

# Smoothing prior: the weight of a non-toxic pseudo-neighbour, so a few weak matches can't dominate.
_PRIOR_WEIGHT = 1.0

# Windows overlap by 50%, so any passage of half this length fits entirely within one.
_WINDOW_WORDS = 1024

_QUERIES_PER_STEP = 1024
_CUE_COUNTS_SCHEMA = "n_words long, terms array<int>, places array<long>"
_EVIDENCE_TYPE = "array<struct<doc_id: long, label: int, cosine: double>>"


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    labelled: DataFrame | None = None,
    neighbours: int = 15,
    max_examples: int = 20_000,
    max_cues: int = 20_000,
) -> DataFrame:
    """Score each document's full text, training on the ids that have a `label` of 0 or 1.

    Document frequencies are computed over all of `documents`. A text with no cues, such as an
    empty one, has no neighbours and gets the toxic rate among examples with no cues. Without
    labels every score is 0.5. Duplicate input rows produce duplicate output rows.

    Returns `doc_id`, `score` (the calibrated probability of label 1) and `evidence`: the `doc_id`,
    `label` and `cosine` of each neighbour, nearest first, with ties broken by ascending id. Score
    and evidence come from the full text, unless one of its 1,024-word windows has a higher vote.

    Args:
        labelled: The documents that `labels` refers to, if they aren't among `documents`.
        max_examples: Maximum number of labelled documents to train on and index.
        max_cues: Maximum vocabulary size.
    """
    with workspace(documents.sparkSession, "toxicity") as checkpoint:
        sample = labelled_sample(
            documents if labelled is None else labelled, labels, max_examples
        )
        examples = checkpoint(_deduplicate_examples(sample))
        vocabularies = _build_cue_vocabularies(examples, max_cues, checkpoint)
        cues = np.unique(np.concatenate(vocabularies))

        count_cues = partial(_count_cues, cues=cues)
        cue_counts = _sanitize_utf8(select_texts(documents)).mapInArrow(
            count_cues, f"doc_id long, {_CUE_COUNTS_SCHEMA}"
        )
        cue_counts = checkpoint(cue_counts)
        idf = _compute_idf(cue_counts, len(cues))
        train = examples.select("doc_id", "label", "fold", "text")
        train = train.mapInArrow(
            count_cues, f"doc_id long, label int, fold int, {_CUE_COUNTS_SCHEMA}"
        )
        train = train.toArrow().sort_by("doc_id")

        weights = [idf * np.isin(cues, vocabulary) for vocabulary in vocabularies]
        folds = train["fold"].to_numpy()
        votes = np.zeros(len(train))
        for fold in range(_FOLDS):
            voters = _Voters.of(train.filter(folds != fold), weights[fold], neighbours)
            votes[folds == fold] = voters.vote(train.filter(folds == fold))[0]
        score_batches = partial(
            _score_batches,
            voters=_Voters.of(train, weights[_FOLDS], neighbours),
            calibration=Calibration.fit(votes, train["label"].to_numpy() == 1),
        )
        scores = cue_counts.mapInArrow(
            score_batches, f"doc_id long, score double, evidence {_EVIDENCE_TYPE}"
        )
        return materialize(scores, "toxicity-scores")


def drop_toxic_documents(
    documents: DataFrame, scores: DataFrame, threshold: float
) -> DataFrame:
    """Drop documents whose id is null or has any score at or above `threshold`."""
    toxic_ids = scores.where(F.col("score") >= threshold).select("doc_id")
    rows = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    return (
        rows.where("doc_id IS NOT NULL")
        .join(toxic_ids, "doc_id", "left_anti")
        .select("row.*")
    )


@dataclass(frozen=True)
class _Voters:
    """A kNN classifier over the indexed examples. `idf` is 0 for out-of-vocabulary words."""

    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    idf: np.ndarray
    neighbours: int

    @staticmethod
    def of(examples: pa.Table, idf: np.ndarray, neighbours: int) -> "_Voters":
        examples = examples.filter(_tfidf_vectors(examples, idf).terms.lengths > 0)
        ids = examples["doc_id"].to_numpy()
        labels = examples["label"].to_numpy()
        return _Voters(
            BlockMaxIndex(_tfidf_vectors(examples, idf)), ids, labels, idf, neighbours
        )

    def vote(self, texts: pa.Table) -> tuple[np.ndarray, pa.Array]:
        """Return the maximum vote across each text's passages, with its evidence."""
        if not len(texts):
            return self._vote_on(texts)
        passages, text_idx = _split_passages(texts)
        offsets = range(0, len(passages), _QUERIES_PER_STEP)
        results = [
            self._vote_on(passages.slice(offset, _QUERIES_PER_STEP))
            for offset in offsets
        ]
        votes, evidence = zip(*results)
        votes = np.concatenate(votes)
        best_idx = np.lexsort((-votes, text_idx))[run_start_mask(text_idx)]
        return votes[best_idx], pa.concat_arrays(evidence).take(best_idx)

    def _vote_on(self, texts: pa.Table) -> tuple[np.ndarray, pa.Array]:
        """Return each text's cosine-weighted fraction of toxic neighbours, with its evidence."""
        rows, cosines = self.index.search(
            _tfidf_vectors(texts, self.idf), self.neighbours
        )
        similarities = Ragged.of_lengths(cosines[rows >= 0], (rows >= 0).sum(axis=1))
        rows = rows[rows >= 0]
        toxic_weights = similarities.with_values(
            similarities.values * self.labels[rows]
        )
        evidence = similarities.to_structs(
            doc_id=self.ids[rows], label=self.labels[rows], cosine=similarities.values
        )
        return toxic_weights.sums() / (similarities.sums() + _PRIOR_WEIGHT), evidence


def _split_passages(texts: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return each full text, then its sliding windows if it is long, with source row indices."""
    terms, positions = (
        Ragged.of_lists(texts[name].combine_chunks()) for name in ("terms", "places")
    )
    n_words = texts["n_words"].to_numpy()
    stride = _WINDOW_WORDS // 2
    n_windows = np.where(n_words > _WINDOW_WORDS, (n_words - 1) // stride, 0)
    text_idx = np.repeat(np.arange(len(texts)), n_windows + 1)
    window_idx = concat_ranges(-1, n_windows + 1)
    sizes = np.where(window_idx < 0, n_words[text_idx], _WINDOW_WORDS)

    offsets = np.cumsum(n_words) - n_words
    starts = offsets[text_idx] + np.clip(
        window_idx * stride, 0, n_words[text_idx] - sizes
    )
    lo, hi = np.searchsorted(
        offsets[positions.owners] + positions.values, [starts, starts + sizes]
    )
    passage_terms = Ragged.of_lengths(terms.values[concat_ranges(lo, hi - lo)], hi - lo)
    return pa.table({"n_words": sizes, "terms": passage_terms.to_lists()}), text_idx


def _tfidf_vectors(texts: pa.Table, idf: np.ndarray) -> SparseRows:
    terms, counts = Ragged.of_lists(texts["terms"].combine_chunks()).counted()
    weights = (1 + np.log(counts)) * idf[terms.values]
    terms = terms.where(weights > 0)
    weights = weights[weights > 0]
    length_penalty = _WORD_MASS * texts["n_words"].to_numpy()
    norms = np.sqrt(terms.with_values(weights * weights).sums() + length_penalty)
    return SparseRows(terms, weights / norms[terms.owners])


def _sanitize_utf8(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", F.make_valid_utf8("text"))


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates per label, so a heavily duplicated text's words don't all become cues.

    MinHash is only used to group candidates. Exact Jaccard similarity of bigrams confirms a match.
    """
    schema = "doc_id long, text string, label int, signature long"
    hashed = (
        _sanitize_utf8(sample)
        .distinct()
        .mapInArrow(_compute_minhash, schema)
        .repartition("signature", "label")
    )
    hashed = hashed.sortWithinPartitions("signature", "label", "doc_id", "text")
    deduplicated = hashed.mapInArrow(
        _deduplicate_batches, f"{schema}, words array<long>"
    )
    return deduplicated.withColumn(
        "fold", F.pmod("signature", F.lit(_FOLDS)).cast("int")
    )


def _build_cue_vocabularies(
    examples: DataFrame, max_cues: int, checkpoint: CheckpointFn
) -> list[np.ndarray]:
    """Build one cue vocabulary per held-out fold, followed by one from all examples."""

    def count_excluding_fold(fold: int) -> Column:
        is_train = F.col("fold") != fold
        toxic_count = F.count_if(is_train & (F.col("label") == 1))
        return F.struct(toxic_count.alias("toxic"), F.count_if(is_train).alias("seen"))

    by_word = examples.select(
        "label", "fold", F.explode("words").alias("word")
    ).groupBy("word")
    word_counts = checkpoint(
        by_word.agg(
            F.array(*map(count_excluding_fold, range(_FOLDS + 1))).alias("tallies")
        )
    )
    word_counts = word_counts.select(
        "word", F.posexplode("tallies").alias("fold", "tally")
    )
    word_counts = word_counts.select("word", "fold", "tally.*")
    fold_stats = word_counts.groupBy("fold").agg(
        F.try_divide(F.sum("toxic"), F.sum("seen")).alias("rate"),
        F.count_if(F.col("seen") > 2).alias("tested"),
    )

    def log_likelihood_ratio(count: Column, probability: Column) -> Column:
        return F.zeroifnull(
            count * F.log(F.try_divide(count, probability * F.col("seen")))
        )

    toxic_count, rate = F.col("toxic"), F.col("rate")
    rank_window = Window.partitionBy("fold").orderBy(F.desc("evidence"), "word")
    cues = (
        word_counts.where(
            (toxic_count > 2) & (toxic_count >= _CUE_PRECISION * F.col("seen"))
        )
        .join(F.broadcast(fold_stats), "fold")
        .withColumn(
            "evidence",
            log_likelihood_ratio(toxic_count, rate)
            + log_likelihood_ratio(F.col("seen") - toxic_count, 1 - rate),
        )
        .where(F.col("evidence") > F.log1p(F.col("tested") / _CHANCE_CUES))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= max_cues)
        .select("fold", "word")
        .toArrow()
    )
    return [
        cues["word"].to_numpy()[cues["fold"].to_numpy() == fold]
        for fold in range(_FOLDS + 1)
    ]


def _compute_idf(cue_counts: DataFrame, n_cues: int) -> np.ndarray:
    terms = cue_counts.select(F.explode(F.array_distinct("terms")).alias("term"))
    doc_counts = terms.groupBy("term").count().toArrow()
    frequencies = np.zeros(n_cues)
    frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return 1 + np.log((1 + cue_counts.count()) / (1 + frequencies))


def _hash_words(column: pa.Array) -> Ragged:
    """Tokenize each text into lowercase alphanumeric words and hash them."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), _OTHER_SEPARATORS, " "
    )
    texts = Ragged.of_bytes(normalized)
    starts, lengths = word_spans(texts, _WORD_BYTES)
    return starts.with_values(span_hashes(texts.values, starts.values, lengths))


def _compute_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        bigrams = ngram_hashes(_hash_words(batch["text"]), 2)
        signatures = np.zeros(len(batch), np.uint64)
        np.maximum.at(signatures, bigrams.owners, bigrams.values)
        yield batch.append_column("signature", pa.array(signatures.view(np.int64)))


def _add_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        words = _hash_words(batch["text"])
        distinct_words = words.with_values(words.values.view(np.int64)).distinct()
        with_words = batch.append_column("words", distinct_words.to_lists())
        yield with_words.append_column(
            "pairs", ngram_hashes(words, 2).distinct().to_lists()
        )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(
        _add_word_hashes(batches), "signature", "label"
    ):
        buckets = groups([batch], "signature", "label")
        keep_masks = [
            _non_duplicate_mask(Ragged.of_lists(bucket["pairs"])) for bucket in buckets
        ]
        yield batch.drop_columns("pairs").filter(np.concatenate(keep_masks))


def _non_duplicate_mask(bigrams: Ragged) -> np.ndarray:
    """Return a mask of the bigram sets that are not near-duplicates of an earlier retained set."""
    keep_mask = np.ones(len(bigrams), bool)
    sizes = bigrams.lengths
    if len(bigrams) == 1:
        return keep_mask
    order = np.argsort(bigrams.values)
    values = bigrams.values[order]
    row_indices = bigrams.owners[order]
    for row, row_bigrams in enumerate(bigrams):
        if keep_mask[row]:
            lo, hi = (
                np.searchsorted(values, row_bigrams, side) for side in ("left", "right")
            )
            overlap = np.bincount(
                row_indices[concat_ranges(lo, hi - lo)], minlength=len(bigrams)
            )
            is_distinct = overlap < _NEAR_DUPLICATE_THRESHOLD * (
                len(row_bigrams) + sizes - overlap
            )
            keep_mask[row + 1 :] &= is_distinct[row + 1 :]
    return keep_mask


def _count_cues(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its word count, its cues in order, and their word positions."""
    cue_prefilter = np.zeros(2**20, bool)
    cue_prefilter[cues % len(cue_prefilter)] = True
    for batch in split_batches_by_size(batches, "text"):
        words = _hash_words(batch["text"])
        hashes = words.values.view(np.int64)
        is_candidate = cue_prefilter[hashes & (len(cue_prefilter) - 1)]
        positions = words.with_values(np.arange(len(hashes))).where(is_candidate)
        terms = find_sorted(cues, hashes[positions.values]).astype(np.int32)
        positions = positions.where(terms >= 0)
        terms = terms[terms >= 0]
        positions = positions.with_values(
            positions.values - words.offsets[positions.owners]
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(words.lengths))
            .append_column("terms", positions.with_values(terms).to_lists())
            .append_column("places", positions.to_lists())
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], voters: _Voters, calibration: Calibration
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _QUERIES_PER_STEP):
            texts = batch.slice(offset, _QUERIES_PER_STEP)
            votes, evidence = voters.vote(pa.table(texts))
            columns = {
                "doc_id": texts["doc_id"],
                "score": calibration(votes),
                "evidence": evidence,
            }
            yield pa.record_batch(columns)
