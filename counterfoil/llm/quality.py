"""NB-SVM quality classifier: a linear SVM on naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary features for its hashed word and word-shape n-grams. Features
are scaled by their log-count ratio between high- and low-quality texts, and a linear model with
hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.llm.frames import select_texts, workspace
from counterfoil.llm.hashing import (
    ASCII_LOWER,
    mix64,
    ngram_hashes,
    translate_bytes,
    word_hashes,
)
from counterfoil.llm.ragged import (
    Ragged,
    run_start_mask,
    split_batches_by_size,
    concat_ranges,
)
from counterfoil.llm.training import Calibration, labelled_sample

_FEATURE_BITS = 20
_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.05

# Word shapes map uppercase letters to X, digits to 9 and all other letters to x.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"X" * 26 + b"9" * 10 + b"x" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Takes a few megabytes regardless of training set size."""

    machine: _LinearClassifier
    calibration: Calibration

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, using only each row's full text.

        Requires no shuffle. Empty texts are scored normally, and duplicate rows are preserved.
        """
        return select_texts(documents).mapInArrow(
            self._score_batches, "doc_id long, score double"
        )

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            scores = self.calibration(
                self.machine.margins(_extract_features(batch["text"]))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_indicators: int = 12_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Fit a classifier on the documents that have a `label` of 0 or 1 in `labels`.

    Without labels every score is 0.5. Rows with the same id count as one example.

    Args:
        max_examples: Maximum number of labelled documents to train on.
        max_indicators: Maximum total number of n-gram indicators (four bytes each) in the training
            set. The limit is enforced by dropping documents, never by truncating them.
        cost: The SVM's C parameter, which weights the hinge loss against regularization.
    """
    with workspace(documents.sparkSession, "quality") as checkpoint:
        examples = labelled_sample(documents, labels, max_examples).mapInArrow(
            _featurize, "doc_id long, label int, features array<int>"
        )
        examples = examples.groupBy("doc_id", "label").agg(
            F.max("features").alias("features")
        )
        examples = checkpoint(examples.withColumn("ticket", F.xxhash64("doc_id")))
        sizes = examples.select("ticket", F.size("features").alias("size")).toArrow()
        sizes = sizes.sort_by("ticket")
        over_limit = (
            np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) > max_indicators
        )
        if over_limit.any():
            examples = examples.where(
                F.col("ticket") < sizes["ticket"][over_limit.argmax()].as_py()
            )
        sample = examples.toArrow()
    rows = [
        row for chunk in sample["features"].chunks for row in Ragged.of_lists(chunk)
    ]
    order = np.argsort(sample["ticket"].to_numpy())
    rows, is_positive = [rows[i] for i in order], sample["label"].to_numpy()[order] == 1

    margins = np.zeros(len(rows))
    for fold in range(_FOLDS):
        train_idx = np.flatnonzero(np.arange(len(rows)) % _FOLDS != fold)
        model = _LinearClassifier.fit(
            [rows[i] for i in train_idx], is_positive[train_idx], cost
        )
        for i in range(fold, len(rows), _FOLDS):
            margins[i] = model.margins(Ragged.of_rows([rows[i]], np.int32))[0]
    return QualityModel(
        _LinearClassifier.fit(rows, is_positive, cost),
        Calibration.fit(margins, is_positive),
    )


@dataclass(frozen=True)
class _LinearClassifier:
    """A linear model on binary features that are scaled by `ratios` and then L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def fit(
        rows: list[np.ndarray], is_positive: np.ndarray, cost: float
    ) -> _LinearClassifier:
        ratios = _log_count_ratios(rows, is_positive)
        weights, bias = np.zeros_like(ratios), 0.0
        signs = np.where(is_positive, 1.0, -1.0).tolist()
        duals = [0.0] * len(rows)
        norms = [float(np.linalg.norm(ratios[row])) or 1.0 for row in rows]
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EPOCHS):
            max_step = 0.0
            for i in rng.permutation(len(rows)).tolist():
                row, sign = rows[i].astype(np.intp), signs[i]
                values = ratios[row] / norms[i]
                gradient = sign * (float(weights[row] @ values) + bias) - 1
                # Including the constant bias feature, each row's squared norm is 2.
                step = min(max(duals[i] - gradient / 2, 0.0), cost) - duals[i]
                if step:
                    duals[i] += step
                    weights[row] += step * sign * values
                    bias += step * sign
                    max_step = max(max_step, abs(step))
            if max_step < _TOLERANCE * min(cost, 1):
                break
        return _LinearClassifier(ratios, weights, bias)

    def margins(self, features: Ragged) -> np.ndarray:
        values = self.ratios[features.values]
        norms = np.sqrt(features.with_values(values * values).sums())
        dot_products = features.with_values(
            values * self.weights[features.values]
        ).sums()
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def _log_count_ratios(rows: list[np.ndarray], is_positive: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in positive vs. negative examples.

    Both classes use the same additive smoothing, so unseen features have a log ratio of 0.
    """
    counts = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    for row, label in zip(rows, is_positive.tolist()):
        counts[int(label), row] += 1
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_negative, log_positive = np.log(counts / totals + 1 / totals.min())
    return log_positive - log_negative


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        features = _extract_features(batch["text"]).to_lists()
        yield batch.select(["doc_id", "label"]).append_column("features", features)


def _extract_features(column: pa.Array) -> Ragged:
    """Return the distinct hashed feature indices of each text.

    Features include word unigrams and bigrams, and word-shape n-grams up to trigrams. Shapes also
    encode whether a word repeats the previous one, so that signal generalizes to unseen words. The
    remaining features are thresholds on text length and on the fraction of duplicate bigrams.
    """
    texts = Ragged.of_bytes(column)
    words = word_hashes(translate_bytes(texts, ASCII_LOWER))
    char_classes = translate_bytes(texts, _WORD_SHAPE_TABLE)
    is_run_start = run_start_mask(char_classes.values)
    is_run_start[texts.offsets[:-1][texts.lengths > 0]] = True
    is_new_word = run_start_mask(words.values) | run_start_mask(words.owners)
    shapes = words.with_values(
        mix64(word_hashes(char_classes.where(is_run_start)).values + is_new_word)
    )

    bigrams = ngram_hashes(words, 2)
    distinct_bigrams = bigrams.distinct()
    duplicate_fraction = 1 - (distinct_bigrams.lengths + 1) / (bigrams.lengths + 1)
    hashes = words.joined(
        distinct_bigrams,
        *(ngram_hashes(shapes, n) for n in (1, 2, 3)),
        _threshold_features(1, np.maximum(32 - 4 * np.log2(words.lengths + 1), 0)),
        _threshold_features(2, 32 * duplicate_fraction),
    )
    feature_indices = hashes.values >> np.uint64(64 - _FEATURE_BITS)
    return hashes.with_values(feature_indices.astype(np.int32)).distinct()


def _threshold_features(metric_id: int, values: np.ndarray) -> Ragged:
    """Thermometer-encode a per-text metric, with one hash for each integer threshold it reaches."""
    n_levels = values.astype(np.int64)
    return Ragged.of_lengths(
        mix64(concat_ranges(metric_id << 32, n_levels).astype(np.uint64)), n_levels
    )
