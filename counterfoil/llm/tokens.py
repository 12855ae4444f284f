"""Tokenize documents into chunks of token ids using a `tokenizers` vocabulary file."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.llm.encoders import Encoder, create_encoder
from counterfoil.llm.frames import select_texts
from counterfoil.llm.ragged import Ragged, split_batches_by_size, concat_ranges

_ENCODE_BATCH_BYTES = 2**22
_TEXTS_PER_BATCH = 64


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "give the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return Path(directory) / name


def tokenize_documents(
    documents: DataFrame, vocab_path: str | Path, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each row's full text, append `end_id` and split into chunks of up to `max_tokens`.

    Only a document's first chunk can be shorter than `max_tokens`. An empty text yields just
    `end_id`, and duplicate rows are tokenized separately. `vocab_path` is read on the driver, and
    the vocabulary is sent to the executors.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (packed as little-endian uint32).
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    encoder = create_encoder(Path(vocab_path).read_text(encoding="utf-8"))
    texts = select_texts(documents).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(
        partial(
            _tokenize_batches, encoder=encoder, max_tokens=max_tokens, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in split_batches_by_size(batches, "text", _ENCODE_BATCH_BYTES):
        words, tokens = encoder.encode(Ragged.of_bytes(batch["text"]))
        for first_row in range(0, len(batch), _TEXTS_PER_BATCH):
            row_ids = np.arange(
                first_row, min(first_row + _TEXTS_PER_BATCH, len(batch))
            )
            doc_words = words.take(row_ids)
            word_tokens = tokens.take(doc_words.values)
            doc_offsets = word_tokens.offsets[doc_words.offsets]
            token_ids = np.insert(word_tokens.values, doc_offsets[1:], end_id).astype(
                "<u4"
            )

            n_tokens = np.diff(doc_offsets) + 1
            n_chunks = -(-n_tokens // max_tokens)
            chunk_idx = concat_ranges(0, n_chunks)
            end = (
                np.repeat(n_tokens - (n_chunks - 1) * max_tokens, n_chunks)
                + chunk_idx * max_tokens
            )
            start = np.maximum(end - max_tokens, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(np.repeat(row_ids, n_chunks)),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": Ragged.of_lengths(token_ids, end - start).to_binary(),
                }
            )
