"""Batch encoders that convert texts to token ids using a `tokenizers` definition."""

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from counterfoil.llm.ragged import Ragged, run_start_mask

# Pre-tokenization pattern of byte-level tokenizers. BPE merges apply within each match.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from 256 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Characters with a lower lead byte (Latin, Greek, Cyrillic) are stable across Unicode versions.
_FIRST_UNSTABLE_LEAD_BYTE = 0xD4

_WORDS_PER_CALL = 1024
_LONGEST_PLAIN_WORD = 256


class Encoder:
    """Generic encoder for any tokenizer. Treats each text as a single word."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def encode(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Return the word indices for each text and the token ids for each word index."""
        word_indices = Ragged(np.arange(len(texts)), np.arange(len(texts) + 1))
        return word_indices, Ragged.of_rows(
            [self._ids(text) for text in texts], np.uint32
        )

    def _ids(self, text: np.ndarray) -> np.ndarray:
        batch = [text.tobytes().decode()]
        [encoded] = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _ByteLevelEncoder(Encoder):
    """Byte-level BPE encoder that produces the same ids as `Encoder` several times faster.

    Byte-level BPE never merges across a space followed by a visible character, so texts are split
    there and each distinct word in a batch is encoded once. `tiktoken` encodes plain words; words
    with a special token or a newer Unicode character fall back to the original tokenizer.
    """

    def __init__(self, definition: str, config: dict) -> None:
        super().__init__(definition)
        remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): id_
            for token, id_ in config["model"]["vocab"].items()
        }
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        vocab = self._ranks | special_tokens
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        self._is_plain = np.arange(256) < _FIRST_UNSTABLE_LEAD_BYTE
        self._opens_word = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
        for token in special_tokens:
            self._is_plain[token[0]] = self._opens_word[token[0]] = False

    def encode(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        data = texts.values
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start = np.zeros(len(data), bool)
        is_word_start[spaces] = self._opens_word.take(data.take(spaces + 1))
        is_word_start[texts.offsets[:-1][texts.lengths > 0]] = True
        starts = np.flatnonzero(is_word_start)
        words = (
            Ragged(data, np.append(starts, len(data))).to_binary().dictionary_encode()
        )
        word_indices = Ragged(
            words.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
        )
        return word_indices, self._encode_words(Ragged.of_bytes(words.dictionary))

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode each run of words in one call, then map tokens back to words by byte length."""
        data = np.append(words.values, np.uint8(0))
        starts = words.offsets[:-1]
        is_plain = words.where(~self._is_plain[words.values]).lengths == 0
        is_plain &= words.lengths <= _LONGEST_PLAIN_WORD
        continues_run = (data[starts] == ord(" ")) & self._opens_word[data[starts + 1]]
        continues_run &= (words.lengths > 1) & ~run_start_mask(is_plain)
        continues_run[::_WORDS_PER_CALL] = False
        runs = Ragged(data, np.append(starts[~continues_run], len(words.values)))
        encoded = [
            (
                self._merger.encode_to_numpy(run.tobytes().decode())
                if plain
                else self._ids(run)
            )
            for run, plain in zip(runs, is_plain[~continues_run])
        ]
        ids = Ragged.of_rows(encoded, np.uint32).values
        token_ends = np.cumsum(self._token_bytes.take(ids))
        return Ragged(ids, np.searchsorted(token_ends, words.offsets, side="right"))

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "merges",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def create_encoder(definition: str) -> Encoder:
    """Return the fastest encoder that supports the given JSON tokenizer definition."""
    config = json.loads(Tokenizer.from_str(definition).to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and all(
            model["vocab"].get(a + b) == id_
            for id_, (a, b) in enumerate(model["merges"], 256)
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    return (
        _ByteLevelEncoder(definition, config) if is_byte_level else Encoder(definition)
    )
