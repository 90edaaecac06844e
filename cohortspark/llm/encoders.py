"""Tokenization with a Hugging Face `tokenizers` (.json) or SentencePiece (.model) vocabulary.

These tokenizers never merge tokens across a space that follows a visible character. Splitting texts at those
spaces keeps the tokenizer's input short regardless of text length, and lets each distinct segment be encoded
only once. The resulting token ids match those from encoding the whole text.
"""

import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from cohortspark.llm.batches import as_bytes, slice_by_bytes, buffers, sizes_to_offsets
from cohortspark.sources.files import HadoopFileSystem

MAX_VOCABULARY_BYTES = 64 * 2**20
REMEMBERED_SEGMENTS = 300_000
REMEMBERED_ID_BYTES = 64
LIBRARY_BATCH_BYTES = 2**12
TEXT_BATCH_BYTES = 2 * 2**20

# Splitting is disabled for a tokenizer if it changes the token ids of this probe text.
_PROBE = " It's one of the  2 000 (or so) words,\tin a row \n\n as well as été à 東京 . <s> x "

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies map the space and non-printable bytes to consecutive code points starting at U+0100.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SPELLING = [
    256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]

BatchEncoder = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the tasks so that executors need no local copy."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read a vocabulary from a local path or URI. A bare file name is resolved against `TOKENIZER_DIR`."""
        if not os.path.dirname(path):
            path = os.path.join(os.environ["TOKENIZER_DIR"], path)
        content = (
            HadoopFileSystem(spark, path).read(path)
            if "://" in path
            else Path(path).read_bytes()
        )
        if len(content) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{path} is too large for a vocabulary: {len(content):,} bytes."
            )
        return cls(content, path.endswith(".model"))


@lru_cache(maxsize=1)
def encoder_of(vocabulary: Vocabulary) -> "Encoder":
    """Return this Python worker's encoder. The encoder and its segment cache are reused across tasks."""
    return Encoder(vocabulary)


def find_safe_split_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a visible character and are not at the start or end of a text."""
    is_safe = data == 0x20
    is_safe[1:] &= data[:-1] > 0x20
    # Other Unicode spaces and SentencePiece's whitespace marker have the UTF-8 lead byte C2, E1, E2 or E3.
    is_safe[2:] &= data[:-2] != 0xC2
    is_safe[3:] &= data[:-3] - np.uint8(0xE1) > 2
    is_safe[offsets[offsets < len(data)]] = False
    is_safe[offsets[offsets > 0] - 1] = False
    return is_safe


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark periods and commas after a lowercase ASCII letter, and both sides of a newline between visible ASCII."""
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    newlines = newlines[
        (data[newlines - 1] - np.uint8(0x21) < 0x5E)
        & (data[newlines + 1] - np.uint8(0x21) < 0x5E)
    ]
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    return is_boundary


class Encoder:
    """Encodes batches of texts without BOS, EOS or padding tokens, using a bounded cache of encoded segments.

    The tokenizers run single-threaded, since Spark already runs one task per core.
    """

    def __init__(self, vocabulary: Vocabulary):
        # SentencePiece prepends a space to every input, so each segment's leading space must be dropped.
        self._drops_space = vocabulary.is_sentencepiece
        self._encode, self._cuts_words = (
            _load_sentencepiece_encoder
            if self._drops_space
            else _load_huggingface_encoder
        )(vocabulary.content)
        self._known: dict[bytes, bytes] = {}
        self.cuts_texts = True
        self.cuts_texts = (
            self.ids(pa.array([_PROBE]))[0].tolist() == self._encode([_PROBE])[0]
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        encoded, indices, text_offsets = self._encode_segments(texts)
        return (
            np.diff(
                sizes_to_offsets(pc.binary_length(encoded).to_numpy()[indices])[
                    text_offsets
                ]
            )
            // 4
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        encoded, indices, text_offsets = self._encode_segments(texts)
        data, byte_offsets = buffers(encoded.take(indices))
        return data.view("<u4"), byte_offsets[text_offsets] // 4

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = buffers(texts)
        is_split = (
            find_safe_split_spaces(data, offsets)
            if self.cuts_texts
            else np.zeros(len(data), bool)
        )
        if self.cuts_texts and self._cuts_words:
            is_split |= find_word_boundaries(data)
        splits = np.flatnonzero(is_split)
        splits_before = np.searchsorted(splits, offsets)
        if self._drops_space:
            data = data[~is_split]
            splits = splits - np.arange(len(splits))
            offsets = offsets - splits_before
        bounds = np.insert(splits, splits_before, offsets)
        bufs = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, bufs
        ), splits_before + np.arange(len(offsets))

    def _encode_segments(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the packed ids of the distinct segments, each segment's index into them, and the text offsets."""
        segments, text_offsets = self._segments(texts)
        dict_array = segments.dictionary_encode()
        distinct = as_bytes(dict_array.dictionary).tolist()
        encoded = list(map(self._known.get, distinct))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for rows in slice_by_bytes(
            dict_array.dictionary.take(pa.array(cache_misses, pa.int64())),
            LIBRARY_BATCH_BYTES,
        ):
            batch_ids = self._encode(
                [distinct[i].decode(errors="replace") for i in cache_misses[rows]]
            )
            for i, ids in zip(cache_misses[rows], batch_ids):
                encoded[i] = packed = struct.pack(f"<{len(ids)}I", *ids)
                if len(packed) <= REMEMBERED_ID_BYTES:
                    self._known[distinct[i]] = packed
        # Frequent segments tend to be cached early, so evict the newest entries first.
        if len(self._known) > REMEMBERED_SEGMENTS:
            for _ in range(len(self._known) - REMEMBERED_SEGMENTS * 3 // 4):
                self._known.popitem()
        return (
            pa.array(encoded, pa.large_binary()),
            dict_array.indices.to_numpy(),
            text_offsets,
        )


def _load_sentencepiece_encoder(content: bytes) -> tuple[BatchEncoder, bool]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: processor.encode(texts, num_threads=1), False


def _load_huggingface_encoder(content: bytes) -> tuple[BatchEncoder, bool]:
    """Return the encoder and whether it is plain byte-level, and so also always splits at `find_word_boundaries`."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and tokenizer.normalizer is None
    )
    is_plain = all(
        re.fullmatch(r"<[^.,\s]*>", tok.content) and not (tok.lstrip or tok.rstrip)
        for tok in added_tokens
    )

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not (
        is_byte_level
        and is_plain
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    ):
        return encode, False
    tokenize_word = tokenizer.model.tokenize

    def encode_segment(text: str) -> list[int]:
        # Skip pre-tokenization for a single word: it would be a no-op, and it costs more than the BPE merges.
        if _LATIN_WORD.fullmatch(text):
            return [
                token.id
                for token in tokenize_word(
                    text.encode().decode("latin-1").translate(_BYTE_SPELLING)
                )
            ]
        return encode([text])[0]

    return lambda texts: list(map(encode_segment, texts)), True
