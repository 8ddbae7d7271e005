"""Byte-level BPE tokenization with a per-task cache that avoids re-encoding repeated words.

These tokenizers never merge across the last whitespace before a word, or merge a letter with a following period
or comma. Splitting texts at those boundaries preserves the token ids and makes most pieces cache hits.
"""

import json
from dataclasses import dataclass
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedwright.llm.batches import get_string_buffers

CACHED_WORDS = 800_000

# Byte-level vocabularies map printable bytes to themselves, and the rest to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]
# Letters below this code point are the same in all recent versions of Unicode.
_STABLE_LETTER_LIMIT = "԰"


@dataclass(frozen=True)
class TokenStream:
    """Concatenated token ids for a batch of texts, with per-text token counts and sentence end offsets."""

    ids: np.ndarray
    lengths: np.ndarray
    sentence_ends: np.ndarray


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read and validate the tokenizer JSON at ``path``, either a driver-local file or a URI that Spark can read."""
    if "://" in path:
        definition = spark.read.text(path, wholetext=True).first()[0]
    else:
        with open(path, encoding="utf-8") as file:
            definition = file.read()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported or config["normalizer"]:
        raise ValueError(
            f"{path} is not a byte-level tokenizer without a normaliser or a prefix space"
        )
    return definition


class WordCachingTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._end_id = end_id
        self._cache: dict[str, bytes] = {}
        # UTF-8 leading bytes that cannot start whitespace or a special token.
        self._opens_word = _build_byte_mask(
            [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
        )
        self._opens_word[[token.encode()[0] for token in self._added]] = False

    def encode(self, texts: pa.Array) -> TokenStream:
        data, text_offsets = get_string_buffers(texts)
        piece_offsets = self._edges(data, text_offsets)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        if len(self._cache) > CACHED_WORDS:
            self.forget_words()
        get_cached = self._cache.get
        encoded = [
            get_cached(piece) or self._encode(piece)
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed_ids, token_offsets = get_string_buffers(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        token_offsets = token_offsets // 4
        text_token_offsets = token_offsets[np.searchsorted(piece_offsets, text_offsets)]
        split_offsets = piece_offsets[1:-1]
        is_sentence_end = (data[split_offsets] == 0x20) & _build_byte_mask(b".!?")[
            data[split_offsets - 1]
        ]
        sentence_ends = token_offsets[1:-1][
            is_sentence_end | (data[split_offsets] == 0x0A)
        ]
        return TokenStream(
            np.insert(packed_ids.view("<u4"), text_token_offsets[1:], self._end_id),
            np.diff(text_token_offsets) + 1,
            sentence_ends
            + np.searchsorted(text_token_offsets[1:], sentence_ends, "right"),
        )

    def forget_words(self) -> None:
        self._cache.clear()

    def _edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[:-2] = (
            (data[:-1] == 0x20) | (data[:-1] == 0x0A)
        ) & self._opens_word[data[1:]]
        split_mask[1:-1] |= (
            ((data[1:] == 0x2E) | (data[1:] == 0x2C))
            & (data[:-1] >= 0x61)
            & (data[:-1] <= 0x7A)
        )
        # Do not treat a text's trailing whitespace as preceding the next text's first word.
        last_byte_offsets = text_offsets[text_offsets > 0] - 1
        split_mask[last_byte_offsets[data[last_byte_offsets] <= 0x20]] = False
        split_mask[text_offsets] = True
        return np.flatnonzero(split_mask)

    def _encode(self, piece: str) -> bytes:
        word = piece.removeprefix(" ")
        if (
            word.isalpha()
            and (word.isascii() or max(word) < _STABLE_LETTER_LIMIT)
            and word not in self._added
        ):
            ids = [
                token.id
                for token in self._merge(
                    piece.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        packed_ids = pack(f"<{len(ids)}I", *ids)
        if len(piece) < 64:
            self._cache[piece] = packed_ids
        return packed_ids


def _build_byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
