"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cohortforge.llm.memory import release_memory
from cohortforge.llm.text_blocks import (
    TextBlock,
    blocks,
    byte_lookup_table,
    lengths_to_offsets,
    segment_positions,
    to_string_array,
)

ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 2**21
_WORD_CACHE_SIZE = 750_000
_WORDS_PER_CALL = 30
_BLANKS, _STOPS = " \n", ",.;:!?"
_IS_BLANK = byte_lookup_table(_BLANKS)
_IS_STOP = byte_lookup_table(_STOPS)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON config from ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def tokenize_and_split(
    documents: DataFrame, tokenizer_json: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document in full, append ``eos_id``, and split the result into chunks of at most ``max_tokens``.

    Only a document's first chunk can be shorter than ``max_tokens``. Output columns are ``doc_id``, ``piece``
    (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32).
    Null or empty text yields one chunk containing only ``eos_id``. Duplicate rows are processed independently, null
    document ids pass through, and other columns are ignored.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _tokenize_partition(
            batches, CachingEncoder(tokenizer_broadcast.value), max_tokens, eos_id
        )
        release_memory()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return documents.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per distinct word, making encoding several times faster.

    Byte-level BPE never merges across pre-tokenizer boundaries, so text can be split wherever the pre-tokenizer regex
    is guaranteed to split it. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._by_word = _splits_like_byte_level_bpe(json.loads(tokenizer_json))
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Byte-level tokens use one character per byte, whereas added tokens are stored as literal text.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's concatenated token ids and each text's offset into them."""
        if not self._by_word:
            id_lists = self._encode_each(block.texts.to_pylist())
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        is_split_point = _safe_split_points(block.data)
        is_split_point[block.bounds] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_string_array(block.data, split_points).dictionary_encode()
        id_lists = self._look_up(words.dictionary).take(words.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(split_points, block.bounds)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), self._encode_each([])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if (
            len(self._words) > _WORD_CACHE_SIZE
            or self._words.nbytes > 32 * _WORD_CACHE_SIZE
        ):
            self._forget()
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_miss = cache_idx < 0
        cache_idx[is_miss] = len(self._words) + np.arange(is_miss.sum())
        self._words = pa.concat_arrays([self._words, words.filter(is_miss)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_together(TextBlock(words.filter(is_miss)))]
        )
        return self._ids.take(cache_idx)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        token_ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return pa.array(token_ids, pa.large_list(pa.uint32()), size=len(texts))

    def _encode_together(self, words: TextBlock) -> pa.Array:
        """Encode words concatenated at safe split points, then recover word boundaries from token byte lengths."""
        is_call_boundary = ~_safe_split_points(words.data)[words.bounds]
        is_call_boundary[::_WORDS_PER_CALL] = True
        batches = (
            [text]
            for text in to_string_array(
                words.data, words.bounds[is_call_boundary]
            ).to_pylist()
        )
        id_lists = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0].ids
            for batch in batches
        )
        token_ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), words.bounds
            ),
            token_ids,
        )


def _splits_like_byte_level_bpe(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_split_safe = all(
        set(token["content"]).isdisjoint(_BLANKS + _STOPS)
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return (
        bool(is_standard_byte_level)
        and added_tokens_split_safe
        and not config.get("normalizer")
    )


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of byte offsets where the pre-tokenizer is guaranteed to split.

    An offset is safe if a character in ``_BLANKS`` or ``_STOPS`` follows a Latin letter, or one in ``_BLANKS`` follows
    a visible ASCII character.
    """
    delimiter_idx = np.flatnonzero((_IS_BLANK | _IS_STOP).take(data[2:])) + 2
    prev_byte = data[delimiter_idx - 1]
    lead_byte = data[delimiter_idx - 2]
    # Two-byte UTF-8 characters with lead bytes C3 to C8 are all letters, except the multiplication and division signs.
    is_accented = (
        (lead_byte >= 0xC3)
        & (lead_byte <= 0xC8)
        & (prev_byte != 0x97)
        & (prev_byte != 0xB7)
    )
    is_letter = is_accented | ((prev_byte | 0x20) >= ord("a")) & (
        (prev_byte | 0x20) <= ord("z")
    )
    is_safe = is_letter | _IS_BLANK.take(data[delimiter_idx]) & (prev_byte > 0x20) & (
        prev_byte < 0x7F
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[delimiter_idx] = is_safe
    return is_split_point


def _tokenize_partition(
    batches: Iterable[pa.RecordBatch],
    encoder: CachingEncoder,
    max_tokens: int,
    eos_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for block in blocks(batch["text"], _BLOCK_BYTES):
            yield _build_piece_batch(
                batch["doc_id"][row_offset : row_offset + len(block)],
                *encoder.encode(block),
                max_tokens,
                eos_id,
            )
            row_offset += len(block)


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    max_tokens: int,
    eos_id: int,
) -> pa.RecordBatch:
    ids_with_eos = np.insert(token_ids.astype(ID_TYPE, copy=False), offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    n_chunks = -(-doc_lengths // max_tokens)
    chunk_idx = segment_positions(n_chunks)
    end = (
        doc_lengths.repeat(n_chunks)
        - (n_chunks.repeat(n_chunks) - 1 - chunk_idx) * max_tokens
    )
    start = np.maximum(end - max_tokens, 0)
    byte_offsets = (ID_TYPE.itemsize * lengths_to_offsets(end - start)).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(np.arange(len(doc_lengths)).repeat(n_chunks)),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(chunk_idx),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
            ),
        }
    )
