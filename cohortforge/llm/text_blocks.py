"""Vectorized text processing on NumPy arrays of UTF-8 bytes, avoiding per-word Python loops.

Each task processes one block at a time, so memory scales with the block size or longest text, not the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2**20
SPACE = ord(" ")


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values of the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


WHITE_SPACE = byte_lookup_table(" \t\n\v\f\r")


class TextBlock:
    """Texts in a contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``. Nulls become empty strings."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = self.texts.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(texts) + 1, 8 * self.texts.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.texts)

    def count(self, byte_table: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that are marked in a ``byte_lookup_table``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_table.take(self.data)), self.bounds)
        )

    def split(self, separators: np.ndarray = WHITE_SPACE) -> Words:
        """Split each text on the bytes marked in a ``byte_lookup_table``, dropping empty segments."""
        return Words(self, separators)


class Words:
    """The ordered word spans of a block. Text ``i`` has word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, block: TextBlock, separators: np.ndarray):
        self._data = block.data
        self._inside = (~separators).take(block.data)
        next_is_word = np.append(self._inside, False)
        prev_is_word = np.append(False, self._inside)
        is_boundary = next_is_word != prev_is_word
        is_boundary[block.bounds] = True
        self.starts = np.flatnonzero(is_boundary & next_is_word)
        self.ends = np.flatnonzero(is_boundary & prev_is_word)
        self.bounds = np.searchsorted(self.starts, block.bounds)
        self.counts = np.diff(self.bounds)
        self.text_no = np.repeat(np.arange(len(block)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their codes and the block's vocabulary."""
        encoded = to_string_array(
            self._data[self._inside], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets into it."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word = np.ones(offsets[-1], bool)
        is_word[offsets[1:] - 1] = False
        data = np.full(offsets[-1], SPACE, np.uint8)
        data[is_word] = self._data[self._inside]
        return data, offsets

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.text_no, word_values, len(self.counts))

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        """Average per-word values for each text, returning 0 for texts with no words."""
        return self.total(word_values) / np.maximum(self.counts, 1)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a batch at text boundaries into blocks of roughly ``block_bytes`` bytes."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // block_bytes)) + 1
    return (
        TextBlock(texts[start:end])
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def make_block_udf(
    block_fn: Callable[[TextBlock], pa.Array], sql_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column from a function that returns one value per text in a block."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([block_fn(block) for block in blocks(texts)])

    return F.arrow_udf(apply, sql_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, e.g. lengths ``[2, 3]`` give ``[0, 1, 0, 1, 2]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_struct_array(columns: Mapping[str, np.ndarray | pa.Array]) -> pa.Array:
    """Combine named columns into an Arrow struct array."""
    return pa.record_batch(dict(columns)).to_struct_array()


def as_numpy(array: pa.Array) -> np.ndarray:
    """Convert an Arrow array with no nulls to a NumPy array."""
    return array.to_numpy(zero_copy_only=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a key after the first."""
    return np.diff(np.maximum.accumulate(factorize_keys(keys)), prepend=-1) == 0
