"""Vectorized operations on the Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of about this size, which bounds a task's array sizes and keeps them in CPU cache.
CHUNK_BYTES = 1 << 18


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``text`` each."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        chunk_starts = np.flatnonzero(
            flag_run_starts((np.cumsum(row_sizes) - row_sizes) // CHUNK_BYTES)
        )
        for start, count in zip(
            chunk_starts, np.diff(chunk_starts, append=len(row_sizes))
        ):
            yield batch.slice(start, count)


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).to_pylist()


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + count)`` into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values. The constants come from the SplitMix64 generator."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order. Words are delimited by ASCII whitespace (0x20 and 0x09-0x0D)."""

    letters: np.ndarray  # concatenated bytes of all words
    firsts: np.ndarray  # start offset of each word in `letters`
    lengths: np.ndarray
    rows: np.ndarray  # index of each word's source text

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        byte_positions = np.arange(len(self.letters)) - np.repeat(
            self.firsts, self.lengths
        )
        return np.add.reduceat(mix64(byte_positions << 8 | self.letters), self.firsts)


def split_words(texts: list[bytes]) -> TokenizedTexts:
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    lengths = ends - starts
    cumulative_word_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in texts])
    )
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(cumulative_word_counts, prepend=0)
    )
    return TokenizedTexts(
        data[in_word], np.cumsum(lengths) - lengths, lengths, row_indices
    )


def ngram_hashes(
    token_hashes: np.ndarray, row_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every n-gram that does not cross a row boundary."""
    count = max(0, len(token_hashes) - ngram_size + 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        hashes = mix64(hashes ^ token_hashes[offset : offset + count])
    within_row = row_indices[:count] == row_indices[ngram_size - 1 :]
    return hashes[within_row], row_indices[:count][within_row]


def make_list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(_counts_to_offsets(lengths), values)


def make_binary_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` into byte strings of the given ``lengths``."""
    buffers = [
        None,
        pa.py_buffer(_counts_to_offsets(lengths)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and the offsets that delimit its values."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
