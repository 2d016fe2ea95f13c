"""Word shingling of full texts: exact sets, hashes and MinHash signatures.

Only ASCII letters are lower-cased, and words are split on ASCII whitespace. A text's shingle set contains its
distinct n-grams of ``shingle_words`` words. A shorter text yields one shingle, and a text with no words yields none.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import ngram_hashes, flag_run_starts, mix64, split_words


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def shingle_hashes(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in one flat array, and the count per text."""
    words = split_words([text.lower() for text in texts])
    word_counts = np.bincount(words.rows, minlength=len(texts))
    # Pad short texts with a sentinel token that does not occur in any text.
    pad_rows = np.repeat(
        np.arange(len(texts)),
        np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0),
    )
    pad_offsets = np.cumsum(word_counts)[pad_rows]
    hashes, row_indices = ngram_hashes(
        np.insert(words.hashes(), pad_offsets, 0),
        np.insert(words.rows, pad_offsets, pad_rows),
        shingle_words,
    )
    for text_hashes in np.split(hashes, np.flatnonzero(flag_run_starts(row_indices))):
        text_hashes.sort()
    distinct_mask = flag_run_starts(hashes, row_indices)
    return hashes[distinct_mask], np.bincount(
        row_indices[distinct_mask], minlength=len(texts)
    )


def set_digests(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return an order-independent digest of each text's shingle set, as two 64-bit sums."""
    digests = np.zeros((len(counts), 2), np.uint64)
    for column, values in enumerate((hashes, mix64(hashes))):
        digests[counts > 0, column] = np.add.reduceat(
            values, _nonempty_start_offsets(counts)
        )
    return digests


def minhash_labels(
    hashes: np.ndarray, counts: np.ndarray, signature_length: int
) -> np.ndarray:
    """Return a MinHash signature of ``signature_length`` 16-bit labels per text.

    The probability that two texts agree on a label approximates their Jaccard similarity.
    """
    odd_hashes = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    min_hashes = np.zeros((signature_length, len(counts)), np.uint32)
    permuted = np.empty_like(odd_hashes)
    offsets = _nonempty_start_offsets(counts)
    nonempty_indices = np.flatnonzero(counts)
    for row, multiplier in zip(
        min_hashes, mix64(np.arange(signature_length)).astype(np.uint32) | 1
    ):
        row[nonempty_indices] = np.minimum.reduceat(
            np.multiply(odd_hashes, multiplier, out=permuted), offsets
        )
    return mix64(min_hashes.T).astype(np.uint16)


def _nonempty_start_offsets(counts: np.ndarray) -> np.ndarray:
    return (np.cumsum(counts) - counts)[counts > 0]
