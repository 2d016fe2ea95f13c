"""Token counts per section or field, computed by tokenizing each document once.

Encoding sections separately gives wrong counts, because the tokenizer merges across section boundaries. Instead,
each document is encoded once, every token is mapped back to its character span, and those spans are
interval-joined to the sections. The join runs in the task that encoded the text, so no shuffle is needed.

A token that overlaps several sections is allocated by one of these rules:

``largest``
    to the section with the largest character overlap, with ties going to the earlier section;
``first``, ``last``
    to the first or last overlapping section;
``proportional``
    to all overlapping sections, in proportion to their character overlap.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from tillhouse.llm.arrays import expand_ranges, iter_chunks, flag_run_starts
from tillhouse.llm.corpus import text_or_empty

ALLOCATION_RULES = ("largest", "first", "last", "proportional")

# Matches each paragraph's first sentence (lead) and the remainder up to the next paragraph (body).
LEAD_AND_BODY_PATTERN = r"(?P<lead>[^\n.!?]*[.!?]* *)(?P<body>[^\n]*\n*)"

# Pre-tokenization pattern for GPT-2-style byte-level BPE. Long whitespace runs are consumed 64 characters
# at a time, which gives the same matches but avoids a stack overflow in the regex engine.
BYTE_BPE_SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"

_SCHEMA = (
    "doc_id long, section_no long, section string, start long, end long, "
    "n_tokens double, n_crossing long, doc_tokens long"
)

# (start, end, name)
Section = tuple[int, int, str | None]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: token ranks and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    split_pattern: str = BYTE_BPE_SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, split_pattern: str = BYTE_BPE_SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a ``.tiktoken`` rank file, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            split_pattern,
        )


class OffsetEncoder:
    """Encodes texts and maps each token to its character offsets."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ranks = vocabulary.ranks
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=vocabulary.split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        # Lookup tables by token id: how many characters start in the token, and whether it starts mid-character.
        self._begun = np.zeros(max(ranks.values()) + 1, np.int64)
        self._continues = np.zeros_like(self._begun)
        ids, lengths = np.array(
            [(rank, len(token)) for token, rank in ranks.items() if token]
        ).T
        is_char_start = np.frombuffer(b"".join(ranks), np.uint8) & 0xC0 != 0x80
        offsets = np.cumsum(lengths) - lengths
        self._begun[ids], self._continues[ids] = (
            np.add.reduceat(is_char_start, offsets, dtype=np.int64),
            ~is_char_start[offsets],
        )

    def spans(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end offsets within the concatenated texts, and each text's token count."""
        encoded = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        tokens = np.concatenate(encoded)
        char_counts = self._begun[tokens]
        ends = np.cumsum(char_counts)
        return (
            ends - char_counts - self._continues[tokens],
            ends,
            np.array([len(ids) for ids in encoded]),
        )


def count_by_pattern(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = LEAD_AND_BODY_PATTERN,
    rule: str = "largest",
) -> DataFrame:
    """Count tokens as in :func:`count_by_spans`, with sections defined by the named groups in ``pattern``.

    All matches in the text are used. Empty and unmatched groups are skipped.
    """
    regex = re.compile(pattern)

    def extract_sections(row: dict) -> list[Section]:
        sections = (
            (*match.span(name), name)
            for match in regex.finditer(row["text"])
            for name in regex.groupindex
        )
        return [section for section in sections if section[0] < section[1]]

    return _count_tokens(
        docs.select(_doc_id(), _valid_text("text").alias("text")),
        extract_sections,
        vocabulary,
        rule,
    )


def count_by_fields(
    docs: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate ``fields`` and count tokens per field as in :func:`count_by_spans`. Nulls are treated as empty."""
    spans, start = [], lit(0)
    for field in fields:
        end = start + length(_valid_text(field))
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *map(_valid_text, fields))
    return count_by_spans(
        docs.select("doc_id", text.alias("text"), array(*spans).alias("spans")),
        vocabulary,
        rule=rule,
    )


def count_by_spans(
    docs: DataFrame,
    vocabulary: Vocabulary,
    spans_col: str = "spans",
    rule: str = "largest",
) -> DataFrame:
    """Count tokens for each section in ``spans_col``, an array of ``name``, ``start`` and ``end`` structs.

    Returns ``doc_id``, ``section_no`` (one-based, by position), ``section``, ``start``, ``end``, ``n_tokens``,
    ``n_crossing`` (tokens that cross a section boundary) and the document total ``doc_tokens``. Character offsets
    are zero-based and end-exclusive. Sections may overlap or leave gaps. Tokens outside all sections are assigned
    to an unnamed section 0, so a document's ``n_tokens`` always sum to its ``doc_tokens``.

    A document without sections gets only section 0, and null text is treated as empty. Spans are clipped to the
    text, and those with a null bound are ignored. Each row is counted independently and without truncation,
    even if its id is null or duplicated. Special token strings are encoded as ordinary text.
    """

    def extract_sections(row: dict) -> list[Section]:
        def clip(position: int, lower_bound: int = 0) -> int:
            return min(max(position, lower_bound, 0), len(row["text"]))

        valid_spans = (
            span
            for span in row["spans"] or ()
            if span and None not in (span["start"], span["end"])
        )
        return [
            (clip(span["start"]), clip(span["end"], span["start"]), span["name"])
            for span in valid_spans
        ]

    input_df = docs.select(
        _doc_id(), _valid_text("text").alias("text"), col(spans_col).alias("spans")
    )
    return _count_tokens(input_df, extract_sections, vocabulary, rule)


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _valid_text(column: str) -> Column:
    return make_valid_utf8(text_or_empty(column))


def _count_tokens(
    df: DataFrame,
    extract_sections: Callable[[dict], list[Section]],
    vocabulary: Vocabulary,
    rule: str,
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}")
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.split_pattern)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches):
            encoder = encoder or OffsetEncoder(Vocabulary(*broadcast_vocab.value))
            yield _count_chunk_tokens(chunk, extract_sections, encoder, rule)

    return df.mapInArrow(count_partition_tokens, _SCHEMA)


def _count_chunk_tokens(
    chunk: pa.RecordBatch,
    extract_sections: Callable[[dict], list[Section]],
    encoder: OffsetEncoder,
    rule: str,
) -> pa.RecordBatch:
    docs = chunk.to_pylist()
    token_starts, token_ends, doc_tokens = encoder.spans([doc["text"] for doc in docs])
    sections_by_doc = [
        [(0, 0, None), *sorted(extract_sections(doc), key=lambda section: section[:2])]
        for doc in docs
    ]
    section_counts = np.array([len(sections) for sections in sections_by_doc])
    rows, section_numbers = expand_ranges(np.zeros_like(section_counts), section_counts)
    starts, ends, names = zip(
        *(section for sections in sections_by_doc for section in sections)
    )
    doc_offsets = np.cumsum([0, *(len(doc["text"]) for doc in docs)])[rows]

    token_counts, crossing_counts = allocate_tokens(
        token_starts, token_ends, doc_offsets + starts, doc_offsets + ends, rule
    )
    is_catch_all = section_numbers == 0
    token_counts[is_catch_all] = doc_tokens - np.rint(np.bincount(rows, token_counts))
    result = {
        "doc_id": chunk["doc_id"].take(rows),
        "section_no": section_numbers,
        "section": pa.array(names, pa.string()),
        "start": pa.array(np.array(starts), mask=is_catch_all),
        "end": pa.array(np.array(ends), mask=is_catch_all),
        "n_tokens": token_counts,
        "n_crossing": crossing_counts,
        "doc_tokens": doc_tokens[rows],
    }
    return pa.record_batch(result).filter(
        ~is_catch_all | (token_counts > 0) | (section_counts[rows] == 1)
    )


def allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join sorted token spans to sections. Return allocated and boundary-crossing token counts per section."""
    first_token_idx = np.searchsorted(token_ends, starts, side="right")
    section_idx, token_idx = expand_ranges(
        first_token_idx,
        np.where(
            starts < ends, np.searchsorted(token_starts, ends) - first_token_idx, 0
        ),
    )
    matched_starts = token_starts[token_idx]
    matched_ends = token_ends[token_idx]
    overlap = np.minimum(matched_ends, ends[section_idx]) - np.maximum(
        matched_starts, starts[section_idx]
    )
    crossing_counts = np.bincount(
        section_idx[overlap < matched_ends - matched_starts], minlength=len(starts)
    )

    is_shared = np.bincount(token_idx)[token_idx] > 1
    exclusive_counts = np.bincount(section_idx[~is_shared], minlength=len(starts))
    section_idx = section_idx[is_shared]
    token_idx = token_idx[is_shared]
    overlap = overlap[is_shared]
    if rule == "proportional":
        weights = overlap / np.bincount(token_idx, overlap)[token_idx]
    else:
        sort_key = {"largest": -overlap, "first": section_idx, "last": -section_idx}[
            rule
        ]
        order = np.lexsort((section_idx, sort_key, token_idx))
        section_idx = section_idx[order]
        weights = flag_run_starts(token_idx[order])
    return (
        exclusive_counts + np.bincount(section_idx, weights, len(starts)).astype(float),
        crossing_counts,
    )
