"""Exact deduplication with a Bloom prefilter of duplicate hashes, using only built-in Spark functions.

The first pass sets a few bits for each text's hash and records which bits were set more than once.
The second pass probes those bits for every row. Rows that do not match are guaranteed unique and
skip the shuffle. Only the remaining candidates are shuffled and compared by their full SHA-256.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    text_or_empty,
    select_texts,
)
from tillhouse.operators.keys import first_per_key
from tillhouse.workspace import pin

# All bits for a hash fall in one 64-bit word of the filter, so a membership test is a single lookup.
BITS_PER_HASH = 5
ROWS_PER_WORD = 4
MAX_BROADCAST_WORDS = 1 << 22


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of ``text`` after lowercasing ASCII letters only."""
    # lower() is much faster than translate(), and equivalent on ASCII input.
    is_ascii = octet_length(text) == length(text)
    return sha2(
        when(is_ascii, lower(text)).otherwise(
            translate(text, ascii_uppercase, ascii_lowercase)
        ),
        256,
    )


class DuplicateBloomFilter:
    """A blocked Bloom filter containing every ``text_sha256`` that occurs more than once in ``digests``.

    Duplicates are detected with a filter sized to the row count, which is then folded to at most ``max_words``
    words to bound the broadcast size. Folding raises the false positive rate but never causes false negatives.
    """

    def __init__(
        self, digests: DataFrame, max_words: int = MAX_BROADCAST_WORDS
    ) -> None:
        required_words = digests.count() // ROWS_PER_WORD + 1
        self._size = min(required_words, max_words)
        unfolded_size = -(-required_words // self._size) * self._size
        # Pre-aggregate identical hashes so each word collects only a few masks, even for heavily duplicated texts.
        mask_counts = digests.groupBy(
            self._word(unfolded_size).alias("word"), self._mask().alias("mask")
        ).count()
        duplicate_bits = expr("""aggregate(
                collect_list(struct(mask, count)),
                named_struct('once', 0L, 'twice', 0L),
                (bits, new) -> named_struct(
                    'once', bits.once | new.mask,
                    'twice', bits.twice | IF(new.count > 1, new.mask, bits.once & new.mask)),
                bits -> bits.twice)""")
        words = mask_counts.groupBy("word").agg(
            duplicate_bits.alias("bits"), collect_list("mask").alias("masks")
        )
        candidate_words = words.filter("exists(masks, mask -> mask & bits = mask)")
        folded_words = candidate_words.groupBy(
            (col("word") % self._size).alias("word")
        ).agg(bit_or("bits").alias("bits"))
        self._words = pin(folded_words)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by ``text_sha256`` into guaranteed unique rows and duplicate candidates, without a shuffle."""
        probed = df.join(
            broadcast(self._words), self._word(self._size) == col("word"), "left"
        )
        is_candidate = col("bits").bitwiseAND(self._mask()).eqNullSafe(self._mask())
        return probed.filter(~is_candidate).select(df.columns), probed.filter(
            is_candidate
        ).select(df.columns)

    @staticmethod
    def _word(num_words: int) -> Column:
        return pmod(xxhash64("text_sha256"), lit(num_words))

    @staticmethod
    def _mask() -> Column:
        bit_exprs = (
            f"shiftleft(1L, int(xxhash64(text_sha256, {salt}) & 63))"
            for salt in range(BITS_PER_HASH)
        )
        return expr(" | ".join(bit_exprs))


def find_exact_duplicates(
    docs: DataFrame, max_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Comparison ignores ASCII case and treats null text as empty. Each duplicate group keeps its largest
    ``doc_id``, with null ids ranked lowest. Rows with the same id and text produce a single output row,
    but each counts toward ``group_size``. Each text is read once, regardless of length.
    """
    digests = _compute_digests(docs)
    unique, candidates = DuplicateBloomFilter(digests, max_words).split(digests)
    # Materialize the groups so Spark can split the skewed join on a heavily duplicated text.
    groups = pin(
        candidates.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
    )
    group_members = candidates.distinct().join(groups, "text_sha256")
    singletons = unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    return singletons.unionByName(group_members).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns. Ties keep exactly one row."""
    hashed_docs = docs.select(
        *alias_passthrough_columns(docs),
        "doc_id",
        text_digest(text_or_empty()).alias("text_sha256"),
    )
    unique, candidates = DuplicateBloomFilter(_compute_digests(docs), max_words).split(
        hashed_docs
    )
    return unique.unionByName(
        first_per_key(candidates, ["text_sha256"], [desc("doc_id")])
    ).select(restore_passthrough_columns(docs))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return pin(
        select_texts(docs).select(
            "doc_id", text_digest(col("text")).alias("text_sha256")
        )
    )
