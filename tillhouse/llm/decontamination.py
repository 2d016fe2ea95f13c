"""Finding benchmark items inside training documents, in built-in functions only.

Windows about as long as the items slide over every document, a few words at a time, and get a SimHash
fingerprint of their word pairs. Items are fingerprinted at every offset, so wherever a copy of one begins,
some window lines up with it. A multi-index of Hamming blocks yields all pairs of fingerprints within a
radius. An edited copy may lie beyond any radius, so an exact prefix filter adds the remaining candidates.
Each is then verified on a stretch of exactly the item's length, by the weighted Jaccard similarity of their
shingles.

The corpus is only scanned. What is shuffled are the candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    create_map,
    explode,
    expr,
    get,
    lit,
    log1p,
    split,
    xxhash64,
)

from tillhouse.llm import simhash
from tillhouse.llm.corpus import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    text_or_empty,
    select_texts,
)
from tillhouse.operators.keys import union_all
from tillhouse.workspace import pin, checkpoint_result

STRIDE = 4
PASSAGE_WORDS = 64
SEGMENT_WORDS = 768
MAX_BROADCAST_KEYS = 2_000_000
BITMAP_WORDS = 1 << 17

# Words are runs of letters, marks and digits in lower case, so neither layout nor punctuation hides a copy.
_TOKENIZE_SQL = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)"


@dataclass(frozen=True)
class LeakSearchConfig:
    """What counts as a leak.

    A stretch of text is a leak if its shingles of ``shingle_words`` reach ``similarity``. A line of an item that
    has at least ``line_words`` words, such as a question without its answers, is also searched by itself.

    Fingerprints propose all windows within ``radius`` of the 60 bits, through ``blocks`` indexes. Neither
    setting changes the result.
    """

    radius: int = 7
    blocks: int = 4
    shingle_words: int = 5
    similarity: float = 0.8
    line_words: int = 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """One row per document and ``item_id`` of ``benchmark`` whose ``text`` it holds.

    Returns ``doc_id``, ``row_key`` (a hash of id and text), ``item_id``, and the ``similarity`` and ``word_start``
    (from 0) of the best match, the earliest on a tie. A shingle weighs more the fewer items and searched lines
    have it, so a prompt that all items share counts for little. In an item of over 64 words, every run of 64 is
    a passage, any of which is a leak. An item shorter than a shingle is one shingle.

    Both indexes are broadcast in slices of about ``max_keys`` keys at most, with one scan of the corpus for each.

    Texts of any length are searched whole. Null and wordless texts and items match nothing. Null ids are
    reported like any other, and repeated rows on either side are reported once.
    """

    def leaks() -> DataFrame:
        sought = _tokenize_benchmark(benchmark, search)
        sources = pin(_split_passages(sought))
        weights = _ShingleWeights.of(
            sources.select("passage", "words").distinct(),
            sought.select("words").distinct(),
            search,
        )
        # A passage has hundreds of fingerprint keys, so the overlapping ones are left to the prefix filter.
        tiles = pin(sources.filter("is_tile").select("passage", "words").distinct())
        near = find_candidates(select_texts(docs), tiles, search, max_keys)
        sharing = _find_overlap_candidates(
            select_texts(docs), weights, search, max_keys
        )
        matches = _verify_candidates(
            union_all(map(pin, chain(near, sharing))), weights, search
        )
        per_item = matches.join(
            sources.select("passage", "item_id"), "passage"
        ).groupBy("doc_id", "row_key", "item_id")
        best = per_item.agg(
            expr("max(struct(similarity, -word_start AS earliness)) AS best")
        )
        return best.selectExpr(
            "doc_id",
            "row_key",
            "item_id",
            "best.similarity",
            "bigint(-best.earliness) AS word_start",
        )

    return checkpoint_result(leaks)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """The rows, with all their columns, in whose text :func:`find_leaks` finds nothing."""
    leaked = find_leaks(docs, benchmark, search).select("row_key")
    rows = docs.select(
        *alias_passthrough_columns(docs),
        xxhash64(col("doc_id").cast("long"), text_or_empty()).alias("row_key"),
    )
    return rows.join(leaked, "row_key", "left_anti").select(
        restore_passthrough_columns(docs)
    )


def _tokenize_benchmark(benchmark: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """The ``words`` of each item and of its long lines, with the ``item_id``."""
    items = benchmark.selectExpr("item_id", "string(text) AS text")
    lines = items.withColumn("text", explode(split("text", "\n"))).selectExpr(
        "item_id", f"{_TOKENIZE_SQL} AS words"
    )
    whole = items.selectExpr("item_id", f"{_TOKENIZE_SQL} AS words").union(
        lines.filter(f"size(words) >= {search.line_words}")
    )
    return whole.filter("size(words) > 0")


def _split_passages(sought: DataFrame) -> DataFrame:
    """The ``words`` to search for, with ``item_id`` and a hash, ``passage``. ``is_tile`` marks consecutive ones."""
    starts = sought.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(words) - {PASSAGE_WORDS}, 0))) AS start",
    )
    cut = starts.selectExpr(
        "item_id",
        f"slice(words, start + 1, {PASSAGE_WORDS}) AS words",
        f"start % {PASSAGE_WORDS} = 0 AS is_tile",
    )
    return cut.withColumn("passage", xxhash64("words")).distinct()


def _explode_shingles(search: LeakSearchConfig) -> Column:
    return expr(
        f"""explode(array_distinct(transform(sequence(1, greatest(size(words) - {search.shingle_words - 1}, 1)),
            start -> array_join(slice(words, start, {search.shingle_words}), ' ')))) AS shingle"""
    )


@dataclass(frozen=True)
class _ShingleWeights:
    """The ``weight`` of all ``shingles`` and of each passage's ``own``, and their ``totals`` per passage."""

    shingles: DataFrame
    own: DataFrame
    totals: DataFrame
    rarest: float

    @classmethod
    def of(
        cls, passages: DataFrame, sought: DataFrame, search: LeakSearchConfig
    ) -> _ShingleWeights:
        """Rarity is counted in the uncut texts ``sought``, so that overlapping passages make no shingle common."""
        count = sought.count()
        held = sought.select(_explode_shingles(search))
        shingles = pin(
            held.groupBy("shingle").agg(log1p(count / F.count("*")).alias("weight"))
        )
        own = passages.select(
            "passage", F.size("words").alias("length"), _explode_shingles(search)
        )
        own = pin(own.join(shingles, "shingle"))
        totals = pin(own.groupBy("passage").agg(F.sum("weight").alias("total")))
        return cls(shingles, own, totals, math.log1p(count))


def find_candidates(
    texts: DataFrame, passages: DataFrame, search: LeakSearchConfig, max_keys: int
) -> Iterator[DataFrame]:
    """Per slice of the index, the stretches of ``words`` that line up with a ``passage`` at a near window."""
    # At most one row per passage length.
    lengths = [
        length for (length,) in passages.select(F.size("words")).distinct().collect()
    ] or [PASSAGE_WORDS]
    # Single words would let a few frequent ones decide a fingerprint, so pairs are used if every passage has one.
    gram = min(2, *lengths)
    stride = min(STRIDE, (min(lengths) - gram) // 2 + 1)
    size_for = {length: _window_size(length - gram + 1, stride) for length in lengths}

    index = pin(
        _build_fingerprint_index(_with_ngram_hashes(passages, gram), size_for, search)
    )
    slices = math.ceil(index.count() / max_keys) or 1
    windows = simhash.window_fingerprints(
        _with_ngram_hashes(_split_segments(texts), gram), size_for.values(), stride
    )
    probes = simhash.with_block_keys(windows, search.blocks)
    # A stretch may be cut short by the ends of its text, but not by those of a segment.
    whole = "(start >= offset OR segment_start = 0) AND (start - offset + length <= size(words) OR is_last)"
    for number in range(slices):
        hits = _join_with_bitmap_filter(
            probes, index.filter(f"pmod(passage, {slices}) = {number}")
        )
        yield hits.filter(
            f"bit_count(fingerprint ^ wanted) <= {search.radius} AND {whole}"
        ).selectExpr(
            "doc_id",
            "row_key",
            "passage",
            "segment_start + greatest(start - offset, 0) AS word_start",
            "slice(words, greatest(start - offset, 0) + 1, length + least(start - offset, 0)) AS words",
        )


def _find_overlap_candidates(
    texts: DataFrame, weights: _ShingleWeights, search: LeakSearchConfig, max_keys: int
) -> Iterator[DataFrame]:
    """Per slice of the index, stretches of ``words`` that include the best match of each text and ``passage``.

    A leak holds at least the share ``similarity`` of its passage's weight. So it cannot lack all of the rarest
    shingles, and only those are indexed. A passage shorter than a shingle matches only word for word, which its
    fingerprints never miss.
    """
    size = search.shingle_words
    key = f"{_ngram_hash_sql(size)} AS key"
    own = weights.own.filter(f"length >= {size}").join(weights.totals, "passage")
    # The margin covers the rounding of similarities.
    keyed = own.selectExpr(
        "*", "split(shingle, ' ') AS words", "0 AS place"
    ).selectExpr(
        "passage",
        "length",
        "weight",
        key,
        f"total * {search.similarity - 1e-8}D AS needed",
    )
    commonest_first = Window.partitionBy("passage").orderBy("weight", "key")
    ranked = pin(keyed.withColumn("rest", F.sum("weight").over(commonest_first)))
    index = ranked.filter("rest >= needed").select("key", "passage")
    wanted = ranked.groupBy("passage", "length", "needed").agg(
        expr("collect_list(struct(key, weight)) AS own")
    )
    wanted = wanted.selectExpr(
        "passage", "length", "needed", "own.key AS keys", "own.weight AS weights"
    )

    segments = _split_segments(texts)
    places = segments.selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {size}, 0))) AS place"
    )
    probes = places.selectExpr("*", key)
    slices = math.ceil(index.count() / max_keys)
    for number in range(slices):
        hits = _join_with_bitmap_filter(
            probes, index.filter(f"pmod(passage, {slices}) = {number}")
        )
        met = hits.groupBy(*segments.columns, "passage").agg(
            F.min("place").alias("first_hit"), F.max("place").alias("last_hit")
        )
        yield _select_candidate_spans(
            _with_ngram_hashes(met.join(wanted, "passage"), size), size
        )


def _select_candidate_spans(met: DataFrame, size: int) -> DataFrame:
    """The stretches around the hits that share the ``needed`` weight, unless the one a word away is surely better."""
    weighed = met.selectExpr(
        "*",
        "transform(hashes, hash -> coalesce(get(weights, int(array_position(keys, hash)) - 1), 0D)) AS gains",
    )
    starts = weighed.selectExpr(
        "*", f"explode(sequence(first_hit + {size} - length, last_hit)) AS start"
    )
    stretches = starts.selectExpr(
        "*", "greatest(start, 0) AS low", f"start + length - {size} AS high"
    )

    def is_shared(place: str) -> str:
        return f"(coalesce(get(gains, {place}), 0D) > 0)"

    whole = "(start >= 0 OR segment_start = 0) AND (start + length <= size(words) OR is_last)"
    # Ties go to the earlier stretch, so the later one must bring a shingle that is new.
    beaten = f"""{is_shared("start - 1")} AND NOT {is_shared("high")}
        OR {is_shared("high + 1")} AND NOT {is_shared("start")}
            AND NOT array_contains(slice(hashes, low + 1, high - low + 1), get(hashes, high + 1))"""
    enough = "aggregate(slice(gains, low + 1, high - low + 1), 0D, (total, gain) -> total + gain) >= needed"
    return stretches.filter(f"{whole} AND NOT ({beaten}) AND {enough}").selectExpr(
        "doc_id",
        "row_key",
        "passage",
        "segment_start + low AS word_start",
        "slice(words, low + 1, start + length - low) AS words",
    )


def _join_with_bitmap_filter(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join on ``key``. Most probes find nothing, which a bitmap of fixed size tells without a cache miss."""
    word = f"int(shiftright(key, 6) & {BITMAP_WORDS - 1})"
    bit = "shiftleft(1L, int(key & 63))"
    blank = index.sparkSession.range(BITMAP_WORDS).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        blank.union(index.selectExpr(word, bit))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitmap = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return probes.filter(get(bitmap, expr(word)).bitwiseAND(expr(bit)) != 0).join(
        broadcast(index), "key"
    )


def _split_segments(texts: DataFrame) -> DataFrame:
    """Cut the texts into ``words`` of bounded length. They overlap, so that any passage lies wholly within one."""
    return texts.selectExpr(
        "doc_id",
        "xxhash64(doc_id, text) AS row_key",
        f"""inline(transform(array({_TOKENIZE_SQL}), words -> transform(
            sequence(0, greatest(size(words) - {PASSAGE_WORDS + 1}, 0), {SEGMENT_WORDS}),
            start -> named_struct(
                'segment_start', start,
                'is_last', start + {SEGMENT_WORDS + PASSAGE_WORDS} >= size(words),
                'words', slice(words, start + 1, {SEGMENT_WORDS + PASSAGE_WORDS}))
        ))[0])""",
    )


def _window_size(features: int, stride: int) -> int:
    """The longest window that surely fits into a copy, if possible without its outer words, which may be glued on."""
    fitting = features - stride + 1
    return max(
        (fitting - 2) // simhash.SIZE_STEP * simhash.SIZE_STEP,
        min(fitting, 2 * simhash.SIZE_STEP),
    )


def _ngram_hash_sql(gram: int) -> str:
    """SQL for the hash of ``gram`` of the ``words``, from ``place`` on."""
    run = ", ".join(f"get(words, place + {offset})" for offset in range(gram))
    return f"xxhash64({run})"


def _with_ngram_hashes(rows: DataFrame, gram: int) -> DataFrame:
    """Add the ``hashes`` of all runs of ``gram`` of the ``words``."""
    return rows.selectExpr(
        "*",
        f"transform(array_repeat(0, size(words) - {gram - 1}), (_, place) -> {_ngram_hash_sql(gram)}) AS hashes",
    )


def _build_fingerprint_index(
    passages: DataFrame, size_for: dict[int, int], search: LeakSearchConfig
) -> DataFrame:
    """Each ``wanted`` fingerprint of a passage, at every ``offset``, under each ``key`` that a near window may have."""
    own_size = create_map(*(lit(value) for pair in size_for.items() for value in pair))[
        F.size("words")
    ]
    windows = simhash.window_fingerprints(passages, size_for.values(), stride=1).filter(
        col("size") == own_size
    )
    flips = explode(lit(simhash.block_flip_masks(search.radius, search.blocks)))
    flipped = simhash.with_block_keys(windows, search.blocks).withColumn("flip", flips)
    return flipped.selectExpr(
        "key ^ flip AS key",
        "fingerprint AS wanted",
        "passage",
        "start AS offset",
        "size(words) AS length",
    )


def _verify_candidates(
    candidates: DataFrame, weights: _ShingleWeights, search: LeakSearchConfig
) -> DataFrame:
    """The candidates whose exact weighted ``similarity`` to their passage is high enough."""
    where = ["doc_id", "row_key", "passage", "word_start"]
    seen = (
        candidates.distinct()
        .select(*where, F.size("words").alias("length"), _explode_shingles(search))
        .join(weights.shingles, "shingle", "left")
        .join(
            weights.own.selectExpr("passage", "shingle", "true AS is_shared"),
            ["passage", "shingle"],
            "left",
        )
    )
    # A shingle that the benchmark lacks weighs as much as its rarest ones.
    summed = seen.groupBy(*where, "length").agg(
        expr("sum(IF(is_shared, weight, 0)) AS shared"),
        expr(f"sum(IF(is_shared, 0, coalesce(weight, {weights.rarest}D))) AS foreign"),
    )
    # Rounding hides the order in which the weights were added.
    similarity = expr("round(shared / (total + foreign), 9)")
    scored = summed.join(weights.totals, "passage").withColumn("similarity", similarity)
    return scored.filter(col("similarity") >= search.similarity).select(
        *where, "similarity"
    )
