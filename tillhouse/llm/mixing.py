"""Mix sources to target weights by Poisson resampling.

Sources smaller than their target size are upsampled, and larger ones are downsampled. Each document's
copy count is drawn from a Poisson distribution whose mean is its source's sampling rate. Draws use
inverse transform sampling on a hash of the document, so tasks share no state and a retried task
produces the same copies.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    text_or_empty,
)
from tillhouse.operators.keys import join_null_safe
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import pin

MAX_BROADCAST_SOURCES = 100_000
COPIES_PER_RUN = 256
PARTITION_BYTES = 128 << 20


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the text size (``n_bytes``), ``target_share`` of the mix and required sampling ``rate`` per ``source``.

    The mix is ``epochs`` times the size of the corpus. ``weights`` need not sum to 1, and omitted sources
    get zero weight. By default a source's weight is its size raised to ``exponent``: 1 keeps the natural
    proportions and 0 makes them uniform. Null is treated as a regular source. The share of a source with
    no text is redistributed proportionally among the others.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    source_sizes = pin(
        docs.groupBy(col("source").cast("string").alias("source")).agg(
            F.sum(octet_length(text_or_empty())).alias("n_bytes")
        )
    )
    weight = (
        F.pow("n_bytes", exponent)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weighted_sources = source_sizes.withColumn(
        "weight", when(col("n_bytes") > 0, weight).otherwise(0.0)
    )
    total_weight, total_bytes = weighted_sources.agg(
        F.sum("weight"), F.sum("n_bytes")
    ).first()
    target_share = col("weight") / (total_weight or 1.0)
    rate = target_share * (epochs * (total_bytes or 0)) / greatest("n_bytes", lit(1))
    return weighted_sources.select(
        "source", "n_bytes", target_share.alias("target_share"), rate.alias("rate")
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    weight = when(lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with mean ``rate`` exceeds ``probability``.

    Terms are scaled relative to the first one that is non-negligible in double precision. Starting from
    ``exp(-rate)`` instead would underflow for the large rates of small sources.
    """
    half_width = 9 * sqrt(rate)
    min_count = greatest(floor(rate - half_width), lit(0))
    counts = sequence(min_count, ceil(rate + half_width) + 20)

    def accumulate_mass(limit: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            mass = acc["mass"] + acc["term"]
            term = acc["term"] * rate / (count + 1)
            next_acc = struct(
                acc["until"].alias("until"),
                mass.alias("mass"),
                term.alias("term"),
                (count + 1).alias("count"),
            )
            return when(mass <= acc["until"], next_acc).otherwise(acc)

        initial_acc = struct(
            limit.alias("until"),
            lit(0.0).alias("mass"),
            lit(1.0).alias("term"),
            min_count.alias("count"),
        )
        return aggregate(counts, initial_acc, add_term)

    return accumulate_mass(probability * accumulate_mass(lit(math.inf))["mass"])[
        "count"
    ]


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each ``source`` has its target share of the bytes, then shuffle the result.

    See :func:`compute_sampling_rates` for the targets, which are met in expectation. The result has every input
    column, a one-based ``copy_no`` and a random ``shuffle_key``, by which it is globally sorted.
    These two columns replace input columns of the same names.

    Draws depend only on ``seed``, ``doc_id`` and the full text. Rows with a null id are therefore sampled by
    their text, and duplicate rows each get the same copies. Null and empty texts count as zero bytes and are
    sampled at their source's rate.
    """
    rates = compute_sampling_rates(docs, weights, exponent, epochs)
    num_sources, max_rate, mix_bytes = rates.agg(
        F.count("*"), F.max("rate"), F.sum(expr("rate * n_bytes"))
    ).first()
    hashed_docs = docs.select(
        *alias_passthrough_columns(docs),
        col("source").cast("string").alias("source"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    with_rates = join_null_safe(
        hashed_docs,
        broadcast(rates) if num_sources <= MAX_BROADCAST_SOURCES else rates,
        ["source"],
    )
    with_counts = with_rates.withColumn(
        "copies", poisson_quantile(col("rate"), _hash_to_uniform(col("draw")))
    )
    copy_batches = with_counts.selectExpr(
        "*",
        f"explode(IF(copies > 0, sequence(1L, copies, {COPIES_PER_RUN}L), NULL)) AS first",
    )
    if (max_rate or 0) > COPIES_PER_RUN:
        # Avoid skew: a tiny source with a large share would otherwise be exploded by the few tasks that read it.
        copy_batches = copy_batches.repartition(
            get_shuffle_partitions(docs.sparkSession), "draw", "first"
        )
    copy_no_sql = f"explode(sequence(first, least(first + {COPIES_PER_RUN - 1}, copies))) AS copy_no"
    copies = copy_batches.selectExpr("*", copy_no_sql).withColumn(
        "shuffle_key", _hash_to_uniform(xxhash64("draw", "copy_no"))
    )

    # Keys are uniform, so equal-width ranges give balanced partitions without the sampling pass of a global sort.
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil((mix_bytes or 0) / PARTITION_BYTES),
    )
    shuffled = copies.repartitionById(
        num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
    )
    added_cols = {name: col(name) for name in ("copy_no", "shuffle_key")}
    return shuffled.sortWithinPartitions("shuffle_key").select(
        restore_passthrough_columns(docs, added_cols)
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_col, 12) / float(1 << 52)
