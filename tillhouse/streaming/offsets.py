"""Deduplication of redelivered messages, however late they arrive, without per-message state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from tillhouse.model import ID, INT, TEXT, Table
from tillhouse.operators.keys import first_per_key
from tillhouse.sources.topics import MESSAGE_KEY
from tillhouse.sources.upserts import UpsertTable
from tillhouse.workspace import pin

# Split ranges into blocks of 65,536 offsets to bound the work per row and spread a hot partition across many rows.
BLOCK_BITS = 16

_BLOCK_KEY = ["block", "topic", "msg_partition"]
_SEEN = Table.of(
    "seen_offsets",
    block=ID,
    topic=TEXT,
    msg_partition=INT,
    firsts="array<bigint>",
    lasts="array<bigint>",
)


class SeenOffsets:
    """Tracks a job's processed offsets per topic partition as inclusive ranges from ``firsts`` to ``lasts``.

    Broker offsets are consecutive, so state size depends mainly on the number of gaps, not on message volume.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = UpsertTable(spark, folder, _SEEN, _BLOCK_KEY)

    def new_messages(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Record the batch's offsets and return its deduplicated messages, excluding those seen in earlier batches."""
        block = expr(f"shiftright(msg_offset, {BLOCK_BITS}) AS block")
        offsets_df = pin(
            batch_df.groupBy(block, "topic", "msg_partition").agg(
                collect_set("msg_offset").alias("arrived")
            )
        )
        seen_offsets_expr = "coalesce(flatten(zip_with(firsts, lasts, (first, last) -> sequence(first, last))), array())"
        blocks_df = offsets_df.join(
            self.table.read(before=version, only=offsets_df), _BLOCK_KEY, "left"
        ).selectExpr(*_BLOCK_KEY, "arrived", f"{seen_offsets_expr} AS earlier")
        ranges_df = blocks_df.selectExpr(
            "*", "sort_array(array_union(arrived, earlier)) AS seen"
        ).selectExpr(
            *_BLOCK_KEY,
            "filter(seen, (offset, place) -> place = 0 OR offset - seen[place - 1] > 1) AS firsts",
            "filter(seen, (offset, place) -> place = size(seen) - 1 OR seen[place + 1] - offset > 1) AS lasts",
        )
        self.table.merge(ranges_df, version)
        duplicates_df = blocks_df.selectExpr(
            "topic",
            "msg_partition",
            "explode(array_intersect(arrived, earlier)) AS msg_offset",
        )
        return first_per_key(batch_df, MESSAGE_KEY, ["received_at"]).join(
            duplicates_df, MESSAGE_KEY, "left_anti"
        )
