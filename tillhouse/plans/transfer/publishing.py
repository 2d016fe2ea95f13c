"""Publish stored rows as topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.json_rows import encode_json_sql
from tillhouse.model import Table
from tillhouse.operators.keys import union_all
from tillhouse.sources.stores import Store
from tillhouse.sources.topics import Topics, write_topics


def serialize_messages(df: DataFrame, table: Table, topic: str) -> DataFrame:
    """Serialize each row as a UTF-8 JSON message, with its id in a ``source_id`` column instead of the payload."""
    payload_sql = f"CAST({encode_json_sql(table.value_fields)} AS binary) AS msg_value"
    return df.selectExpr(f"'{topic}' AS topic", f"{table.id} AS source_id", payload_sql)


def publish_tables(store: Store, address: str, topics: Topics = Topics()) -> None:
    """Publish every stored user and review to its topic, for backfill or replay."""
    messages = (
        serialize_messages(store.read(table), table, topic)
        for topic, table in topics.tables.items()
    )
    write_topics(union_all(messages), address)
