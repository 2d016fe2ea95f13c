"""Synthetic text and small document DataFrames for the corpus tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "size",
    "word",
    "words",
    "text_key",
    "text_sha256",
    "score",
    "rate",
    "start",
    "line",
    "a.b",
)


class TextGenerator:
    """Seeded generator of random text in which long word sequences do not repeat by chance."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def word(self) -> str:
        syllables = (
            "ba",
            "ce",
            "di",
            "fo",
            "gu",
            "ha",
            "ké",
            "li",
            "mo",
            "ñu",
            "pa",
            "re",
            "si",
            "tö",
            "vu",
            "wa",
        )
        return "".join(self.random.choices(syllables, k=self.random.randint(2, 4)))

    def words(self, count: int) -> str:
        return " ".join(self.word() for _ in range(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.word()
        return " ".join(words)


def table(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def make_documents(spark, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        operator in get_physical_plan(df)
        for operator in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
