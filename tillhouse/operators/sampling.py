"""Random sampling of existing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.draws import UniformSampler
from tillhouse.operators.ordered import add_global_row_number


def sample_parent_keys(
    df: DataFrame, parent_keys: DataFrame, output_col: str, sampler: UniformSampler
) -> DataFrame:
    """Add ``output_col``, sampled uniformly with replacement from single-column ``parent_keys``; null if it is empty.

    Parents are numbered consecutively and each row joins on a random index, so gaps between
    ids do not bias the sample and the keys are never collected into a list.
    """
    numbered = add_global_row_number(
        parent_keys.toDF(output_col), [output_col], "ticket"
    )
    random_index = sampler.between(output_col, 1, max(numbered.count(), 1))
    return (
        df.withColumn("ticket", random_index)
        .join(numbered, "ticket", "left")
        .drop("ticket")
    )
