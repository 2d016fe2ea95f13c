"""Deterministic random values.

Each value is a hash of the seed, a label and the row key. It does not depend on how rows are
partitioned or ordered, so a retried task produces identical values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import element_at, expr, lit

from tillhouse.model import MONEY


@dataclass(frozen=True)
class UniformSampler:
    """Uniform sampler for rows identified by the SQL expression ``key``. Different labels give independent samples."""

    seed: int
    key: str

    def below_sql(self, label: str, upper_bound: int | str) -> str:
        """Return SQL that samples an integer in ``[0, upper_bound)``."""
        return f"pmod(xxhash64({self.seed}L, '{label}', {self.key}), {upper_bound})"

    def between(self, label: str, low: int, high: int | str) -> Column:
        """Sample an integer in ``[low, high]``; ``high`` may be a column name."""
        return expr(f"{low} + {self.below_sql(label, f'{high} - {low} + 1')}")

    def choice(self, label: str, options: Sequence[str]) -> Column:
        return element_at(
            lit(list(options)), self.between(label, 1, len(options)).cast("int")
        )

    def hex_digits(self, label: str) -> Column:
        """Sample a string of 128 hexadecimal digits."""
        return expr(f"sha2(concat_ws(' ', '{self.seed}', '{label}', {self.key}), 512)")

    def money(self, label: str, low: int, high: int) -> Column:
        """Sample a monetary amount in ``[low, high]`` with cent precision."""
        return (
            self.between(label, low * 100, high * 100).cast("decimal(12,0)") / 100
        ).cast(MONEY)

    def time(self, label: str, start: str, end: str) -> Column:
        """Sample a timestamp in ``[start, end]`` at a whole-second offset from ``start``. Both are SQL expressions."""
        offset_seconds = self.below_sql(
            label, f"CAST(({end}) - ({start}) AS bigint) + 1"
        )
        return expr(f"{start} + {offset_seconds} * INTERVAL '1' SECOND")
