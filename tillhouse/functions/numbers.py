"""Exact means and money arithmetic.

Means are computed from a sum and a count in decimal arithmetic. This rounds ties correctly, which
floating point does not guarantee for a mean such as 41/40, and allows partial sums to be merged
before dividing. String arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.model import MONEY, MONEY_TOTAL


def mean_rating(total: str, count: str) -> Column:
    """Return ``total / count`` rounded half up to two decimal places, or null if the count is 0."""
    return expr(
        f"CAST(round(try_divide(CAST({total} AS decimal(20,0)), {count}), 2) AS double)"
    )


def mean_money(total: str, count: str) -> Column:
    """Return the mean amount, computed to six places like SQL's decimal AVG, then rounded half up to cents."""
    return expr(
        f"CAST(round(round(try_divide(CAST({total} AS {MONEY_TOTAL}), {count}), 6), 2) AS decimal(11,2))"
    )


def money_total(amount: str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return expr(f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL})")


def or_zero(column: str) -> Column:
    """Coalesce a nullable count, such as one from an outer join, to 0 and keep its column name."""
    return expr(f"coalesce({column}, 0) AS {column}")


def round_estimate(estimate: Column) -> Column:
    """Round a model's output to six decimal places, since later digits depend on summation order across tasks."""
    return F.round(estimate, 6)


def line_total(quantity: str, unit_price: str) -> Column:
    """Return quantity times unit price, or null if the result overflows the money type."""
    return expr(f"try_cast({quantity} * {unit_price} AS {MONEY})")
