"""Daily demand forecasting per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    expr,
    lit,
    try_divide,
)

from tillhouse.functions.numbers import round_estimate
from tillhouse.workspace import pin

# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 28


def forecast_demand(
    daily_demand: DataFrame, categories: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return forecast and actual order line counts per category for ``horizon_days`` days from ``start_date``.

    ``daily_demand`` holds ``line_count`` per ``category_id`` and ``sales_day``. Training uses the full
    history before ``start_date``, exponentially weighted by age. Each forecast is the shop-wide median
    demand for that weekday times the category's mean daily share. This limits the impact of bulk orders,
    and pooling weekly seasonality keeps it stable for low-volume categories.
    """
    category_ids = categories.select("category_id")
    demand_with_age = pin(
        daily_demand.join(category_ids, "category_id").withColumn(
            "age", datediff(lit(start_date), "sales_day")
        )
    )
    history = demand_with_age.filter("age > 0")
    daily_totals = pin(
        history.groupBy("age")
        .agg(F.sum("line_count").alias("lines"))
        .selectExpr("*", f"{_decay_weight_sql('age')} AS weight")
    )
    total_weight = daily_totals.agg(F.sum("weight")).scalar()
    category_shares = (
        history.join(daily_totals, "age")
        .groupBy("category_id")
        .agg(expr("sum(weight * line_count / lines) AS share"))
    )

    return (
        category_ids.join(category_shares, "category_id", "left")
        .selectExpr("*", f"explode(sequence(0, {horizon_days - 1})) AS ahead")
        .join(
            demand_with_age.selectExpr("category_id", "-age AS ahead", "line_count"),
            ["category_id", "ahead"],
            "left",
        )
        .withColumn("share", coalesce(try_divide("share", total_weight), lit(0.0)))
        .select(
            "category_id",
            date_add(lit(start_date), "ahead").alias("forecast_day"),
            expr("coalesce(line_count, 0) AS actual_lines"),
            round_estimate(
                col("share")
                * lit(_compute_weekday_medians(daily_totals))[col("ahead") % 7]
            ).alias("forecast_lines"),
        )
    )


def _decay_weight_sql(age_sql: str) -> str:
    return f"pow(0.5, ({age_sql}) / {HALF_LIFE_DAYS})"


def _compute_weekday_medians(daily_totals: DataFrame) -> list[float]:
    """Compute the weighted median of daily ``lines`` per weekday, starting with the first forecast day's weekday."""
    max_age = daily_totals.agg(F.max("age")).first()[0] or 0
    # Zero-sales days have no row but still carry weight, so sum a weekday's weights up to max_age as a geometric series.
    num_weeks_sql = f"({max_age} + weekday) div 7"
    total_weight_sql = f"{_decay_weight_sql('7 - weekday')} * (1 - {_decay_weight_sql(f'7 * ({num_weeks_sql})')}) / (1 - {_decay_weight_sql('7')})"
    weekday_window = Window.partitionBy("weekday").orderBy(desc("lines"))
    cumulative_weights = daily_totals.selectExpr(
        "*", "pmod(-age, 7) AS weekday"
    ).withColumn("reached", F.sum("weight").over(weekday_window))
    medians = dict(
        cumulative_weights.filter(f"2 * reached >= {total_weight_sql}")
        .groupBy("weekday")
        .max("lines")
        .collect()
    )
    return [float(medians.get(weekday, 0)) for weekday in range(7)]
