"""Customer behaviour models: segmentation, repeat purchase propensity and order loss risk."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, get, lit

from tillhouse.functions.numbers import round_estimate
from tillhouse.functions.times import seconds_between, timestamp_sql
from tillhouse.model import LOYALTY_TIERS, in_list_sql
from tillhouse.operators.keys import union_all
from tillhouse.plans.analytics.customers import summarize_buyers
from tillhouse.workspace import pin, run_concurrently

# Order statuses that generate no revenue.
LOST_STATUSES = ("canceled", "returned", "failed")

REPEAT_DAYS = 30

_PERIOD_SECONDS = REPEAT_DAYS * 86_400
# Predicates on event type and age that define each buyer's activity count features.
_ACTIVITY_FILTERS = {
    "orders": "kind = 'order'",
    "latest_orders": f"kind = 'order' AND age <= {_PERIOD_SECONDS}",
    "recent_orders": f"kind = 'order' AND age <= {3 * _PERIOD_SECONDS}",
    "recent_reviews": f"kind = 'review' AND age <= {3 * _PERIOD_SECONDS}",
    "recent_points": f"kind = 'points' AND age <= {3 * _PERIOD_SECONDS}",
}

# Prior weight, in orders, used to smooth each user's loss rate towards the global rate.
LOSS_SMOOTHING = 10
# User loss rates for training orders are computed out-of-fold to prevent target leakage.
LOSS_FOLDS = 5

CLUSTERING_SEEDS = (1, 2, 3)


def _assemble_features(feature_exprs: Sequence[str]) -> Column:
    return array_to_vector(
        F.expr(
            f"array({', '.join(f'CAST({expr} AS double)' for expr in feature_exprs)})"
        )
    )


def _fit_predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_exprs: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on SQL features and add the probability that ``label_col`` is true as ``output_col``."""
    total_count, positive_count = training_df.selectExpr(
        "count(*)", f"count_if({label_col})"
    ).first()
    if positive_count in (0, total_count):
        return scoring_df.withColumn(
            output_col, lit((positive_count + 1) / (total_count + 2))
        )
    examples = training_df.select(
        _assemble_features(feature_exprs).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.002, maxIter=25, tol=1e-4).fit(examples)
    predictions = model.transform(
        scoring_df.withColumn("features", _assemble_features(feature_exprs))
    )
    return predictions.select(
        *scoring_df.columns,
        round_estimate(vector_to_array("probability")[1]).alias(output_col),
    )


def segment_buyers(
    users: DataFrame, orders: DataFrame, as_of: datetime, num_segments: int
) -> DataFrame:
    """Cluster buyers by k-means on standardised log order count, log spend and days since last order.

    The run with the lowest training cost across several seeds is kept. Segments are numbered by ascending spend.
    """
    as_of_sql = timestamp_sql(as_of)
    idle_days_sql = (
        f"datediff(CAST({as_of_sql} AS date), CAST(last_order_at AS date)) AS idle_days"
    )
    buyer_metrics = pin(
        summarize_buyers(users, orders.filter(f"order_date < {as_of_sql}")).selectExpr(
            "* EXCEPT (last_order_at)", idle_days_sql
        )
    )
    if buyer_metrics.isEmpty():
        return buyer_metrics.withColumn("segment", lit(0))
    raw_features = buyer_metrics.withColumn(
        "raw",
        _assemble_features(
            ["log1p(order_count)", "log1p(greatest(total_spent, 0))", "idle_days"]
        ),
    )
    scaled_features = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(raw_features)
        .transform(raw_features)
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01)
        for seed in CLUSTERING_SEEDS
    ]
    models = run_concurrently(
        users.sparkSession, lambda estimator: estimator.fit(scaled_features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_spends = [
        (centroid[1], cluster_id)
        for cluster_id, centroid in enumerate(best_model.clusterCenters())
    ]
    segment_by_cluster = [
        sorted(centroid_spends).index(spend) for spend in centroid_spends
    ]
    return best_model.transform(scaled_features).select(
        *buyer_metrics.columns,
        lit(segment_by_cluster)[col("prediction")].alias("segment"),
    )


def score_repeat_purchases(
    users: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    loyalty_points: DataFrame,
    cutoff: datetime,
    training_periods: int,
) -> DataFrame:
    """Return a ``repeat_score`` for each buyer before ``cutoff``, and whether they ``ordered_again`` within 30 days.

    The model trains on snapshots at ``training_periods`` earlier cutoffs, 30 days apart, whose labels
    are all observed before ``cutoff``. This caps the labelled rows at ``training_periods`` per buyer;
    each row's features cover the buyer's full history up to that snapshot.
    """
    snapshots = pin(
        _build_buyer_snapshots(
            users, orders, reviews, loyalty_points, cutoff, training_periods
        )
    )
    feature_exprs = [
        *(
            f"log1p({name})"
            for name in (*_ACTIVITY_FILTERS, "idle_days", "tenure_days")
        ),
        "idle_days",
        "log1p(greatest(spent, 0) / orders)",
        f"log1p(idle_days * orders / (tenure_days + {REPEAT_DAYS}))",
    ]
    training_df = snapshots.filter("periods_back > 0")
    scoring_df = snapshots.filter("periods_back = 0")
    predictions = _fit_predict_probability(
        training_df, scoring_df, feature_exprs, "ordered_again", "repeat_score"
    )
    return predictions.select("user_id", "ordered_again", "repeat_score")


def _build_buyer_snapshots(
    users: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    loyalty_points: DataFrame,
    cutoff: datetime,
    training_periods: int,
) -> DataFrame:
    """Build each buyer's features and 30-day label as of the cutoff and each earlier period, in one pass."""

    def select_events(
        df: DataFrame, time_col: str, event_type: str, amount_sql: str = "0"
    ) -> DataFrame:
        observed_events = df.filter(
            f"{time_col} < {timestamp_sql(cutoff + timedelta(days=REPEAT_DAYS))}"
        )
        seconds_to_cutoff = seconds_between(time_col, timestamp_sql(cutoff)).alias(
            "to_cutoff"
        )
        return observed_events.select(
            "user_id",
            seconds_to_cutoff,
            lit(event_type).alias("kind"),
            F.expr(amount_sql).alias("amount"),
        )

    def aggregate_order_age_days(agg_func: str) -> Column:
        return F.expr(
            f"CAST({agg_func}(age) FILTER (WHERE kind = 'order' AND age > 0) AS double) / 86400"
        )

    events = union_all(
        [
            select_events(orders, "order_date", "order", "total_amount"),
            select_events(reviews, "created_at", "review"),
            select_events(loyalty_points, "created_at", "points"),
        ]
    )
    return (
        events.selectExpr(
            "*", f"explode(sequence(0, {training_periods})) AS periods_back"
        )
        .selectExpr("*", f"to_cutoff - periods_back * {_PERIOD_SECONDS} AS age")
        .groupBy("user_id", "periods_back")
        .agg(
            *(
                F.expr(f"count_if(age > 0 AND {condition}) AS {name}")
                for name, condition in _ACTIVITY_FILTERS.items()
            ),
            F.expr("sum(amount) FILTER (WHERE age > 0) AS spent"),
            aggregate_order_age_days("min").alias("idle_days"),
            aggregate_order_age_days("max").alias("tenure_days"),
            F.expr(
                f"any(kind = 'order' AND age <= 0 AND age > -{_PERIOD_SECONDS}) AS ordered_again"
            ),
        )
        .filter("orders > 0")
        .join(users.select("user_id"), "user_id")
    )


def score_order_losses(
    orders: DataFrame, users: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return a ``loss_score`` and the actual ``lost`` label for each order placed at or after ``cutoff``.

    The features are the order amount, the user's loyalty tier and the user's loss rate before the cutoff.
    """
    labelled_orders = orders.selectExpr(
        "order_id",
        "user_id",
        "total_amount",
        f"{in_list_sql('lower(status)', LOST_STATUSES)} AS lost",
        f"IF(order_date < {timestamp_sql(cutoff)}, pmod(hash(order_id), {LOSS_FOLDS}), {LOSS_FOLDS}) AS fold",
    )
    is_training = f"fold < {LOSS_FOLDS}"
    global_rate = (
        labelled_orders.filter(is_training)
        .selectExpr("(count_if(lost) + 1) / (count(*) + 2)")
        .first()[0]
    )
    out_of_fold_rates = (
        (count_if(col("lost") & (col("fold") != fold)) + LOSS_SMOOTHING * global_rate)
        / (count_if(col("fold") != fold) + LOSS_SMOOTHING)
        for fold in range(LOSS_FOLDS + 1)
    )
    historical_orders = labelled_orders.filter(f"{is_training} AND user_id IS NOT NULL")
    rates_by_user = historical_orders.groupBy("user_id").agg(
        array(*out_of_fold_rates).alias("rates")
    )
    user_features = pin(
        rates_by_user.join(
            users.selectExpr("user_id", "lower(loyalty_status) AS tier"),
            "user_id",
            "full",
        )
    )
    user_rate = coalesce(get("rates", "fold"), lit(global_rate))
    order_features = pin(
        labelled_orders.join(user_features, "user_id", "left")
        .withColumn("user_rate", user_rate)
        .drop("rates")
    )
    feature_exprs = [
        "log1p(greatest(total_amount, 0))",
        "ln(user_rate / (1 - user_rate))",
        *(f"tier <=> '{tier.lower()}'" for tier in LOYALTY_TIERS),
    ]
    predictions = _fit_predict_probability(
        order_features.filter(is_training),
        order_features.filter(f"NOT ({is_training})"),
        feature_exprs,
        "lost",
        "loss_score",
    )
    return predictions.select("order_id", "lost", "loss_score")
