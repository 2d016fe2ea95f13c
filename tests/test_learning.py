"""Model tests covering holdout performance against simple baselines, label leakage and edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_sub, expr, lit

from tests.building import (
    make_category,
    make_dataframe,
    make_product,
    write_input_tables,
)
from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows
from tests.odd_shop import EdgeCaseShopGenerator
from tillhouse.model import (
    CATEGORIES,
    ID,
    LOYALTY_POINTS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    Table,
)
from tillhouse.plans.learning import queries
from tillhouse.plans.learning.demand import forecast_demand
from tillhouse.plans.learning.queries import HOLDOUT_FROM
from tillhouse.plans.learning.recommendations import recommend
from tillhouse.plans.learning.texts import suggest_categories


def result(query, spark, data_dir) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive row scores above a negative one, with ties counted as half."""
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


@pytest.mark.parametrize(
    ("query", "at_least"),
    [
        (queries.review_sentiment, 0.8),
        (queries.predict_repeat_purchase, 0.8),
        (queries.predict_order_loss, 0.6),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(spark, large_dir, query, at_least):
    _, labels, scores = (
        column for _, column in result(query, spark, large_dir).items()
    )
    print("area", roc_auc(labels, scores))
    assert scores.between(0, 1).all() and roc_auc(labels, scores) >= at_least


def test_predicted_ratings_beat_mean_baseline(spark, large_dir):
    predictions_pdf = result(queries.predict_ratings, spark, large_dir)
    sql = "SELECT avg(rating) FROM shop_reviews WHERE created_at IS NULL OR created_at < '2024-11-01'"
    [(mean,)] = connect_duckdb(large_dir).execute(sql).fetchall()
    error_ratio = np.linalg.norm(
        predictions_pdf.rating - predictions_pdf.predicted_rating
    ) / np.linalg.norm(predictions_pdf.rating - mean)
    print("error_ratio", error_ratio)
    assert predictions_pdf.predicted_rating.between(1, 5).all() and error_ratio <= 0.95


def test_category_suggestions_meet_minimum_accuracy(spark, large_dir):
    predictions_pdf = result(queries.suggest_product_category, spark, large_dir)
    holdout_pdf = predictions_pdf.dropna(subset="known_category_id")
    accuracy = (
        holdout_pdf.known_category_id == holdout_pdf.suggested_category_id
    ).mean()
    print("accuracy", accuracy)
    assert predictions_pdf.suggested_category_id.notna().all() and accuracy >= 0.4


def test_common_words_do_not_favour_majority_category(spark):
    common_text = "a fine and useful thing for the home that is made to last"
    training_rows = [make_product(n, 1, description=common_text) for n in range(90)]
    training_rows += [
        make_product(n, 2, name="kettle", description=common_text)
        for n in range(90, 100)
    ]
    unlabelled_rows = [
        make_product(1, name="KETTLE", description=common_text),
        make_product(2, name="", description=None),
    ]
    suggestions_df = suggest_categories(
        make_dataframe(spark, PRODUCTS, training_rows),
        make_dataframe(spark, PRODUCTS, unlabelled_rows),
    )
    assert_rows_equal(
        suggestions_df.select("product_id", "suggested_category_id"), [(1, 2), (2, 1)]
    )


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    segments_pdf = result(queries.segment_users, spark, large_dir)
    features = np.column_stack(
        [
            np.log1p(segments_pdf.order_count),
            np.log1p(segments_pdf.total_spent.astype(float)),
            segments_pdf.idle_days,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    inertia_ratio = (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        / (features**2).sum()
    )
    print("spread", inertia_ratio)
    assert (
        squared_distances.argmin(axis=1) == segments_pdf.segment
    ).mean() >= 0.9 and inertia_ratio <= 0.35


def test_forecast_beats_trailing_mean_baseline(spark, large_dir):
    forecast_pdf = result(queries.forecast_category_demand, spark, large_dir)
    sql = """
        SELECT category_id, count(*) / 28 FROM shop_order_details JOIN shop_orders USING (order_id)
        JOIN shop_products USING (product_id)
        WHERE order_date >= '2024-11-03' AND order_date < '2024-12-01' GROUP BY 1"""
    baseline = forecast_pdf.category_id.map(
        dict(connect_duckdb(large_dir).execute(sql).fetchall())
    ).fillna(0)
    error_ratio = (
        forecast_pdf.forecast_lines - forecast_pdf.actual_lines
    ).abs().sum() / (baseline - forecast_pdf.actual_lines).abs().sum()
    print("error_ratio", error_ratio)
    assert (forecast_pdf.forecast_lines >= 0).all() and error_ratio <= 0.95


def test_forecast_captures_weekly_seasonality_despite_outlier(spark):
    start_date = date(2024, 12, 1)
    daily_df = spark.range(1, 141).select(
        lit(1).alias("category_id"),
        date_sub(lit(start_date), col("id").cast("int")).alias("sales_day"),
        expr(
            "CASE WHEN id = 30 THEN 1000000 WHEN id % 7 = 0 THEN 200 ELSE 100 END AS line_count"
        ),
    )
    forecast_df = forecast_demand(
        daily_df, make_dataframe(spark, CATEGORIES, [make_category(1)]), start_date, 8
    ).orderBy("forecast_day")
    assert [row[-1] for row in collect_rows(forecast_df)] == pytest.approx(
        [200, *[100] * 6, 200], rel=0.1
    )


def test_forecast_reports_actual_demand_for_every_category_and_day(spark, odd_dir):
    sql = """
        SELECT category_id, day, count(order_id)
        FROM (SELECT category_id, DATE '2024-12-01' + unnest(range(14))::INTEGER AS day FROM shop_categories)
        LEFT JOIN (SELECT *, order_date::DATE AS day FROM shop_order_details JOIN shop_orders USING (order_id)
                   JOIN shop_products USING (product_id)) USING (category_id, day) GROUP BY 1, 2"""
    assert_rows_equal(
        queries.forecast_category_demand(spark, odd_dir).drop("forecast_lines"),
        connect_duckdb(odd_dir).execute(sql).fetchall(),
    )


def test_recommendations_have_comparable_hit_rate_and_higher_coverage_than_best_sellers(
    spark, large_dir
):
    connection = connect_duckdb(large_dir)
    connection.register("ours", queries.recommend_products(spark, large_dir).toArrow())
    connection.execute("""
        CREATE TABLE bought AS SELECT user_id, product_id, min(order_date) < '2024-11-01' AS early
        FROM shop_order_details JOIN shop_orders USING (order_id) JOIN shop_users USING (user_id)
        JOIN shop_products USING (product_id) GROUP BY 1, 2;
        CREATE TABLE best_sellers AS SELECT user_id, product_id
        FROM (SELECT user_id, count(*) AS owned FROM bought WHERE early GROUP BY 1)
        JOIN (SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS chart
              FROM bought WHERE early GROUP BY 1) ON chart <= owned + 10
        ANTI JOIN (FROM bought WHERE early) USING (user_id, product_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY chart) <= 10""")
    metrics_sql = """SELECT count(DISTINCT (user_id, product_id)), count(*) FILTER (early),
                        count(DISTINCT user_id) FILTER (NOT early), count(DISTINCT product_id)
                 FROM {} LEFT JOIN bought USING (user_id, product_id)"""
    [(row_count, already_purchased, hits, coverage)] = connection.execute(
        metrics_sql.format("ours")
    ).fetchall()
    [(baseline_row_count, _, baseline_hits, baseline_coverage)] = connection.execute(
        metrics_sql.format("best_sellers")
    ).fetchall()
    print("hits_and_variety", (hits / baseline_hits, coverage / baseline_coverage))
    assert (row_count, already_purchased) == (baseline_row_count, 0)
    assert hits >= 0.8 * baseline_hits and coverage >= 2 * baseline_coverage


def test_recommends_remaining_products_when_user_purchased_nearly_all(spark):
    products_df = make_dataframe(
        spark,
        PRODUCTS,
        [make_product(n, category_id=n % 2 or None) for n in range(5000)],
    )
    purchases = [(1, n, n % 2 or None) for n in range(4998)] + [(2, 7, 1)]
    purchases_df = make_dataframe(
        spark, Table.of("bought", user_id=ID, product_id=ID, category_id=ID), purchases
    )
    expected = [(1, 1, 4998), (1, 2, 4999), (2, 1, 1), (2, 2, 3), (2, 3, 5)]
    assert_rows_equal(recommend(purchases_df, products_df, 3).drop("score"), expected)


def test_fourth_ranked_category_affects_recommendations(spark):
    category_by_product = {
        10: 1,
        11: 1,
        20: 2,
        21: 2,
        30: 3,
        31: 3,
        40: 4,
        41: 4,
        5: None,
    }
    products_df = make_dataframe(
        spark, PRODUCTS, [make_product(*pair) for pair in category_by_product.items()]
    )
    purchases = [
        (2 if product_id in (41, 5) else 1, product_id, category_id)
        for product_id, category_id in category_by_product.items()
    ]
    purchases_df = make_dataframe(
        spark, Table.of("bought", user_id=ID, product_id=ID, category_id=ID), purchases
    )
    assert_rows_equal(
        recommend(purchases_df, products_df, 1)
        .where("user_id = 1")
        .select("product_id"),
        [(41,)],
    )


def test_weakly_predictive_word_determines_category_without_other_features(spark):
    training_rows = [
        make_product(n, 1, name="plain" if n < 49 else "other") for n in range(101)
    ]
    training_rows += [
        make_product(200 + n, 2, name="plain" if n < 51 else "other")
        for n in range(100)
    ]
    suggestions_df = suggest_categories(
        make_dataframe(spark, PRODUCTS, training_rows),
        make_dataframe(spark, PRODUCTS, [make_product(1, name="plain")]),
    )
    assert_rows_equal(suggestions_df.select("suggested_category_id"), [(2,)])


def test_forecast_includes_old_history_with_exponential_decay(spark):
    daily_df = spark.range(1, 200).selectExpr(
        "IF(id > 190, 2, 1) AS category_id",
        "date'2024-12-01' - int(id) AS sales_day",
        "1000 AS line_count",
    )
    forecast_df = forecast_demand(
        daily_df,
        make_dataframe(spark, CATEGORIES, [make_category(1), make_category(2)]),
        date(2024, 12, 1),
        1,
    )
    weights = [0.5 ** (age / 28) for age in range(1, 200)]
    decayed_demand = 1000 * sum(weights[190:]) / sum(weights)
    assert dict(
        collect_rows(forecast_df.select("category_id", "forecast_lines"))
    ) == pytest.approx({1: 1000 - decayed_demand, 2: decayed_demand}, rel=1e-4)


def get_holdout_rows(tables: dict, table: Table) -> list[dict]:
    return [
        row
        for row in tables[table]
        if row[table.time] and row[table.time] >= HOLDOUT_FROM
    ]


def change_later_behaviour(tables: dict) -> None:
    """Modify the holdout period's ratings, loyalty points and orders in place."""
    for row in get_holdout_rows(tables, REVIEWS):
        row["rating"] = 6 - row["rating"]
    for row in get_holdout_rows(tables, LOYALTY_POINTS):
        row["user_id"] = 2
    for row in get_holdout_rows(tables, ORDERS):
        row.update(
            status="Failed",
            delivery_date=None,
            order_date=row["order_date"] + timedelta(days=45),
        )
    holdout_order_ids = {row["order_id"] for row in get_holdout_rows(tables, ORDERS)}
    for row in tables[ORDER_DETAILS]:
        if row["order_id"] in holdout_order_ids:
            row["product_id"] = 2


def change_later_categories(tables: dict) -> None:
    for row in get_holdout_rows(tables, PRODUCTS):
        row["category_id"] = 2


@pytest.mark.parametrize(
    ("query", "outcomes", "change"),
    [
        (queries.predict_ratings, ["rating"], change_later_behaviour),
        (queries.review_sentiment, ["negative"], change_later_behaviour),
        (queries.predict_repeat_purchase, ["ordered_again"], change_later_behaviour),
        (queries.predict_order_loss, ["lost"], change_later_behaviour),
        (queries.recommend_products, [], change_later_behaviour),
        (
            queries.suggest_product_category,
            ["known_category_id"],
            change_later_categories,
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, query, outcomes, change
):
    predictions = collect_rows(query(spark, odd_dir).drop(*outcomes))
    assert predictions and all(
        row[-1] is not None and np.isfinite(row[-1]) for row in predictions
    )
    tables = EdgeCaseShopGenerator(seed=1).tables()
    change(tables)
    assert_rows_equal(
        query(spark, write_input_tables(tmp_path, tables, files=3)).drop(*outcomes),
        predictions,
    )
