"""Product recommendations based on global popularity and the categories each buyer has purchased from.

A buyer's next purchase is modelled as a mixture of the global purchase distribution, weighted as
``POPULARITY_WEIGHT`` purchases, and each category's distribution, weighted by the buyer's purchase
count in that category. Both components increase with popularity, so a buyer's best unpurchased
products are guaranteed to be near the top of the global ranking or of one of those category rankings.
Only those ranks are used as candidates, which avoids a cross join of buyers with the full catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tillhouse.functions.numbers import or_zero
from tillhouse.operators.keys import top_n_per_key
from tillhouse.operators.ordered import add_global_row_number, add_running_aggregates
from tillhouse.operators.skew import salted_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import pin

POPULARITY_WEIGHT = 60

# Long rank ranges are split into chunks of this many ranks.
_CHUNK_SIZE = 4096


def get_distinct_purchases(
    orders: DataFrame, order_lines: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return distinct (``user_id``, ``product_id``, ``category_id``) purchases whose order, user and product exist."""
    user_orders = orders.select("order_id", "user_id").join(
        users.select("user_id"), "user_id"
    )
    purchases = (
        order_lines.select("order_id", "product_id")
        .join(user_orders, "order_id")
        .select("user_id", "product_id")
        .distinct()
    )
    return purchases.join(products.select("product_id", "category_id"), "product_id")


def recommend(purchases: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """Return each buyer's ``top_n`` unpurchased products, ranked by ``place``; fewer only if no more exist."""
    purchases = pin(purchases)
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    popularity = products.join(buyer_counts, "product_id", "left").select(
        "product_id", "category_id", or_zero("buyers")
    )
    popularity_order = [desc("buyers"), "product_id"]
    global_ranking = add_global_row_number(popularity, popularity_order, "chart_place")
    categorised_products = global_ranking.filter(
        "category_id IS NOT NULL AND buyers > 0"
    ).drop("chart_place")
    category_rankings = add_running_aggregates(
        categorised_products,
        ["category_id"],
        popularity_order,
        totals={"chart_place": "1"},
    )
    category_totals = pin(
        categorised_products.groupBy("category_id").agg(
            F.sum("buyers").alias("category_purchases")
        )
    )

    purchase_count = count("*").alias("owned")
    user_category_counts = (
        purchases.filter("category_id IS NOT NULL")
        .groupBy("user_id", "category_id")
        .agg(purchase_count)
    )
    global_candidate_ranks = _explode_candidate_ranks(
        pin(purchases.groupBy("user_id").agg(purchase_count)), top_n
    )
    category_candidate_ranks = _explode_candidate_ranks(
        pin(user_category_counts.join(category_totals, "category_id")), top_n
    )

    # Salt these joins: every buyer looks up the same top ranks, so the join keys are skewed.
    popularity_score_sql = f"{POPULARITY_WEIGHT} * buyers / {max(purchases.count(), 1)}"
    global_scores = salted_join(
        global_candidate_ranks, global_ranking, ["chart_place"], "user_id"
    ).selectExpr("user_id", "product_id", f"{popularity_score_sql} AS score")
    category_candidates = salted_join(
        category_candidate_ranks,
        category_rankings,
        ["category_id", "chart_place"],
        "user_id",
    )
    category_scores = category_candidates.selectExpr(
        "user_id",
        "product_id",
        f"{popularity_score_sql} + owned * (buyers / category_purchases) AS score",
    )
    # Union in purchases with a null score, so one aggregation deduplicates candidates and excludes purchased products.
    scores = (
        global_scores.unionByName(category_scores)
        .unionByName(
            purchases.select("user_id", "product_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), expr("every(score IS NOT NULL) AS is_new"))
        .filter("is_new")
    )
    top_products = top_n_per_key(
        scores, ["user_id"], [desc("score"), "product_id"], top_n
    )
    return top_products.select("user_id", "place", "product_id", "score")


def _explode_candidate_ranks(purchase_counts: DataFrame, top_n: int) -> DataFrame:
    """Explode each row into ranks 1 to ``owned + top_n``.

    This range covers ``top_n`` unpurchased products even if the buyer already owns the highest-ranked ones.
    """
    chunks = purchase_counts.selectExpr(
        "*", f"explode(sequence(1L, owned + {top_n}, {_CHUNK_SIZE}L)) AS first_place"
    )
    # An explicit partition count stops AQE from coalescing this small input into a few tasks before the explode.
    return chunks.repartition(
        get_shuffle_partitions(purchase_counts.sparkSession), "user_id", "first_place"
    ).selectExpr(
        "*",
        f"explode(sequence(first_place, least(first_place + {_CHUNK_SIZE - 1}, owned + {top_n}))) AS chart_place",
    )
