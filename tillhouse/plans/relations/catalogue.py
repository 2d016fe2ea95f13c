"""Build the category tree, resolve its paths and roll up metrics over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.numbers import mean_rating, money_total, or_zero
from tillhouse.operators.graph import sum_subtrees, aggregate_ancestors
from tillhouse.operators.keys import flag_matches
from tillhouse.operators.ordered import add_global_row_number
from tillhouse.plans.marts.definitions import compute_review_sums


def flatten_groups(groups: DataFrame) -> DataFrame:
    """Flatten groups and their subcategory arrays into a category table, assigning ids in pre-order."""
    parents = groups.selectExpr("group_no", "-1 AS position", "group_name AS name")
    children = groups.selectExpr(
        "group_no", "posexplode(subcategories) AS (position, name)"
    )
    return add_global_row_number(
        parents.unionByName(children), ["group_no", "position"], "category_id"
    ).selectExpr(
        "category_id",
        "name",
        "IF(position < 0, NULL, category_id - position - 1) AS parent_category_id",
    )


def resolve_paths(categories: DataFrame) -> DataFrame:
    """Resolve each category's ``root_id``, ``depth`` and ``full_path``, which are null if no root is reachable.

    ``link_state`` is ``rooted``, ``missing_parent`` if an ancestor id is unknown, or ``loop`` if it reaches a cycle.
    """
    edges = _build_parent_edges(categories)
    merge_sql = "named_struct('top', above.top, 'rooted', above.rooted, 'levels', value.levels + above.levels)"
    ancestry = aggregate_ancestors(
        edges.selectExpr(
            "*", "struct(node AS top, is_root AS rooted, 1L AS levels) AS value"
        ),
        merge_sql,
    )
    rooted_df = ancestry.filter("value.rooted").selectExpr(
        "node", "value.top AS root_id", "int(value.levels - 1) AS depth"
    )
    # Concatenate names only for categories that have a path to a root.
    rooted_edges = edges.join(rooted_df, "node", "left_semi").withColumnRenamed(
        "name", "value"
    )
    paths = aggregate_ancestors(
        rooted_edges, "concat_ws(' > ', above, value)"
    ).selectExpr("node", "value AS full_path")
    state_sql = "CASE WHEN value.rooted THEN 'rooted' WHEN parent IS NULL THEN 'missing_parent' ELSE 'loop' END"
    return ancestry.join(rooted_df.join(paths, "node"), "node", "left").selectExpr(
        "node AS category_id",
        f"{state_sql} AS link_state",
        "root_id",
        "depth",
        "full_path",
    )


def _build_parent_edges(categories: DataFrame) -> DataFrame:
    """Return a (``node``, ``parent``) edge per category, with a null ``parent`` if the parent does not exist."""
    return flag_matches(
        categories, "parent_category_id", categories.select("category_id"), "has_parent"
    ).selectExpr(
        "category_id AS node",
        "IF(has_parent, parent_category_id, NULL) AS parent",
        "name",
        "parent_category_id IS NULL AS is_root",
    )


def roll_up_categories(
    categories: DataFrame, products: DataFrame, lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate product count, revenue and ratings over each category and its descendants.

    Facts are pre-aggregated to one row per direct category before they are joined to the tree.
    """
    sales = lines.groupBy("product_id").agg(F.sum("total_price").alias("revenue"))
    metrics = ["product_count", "total_reviews", "rating_sum", "rating_count"]
    sums = [
        money_total("sum(revenue)").alias("revenue"),
        *(expr(f"coalesce(sum({c}), 0) AS {c}") for c in metrics),
    ]
    direct_totals = (
        products.selectExpr("product_id", "category_id AS node", "1 AS product_count")
        .join(sales, "product_id", "left")
        .join(compute_review_sums(reviews, "product_id"), "product_id", "left")
        .groupBy("node")
        .agg(*sums)
    )
    subtree_totals = sum_subtrees(
        _build_parent_edges(categories), direct_totals
    ).withColumnRenamed("node", "category_id")
    return categories.join(subtree_totals, "category_id", "left").select(
        "category_id",
        or_zero("product_count"),
        money_total("revenue").alias("revenue"),
        or_zero("total_reviews"),
        mean_rating("rating_sum", "rating_count").alias("average_rating"),
    )
