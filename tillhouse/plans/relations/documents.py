"""Build nested parent-child documents for export to document stores and APIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.model import LOYALTY_POINTS, ORDERS, REVIEWS
from tillhouse.operators.keys import union_all
from tillhouse.operators.nesting import nest_children, nest_in_pages


def build_order_documents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order with an array of its order lines, sorted by line id."""
    line_struct = struct(
        "order_detail_id", "product_id", "quantity", "price_per_unit", "total_price"
    )
    order_headers = orders.select("order_id", "user_id", "status", "total_amount")
    return nest_children(order_headers, lines, "order_id", line_struct, "order_lines")


def build_user_documents(
    users: DataFrame, orders: DataFrame, reviews: DataFrame, points: DataFrame
) -> DataFrame:
    """Return each user with arrays of their order, review and loyalty entry ids."""
    documents = users.select("user_id", "email")
    for children, id_column in (
        (orders, "order_id"),
        (reviews, "review_id"),
        (points, "loyalty_id"),
    ):
        documents = nest_children(
            documents, children, "user_id", col(id_column), f"{id_column}s"
        )
    return documents


def paginate_user_history(
    users: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    points: DataFrame,
    page_size: int,
) -> DataFrame:
    """Paginate the id arrays of :func:`build_user_documents` so no document is too large for a task or consumer."""
    ids = union_all(
        df.selectExpr(
            "user_id", f"'{table.name}' AS table_name", f"{table.id} AS row_id"
        )
        for table, df in (
            (ORDERS, orders),
            (REVIEWS, reviews),
            (LOYALTY_POINTS, points),
        )
    )
    pages = nest_in_pages(
        ids.filter("user_id IS NOT NULL"),
        ["user_id", "table_name"],
        "row_id",
        "row_ids",
        page_size,
    )
    return pages.join(users.select("user_id"), "user_id", "left_semi")


def build_category_documents(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category with its direct subcategories and the ids of its directly assigned products."""
    children = categories.selectExpr(
        "parent_category_id AS category_id", "struct(category_id, name) AS child"
    )
    documents = nest_children(
        categories.select("category_id", "name"),
        children,
        "category_id",
        col("child"),
        "subcategories",
    )
    return nest_children(
        documents, products, "category_id", col("product_id"), "product_ids"
    )
