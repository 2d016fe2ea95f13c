"""Refresh marts in a store, either standalone or as the last step of a replication cycle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.model import (
    CATEGORIES,
    COUNT,
    ID,
    LOYALTY_POINTS,
    MONEY_TOTAL,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    TEXT,
    TIME,
    USERS,
    Table,
)
from tillhouse.plans.changes.replication import ReplicationReport, replicate
from tillhouse.plans.marts import definitions
from tillhouse.sources.stores import AppendBatch, Store, create_empty_df
from tillhouse.workspace import run_concurrently


@dataclass(frozen=True)
class Mart:
    """A derived table, the function that computes it, and its input shop tables."""

    table: Table
    compute: Callable[..., DataFrame]
    inputs: tuple[Table, ...]

    def refresh(self, store: Store, target: Store | None = None) -> DataFrame:
        """Recompute the mart from ``store``, overwrite it in ``target`` (default: ``store``) and read it back."""
        target = target or store
        target.overwrite(self.table, self.compute(*map(store.read, self.inputs)))
        return target.read(self.table)


AVERAGE_CHECK = Mart(
    Table.of(
        "mart_average_check",
        order_status=TEXT,
        loyalty_status=TEXT,
        average_check="decimal(11,2)",
    ),
    definitions.average_check,
    (ORDERS, USERS),
)

PRODUCTS_RATING = Mart(
    Table.of(
        "mart_products_rating",
        product_id=ID,
        product_name=TEXT,
        category_name=TEXT,
        average_rating="double",
        total_reviews=COUNT,
    ),
    definitions.products_rating,
    (PRODUCTS, REVIEWS, CATEGORIES),
)

USER_ACTIVITY = Mart(
    Table.of(
        "mart_user_activity",
        user_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        order_count=COUNT,
        total_spent=MONEY_TOTAL,
        total_reviews=COUNT,
        average_rating="double",
    ),
    definitions.user_activity,
    (USERS, ORDERS, REVIEWS),
)

LOYALTY_BALANCES = Mart(
    Table.of(
        "mart_loyalty_points",
        user_id=ID,
        loyalty_status=TEXT,
        entry_count=COUNT,
        points_earned=COUNT,
        points_spent=COUNT,
        balance=COUNT,
        last_entry_at=TIME,
    ),
    definitions.loyalty_points,
    (USERS, LOYALTY_POINTS),
)

PRODUCT_SALES = Mart(
    Table.of(
        "mart_product_sales",
        product_id=ID,
        units=COUNT,
        revenue=MONEY_TOTAL,
        order_count=COUNT,
        returned_orders=COUNT,
        buyer_count=COUNT,
        average_rating="double",
    ),
    definitions.product_sales,
    (PRODUCTS, ORDER_DETAILS, ORDERS, REVIEWS),
)

# Marts refreshed in every replication cycle.
CYCLE_MARTS = (AVERAGE_CHECK, PRODUCTS_RATING, USER_ACTIVITY)
MART_BY_NAME = {
    mart.table.name: mart for mart in (*CYCLE_MARTS, LOYALTY_BALANCES, PRODUCT_SALES)
}


def refresh_marts(
    store: Store, marts: Iterable[Mart] = CYCLE_MARTS, target: Store | None = None
) -> None:
    """Refresh the given marts concurrently."""
    run_concurrently(store.spark, lambda mart: mart.refresh(store, target), marts)


def run_cycle(source: Store, replica: Store) -> ReplicationReport:
    """Replicate pending inserts, then refresh the marts, so that no mart reads a partial batch."""
    report = replicate(source, replica)
    # A new replica may not have received rows for every table yet.
    missing_tables = [table for table in SHOP_TABLES if not replica.exists(table)]
    replica.append_all(
        AppendBatch(table, create_empty_df(replica.spark, table))
        for table in missing_tables
    )
    refresh_marts(replica)
    return report
