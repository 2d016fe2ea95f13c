"""Tables maintained incrementally from the change log stream. Each job exposes its result as ``table``.

Entries may arrive out of order. Each job tracks the ``change_id`` that produced each row to detect
stale entries, and updates aggregates by applying each batch's deltas.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower

from tillhouse.functions.numbers import mean_money, mean_rating, money_total
from tillhouse.model import (
    CATEGORIES,
    COUNT,
    ID,
    MONEY,
    MONEY_TOTAL,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    TEXT,
    USERS,
    Field,
    Table,
    in_list_sql,
)
from tillhouse.plans.changes.log import (
    get_first_inserts,
    get_latest_row_images,
    filter_pending,
)
from tillhouse.plans.changes.replication import normalize_replica_case
from tillhouse.plans.marts.definitions import (
    compute_review_sums,
    with_product_names,
    with_tiers,
)
from tillhouse.plans.marts.refresh import PRODUCTS_RATING
from tillhouse.sources.stores import Store
from tillhouse.sources.upserts import DELETED, UpsertTable
from tillhouse.streaming.job import StreamJob
from tillhouse.workspace import pin, run_concurrently

LIVE_AVERAGE_CHECK = Table.of(
    "mart_average_check",
    order_status=TEXT,
    loyalty_status=TEXT,
    order_count=COUNT,
    average_check="decimal(11,2)",
    amount_sum=MONEY_TOTAL,
    amount_count=COUNT,
)
LIVE_PRODUCTS_RATING = replace(
    PRODUCTS_RATING.table,
    fields=(
        *PRODUCTS_RATING.table.fields,
        Field("rating_sum", COUNT),
        Field("rating_count", COUNT),
    ),
)
ORDER_ASSEMBLY = Table.of(
    "order_assembly",
    order_id=ID,
    total_amount=MONEY,
    line_count=COUNT,
    lines_total=MONEY_TOTAL,
    assembly=TEXT,
)

_ORDER_SUMS = Table.of(
    "order_sums",
    user_id=ID,
    order_status=TEXT,
    order_count=COUNT,
    amount_sum=MONEY_TOTAL,
    amount_count=COUNT,
)

_MIN_CHANGE_ID = -(2**63)


def _create_versioned_table(
    spark: SparkSession, folder: str, table: Table, *columns: str
) -> UpsertTable:
    """Create an upsert table with the table's id, the given columns (default: all) and each row's ``change_id``."""
    selected_fields = [
        field
        for field in table.fields
        if not columns or field.name in (table.id, *columns)
    ]
    return UpsertTable(
        spark, folder, replace(table, fields=(*selected_fields, Field("change_id", ID)))
    )


def _with_null_change_id(df: DataFrame) -> DataFrame:
    return df.withColumn("change_id", lit(None))


def _filter_entries_by_table(stream: DataFrame, *tables: Table) -> DataFrame:
    return stream.filter(in_list_sql("table_name", [table.name for table in tables]))


class LiveTable(StreamJob):
    """Replicate one shop table, seeded from the store. A stale entry never overwrites a newer change or delete."""

    def __init__(self, store: Store, folder: str, source: Table = PRODUCTS) -> None:
        super().__init__(store.spark, folder)
        self.store = store
        self.source = source
        self.table = _create_versioned_table(self.spark, self.folder, source)

    def set_up(self) -> None:
        self.table.seed(
            _with_null_change_id(
                normalize_replica_case(self.store.read(self.source), self.source)
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_entries_by_table(stream, self.source)

    def process(self, batch: DataFrame, version: int) -> None:
        latest_rows = normalize_replica_case(
            get_latest_row_images(batch, self.source), self.source
        )
        self.table.merge_best(latest_rows, version, "change_id", highest=True)


class LiveAverageCheck(StreamJob):
    """Maintain the average check mart as orders are inserted, updated or deleted and users change loyalty tier.

    The mart is a join, so a batch's delta has two parts: order deltas joined to the users' new tiers, and
    existing orders joined to tier deltas. Orders are pre-aggregated by user and status, so a tier change
    does not require reading the user's orders.
    """

    def __init__(self, store: Store, folder: str) -> None:
        super().__init__(store.spark, folder)
        self.store = store
        self.orders = _create_versioned_table(
            self.spark, self.folder, ORDERS, "user_id", "status", "total_amount"
        )
        self.users = _create_versioned_table(
            self.spark, self.folder, USERS, "loyalty_status"
        )
        self.per_user = UpsertTable(
            self.spark, self.folder, _ORDER_SUMS, ["user_id", "order_status"]
        )
        self.table = UpsertTable(
            self.spark,
            self.folder,
            LIVE_AVERAGE_CHECK,
            ["order_status", "loyalty_status"],
        )
        self._states = {ORDERS: self.orders, USERS: self.users}

    def set_up(self) -> None:
        def seed_state(source: Table) -> None:
            self._states[source].seed(_with_null_change_id(self.store.read(source)))

        run_concurrently(self.spark, seed_state, self._states)
        self.per_user.seed(self._sums(self.orders.read().withColumn("sign", lit(1))))
        self.table.seed(
            self._finished(
                with_tiers(self.per_user.read(), self.users.read()).drop("user_id"), 0
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_entries_by_table(stream, *self._states)

    def process(self, batch: DataFrame, version: int) -> None:
        def merge_state(source: Table) -> DataFrame:
            self._states[source].merge_best(
                get_latest_row_images(batch, source), version, "change_id", highest=True
            )
            deltas = self._states[source].difference(version)
            return pin(self._sums(deltas) if source is ORDERS else deltas)

        order_deltas, user_deltas = run_concurrently(
            self.spark, merge_state, self._states
        )
        self.per_user.merge(
            self.per_user.plus(order_deltas, version).withColumn(
                DELETED, expr("order_count = 0")
            ),
            version,
        )
        signed_measures = {
            name: col(name) * col("sign")
            for name in ("order_count", "amount_sum", "amount_count")
        }
        deltas_from_users = (
            self.per_user.read(before=version, only=user_deltas)
            .join(
                user_deltas.selectExpr(
                    "user_id", "lower(loyalty_status) AS loyalty_status", "sign"
                ),
                "user_id",
            )
            .withColumns(signed_measures)
            .drop("user_id", "sign")
        )
        current_tiers = self.users.read(only=order_deltas)
        deltas_from_orders = with_tiers(order_deltas, current_tiers).drop("user_id")
        self.table.merge(
            self._finished(deltas_from_orders.unionByName(deltas_from_users), version),
            version,
        )

    @staticmethod
    def _sums(orders: DataFrame) -> DataFrame:
        """Aggregate orders by user and status, weighting each row by its ``sign``."""
        return orders.groupBy("user_id", lower("status").alias("order_status")).agg(
            F.sum("sign").alias("order_count"),
            money_total("sum(sign * total_amount)").alias("amount_sum"),
            expr("sum(IF(total_amount IS NULL, 0, sign)) AS amount_count"),
        )

    def _finished(self, deltas: DataFrame, version: int) -> DataFrame:
        return self.table.plus(deltas, version).withColumns(
            {
                "average_check": mean_money("amount_sum", "amount_count"),
                DELETED: expr("order_count = 0"),
            }
        )


class LiveProductsRating(StreamJob):
    """Maintain the product rating mart from pending review inserts, upserting only the affected products.

    An insert is ignored if its review id was in the initial snapshot or was inserted by an earlier change.
    """

    def __init__(self, store: Store, folder: str) -> None:
        super().__init__(store.spark, folder)
        self.store = store
        self.reviews = _create_versioned_table(
            self.spark, self.folder, REVIEWS, "product_id", "rating"
        )
        self.table = UpsertTable(self.spark, self.folder, LIVE_PRODUCTS_RATING)

    def set_up(self) -> None:
        self.reviews.seed(
            self.store.read(REVIEWS).withColumn("change_id", lit(_MIN_CHANGE_ID))
        )
        self.table.seed(
            self._finished(
                compute_review_sums(self.reviews.read(), "product_id"),
                self.store.read(PRODUCTS),
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_pending(_filter_entries_by_table(stream, REVIEWS)).filter(
            "operation = 'INSERT'"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self.reviews.merge_best(
            get_first_inserts(batch, REVIEWS), version, "change_id", highest=False
        )
        deltas = self.reviews.difference(version).selectExpr(
            "product_id",
            "sign AS total_reviews",
            "sign * CAST(rating AS bigint) AS rating_sum",
            "IF(rating IS NULL, 0, sign) AS rating_count",
        )
        totals = pin(self.table.plus(deltas, version))
        ratings = self._finished(totals, self.store.look_up(PRODUCTS, totals))
        self.table.merge(
            ratings.withColumn(DELETED, expr("total_reviews = 0")), version
        )

    def work_off(self, change_log: DataFrame, batches: int) -> None:
        """Apply a static change log in ``change_id`` order, split into ``batches`` batches of similar size."""
        self.set_up()
        entries = pin(self.prepare(change_log))
        if self.reviews.next_version() > self.table.next_version():
            # An earlier run committed a batch's reviews but failed before updating the mart.
            self.process(entries.limit(0), self.table.next_version())
        probabilities = [i / batches for i in range(1, batches)]
        boundaries = (
            entries.approxQuantile("change_id", probabilities, 0.01)
            if probabilities
            else []
        )
        batch_index_col = sum(
            ((col("change_id") > boundary).cast("int") for boundary in boundaries),
            lit(0),
        )
        for batch_index in range(batches):
            self.process(
                entries.filter(batch_index_col == batch_index),
                self.table.next_version(),
            )

    def _finished(self, totals: DataFrame, products: DataFrame) -> DataFrame:
        enriched = with_product_names(totals, products, self.store.read(CATEGORIES))
        return enriched.withColumn(
            "average_rating", mean_rating("rating_sum", "rating_count")
        )


class OrderAssembly(StreamJob):
    """Reconcile newly inserted orders with their lines, regardless of arrival order or delay.

    ``assembly`` is ``no_order``, ``no_lines``, ``complete`` if the lines add up to the order's amount, or ``mismatch``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.orders = _create_versioned_table(
            spark, self.folder, ORDERS, "total_amount"
        )
        self.lines = _create_versioned_table(
            spark, self.folder, ORDER_DETAILS, "order_id", "total_price"
        )
        self.table = UpsertTable(spark, self.folder, ORDER_ASSEMBLY)
        self._states = {ORDERS: self.orders, ORDER_DETAILS: self.lines}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_entries_by_table(stream, *self._states).filter(
            "operation = 'INSERT'"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        def merge_state(source: Table) -> DataFrame:
            self._states[source].merge_best(
                get_first_inserts(batch, source), version, "change_id", highest=False
            )
            return self._states[source].difference(version)

        order_deltas, line_deltas = run_concurrently(
            self.spark, merge_state, self._states
        )
        deltas = order_deltas.selectExpr(
            "order_id", "0 AS line_count", "0 AS lines_total"
        ).unionByName(
            line_deltas.selectExpr(
                "order_id",
                "sign AS line_count",
                "sign * coalesce(total_price, 0) AS lines_total",
            )
        )
        totals = pin(self.table.plus(deltas.filter("order_id IS NOT NULL"), version))
        assembly_sql = """
            CASE WHEN change_id IS NULL THEN 'no_order' WHEN line_count = 0 THEN 'no_lines'
                 WHEN total_amount = lines_total THEN 'complete' ELSE 'mismatch' END"""
        reconciled = totals.join(
            self.orders.read(only=totals), "order_id", "left"
        ).withColumns(
            {
                "assembly": expr(assembly_sql),
                DELETED: expr("change_id IS NULL AND line_count = 0"),
            }
        )
        self.table.merge(reconciled, version)
