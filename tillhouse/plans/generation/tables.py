"""Synthetic data generation for the seven shop tables.

Ids start at 1 and every value is sampled deterministically from its row's id. A child row can therefore
recompute its parent's values, so the large tables are written without a join or a shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    format_string,
    initcap,
    left,
    lit,
    regexp_replace,
    sequence,
    translate,
    trim,
    when,
)

from tillhouse.functions.draws import UniformSampler
from tillhouse.functions.numbers import line_total
from tillhouse.functions.text import clean_phone
from tillhouse.functions.times import timestamp_sql
from tillhouse.model import (
    CATEGORIES,
    LOYALTY_POINTS,
    MONEY,
    ORDER_DETAILS,
    ORDER_STATUSES,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    LOYALTY_TIERS,
    USERS,
)
from tillhouse.operators.sampling import sample_parent_keys
from tillhouse.plans.loading.cleaning import with_defaults
from tillhouse.plans.relations.catalogue import flatten_groups
from tillhouse.sources.stores import Store

logger = logging.getLogger(__name__)

# Reasons for granting loyalty points.
POINT_REASONS = ("Order", "Promotion", "Event Participation")

# Users register within the last year. Products launch over twice that period, in id order.
HISTORY_DURATION = timedelta(days=365)
DISCOUNT_PERCENTS = (0, 20)

# Synthetic words alternate consonants and vowels.
_CONSONANTS = "bdfgklmnprstvz"
_VOWELS = "aeiou"


@dataclass(frozen=True)
class ShopSize:
    """Row counts to generate. The defaults describe a small shop."""

    users: int = 500
    products: int = 800
    orders: int = 3000
    reviews: int = 2000
    loyalty_entries: int = 3000
    min_lines: int = 1
    max_lines: int = 10

    def __post_init__(self) -> None:
        if (
            min(self.users, self.products) < 1
            or not 1 <= self.min_lines <= self.max_lines
        ):
            raise ValueError(
                "A shop needs a user, a product, and at least one line per order"
            )

    def times(self, factor: float) -> ShopSize:
        """Return a copy with each table's row count scaled by ``factor``."""
        count_fields = ("users", "products", "orders", "reviews", "loyalty_entries")
        return replace(
            self,
            **{
                name: max(1, round(getattr(self, name) * factor))
                for name in count_fields
            },
        )


@dataclass(frozen=True)
class ShopGenerator:
    """Deterministic generator of synthetic shop data, using ``as_of`` as the current time."""

    spark: SparkSession
    size: ShopSize
    seed: int
    as_of: datetime

    def write(self, store: Store, category_groups: DataFrame) -> None:
        """Overwrite the store's seven tables, taking the categories from ``category_groups``."""
        categories = _replace_invalid_names(flatten_groups(category_groups))
        table_builders = {
            USERS: self.users,
            CATEGORIES: lambda: categories,
            PRODUCTS: lambda: self.products(categories),
            ORDERS: self.orders,
            ORDER_DETAILS: self.order_lines,
            REVIEWS: self.reviews,
            LOYALTY_POINTS: self.loyalty_entries,
        }
        store.overwrite_all(
            [*table_builders],
            lambda table: with_defaults(table_builders[table](), table, self.as_of),
        )

    def users(self) -> DataFrame:
        """Generate users who registered within the past year. Emails include the user id for uniqueness."""
        sampler = UniformSampler(self.seed, "user_id")
        phone = format_string(
            "+999 (%d) %07d",
            sampler.between("area", 200, 999),
            sampler.between("line", 0, 9_999_999),
        )
        users_with_names = self._ids("user_id", self.size.users).withColumns(
            {
                name: initcap(_word(sampler, name))
                for name in ("first_name", "last_name")
            }
        )
        return users_with_names.withColumns(
            {
                "email": expr(
                    "lower(concat(first_name, '.', last_name, user_id, '@shop.example'))"
                ),
                "phone": clean_phone(phone),
                "registration_date": self._registration_date(),
                "loyalty_status": sampler.choice("tier", LOYALTY_TIERS),
            }
        )

    def products(self, categories: DataFrame) -> DataFrame:
        """Generate products distributed uniformly across parent categories, then across their subcategories."""
        sampler = UniformSampler(self.seed, "product_id")
        offset_seconds_sql = (
            f"bigint((product_id - 1) * {self._seconds_per_product()}D)"
        )
        launch_time_sql = f"({timestamp_sql(self.as_of - 2 * HISTORY_DURATION)} + {offset_seconds_sql} * INTERVAL '1' SECOND)"
        creation_date = sampler.time(
            "created",
            f"{launch_time_sql} - INTERVAL '7' DAY",
            f"{launch_time_sql} - INTERVAL '1' DAY",
        )
        by_parent = categories.filter("parent_category_id IS NOT NULL").groupBy(
            "parent_category_id"
        )
        subcategory_ranges = by_parent.agg(
            expr("struct(min(category_id) AS first, count(*) AS width) AS shelf")
        ).select("shelf")
        return sample_parent_keys(
            self._ids("product_id", self.size.products),
            subcategory_ranges,
            "shelf",
            sampler,
        ).select(
            "product_id",
            _word(sampler, "product name").alias("name"),
            _generate_filler_text(sampler, "description").alias("description"),
            expr(
                f"shelf.first + {sampler.below_sql('subcategory', 'shelf.width')}"
            ).alias("category_id"),
            self._price().alias("price"),
            sampler.between("stock", 0, 100).alias("stock_quantity"),
            creation_date.alias("creation_date"),
        )

    def order_lines(self) -> DataFrame:
        """Generate order lines for products available at order time, priced at list price less a discount.

        Each order reserves a fixed range of line ids, so the ids may have gaps.
        """
        size = self.size
        line_count = UniformSampler(self.seed, "order_id").between(
            "lines", size.min_lines, size.max_lines
        )
        sampler = UniformSampler(self.seed, "order_detail_id")
        paid_percent = (100 - sampler.between("discount", *DISCOUNT_PERCENTS)).cast(
            "int"
        )
        return (
            self._placed(self._ids("order_id", size.orders))
            .withColumn("line_no", explode(sequence(lit(1), line_count)))
            .withColumn(
                "order_detail_id", expr(f"(order_id - 1) * {size.max_lines} + line_no")
            )
            .withColumn("product_id", self._product_on_sale(sampler, "order_date"))
            .withColumn("quantity", sampler.between("quantity", 1, 5).cast("int"))
            .withColumn(
                "price_per_unit", (self._price() * paid_percent / 100).cast(MONEY)
            )
            .withColumn("total_price", line_total("quantity", "price_per_unit"))
            .select(ORDER_DETAILS.columns)
        )

    def orders(self) -> DataFrame:
        """Generate orders placed after user registration, delivered within 30 days and totalled from their lines."""
        sampler = UniformSampler(self.seed, "order_id")
        # Spark knows the lines are already partitioned by order_id, so this aggregation needs no shuffle.
        order_totals = (
            self.order_lines()
            .groupBy("order_id")
            .agg(F.sum("total_price").alias("total_amount"))
        )
        return (
            self._placed(order_totals)
            .withColumn(
                "delivery_date",
                sampler.time(
                    "delivered", "order_date", "order_date + INTERVAL '30' DAY"
                ),
            )
            .withColumn("status", sampler.choice("status", ORDER_STATUSES))
            .select(ORDERS.columns)
        )

    def reviews(self) -> DataFrame:
        """Generate reviews dated after user registration, for products available at review time."""
        sampler = UniformSampler(self.seed, "review_id")
        return self._by_a_user(
            self._ids("review_id", self.size.reviews), sampler, "review", "created_at"
        ).withColumns(
            {
                "product_id": self._product_on_sale(sampler, "created_at"),
                "rating": sampler.between("rating", 1, 5).cast("int"),
                "review_text": _generate_filler_text(sampler, "review text"),
            }
        )

    def loyalty_entries(self) -> DataFrame:
        """Generate loyalty point entries dated after user registration."""
        sampler = UniformSampler(self.seed, "loyalty_id")
        entries = self._by_a_user(
            self._ids("loyalty_id", self.size.loyalty_entries),
            sampler,
            "points",
            "created_at",
        )
        return entries.withColumns(
            {
                "points": sampler.between("points", 10, 500).cast("int"),
                "reason": sampler.choice("reason", POINT_REASONS),
            }
        )

    def _placed(self, orders: DataFrame) -> DataFrame:
        return self._by_a_user(
            orders, UniformSampler(self.seed, "order_id"), "order", "order_date"
        )

    def _by_a_user(
        self, df: DataFrame, sampler: UniformSampler, label: str, time_col: str
    ) -> DataFrame:
        """Add a sampled ``user_id`` and a ``time_col`` timestamp between that user's registration and ``as_of``."""
        return (
            df.withColumn(
                "user_id", sampler.between(f"{label} user", 1, self.size.users)
            )
            .withColumn("registered", self._registration_date())
            .withColumn(
                time_col,
                sampler.time(f"{label} time", "registered", timestamp_sql(self.as_of)),
            )
            .drop("registered")
        )

    def _product_on_sale(self, sampler: UniformSampler, time_col: str) -> Column:
        elapsed_seconds_sql = (
            f"bigint({time_col} - {timestamp_sql(self.as_of - 2 * HISTORY_DURATION)})"
        )
        max_product_id_sql = f"least(floor({elapsed_seconds_sql} / {self._seconds_per_product()}D) + 1, {self.size.products})"
        return sampler.between(f"product at {time_col}", 1, max_product_id_sql)

    def _seconds_per_product(self) -> float:
        return 2 * HISTORY_DURATION.total_seconds() / self.size.products

    def _price(self) -> Column:
        return UniformSampler(self.seed, "product_id").money("price", 10, 1000)

    def _ids(self, id_col: str, count: int) -> DataFrame:
        return self.spark.range(1, count + 1).toDF(id_col)

    def _registration_date(self) -> Column:
        history_start_sql = timestamp_sql(self.as_of - HISTORY_DURATION)
        return UniformSampler(self.seed, "user_id").time(
            "registered", history_start_sql, timestamp_sql(self.as_of)
        )


def _replace_invalid_names(categories: DataFrame) -> DataFrame:
    """Replace category names that are missing or too long with a placeholder, and log a warning."""
    is_valid_name = expr(f"({CATEGORIES.fields[1].check}) IS TRUE")
    invalid_count, first_invalid_id = (
        categories.filter(~is_valid_name)
        .agg(F.count("*"), F.min("category_id"))
        .first()
    )
    if invalid_count:
        logger.warning(
            "%d categories, from number %d on, have no storable name and are called by number",
            invalid_count,
            first_invalid_id,
        )
    return categories.withColumn(
        "name",
        when(is_valid_name, col("name")).otherwise(
            expr("concat('Category ', category_id)")
        ),
    )


def _word(sampler: UniformSampler, label: str) -> Column:
    """Generate a synthetic word of three to six letters."""
    letter_exprs = (
        f"substr('{alphabet}', CAST({sampler.below_sql(f'{label} {position}', len(alphabet))} AS int) + 1, 1)"
        for position, alphabet in enumerate([_CONSONANTS, _VOWELS] * 3)
    )
    return expr(
        f"left(concat({', '.join(letter_exprs)}), CAST({sampler.below_sql(f'{label} length', 4)} AS int) + 3)"
    )


def _generate_filler_text(sampler: UniformSampler, label: str) -> Column:
    """Generate up to 129 characters of filler text by mapping sampled hex digits to letters and spaces."""
    hex_digits = left(
        sampler.hex_digits(label),
        sampler.between(f"{label} length", 20, 128).cast("int"),
    )
    text = regexp_replace(
        translate(hex_digits, "0123456789abcdef", "aaeeioudlmnrst  "), " +", " "
    )
    return concat(trim(text), lit("."))
