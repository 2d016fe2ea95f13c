"""Single source of truth for the shop's tables: columns, types, primary keys, foreign keys and constraints.

Readers take their schemas from here, and validation, decoding, cascading deletes and
replication are all derived from these declarations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

ID = "bigint"
COUNT = "bigint"
INT = "int"
TEXT = "string"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
TIME = "timestamp_ntz"

# Placeholder for the run timestamp in constraints and defaults.
AS_OF_PLACEHOLDER = ":as_of"

# End of the shop's fiscal year, used as the default as-of time for the built-in queries.
YEAR_END = datetime(2025, 1, 1)

# The loyalty tiers and order statuses that the source database accepts.
LOYALTY_TIERS = ("Gold", "Silver", "Bronze")
ORDER_STATUSES = (
    "Pending",
    "Completed",
    "Canceled",
    "Processing",
    "Shipped",
    "Delivered",
    "Returned",
    "Failed",
)

# Matches a plain ASCII email address. Possessive quantifiers prevent a stack overflow on long input.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\z"
MAX_PHONE_LENGTH = 20

OPERATIONS = ("INSERT", "UPDATE", "DELETE")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``check`` is the SQL constraint enforced by the database (a storage rule), and ``strict`` is an
    additional one enforced by the loader. As in SQL, a constraint that evaluates to null passes.
    ``default`` applies only to an omitted column, never to an explicit null. ``parent`` names
    the table that the column references as a foreign key.
    """

    name: str
    type: str
    required: bool = False
    check: str | None = None
    strict: str | None = None
    default: str | None = None
    parent: str | None = None
    unique: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key.

    ``name`` is the table's name in databases and the change log, and ``file_name`` is its name in a
    directory of Parquet tables, if different. ``status``, ``amount`` and ``time`` name the
    columns used to compute control totals.
    """

    name: str
    fields: tuple[Field, ...]
    file_name: str | None = None
    status: str | None = None
    amount: str | None = None
    time: str | None = None

    @classmethod
    def of(cls, name: str, /, **column_types: str) -> Table:
        """Create a table definition without constraints from column names and types."""
        return cls(
            name,
            tuple(
                Field(column, data_type) for column, data_type in column_types.items()
            ),
        )

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_fields(self) -> tuple[Field, ...]:
        """All fields except the primary key."""
        return self.fields[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _primary_key(name: str) -> Field:
    return Field(name, ID, required=True, unique=True)


def in_list_sql(column: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for ``column``. Values must be plain strings that need no escaping."""
    return f"{column} IN ({', '.join(map(repr, values))})"


USERS = Table(
    "users",
    (
        _primary_key("user_id"),
        Field(
            "first_name",
            TEXT,
            required=True,
            check="length(first_name) <= 100",
            strict="length(first_name) <= 50",
        ),
        Field(
            "last_name",
            TEXT,
            required=True,
            check="length(last_name) <= 100",
            strict="length(last_name) <= 50",
        ),
        Field(
            "email",
            TEXT,
            required=True,
            unique=True,
            check="length(email) <= 255",
            strict=f"email RLIKE r'{EMAIL_PATTERN}'",
        ),
        Field(
            "phone",
            TEXT,
            check=f"length(phone) <= {MAX_PHONE_LENGTH}",
            strict="phone IS NOT NULL",
        ),
        Field("registration_date", TIME, required=True, default=AS_OF_PLACEHOLDER),
        Field(
            "loyalty_status",
            TEXT,
            check=in_list_sql("loyalty_status", LOYALTY_TIERS),
            strict="loyalty_status IS NOT NULL",
        ),
    ),
    file_name="shop_users",
    status="loyalty_status",
    time="registration_date",
)

CATEGORIES = Table(
    "productcategories",
    (
        _primary_key("category_id"),
        Field("name", TEXT, required=True, check="length(name) <= 100"),
        Field("parent_category_id", ID, parent="productcategories"),
    ),
    file_name="shop_categories",
)

PRODUCTS = Table(
    "products",
    (
        _primary_key("product_id"),
        Field("name", TEXT, required=True, check="length(name) <= 100"),
        Field("description", TEXT),
        Field("category_id", ID, parent="productcategories"),
        Field("price", MONEY, required=True, check="price >= 0"),
        Field(
            "stock_quantity",
            INT,
            required=True,
            check="stock_quantity >= 0",
            default="0",
        ),
        Field("creation_date", TIME, default=AS_OF_PLACEHOLDER),
    ),
    file_name="shop_products",
    amount="price",
    time="creation_date",
)

ORDERS = Table(
    "orders",
    (
        _primary_key("order_id"),
        Field("user_id", ID, parent="users", strict="user_id IS NOT NULL"),
        Field(
            "order_date",
            TIME,
            required=True,
            strict=f"order_date <= {AS_OF_PLACEHOLDER}",
        ),
        Field("total_amount", MONEY, required=True, check="total_amount >= 0"),
        Field(
            "status", TEXT, required=True, check=in_list_sql("status", ORDER_STATUSES)
        ),
        Field("delivery_date", TIME, strict="delivery_date >= order_date"),
    ),
    file_name="shop_orders",
    status="status",
    amount="total_amount",
    time="order_date",
)

ORDER_DETAILS = Table(
    "orderdetails",
    (
        _primary_key("order_detail_id"),
        Field("order_id", ID, parent="orders"),
        Field("product_id", ID, parent="products", strict="product_id IS NOT NULL"),
        Field("quantity", INT, required=True, check="quantity > 0"),
        Field("price_per_unit", MONEY, required=True, check="price_per_unit >= 0"),
        Field("total_price", MONEY, required=True, check="total_price >= 0"),
    ),
    file_name="shop_order_details",
    amount="total_price",
)

REVIEWS = Table(
    "reviews",
    (
        _primary_key("review_id"),
        Field("user_id", ID, required=True, parent="users"),
        Field("product_id", ID, required=True, parent="products"),
        Field("rating", INT, required=True, check="rating BETWEEN 1 AND 5"),
        Field("review_text", TEXT),
        Field("created_at", TIME, default=AS_OF_PLACEHOLDER),
    ),
    file_name="shop_reviews",
    time="created_at",
)

LOYALTY_POINTS = Table(
    "loyaltypoints",
    (
        _primary_key("loyalty_id"),
        Field("user_id", ID, required=True, parent="users"),
        Field("points", INT, required=True),
        Field("reason", TEXT, required=True, check="length(reason) <= 255"),
        Field("created_at", TIME, default=AS_OF_PLACEHOLDER),
    ),
    file_name="shop_loyalty_points",
    time="created_at",
)

# The seven shop tables in dependency order, parents before children.
SHOP_TABLES = (
    USERS,
    CATEGORIES,
    PRODUCTS,
    ORDERS,
    ORDER_DETAILS,
    REVIEWS,
    LOYALTY_POINTS,
)
TABLE_BY_NAME = {table.name: table for table in SHOP_TABLES}

# Each table references only itself and earlier levels, so tables in the same level can be processed together.
DEPENDENCY_LEVELS = (
    (USERS, CATEGORIES),
    (PRODUCTS, ORDERS, LOYALTY_POINTS),
    (ORDER_DETAILS, REVIEWS),
)

AUDIT_LOG = Table.of(
    "audit_log",
    log_id=ID,
    change_id=ID,
    table_name=TEXT,
    operation=TEXT,
    user_id=ID,
    operation_time=TIME,
    old_data=TEXT,
    new_data=TEXT,
    is_processed="boolean",
)
TOPIC_MESSAGES = Table.of(
    "topic_messages",
    topic=TEXT,
    msg_partition=INT,
    msg_offset=ID,
    received_at=TIME,
    msg_value="binary",
)
REJECTED_MESSAGES = Table.of(
    "rejected_messages",
    reject_id=ID,
    topic=TEXT,
    msg_partition=INT,
    msg_offset=ID,
    rejected_at=TIME,
    msg_value="binary",
)
INTAKE_ROWS = Table.of("intake_rows", intake_id=ID, table_name=TEXT, row_json=TEXT)
DELETE_REQUESTS = Table.of(
    "delete_requests",
    request_id=ID,
    user_id=ID,
    category_id=ID,
    product_id=ID,
    order_id=ID,
)
CATEGORY_GROUPS = Table.of(
    "category_groups", group_no=ID, group_name=TEXT, subcategories="array<string>"
)


def get_distinct_fields(tables: Iterable[Table] = SHOP_TABLES) -> list[Field]:
    """Return the fields of ``tables``, deduplicated by column name.

    A column name has the same type and default in every table, so rows from different
    tables can share one multi-table DataFrame: these columns plus ``table_name``. This lets a job
    decode multi-table input in a single pass.
    """
    return list(
        {field.name: field for table in tables for field in table.fields}.values()
    )


def case_by_table(
    build_expr: Callable[[Table], str], tables: Iterable[Table] = SHOP_TABLES
) -> str:
    """Build a SQL ``CASE`` on ``table_name`` that evaluates ``build_expr(table)`` for each row's source table."""
    branches = " ".join(
        f"WHEN '{table.name}' THEN {build_expr(table)}" for table in tables
    )
    return f"CASE table_name {branches} END"
