"""Table schemas with column types, defaults and constraints, shared by readers, loaders and validation checks."""

from collections.abc import Iterator
from dataclasses import dataclass
from graphlib import TopologicalSorter

MONEY = "decimal(10,2)"
NOW = "now"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is a SQL literal or `NOW`; `elements` holds an array column's struct fields."""

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    parent: str | None = None
    allowed: tuple[str, ...] = ()
    max_length: int | None = None
    minimum: int | None = None
    default: str | None = None
    elements: tuple["Field", ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key. A `redelivered` table may contain exact duplicates."""

    name: str
    fields: tuple[Field, ...]
    redelivered: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def parents(self) -> set[str]:
        """The tables referenced by this table's foreign keys, including keys nested in arrays."""
        return {
            field.parent
            for column in self.fields
            for field in (column, *column.elements)
            if field.parent
        }

    def all_fields(self) -> Iterator[tuple[str, Field, str]]:
        """Yield (qualified name, field, SQL selecting one row per value) for each top-level and array element field."""
        for field in self.fields:
            yield f"{self.name}.{field.name}", field, field.name
            for element in field.elements:
                path = f"{field.name}.{element.name}"
                yield f"{self.name}.{path}", element, f"explode({path}) AS {element.name}"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def without(self, *names: str) -> "Table":
        return Table(
            self.name,
            tuple(field for field in self.fields if field.name not in names),
            self.redelivered,
        )


def _struct_array_field(name: str, *elements: Field) -> Field:
    element_type = ", ".join(f"{field.name}: {field.type}" for field in elements)
    return Field(name, f"array<struct<{element_type}>>", elements=elements)


_CREATED_AT = Field("created_at", "timestamp", default=NOW)
_UPDATED_AT = Field("updated_at", "timestamp", default=NOW)

ADDRESS_FIELDS = ("street", "city", "state", "country", "zip")

USERS = Table(
    "shop_users",
    (
        Field("user_id", "bigint", required=True),
        Field("first_name", max_length=100),
        Field("last_name", max_length=100),
        Field("email", required=True, unique=True, max_length=255),
        Field("password_hash", required=True, max_length=255),
        Field(
            "address",
            f"struct<{', '.join(f'{name}: string' for name in ADDRESS_FIELDS)}>",
        ),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

SESSIONS = Table(
    "shop_sessions",
    (
        Field("session_id", "bigint", required=True),
        Field("user_id", "bigint", required=True, parent="shop_users"),
        Field("device_id", "bigint"),
        Field("device_type", max_length=50),
        _CREATED_AT,
        Field("expires_at", "timestamp"),
        Field("is_active", "boolean", default="true"),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", "bigint", required=True),
        Field("category", required=True),
        Field("name", required=True, max_length=255),
        Field("description"),
        Field("brand", max_length=100),
        Field("manufacturer", max_length=100),
        Field(
            "status", allowed=("active", "discontinued", "draft"), default="'active'"
        ),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

VARIANTS = Table(
    "product_variants",
    (
        Field("sku", required=True, max_length=64),
        Field("product_id", "bigint", required=True, parent="products"),
        Field("price", MONEY, required=True),
        Field("currency", max_length=3, default="'USD'"),
        Field("status", allowed=("active", "discontinued"), default="'active'"),
        Field("qty_available", "int", minimum=0),
        Field("qty_reserved", "int", minimum=0),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

SPECS = Table(
    "product_specs",
    (
        Field("doc_id", "bigint", required=True),
        Field("sku", unique=True),
        Field("category"),
        Field("attributes_json"),
        _UPDATED_AT,
    ),
)

CARTS = Table(
    "carts",
    (
        Field("cart_id", "bigint", required=True),
        Field("user_id", "bigint", required=True, parent="shop_users"),
        Field("session_id", "bigint", parent="shop_sessions"),
        Field(
            "status", allowed=("active", "abandoned", "converted"), default="'active'"
        ),
        _CREATED_AT,
        _UPDATED_AT,
        _struct_array_field(
            "cart_items",
            Field("sku", parent="product_variants"),
            Field("quantity", "int", minimum=1),
            Field("added_at", "timestamp"),
        ),
    ),
)

ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", "bigint", required=True),
        Field("user_id", "bigint", required=True, parent="shop_users"),
        Field("cart_id", "bigint", parent="carts"),
        Field(
            "status",
            allowed=(
                "placed",
                "paid",
                "shipped",
                "delivered",
                "cancelled",
                "refunded",
                "partially_refunded",
            ),
            default="'placed'",
        ),
        Field("order_date", "timestamp", default=NOW),
        Field("paid_at", "timestamp"),
        Field("shipping_option", max_length=50),
        Field("subtotal_amount", MONEY, required=True, default="0"),
        Field("tax_amount", MONEY, required=True, default="0"),
        Field("shipping_fee", MONEY, required=True, default="0"),
        Field("total_amount", MONEY, required=True, default="0"),
        Field("ship_street", required=True, max_length=255),
        Field("ship_city", required=True, max_length=100),
        Field("ship_state", required=True, max_length=100),
        Field("ship_country", required=True, max_length=100),
        Field("ship_zip", required=True, max_length=20),
        _struct_array_field(
            "shipments",
            Field("courier"),
            Field("tracking_number", unique=True),
            Field("shipped_at", "timestamp"),
            Field("delivered_at", "timestamp"),
            Field("estimated_delivery_start", "date"),
            Field("estimated_delivery_end", "date"),
        ),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_item_id", "bigint", required=True),
        Field("order_id", "bigint", required=True, parent="shop_orders"),
        Field("sku", required=True, parent="product_variants", max_length=64),
        Field("quantity", "int", required=True, minimum=1),
    ),
)

PAYMENTS = Table(
    "payment_transactions",
    (
        Field("payment_txn_id", "bigint", required=True),
        Field("order_id", "bigint", required=True, parent="shop_orders"),
        Field("payment_type", required=True, allowed=("credit_card", "bank_account")),
        Field(
            "status",
            required=True,
            allowed=(
                "authorized",
                "captured",
                "declined",
                "refunded",
                "partially_refunded",
            ),
        ),
        Field("amount", MONEY, required=True),
        Field("provider_ref", unique=True, max_length=128),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

RETURN_ITEMS = Table(
    "return_items",
    (
        Field("return_item_id", "bigint", required=True),
        Field("return_id", "bigint", required=True),
        Field("order_id", "bigint", required=True, parent="shop_orders"),
        Field("order_item_id", "bigint", required=True, parent="order_items"),
        Field(
            "status",
            allowed=("initiated", "received", "refunded", "exchanged", "rejected"),
            default="'initiated'",
        ),
        Field("quantity", "int", required=True, minimum=1),
        Field("reason", max_length=100),
        Field("fee_rate", "decimal(3,2)"),
        Field("refund_amount", MONEY, required=True, default="0"),
        Field("restocking_fee", MONEY, required=True, default="0"),
        Field("restocked", "boolean"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

EVENTS = Table(
    "event_log",
    (
        Field("event_id", "bigint", required=True, unique=True),
        Field("user_id", "bigint", parent="shop_users"),
        Field("session_id", "bigint", parent="shop_sessions"),
        Field("device_id", "bigint"),
        Field(
            "event_type",
            required=True,
            allowed=("view", "search", "cart_add", "cart_remove", "checkout"),
        ),
        Field("sku", max_length=64),
        Field("metadata_json"),
        _CREATED_AT,
    ),
    redelivered=True,
)

INCOMING_ROWS = Table(
    "incoming_rows",
    (
        Field("row_id", "bigint", required=True),
        Field("target_table"),
        Field("row_json"),
        Field("sent_at", "timestamp"),
    ),
    redelivered=True,
)

STOCK_DELIVERIES = Table(
    "stock_deliveries",
    (
        Field("delivery_id", "bigint", required=True),
        Field("sku"),
        Field("quantity", "int"),
        Field("supplier"),
        Field("received_at", "timestamp"),
    ),
    redelivered=True,
)

ORDER_EXPORTS = Table(
    "order_exports",
    (
        Field("export_id", "bigint", required=True),
        Field("exported_at", "timestamp"),
        Field("arrived_at", "timestamp"),
        *ORDERS.fields,
    ),
    redelivered=True,
)

# Tracks the sessions whose carts and orders have been loaded into the warehouse.
POSTED_SESSIONS = Table(
    "posted_sessions", (Field("session_id", "bigint", required=True),)
)

# The tables of the relational database, parents before children.
RELATIONAL_TABLES = (
    USERS,
    SESSIONS,
    PRODUCTS,
    VARIANTS,
    CARTS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    RETURN_ITEMS,
    EVENTS,
)
# Feeds of pending changes to the relational tables. These are optional in a warehouse.
FEED_TABLES = (INCOMING_ROWS, STOCK_DELIVERIES, ORDER_EXPORTS)
TABLES = {table.name: table for table in (*RELATIONAL_TABLES, SPECS, *FEED_TABLES)}


def iter_topological_generations() -> Iterator[tuple[str, ...]]:
    """Yield the relational table names in dependency order, in groups that reference only earlier groups."""
    sorter = TopologicalSorter(
        {table.name: table.parents for table in RELATIONAL_TABLES}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield ready
        sorter.done(*ready)
