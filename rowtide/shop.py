"""Schema definitions for the shop's four tables.

Source schemas, event images, the wire format, warehouse columns and write constraints are all
generated from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
ROW_OPERATIONS = (INSERT, UPDATE, DELETE)

MONEY_TYPE = "decimal(10,2)"
TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A database column and its constraints."""

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: int | str | None = None
    parent: str | None = None
    cascades: bool = False

    @property
    def is_integer(self) -> bool:
        return self.type in ("bigint", "int")

    @property
    def image_type(self) -> str:
        """The type in event images. Non-integer types, including decimals and timestamps, become strings."""
        return self.type if self.is_integer else "string"

    @property
    def blank(self) -> int | str:
        """The default for a missing value, since the wire format cannot distinguish null from zero or empty."""
        return 0 if self.is_integer else ""


@dataclass(frozen=True)
class Table:
    """A CDC source table with primary key ``id``.

    ``member`` names its struct within an event image. ``history`` and ``current`` list the non-key
    columns stored in Bronze and Silver, respectively.
    """

    name: str
    member: str
    fields: tuple[Field, ...]
    history: tuple[str, ...]
    current: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def writable(self) -> list[Field]:
        """The fields a write may assign, excluding the database-managed primary key and audit timestamps."""
        return [
            field for field in self.fields if field not in (ID, CREATED_AT, UPDATED_AT)
        ]

    def field(self, name: str) -> Field:
        return self.fields[self.names.index(name)]

    def only(self, *field_names: str) -> Table:
        """Return a copy with only the primary key and the given fields, for column pruning."""
        return replace(self, fields=tuple(map(self.field, ("id", *field_names))))


ID = Field("id", "bigint", required=True, unique=True)
CREATED_AT = Field("created_at", TIMESTAMP_TYPE)
UPDATED_AT = Field("updated_at", TIMESTAMP_TYPE)

# The shop database's columns and constraints. Order matters: the wire format numbers tables and
# fields from 1 in declaration order, so append new ones at the end.
USERS = Table(
    name="users",
    member="user_row",
    fields=(
        ID,
        Field("email", required=True, unique=True, max_length=255),
        Field("full_name", max_length=255),
        CREATED_AT,
        UPDATED_AT,
    ),
    history=("email", "full_name", "created_at"),
    current=("email", "full_name"),
)
PRODUCTS = Table(
    name="products",
    member="product_row",
    fields=(
        ID,
        Field("name", required=True, max_length=255),
        Field("category", max_length=100),
        Field("brand", max_length=100),
        Field("price", MONEY_TYPE, required=True),
        Field("stock_quantity", "int", default=0),
        CREATED_AT,
        UPDATED_AT,
    ),
    history=("name", "category", "brand", "price", "stock_quantity"),
    current=("name", "category", "brand", "price"),
)
ORDERS = Table(
    name="orders",
    member="order_row",
    fields=(
        ID,
        Field("user_id", "bigint", parent="users"),
        Field("total_amount", MONEY_TYPE, required=True),
        Field("status", max_length=50, default="PENDING"),
        CREATED_AT,
        UPDATED_AT,
    ),
    history=("user_id", "total_amount", "status"),
    current=("user_id", "total_amount", "status"),
)
ORDER_ITEMS = Table(
    name="order_items",
    member="item_row",
    fields=(
        ID,
        Field("order_id", "bigint", parent="orders", cascades=True),
        Field("product_id", "bigint", parent="products"),
        Field("quantity", "int", required=True),
        Field("unit_price", MONEY_TYPE, required=True),
        CREATED_AT,
    ),
    history=("order_id", "product_id", "quantity", "unit_price"),
    current=("order_id", "product_id", "quantity", "unit_price"),
)

TABLES = (USERS, PRODUCTS, ORDERS, ORDER_ITEMS)
TABLE_NAMES = [table.name for table in TABLES]


def get_table(name: str) -> Table:
    return TABLES[TABLE_NAMES.index(name)]
