"""Marketplace table schemas: columns, primary keys, foreign keys and the constraints enforced on load."""

from __future__ import annotations

from dataclasses import dataclass

STRING = "string"
INT = "int"
TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(10,2)"

ZIP_WIDTH = 5
ZIP_PATTERN = "[0-9]{5}"
STATE_PATTERN = "[A-Z]{2}"

# The payment methods that the warehouse accepts.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Nulls pass every constraint except ``required``."""

    name: str
    type: str = STRING
    required: bool = False
    max_length: int | None = None
    pattern: str | None = None
    allowed: tuple[str, ...] = ()
    minimum: int | None = None

    @property
    def is_zip(self) -> bool:
        return self.pattern == ZIP_PATTERN


@dataclass(frozen=True)
class Table:
    """A table schema. Each foreign key column has the same name as the parent table's primary key.

    ``loaded_once_per`` is a grouping key, coarser than the primary key, for tables delivered in complete groups:
    once any row of a group is stored, that group's rows in later files are skipped.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    parents: tuple[Table, ...] = ()
    loaded_once_per: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def zip_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.is_zip]

    @property
    def least_first(self) -> list[str]:
        """Sort expressions for deterministically deduplicating unordered rows that share a key."""
        return [f"{name} NULLS LAST" for name in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def without_rules(self) -> Table:
        """Return a copy with the same columns, types and key, but no other constraints."""
        return Table(
            self.name,
            tuple(Field(field.name, field.type) for field in self.fields),
            self.key,
        )


def _id(name: str) -> Field:
    return Field(name, required=True, max_length=32)


def _zip_field(name: str) -> Field:
    return Field(name, required=True, pattern=ZIP_PATTERN)


def _city_field(name: str) -> Field:
    return Field(name, required=True, max_length=60)


def _state_field(name: str) -> Field:
    return Field(name, required=True, pattern=STATE_PATTERN)


CUSTOMERS = Table(
    "customers",
    (
        _id("customer_id"),
        _id("customer_unique_id"),
        _zip_field("customer_zip_code_prefix"),
        _city_field("customer_city"),
        _state_field("customer_state"),
    ),
    key=("customer_id",),
)

SELLERS = Table(
    "sellers",
    (
        _id("seller_id"),
        _zip_field("seller_zip_code_prefix"),
        _city_field("seller_city"),
        _state_field("seller_state"),
    ),
    key=("seller_id",),
)

PRODUCTS = Table(
    "products",
    (
        _id("product_id"),
        Field("product_category_name", max_length=200),
        Field("product_name_length", AMOUNT),
        Field("product_description_length", AMOUNT),
        Field("product_photos_qty", AMOUNT),
        Field("product_weight_g", AMOUNT),
        Field("product_length_cm", AMOUNT),
        Field("product_height_cm", AMOUNT),
        Field("product_width_cm", AMOUNT),
    ),
    key=("product_id",),
)

TRANSLATIONS = Table(
    "category_translation",
    (
        Field("product_category_name", required=True, max_length=200),
        Field("product_category_name_english", required=True, max_length=200),
    ),
    key=("product_category_name",),
)

GEOLOCATION = Table(
    "geolocation",
    (
        _zip_field("geolocation_zip_code_prefix"),
        Field("geolocation_lat", "decimal(10,8)", required=True),
        Field("geolocation_lng", "decimal(11,8)", required=True),
        _city_field("geolocation_city"),
        _state_field("geolocation_state"),
    ),
    key=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    loaded_once_per=("geolocation_zip_code_prefix",),
)

ORDERS = Table(
    "shop_orders",
    (
        _id("order_id"),
        _id("customer_id"),
        Field("order_status", required=True, max_length=11),
        Field("order_purchase_timestamp", TIMESTAMP, required=True),
        Field("order_approved_at", TIMESTAMP),
        Field("order_delivered_carrier_date", TIMESTAMP),
        Field("order_delivered_customer_date", TIMESTAMP),
        Field("order_estimated_delivery_date", TIMESTAMP),
    ),
    key=("order_id",),
    parents=(CUSTOMERS,),
)

ITEMS = Table(
    "order_items",
    (
        _id("order_id"),
        Field("order_item_id", INT, required=True),
        _id("product_id"),
        _id("seller_id"),
        Field("shipping_limit_date", TIMESTAMP),
        Field("price", AMOUNT, minimum=0),
        Field("freight_value", AMOUNT, minimum=0),
    ),
    key=("order_id", "order_item_id"),
    parents=(ORDERS, PRODUCTS, SELLERS),
)

PAYMENTS = Table(
    "order_payments",
    (
        _id("order_id"),
        Field("payment_sequential", INT, required=True, minimum=1),
        Field("payment_type", required=True, allowed=PAYMENT_TYPES),
        Field("payment_installments", INT, required=True, minimum=0),
        Field("payment_value", AMOUNT, required=True, minimum=0),
    ),
    key=("order_id", "payment_sequential"),
    parents=(ORDERS,),
)

REVIEWS = Table(
    "order_reviews",
    (
        _id("review_id"),
        _id("order_id"),
        Field("review_score", INT, required=True),
        Field("review_comment_title", max_length=200),
        Field("review_comment_message", max_length=400),
        Field("review_creation_date", TIMESTAMP),
        Field("review_answer_timestamp", TIMESTAMP),
    ),
    key=("review_id",),
    parents=(ORDERS,),
)

# Landing tables for CSV drops: one row per file, and one row per record excluding the header.
DROP_FILES = Table(
    "drop_files",
    (
        Field("file_id", "bigint"),
        Field("drop_date", "date"),
        Field("table_name"),
        Field("header_line"),
    ),
    key=("file_id",),
)

DROP_RECORDS = Table(
    "drop_records",
    (Field("record_id", "bigint"), Field("file_id", "bigint"), Field("record_text")),
    key=("record_id",),
)

REMOVAL_REQUESTS = Table(
    "removal_requests",
    (Field("request_id", "bigint"), Field("table_name"), Field("row_key")),
    key=("request_id",),
)

DIMENSION_TABLES = (CUSTOMERS, SELLERS, PRODUCTS, TRANSLATIONS, GEOLOCATION)
ORDER_CHILD_TABLES = (ITEMS, PAYMENTS, REVIEWS)
ORDER_TABLES = (ORDERS, *ORDER_CHILD_TABLES)
EXPORT_TABLES = (*DIMENSION_TABLES, *ORDER_TABLES)
SHOP_TABLES = {table.name: table for table in EXPORT_TABLES}

# Parents load before children. Tables in the same stage do not reference each other and can be written in parallel.
LOAD_STAGES = (DIMENSION_TABLES, (ORDERS,), ORDER_CHILD_TABLES)
