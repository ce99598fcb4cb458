"""Declared layout of the nine marketplace tables.

One spec per table drives reading the raw export, cleaning it into the typed
silver table and registering that table in the catalog, so column names and
types are stated once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

_TYPES = {"string": StringType(), "double": DoubleType(), "int": IntegerType()}


@dataclass(frozen=True)
class TableSpec:
    """A silver table: its export name, typed columns and required columns."""

    name: str
    bronze: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    multi_line: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def casts(self) -> dict[str, str]:
        return {c: t for c, t in self.columns if t != "string"}

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.bronze}"

    def schema(self) -> StructType:
        return StructType([StructField(c, _TYPES[t], True) for c, t in self.columns])

    def raw_schema(self) -> StructType:
        """Schema of the export: every column is text."""
        return StructType([StructField(c, StringType(), True) for c in self.column_names])


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    out = []
    for item in text.split():
        name, _, typ = item.partition(":")
        out.append((name, typ or "string"))
    return tuple(out)


# Silver columns in order, with the types of the cleaned table and the columns a
# row must have to be kept. The misspelt "lenght" columns are the export's names.
ORDERS = TableSpec(
    "orders", "orders",
    _cols("order_id customer_id order_status order_purchase_timestamp order_approved_at "
          "order_delivered_carrier_date order_delivered_customer_date "
          "order_estimated_delivery_date"),
    ("order_id", "customer_id"),
)
CUSTOMERS = TableSpec(
    "customers", "customers",
    _cols("customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state"),
    ("customer_id",),
)
ORDER_ITEMS = TableSpec(
    "order_items", "order_items",
    _cols("order_id order_item_id product_id seller_id shipping_limit_date "
          "price:double freight_value:double"),
    ("order_id", "product_id"),
)
ORDER_PAYMENTS = TableSpec(
    "order_payments", "order_payments",
    _cols("order_id payment_sequential payment_type payment_installments:int "
          "payment_value:double"),
    ("order_id",),
)
ORDER_REVIEWS = TableSpec(
    "order_reviews", "order_reviews",
    _cols("review_id order_id review_score:int review_comment_title review_comment_message "
          "review_creation_date review_answer_timestamp"),
    ("review_id", "order_id"),
    multi_line=True,
)
PRODUCTS = TableSpec(
    "products", "products",
    _cols("product_id product_category_name product_name_lenght product_description_lenght "
          "product_photos_qty product_weight_g:double product_length_cm:double "
          "product_height_cm:double product_width_cm:double"),
    ("product_id",),
)
SELLERS = TableSpec(
    "sellers", "sellers",
    _cols("seller_id seller_zip_code_prefix seller_city seller_state"),
    ("seller_id",),
)
GEOLOCATION = TableSpec(
    "geolocation", "geolocation",
    _cols("geolocation_zip_code_prefix geolocation_lat:double geolocation_lng:double "
          "geolocation_city geolocation_state"),
)
CATEGORY_TRANSLATION = TableSpec(
    "product_category_translation", "category_translation",
    _cols("product_category_name product_category_name_english"),
)

ALL_SPECS: tuple[TableSpec, ...] = (
    ORDERS, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS,
    PRODUCTS, SELLERS, GEOLOCATION, CATEGORY_TRANSLATION,
)
SPECS: dict[str, TableSpec] = {s.name: s for s in ALL_SPECS}
