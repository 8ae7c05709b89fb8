"""Declared schemas of the nine marketplace tables.

``RAW`` is the shape of the exports as they arrive (product measures are written as
floating point, e.g. ``40.0``). ``TYPED`` is the shape of the loaded tables: measures
become integers and reviews gain a surrogate key. Nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Product measures; the two "lenght" spellings are the export's own column names.
PRODUCT_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)

RAW: dict[str, T.StructType] = {
    "category_translation": _struct(
        ("product_category_name", S), ("product_category_name_english", S)),
    "sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)),
    "products": _struct(
        ("product_id", S), ("product_category_name", S),
        *[(m, D) for m in PRODUCT_MEASURES]),
    "customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "shop_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _struct(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
}

# Load order: parents before children, so references can be checked against loaded rows.
LOAD_ORDER = (
    "category_translation", "sellers", "products", "customers", "shop_orders",
    "order_items", "order_payments", "order_reviews", "geolocation",
)

TYPED: dict[str, T.StructType] = dict(RAW)
TYPED["products"] = _struct(
    ("product_id", S), ("product_category_name", S), *[(m, I) for m in PRODUCT_MEASURES])
TYPED["order_reviews"] = T.StructType([T.StructField("review_pk", L, False),
                                       *RAW["order_reviews"].fields])

# Primary keys of the keyed tables (reviews and geolocation have none in the export).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "category_translation": ("product_category_name",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
)

# Two-letter state columns.
STATE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("customers", "customer_state"),
    ("sellers", "seller_state"),
    ("geolocation", "geolocation_state"),
)

# Money columns declared numeric(10,2): at most eight digits before the point.
MONEY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("order_items", "price"),
    ("order_items", "freight_value"),
    ("order_payments", "payment_value"),
)
