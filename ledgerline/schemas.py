"""Declared schemas of the source tables and of the enriched fact."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)

CUSTOMERS = StructType(
    [
        StructField("customer_id", LongType(), False),
        StructField("customer_name", StringType()),
        StructField("email", StringType()),
        StructField("phone", StringType()),
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zip_code", StringType()),
        StructField("country", StringType()),
        StructField("registration_date", DateType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", LongType(), False),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("price", MONEY),
        StructField("cost", MONEY),
        StructField("supplier", StringType()),
        StructField("stock_quantity", IntegerType()),
    ]
)

SALES = StructType(
    [
        StructField("sale_id", LongType(), False),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("sale_date", TimestampNTZType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("total_amount", MONEY),
        StructField("payment_method", StringType()),
        StructField("status", StringType()),
    ]
)

# The primary system's sales and the change feed also carry the time of the
# row's last change.
SALES_STAMPED = StructType(
    SALES.fields + [StructField("last_modified", TimestampNTZType())]
)

SEGMENTS = StructType(
    [StructField("customer_id", LongType(), False), StructField("customer_segment", StringType())]
)

SALE_COLUMNS = [f.name for f in SALES.fields]
SALE_STAMPED_COLUMNS = [f.name for f in SALES_STAMPED.fields]

# The schema of every source table by name.
SOURCE_SCHEMAS = {
    "customers_a": CUSTOMERS,
    "customers_b": CUSTOMERS,
    "products_a": PRODUCTS,
    "products_b": PRODUCTS,
    "purchases_a": SALES_STAMPED,
    "purchases_b": SALES,
    "sale_changes": SALES_STAMPED,
    "customer_segments": SEGMENTS,
}

# Primary key of each entity.
KEYS = {"customers": "customer_id", "products": "product_id", "sales": "sale_id"}

# Enriched fact: the sales columns, then the attached customer and product
# attributes, then the derived profit and margin.
ENRICHED_COLUMNS = SALE_COLUMNS + [
    "customer_name",
    "email",
    "city",
    "state",
    "country",
    "product_name",
    "category",
    "price",
    "cost",
    "profit",
    "margin_percent",
]

ENRICHED = StructType(
    SALES.fields
    + [
        StructField("customer_name", StringType()),
        StructField("email", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("country", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("price", MONEY),
        StructField("cost", MONEY),
        StructField("profit", DecimalType(22, 2)),
        StructField("margin_percent", DoubleType()),
    ]
)
