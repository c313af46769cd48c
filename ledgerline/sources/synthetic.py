"""Synthetic customers, products and sales for load tests and demos, generated on Spark.

Every value is derived from a hash of the row's id, a seed and a field name,
so the output is the same however the ids are partitioned, and any number of
executors can generate any number of rows.  Sales pick existing customer and
product ids and take the product's list price, so the three tables satisfy
the key rules the quality checks enforce.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import CUSTOMERS, PRODUCTS, SALES

# The seven product categories.
CATEGORIES = ["Books", "Clothing", "Electronics", "Food", "Home & Garden", "Sports", "Toys"]
# Payment methods and order statuses of a sale.
PAYMENT_METHODS = ["Cash", "Credit Card", "Debit Card", "PayPal"]
STATUSES = ["Cancelled", "Completed", "Pending"]

# Invented name parts and places for the generated text fields.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Esme", "Farid", "Greta", "Hugo", "Ines", "Jonah",
               "Kaia", "Leon", "Mira", "Nils", "Opal", "Pavel", "Quinn", "Rosa", "Soren", "Tamsin"]
LAST_NAMES = ["Abbott", "Brightwater", "Calloway", "Dunmore", "Ellery", "Fairbanks", "Galloway",
              "Hartwell", "Ingram", "Jessup", "Kettering", "Lockhart", "Marlowe", "Northcott",
              "Oakley", "Pemberton", "Quimby", "Radcliffe", "Stanhope", "Thornbury"]
STREETS = ["Maple Ave", "Oak St", "Cedar Ln", "Pine Rd", "Elm Ct", "Birch Way", "Willow Dr", "Ash Blvd"]
CITIES = [("Springfield", "IL"), ("Riverton", "WY"), ("Fairview", "TX"), ("Georgetown", "KY"),
          ("Madison", "WI"), ("Clinton", "IA"), ("Salem", "OR"), ("Franklin", "TN"),
          ("Greenville", "SC"), ("Bristol", "CT"), ("Dover", "DE"), ("Oxford", "MS")]
ADJECTIVES = ["Compact", "Deluxe", "Classic", "Rugged", "Smart", "Ultra", "Eco", "Prime"]
NOUNS = ["Lamp", "Backpack", "Blender", "Jacket", "Novel", "Racket", "Puzzle", "Kettle",
         "Speaker", "Planter", "Sneaker", "Cookbook"]
SUPPLIERS = ["Northwind Supply", "Bluepeak Traders", "Harbor & Finch", "Summit Goods",
             "Crescent Wholesale", "Ironleaf Distribution"]


def _draw(seed: int, field: str, modulus: int) -> Column:
    """A uniform integer in ``[0, modulus)`` from the row id, the seed and a field name."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(modulus))


def _pick(values: list[str], seed: int, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, field, len(values)) + 1).cast("int"))


def _money(low_cents: int, high_cents: int, seed: int, field: str) -> Column:
    cents = _draw(seed, field, high_cents - low_cents + 1) + low_cents
    return (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")


def generate_customers(
    spark: SparkSession, n: int = 4000, seed: int = 42, as_of: dt.date | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Customers 1..n with invented contact data, country ``USA`` and a sign-up
    day within the five years before ``as_of``."""
    as_of = as_of or dt.date.today()
    ids = spark.range(1, n + 1, numPartitions=partitions)
    first = _pick(FIRST_NAMES, seed, "first")
    last = _pick(LAST_NAMES, seed, "last")
    city_idx = (_draw(seed, "city", len(CITIES)) + 1).cast("int")
    cities = F.array(*[F.lit(c) for c, _ in CITIES])
    states = F.array(*[F.lit(s) for _, s in CITIES])
    df = ids.select(
        F.col("id").alias("customer_id"),
        F.concat_ws(" ", first, last).alias("customer_name"),
        F.lower(F.concat(first, F.lit("."), last, F.col("id").cast("string"), F.lit("@example.com"))).alias("email"),
        F.concat(
            F.lpad((_draw(seed, "area", 800) + 200).cast("string"), 3, "0"), F.lit("-"),
            F.lpad(_draw(seed, "exchange", 1000).cast("string"), 3, "0"), F.lit("-"),
            F.lpad(_draw(seed, "line", 10000).cast("string"), 4, "0"),
        ).alias("phone"),
        F.concat_ws(", ", F.concat_ws(" ", (_draw(seed, "number", 9999) + 1).cast("string"),
                                      _pick(STREETS, seed, "street")),
                    F.element_at(cities, city_idx), F.element_at(states, city_idx)).alias("address"),
        F.element_at(cities, city_idx).alias("city"),
        F.element_at(states, city_idx).alias("state"),
        F.lpad(_draw(seed, "zip", 100000).cast("string"), 5, "0").alias("zip_code"),
        F.lit("USA").alias("country"),
        F.date_sub(F.lit(as_of), _draw(seed, "registered", 5 * 365).cast("int")).alias("registration_date"),
    )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in CUSTOMERS.fields])


def generate_products(
    spark: SparkSession, n: int = 1000, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """Products 1..n: seven categories, price 10-1000 and cost 5-500 drawn
    independently, stock 0-500."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    df = ids.select(
        F.col("id").alias("product_id"),
        F.concat_ws(" ", _pick(ADJECTIVES, seed, "adjective"), _pick(NOUNS, seed, "noun"),
                    F.concat(F.lit("M"), F.lpad(_draw(seed, "model", 1000).cast("string"), 3, "0"))
                    ).alias("product_name"),
        _pick(CATEGORIES, seed, "category").alias("category"),
        _money(1000, 100000, seed, "price").alias("price"),
        _money(500, 50000, seed, "cost").alias("cost"),
        _pick(SUPPLIERS, seed, "supplier").alias("supplier"),
        _draw(seed, "stock", 501).cast("int").alias("stock_quantity"),
    )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCTS.fields])


def generate_sales(
    spark: SparkSession,
    n: int,
    customers: DataFrame,
    products: DataFrame,
    seed: int = 42,
    as_of: dt.date | None = None,
    days: int = 730,
    partitions: int | None = None,
) -> DataFrame:
    """Sales 1..n of existing customers and products over the ``days`` before
    ``as_of``, quantity 1-10 at the product's list price.

    Customer and product ids are drawn from the ranges 1..count of the given
    tables, which the generators above fill densely; the product price comes
    from a join (adaptive execution broadcasts the products if they are small)."""
    as_of = as_of or dt.date.today()
    n_customers = customers.count()
    n_products = products.count()
    ids = spark.range(1, n + 1, numPartitions=partitions)
    start = dt.datetime.combine(as_of, dt.time()) - dt.timedelta(days=days)
    drawn = ids.select(
        F.col("id").alias("sale_id"),
        (_draw(seed, "customer", n_customers) + 1).alias("customer_id"),
        (_draw(seed, "product", n_products) + 1).alias("product_id"),
        (F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
         + F.make_dt_interval(secs=_draw(seed, "time", days * 86400).cast("decimal(18,6)"))).alias("sale_date"),
        (_draw(seed, "quantity", 10) + 1).cast("int").alias("quantity"),
        _pick(PAYMENT_METHODS, seed, "payment").alias("payment_method"),
        _pick(STATUSES, seed, "status").alias("status"),
    )
    priced = drawn.join(products.select("product_id", F.col("price").alias("unit_price")), "product_id")
    df = priced.withColumn("total_amount", (F.col("quantity") * F.col("unit_price")).cast("decimal(10,2)"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SALES.fields])
