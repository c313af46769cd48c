"""Generated tables keep their schemas, value ranges and key integrity, whatever
their partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.sources.synthetic import (
    CATEGORIES,
    generate_customers,
    generate_products,
    generate_sales,
)

AS_OF = dt.date(2026, 7, 1)


def test_generated_tables_pass_the_key_rules(spark):
    customers = generate_customers(spark, 300, as_of=AS_OF, partitions=3)
    products = generate_products(spark, 80, partitions=2)
    sales = generate_sales(spark, 2000, customers, products, as_of=AS_OF, partitions=5)
    for df, key in ((customers, "customer_id"), (products, "product_id"), (sales, "sale_id")):
        assert quality.duplicate_keys(df, "t", key).first()["duplicate_rows"] == 0
    for fk, parent in (("customer_id", customers), ("product_id", products)):
        assert quality.orphan_key_count(sales, parent, fk, fk).first()["observed"] == 0
    row = sales.agg(
        F.min("quantity").alias("qmin"), F.max("quantity").alias("qmax"),
        F.count_if(F.col("total_amount") != F.col("unit_price") * F.col("quantity")).alias("bad_total"),
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last"),
    ).first()
    assert (row["qmin"], row["qmax"], row["bad_total"]) == (1, 10, 0)
    assert row["first"] >= dt.datetime(2024, 7, 1) and row["last"] < dt.datetime(2026, 7, 1)
    prices = products.agg(F.min("price"), F.max("price"), F.min("cost"), F.max("cost")).first()
    assert 10 <= prices[0] and prices[1] <= 1000 and 5 <= prices[2] and prices[3] <= 500
    cats = {r[0] for r in products.select("category").distinct().collect()}
    assert cats <= set(CATEGORIES)
    assert customers.where(F.col("zip_code").rlike("^[0-9]{5}$")).count() == 300


def test_generation_does_not_depend_on_partitioning(spark):
    a = generate_customers(spark, 200, seed=7, as_of=AS_OF, partitions=1).collect()
    b = generate_customers(spark, 200, seed=7, as_of=AS_OF, partitions=6).collect()
    assert sorted(a) == sorted(b)
