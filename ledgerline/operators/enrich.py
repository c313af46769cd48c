"""Attach the clean dimensions to sales and derive profit and margin."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import ratio
from ledgerline.schemas import ENRICHED_COLUMNS, SALE_COLUMNS

CUSTOMER_ATTRIBUTES = ["customer_id", "customer_name", "email", "city", "state", "country"]
PRODUCT_ATTRIBUTES = ["product_id", "product_name", "category", "price", "cost"]


def profit(unit_price: str = "unit_price", cost: str = "cost", quantity: str = "quantity") -> Column:
    """``(unit_price - cost) * quantity``, exact decimal."""
    return (F.col(unit_price) - F.col(cost)) * F.col(quantity)


def margin_percent(unit_price: str = "unit_price", cost: str = "cost") -> Column:
    """``(unit_price - cost) / unit_price * 100`` in double, rounded to 2 places;
    null when the price is 0 or an operand is null."""
    return F.round(ratio(F.col(unit_price) - F.col(cost), F.col(unit_price)) * 100.0, 2)


def attach_dimensions(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join customer and product attributes onto each sale; null keys match nothing.

    No broadcast is forced: adaptive execution broadcasts a dimension only
    when its measured size is under the broadcast threshold, and otherwise
    sort-merges, splitting a skewed key (a house account) across tasks.
    Products come first, so that the second shuffle does not carry the longer texts of customers.
    """
    enriched = sales.join(products.select(*PRODUCT_ATTRIBUTES), "product_id", "left").join(
        customers.select(*CUSTOMER_ATTRIBUTES), "customer_id", "left"
    )
    return enriched.select(*SALE_COLUMNS, *CUSTOMER_ATTRIBUTES[1:], *PRODUCT_ATTRIBUTES[1:])


def missing_customer() -> Column:
    return F.col("customer_name").isNull()


def missing_product() -> Column:
    return F.col("product_name").isNull()


def unmatched_counts(enriched: DataFrame) -> DataFrame:
    """One row: sales without a customer name, without a product name, and with either."""
    return enriched.agg(
        F.count_if(missing_customer()).alias("sales_missing_customer"),
        F.count_if(missing_product()).alias("sales_missing_product"),
        F.count_if(missing_customer() | missing_product()).alias("sales_dropped"),
    )


def drop_unmatched(enriched: DataFrame) -> DataFrame:
    """Drop sales whose attached customer or product name is null."""
    return enriched.where(~missing_customer() & ~missing_product())


def add_profit_and_margin(enriched: DataFrame) -> DataFrame:
    return enriched.withColumns({"profit": profit(), "margin_percent": margin_percent()}).select(
        *ENRICHED_COLUMNS
    )


@dataclass(frozen=True)
class Consolidated:
    """The enriched fact and the two clean dimensions it was built from."""

    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    merged_sales: DataFrame


def enrich(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean dimensions in, enriched fact out: attach, drop unmatched, add profit and margin."""
    return add_profit_and_margin(drop_unmatched(attach_dimensions(sales, customers, products)))
