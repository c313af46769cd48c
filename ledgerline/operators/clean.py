"""Default filling and text standardisation of the merged dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import standardize_name

# Replacement values for missing contact data and categories.
CUSTOMER_DEFAULTS = {"email": "unknown@domain.com", "phone": "000-000-0000"}
PRODUCT_DEFAULTS = {"category": "Uncategorized"}


def clean_customers(customers: DataFrame) -> DataFrame:
    """Fill missing email and phone, lower-case email (surrounding space kept),
    strip and title-case the name.  Empty strings stay empty; null names stay null."""
    return customers.withColumns(
        {
            "customer_name": standardize_name("customer_name"),
            "email": F.lower(F.coalesce(F.col("email"), F.lit(CUSTOMER_DEFAULTS["email"]))),
            "phone": F.coalesce(F.col("phone"), F.lit(CUSTOMER_DEFAULTS["phone"])),
        }
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Fill a missing category, then strip and title-case it."""
    return products.withColumn(
        "category",
        standardize_name(F.coalesce(F.col("category"), F.lit(PRODUCT_DEFAULTS["category"]))),
    )
