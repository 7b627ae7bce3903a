"""Derive the seller type from the product table's JSON column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shoptrail.sources.json_lines import parse_json_fields


def with_seller_type(products: DataFrame) -> DataFrame:
    """Replace ``extend_info`` with ``seller_type``: 'self' for status 0, 'third party' for 1, otherwise null."""
    status = col("product_status")
    parsed = parse_json_fields(products, "extend_info", {"product_status": "bigint"})
    seller_type = when(status == 0, "self").when(status == 1, "third party")
    return parsed.withColumn("seller_type", seller_type).drop(
        "is_record", "product_status"
    )
