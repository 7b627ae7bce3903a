"""Sales reports over order lines, their headers and the calendar.

A line is counted once for each header and calendar row that it matches. To avoid join fan-out from duplicate
keys, each order's matches are counted up front and applied as a ``weight``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    countDistinct,
    expr,
    sort_array,
    struct,
)

from shoptrail.jobs import job
from shoptrail.operators.joins import join_dimension
from shoptrail.operators.ranking import max_rows_per_group
from shoptrail.sources.sales_files import LINES, SalesTables, read_sales
from shoptrail.workspace import materialize

MONEY_TOTAL_TYPE = "decimal(28,2)"


def order_weights(sales: SalesTables, *group_cols: str) -> DataFrame:
    """Count header-calendar matches as ``weight``, per ``ordernumber`` and the given header and calendar columns."""
    calendar_cols = [name for name in group_cols if name in sales.calendar.columns]
    date_counts = sales.calendar.groupBy("dateid", *calendar_cols).count()
    dated_headers = join_dimension(sales.headers, date_counts, "dateid")
    return dated_headers.groupBy("ordernumber", *group_cols).agg(
        F.sum("count").alias("weight")
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines by ``ordernumber`` into ``line_count``, ``amount`` and ``returned`` (the returns amount)."""
    return lines.groupBy("ordernumber").agg(
        count("*").alias("line_count"),
        F.sum("amount").alias("amount"),
        expr("sum(if(qty < 0, amount, 0))").alias("returned"),
    )


def _join_order_weights(sales: SalesTables, *group_cols: str) -> DataFrame:
    return order_weights(sales, *group_cols).join(
        order_totals(sales.lines), "ordernumber"
    )


def _apply_weight(value_col: str) -> Column:
    return col(value_col) * col("weight")


@job
def sales_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's line count, distinct order count and exact sales total, net of returns."""
    return (
        _join_order_weights(read_sales(spark, data_dir), "theyear")
        .groupBy("theyear")
        .agg(
            F.sum(_apply_weight("line_count")).alias("line_count"),
            count("*").alias("order_count"),
            F.sum(_apply_weight("amount")).cast(MONEY_TOTAL_TYPE).alias("total_amount"),
        )
    )


@job
def sales_yearly_largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's largest order by amount, including ties."""
    orders = _join_order_weights(read_sales(spark, data_dir), "theyear")
    amounts = orders.select(
        "theyear",
        "ordernumber",
        _apply_weight("amount").cast(MONEY_TOTAL_TYPE).alias("order_amount"),
    )
    return max_rows_per_group(amounts, ["theyear"], "order_amount")


@job
def sales_yearly_best_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's best-selling item by quantity net of returns, including ties."""
    sales = read_sales(spark, data_dir)
    yearly_weights = materialize(order_weights(sales, "theyear"), "order-years")
    weighted_lines = join_dimension(
        sales.lines.select("ordernumber", "itemid", "qty"),
        yearly_weights,
        "ordernumber",
    )
    item_totals = weighted_lines.groupBy("theyear", "itemid").agg(
        F.sum(_apply_weight("qty")).alias("total_qty")
    )
    return max_rows_per_group(item_totals, ["theyear"], "total_qty")


@job
def sales_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, sales and returns by store, year and quarter, with subtotals and a grand total."""
    rollup_cols = ("locationid", "theyear", "quarter")
    return (
        _join_order_weights(read_sales(spark, data_dir), *rollup_cols)
        .rollup(*rollup_cols)
        .agg(
            countDistinct("ordernumber").alias("order_count"),
            F.sum(_apply_weight("amount")).cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            F.sum(_apply_weight("returned"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("returned_amount"),
        )
    )


@job
def sales_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each order's items in line order, with separate rows for purchases and returns."""
    sorted_lines = sort_array(collect_list(struct("rownum", "line_id", "itemid")))
    return (
        LINES.read(spark, data_dir)
        .groupBy("ordernumber", (col("qty") < 0).alias("is_return"))
        .agg(
            sorted_lines.itemid.alias("itemids"),
            F.sum("qty").alias("total_qty"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
        )
    )
