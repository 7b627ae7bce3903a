"""The sales fact table: order lines joined to their headers and the calendar dimension."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import job
from shoptrail.operators.joins import join_dimension
from shoptrail.sources.catalog import DEFAULT_DATABASE, replace_table
from shoptrail.sources.files import read_lines
from shoptrail.sources.sales_files import SALES_FILES, SalesTables, read_sales
from shoptrail.workspace import materialize

FACT_TABLE = "sales_fact"

_MONEY_TYPE = "decimal(14,2)"


def store_sales_facts(
    sales: SalesTables, catalog_database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Overwrite the ``sales_fact`` table, partitioned by year, and return it as read from the catalog.

    Lines without a matching header or calendar row are dropped, and duplicate join keys fan out the rows.
    """
    date_dim = sales.calendar.select("dateid", "theyear", "quarter", "month")
    orders = materialize(
        join_dimension(sales.headers.drop("line_id"), date_dim, "dateid"),
        "dated-orders",
    )
    facts = join_dimension(sales.lines, orders, "ordernumber").selectExpr(
        *(
            "theyear",
            "quarter",
            "month",
            "dateid",
            "locationid",
            "ordernumber",
            "rownum",
            "itemid",
            "qty",
        ),
        *(f"cast({name} AS {_MONEY_TYPE}) AS {name}" for name in ("price", "amount")),
    )
    return replace_table(facts, FACT_TABLE, catalog_database, by="theyear").select(
        facts.columns
    )


def load_sales_files(
    spark: SparkSession,
    headers_path: str,
    lines_path: str,
    calendar_path: str,
    catalog_database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Run ``store_sales_facts`` on the well-formed lines of three comma-separated text files or directories."""
    raw_dfs = (
        read_lines(spark, path) for path in (headers_path, lines_path, calendar_path)
    )
    return store_sales_facts(
        SalesTables(
            *(
                line_format.parse(lines)
                for line_format, lines in zip(SALES_FILES, raw_dfs)
            )
        ),
        catalog_database,
    )


@job
def sales_fact_load(
    spark: SparkSession, data_dir: str, *, catalog_database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Rebuild the sales fact table, partitioned by year."""
    return store_sales_facts(read_sales(spark, data_dir), catalog_database)
