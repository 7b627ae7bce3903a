"""Sales file ingestion and data quality checks for records that the reports would drop or miscount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, lit, unix_date

from shoptrail.functions.calendar import calendar_columns
from shoptrail.functions.times import parse_unpadded_date
from shoptrail.jobs import job
from shoptrail.operators.expansion import expand_range
from shoptrail.operators.joins import join_dimension
from shoptrail.operators.sets import union_all
from shoptrail.plans.sales.reports import MONEY_TOTAL_TYPE, order_totals
from shoptrail.sources.files import write_files
from shoptrail.sources.sales_files import LINES, SALES_FILES, SalesTables, read_sales
from shoptrail.sources.tables import read_table
from shoptrail.workspace import unique_folder_path


@job
def sales_files_load(
    spark: SparkSession, data_dir: str, *, quarantine: str | None = None
) -> DataFrame:
    """Register the sales files as typed temp views, quarantine malformed lines, and return each line's load status.

    The views are named ``sales_headers``, ``sales_lines`` and ``sales_calendar``.
    """
    status_dfs = []
    for line_format in SALES_FILES:
        lines = read_table(spark, data_dir, line_format.file_name)
        line_format.parse(lines).createOrReplaceTempView(line_format.view_name)
        file_name = lit(line_format.file_name).alias("file_name")
        status_dfs.append(
            lines.select(file_name, "*", line_format.outcome().alias("outcome"))
        )
    all_lines = union_all(status_dfs)
    write_files(
        all_lines.filter("outcome != 'loaded'"),
        quarantine or unique_folder_path(spark, "sales-quarantine"),
    )
    return all_lines.drop("raw_line")


@job
def sales_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the order lines, reconciling each amount against quantity times price."""
    return LINES.read(spark, data_dir).selectExpr(
        "count(*) AS line_count",
        "coalesce(sum(qty), 0) AS total_qty",
        "cast(coalesce(sum(amount), 0) AS decimal(38,2)) AS stated_amount",
        "cast(coalesce(sum(qty * price), 0) AS decimal(38,2)) AS recomputed_amount",
        "count_if(amount != qty * price) AS mismatch_lines",
        "count_if(qty < 0) AS return_lines",
        "count_if(price = 0) AS free_lines",
    )


def find_order_issues(sales: SalesTables) -> DataFrame:
    """Return orders that don't have exactly one header, exactly one calendar match and at least one line."""
    date_counts = sales.calendar.groupBy("dateid").count()
    headers = (
        join_dimension(sales.headers, date_counts, "dateid", "left")
        .groupBy("ordernumber")
        .agg(count("*").alias("header_count"), F.sum("count").alias("calendar_matches"))
    )
    orders = headers.join(order_totals(sales.lines), "ordernumber", "full").fillna(0)
    issue = """CASE
        WHEN header_count = 0 THEN 'no_header'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN header_count > 1 THEN 'many_headers'
        WHEN calendar_matches = 0 THEN 'no_calendar_day'
        WHEN calendar_matches > 1 THEN 'many_calendar_days'
    END"""
    return orders.selectExpr(
        "ordernumber",
        f"{issue} AS issue",
        "header_count",
        "line_count",
        "calendar_matches",
        f"cast(amount AS {MONEY_TOTAL_TYPE}) AS line_amount",
    ).filter("issue IS NOT NULL")


@job
def sales_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the yearly reports drop or count more than once, with the reason."""
    return find_order_issues(read_sales(spark, data_dir))


def build_calendar(headers: DataFrame) -> DataFrame:
    """Generate a calendar row for every day from the earliest order date to the latest."""
    epoch_day = unix_date(parse_unpadded_date(col("dateid")))
    date_range = headers.agg(
        F.min(epoch_day).alias("earliest"), F.max(epoch_day).alias("latest")
    )
    days = expand_range(date_range, "earliest", "latest", "day_number")
    return days.select(calendar_columns(date_from_unix_date("day_number")))


@job
def sales_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the rows missing from the calendar file within the order date range."""
    sales = read_sales(spark, data_dir)
    return build_calendar(sales.headers).join(
        sales.calendar.select("dateid").distinct(), "dateid", "left_anti"
    )
