"""Schemas and parsing for the comma-separated sales files: order headers, order lines and the calendar."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, split, when

from shoptrail.functions.text import is_empty
from shoptrail.sources.tables import read_table


class FieldType(NamedTuple):
    pattern: str
    data_type: str


TEXT = FieldType(r"[^,]*+", "string")
INT = FieldType(r" *+-?\d{1,9} *+", "int")
MONEY = FieldType(r" *+-?\d{1,12}(?:\.\d\d?)? *+", "decimal(18,2)")


@dataclass(frozen=True)
class LineFormat:
    """The schema of a delimited file whose ``raw_line`` values are split on every comma."""

    file_name: str
    view_name: str
    fields: Mapping[str, FieldType]

    def is_well_formed(self) -> Column:
        line_pattern = ",".join(
            field_type.pattern for field_type in self.fields.values()
        )
        return col("raw_line").rlike(rf"^{line_pattern}\z")

    def outcome(self) -> Column:
        """Return the parse status: 'loaded', or the rejection reason 'empty', 'field_count' or 'bad_number'."""
        line = col("raw_line")
        return (
            when(is_empty(line), "empty")
            .when(self.is_well_formed(), "loaded")
            .when(size(split(line, ",")) != len(self.fields), "field_count")
            .otherwise("bad_number")
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Drop malformed lines and replace ``raw_line`` with typed columns."""
        split_lines = lines.filter(self.is_well_formed()).withColumn(
            "fields", split("raw_line", ",")
        )
        cast_exprs = [
            f"try_cast(get(fields, {index}) AS {field_type.data_type}) AS `{name}`"
            for index, (name, field_type) in enumerate(self.fields.items())
        ]
        return split_lines.selectExpr("* EXCEPT (raw_line, fields)", *cast_exprs)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.parse(read_table(spark, data_dir, self.file_name))


HEADERS = LineFormat(
    "tb_stock",
    "sales_headers",
    {"ordernumber": TEXT, "locationid": TEXT, "dateid": TEXT},
)
LINES = LineFormat(
    "tb_stock_detail",
    "sales_lines",
    {
        "ordernumber": TEXT,
        "rownum": INT,
        "itemid": TEXT,
        "qty": INT,
        "price": MONEY,
        "amount": MONEY,
    },
)
CALENDAR = LineFormat(
    "tb_date",
    "sales_calendar",
    {
        "dateid": TEXT,
        "years": INT,
        "theyear": INT,
        "month": INT,
        "day": INT,
        "weekday": INT,
        "week": INT,
        "quarter": INT,
        "period": INT,
        "halfmonth": INT,
    },
)
SALES_FILES = (HEADERS, LINES, CALENDAR)


class SalesTables(NamedTuple):
    """Parsed DataFrames for the three sales files."""

    headers: DataFrame
    lines: DataFrame
    calendar: DataFrame


def read_sales(spark: SparkSession, data_dir: str) -> SalesTables:
    return SalesTables(
        *(line_format.read(spark, data_dir) for line_format in SALES_FILES)
    )
