"""The clean order lines as a table partitioned by order month.

Reports about a few years read the folders of their months only, and a month that got late
lines is replaced without touching the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.tables import ORDER_LINES_SCHEMA

MONTH = "order_month"
MONTH_FORMAT = "yyyy-MM"


def replace_months(lines: DataFrame, table: str) -> None:
    """Write ``lines``, which must be all lines of their order months, in place of what
    ``table`` has for these months. Other months stay as they are."""
    dated = lines.withColumn(MONTH, F.date_format("order_date", MONTH_FORMAT))
    # One task writes a month, or several if it is a large one.
    spread = dated.repartition(MONTH, F.pmod(F.xxhash64("row_id"), F.lit(4)))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(table)


def read_months(spark: SparkSession, table: str) -> DataFrame:
    """All lines of the table. Restrict them with ``in_dates`` to read only some months."""
    schema = T.StructType([*ORDER_LINES_SCHEMA, T.StructField("order_uid", T.StringType()), T.StructField(MONTH, T.StringType())])
    return spark.read.schema(schema).parquet(table)


def in_dates(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The lines ordered from ``first`` to ``last``. The range reaches the scan, and of a table
    partitioned by month only the months in the range are read."""
    inside = F.col("order_date").between(F.lit(first), F.lit(last))
    if MONTH in lines.columns:
        inside &= F.col(MONTH).between(F.lit(f"{first:%Y-%m}"), F.lit(f"{last:%Y-%m}"))
    return lines.where(inside)
