"""Declared schemas and readers of the input tables.

Tables are Parquet files named ``<table>.parquet`` in one folder. They are always read
with a declared schema, never inferred, so a drifting export fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketlens.session import new_output_dir

MONEY = T.DecimalType(18, 4)
FRACTION = T.DecimalType(4, 2)

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", FRACTION),
        T.StructField("profit", MONEY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LINE_REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("change", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", FRACTION),
        T.StructField("sales", MONEY),
        T.StructField("profit", MONEY),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
    ]
)

PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("list_price", MONEY),
        T.StructField("launched_on", T.DateType()),
    ]
)

GEO_AREAS_SCHEMA = T.StructType(
    [
        T.StructField("geo_id", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

RFM_CODE_SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("rfm_code", T.IntegerType()),
        T.StructField("rfm_segment", T.StringType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "line_revisions": LINE_REVISIONS_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
    "geo_areas": GEO_AREAS_SCHEMA,
    "rfm_code_segments": RFM_CODE_SEGMENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def read_line_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "line_revisions")


def distinct_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Order lines with re-delivered copies counted once.

    A re-delivered line is an exact copy (same ``row_id``, same values), so a full-row
    ``distinct`` over the projected columns (which must include ``row_id``) is the
    dedupe. Grouping on every projected column also keeps Catalyst from pruning the
    projection differently per branch, so a job that derives several aggregates from
    the same lines shuffles them once and reuses that exchange.
    """
    if columns is None:
        return raw.distinct()
    if "row_id" not in columns:
        columns = ["row_id", *columns]
    return raw.select(*columns).distinct()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder below the shared folder, and read back.

    For tables that several plans read: each then reads only its columns, and a lost executor
    re-reads the table rather than re-running its plan.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
