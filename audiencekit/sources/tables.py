"""Typed reads of the CRM tables from a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.sources import schemas


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one CRM table with its declared schema.

    The declared schema goes to the Parquet reader, so only the columns a job uses are read
    and its filters are pushed into the scan.
    """
    schema = schemas.TABLES[table]
    return spark.read.schema(schema).parquet(table_path(location, table))


def table_scan(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Typed read of one table; ``shop_orders`` comes back with repeated rows collapsed."""
    df = read_table(spark, location, table)
    return orders_scan(df) if table == "shop_orders" else df


class Tables:
    """Lazy accessors for the tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name == "orders":
            return orders_scan(read_table(self.spark, self.location, "shop_orders"))
        if name in schemas.TABLES:
            return read_table(self.spark, self.location, name)
        raise AttributeError(name)


def orders_scan(raw_orders: DataFrame) -> DataFrame:
    """Orders with repeated extract rows collapsed: one row per order id, values untouched.

    Rows sharing an id are identical copies, so any one may stand for the order. Grouping
    on the id lets Spark drop copies map-side before the shuffle.
    """
    cols = [c for c in raw_orders.columns if c != "id"]
    return raw_orders.groupBy("id").agg(*[F.any_value(c).alias(c) for c in cols]).select(raw_orders.columns)


def values_frame(spark: SparkSession, column: str, values) -> DataFrame:
    """A one-column frame of literal text values, built in the JVM (no Python workers)."""
    literals = [F.lit(v).cast("string") for v in values]
    if not literals:
        return spark.range(0).select(F.lit(None).cast("string").alias(column))
    return spark.range(1).select(F.explode(F.array(*literals)).alias(column))


def having(df: DataFrame, column: str, ids: Sequence[str] | None) -> DataFrame:
    """The rows whose ``column`` is one of ``ids``, a filter that reaches the scan; all rows if it is None."""
    return df if ids is None else df.where(F.col(column).isin(list(ids)))


def rows_by_id(spark: SparkSession, location: str, table: str, ids: Sequence[str]) -> DataFrame:
    """The rows of a table (customers, segments, campaigns and so on) with the given ids; unknown ids have none."""
    return having(read_table(spark, location, table), "id", ids)
