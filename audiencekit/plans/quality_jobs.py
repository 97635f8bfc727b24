"""Data-quality and retention jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.operators import quality as Q
from audiencekit.sources.tables import Tables

CHECKED_TABLES = ["customers", "shop_orders", "segments", "campaigns", "communications", "communication_events"]
CASCADE_TABLES = ["customers", "shop_orders", "campaigns", "communications", "communication_events"]


def constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    """Every breach of the CRM schema's keys, unique rules, NOT NULL columns, length
    limits and foreign keys."""
    t = Tables(spark, location)
    return Q.constraint_violations({name: getattr(t, name) for name in CHECKED_TABLES})


def cascade_delete(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Delete churned customers and completed campaigns with their orders, messages and
    logged events; report removed and remaining rows per table. With ``output`` each table
    is written without its removed rows."""
    t = Tables(spark, location)
    plan = Q.cascade_plan({name: getattr(t, name) for name in CASCADE_TABLES})
    if output:
        for name, df in plan.items():
            df.where(~F.col("_removed")).drop("_removed").write.mode("errorifexists").parquet(f"{output}/{name}.parquet")
    return Q.cascade_report(plan)
