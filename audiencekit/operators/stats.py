"""Per-customer order metrics over completed orders.

The metrics are computed in two aggregation steps: first per (customer, order id), which
collapses repeated extract rows and spreads a customer with very many orders over the
whole cluster, then per customer on already-reduced rows. A customer holding a large share
of all orders therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01T00:00:00Z"
METRIC_COLUMNS = ["total_orders", "total_spend", "avg_order_value", "first_order_date", "last_order_date"]


def completed_order_metrics(raw_orders: DataFrame) -> DataFrame:
    """(customer_id, total_orders, total_spend, first_order_date, last_order_date) over
    completed orders, each order id once; only customers with at least one such order."""
    completed = raw_orders.where((F.col("status") == "completed") & F.col("customer_id").isNotNull())
    per_order = completed.groupBy("customer_id", "id").agg(
        F.any_value("amount").alias("amount"), F.any_value("ordered_at").alias("ordered_at")
    )
    return per_order.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("amount").cast("decimal(20,2)").alias("total_spend"),
        F.min("ordered_at").alias("first_order_date"),
        F.max("ordered_at").alias("last_order_date"),
    )


def mean_order_value(total_spend, total_orders):
    """Exact mean rounded half up to 6 decimals; 0 without orders."""
    return F.when(
        total_orders > 0, (total_spend / total_orders.cast("decimal(20,0)")).cast("decimal(14,6)")
    ).otherwise(F.lit(0).cast("decimal(14,6)"))


def with_segment_metrics(customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Customers with the five metrics as segment rules see them.

    Customers without completed orders get 0, 0, 0 and 1970-01-01 for both dates, so they
    count as lapsed. Orders of unknown customers drop out in the join.
    """
    metrics = completed_order_metrics(raw_orders)
    joined = customers.join(metrics, customers["id"] == metrics["customer_id"], "left").drop("customer_id")
    epoch = F.lit(EPOCH).cast("timestamp")
    orders = F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint"))
    spend = F.coalesce(F.col("total_spend"), F.lit(0).cast("decimal(20,2)"))
    return joined.select(
        *[customers[c] for c in customers.columns],
        orders.alias("total_orders"),
        spend.alias("total_spend"),
        mean_order_value(spend, orders).alias("avg_order_value"),
        F.coalesce(F.col("first_order_date"), epoch).alias("first_order_date"),
        F.coalesce(F.col("last_order_date"), epoch).alias("last_order_date"),
    )


def customer_stats(customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """One row per customer: the five metrics keyed by customer_id."""
    return with_segment_metrics(customers.select("id"), raw_orders).withColumnRenamed("id", "customer_id")


def customer_profiles(customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Every customer with completed-order count and spend (0 if none) and last order date
    (NULL if none, unlike segment rules)."""
    metrics = completed_order_metrics(raw_orders).select(
        "customer_id", "total_orders", "total_spend", "last_order_date"
    )
    joined = customers.join(metrics, customers["id"] == metrics["customer_id"], "left")
    return joined.select(
        *[customers[c] for c in customers.columns],
        F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce(F.col("total_spend"), F.lit(0).cast("decimal(20,2)")).alias("total_spend"),
        F.col("last_order_date"),
    )
