"""How likely each customer is to buy soon, learned from earlier stretches of their own order history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.scalars import as_of_literal, days_before

FEATURES = ["orders", "recent", "latest", "tenure", "spend", "rhythm"]
#: Stands for the days since an order that never was.
NEVER = 1000.0


def history(customers: DataFrame, orders: DataFrame, until: Column, recent_days: int) -> DataFrame:
    """Every customer with features of their completed orders before ``until``.

    Counts, amounts and days enter by their logarithm, so that an account with very many orders is no outlier.
    """
    age = (F.unix_micros(until) - F.unix_micros("ordered_at")) / 86_400e6
    before = orders.where(F.col("ordered_at") < until).groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(age <= recent_days).alias("recent"),
        F.min(age).alias("latest"),
        F.max(age).alias("tenure"),
        F.sum("amount").cast("double").alias("spend"),
    )
    rows = customers.select(F.col("id").alias("customer_id")).join(before, "customer_id", "left")
    rows = rows.fillna(0, ["orders", "recent", "spend"]).fillna(NEVER, ["latest", "tenure"])
    logs = {name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in FEATURES[:-1]}
    return rows.withColumns(logs).withColumn("rhythm", F.col("latest") * F.col("orders"))


def purchase_propensity(customers: DataFrame, orders: DataFrame, cutoff: str, days: int = 90, windows: Sequence[int] = (1, 2)) -> DataFrame:
    """``score``: each customer's chance of a completed order in the ``days`` days from ``cutoff`` on.

    The model learns who bought in earlier stretches of as many days, each from the orders before it: the
    last one before the cutoff, and as many more as ``windows`` names. No order from the cutoff on is used.
    One made-up buyer and one who did not buy keep it defined where history has only one kind, or none.
    """
    orders = orders.where("status = 'completed' AND customer_id IS NOT NULL").where(F.col("ordered_at") < as_of_literal(cutoff))
    examples = []
    for window in windows:
        start, end = days_before(cutoff, days * window), days_before(cutoff, days * (window - 1))
        buyers = orders.where((F.col("ordered_at") >= start) & (F.col("ordered_at") < end)).select("customer_id").distinct()
        known = history(customers.where(F.col("created_at") < start), orders, start, days)
        examples.append(known.join(buyers.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(0.0, "label").select("label", *FEATURES))
    prior = customers.sparkSession.range(2).select(F.col("id").cast("double").alias("label"), *[F.lit(0.0).alias(name) for name in FEATURES])
    for more in examples:
        prior = prior.unionByName(more)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(vectors.transform(prior))
    scored = model.transform(vectors.transform(history(customers, orders, as_of_literal(cutoff), days)))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("score"))
