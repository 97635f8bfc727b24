"""Groups of buyers who behave alike, found without rules, as a basis for new segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.scalars import as_of_literal
from audiencekit.operators.buying import MONEY, completed
from audiencekit.session import stored


def discovered_groups(customers: DataFrame, orders: DataFrame, as_of: str, groups: int = 5, starts: int = 6) -> DataFrame:
    """``customer_id``, ``cluster`` from 1 on, ``recency_days``, ``orders`` and ``spend`` of every buyer.

    Buyers are compared by days since their last order and the logarithms of orders and spend, each scaled to
    mean 0 and deviation 1. Of several runs from different starts, the tightest that fills most groups is taken.
    """
    age = (F.unix_micros(as_of_literal(as_of)) - F.unix_micros(F.max("ordered_at"))) / 86_400e6
    buyers = completed(orders).groupBy("customer_id").agg(
        age.alias("recency_days"), F.count("*").alias("orders"), F.sum("amount").cast(MONEY).alias("spend")
    )
    buyers = buyers.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    measures = {
        "recency": F.col("recency_days"),
        "frequency": F.log(F.col("orders")),
        "monetary": F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0))),
    }
    buyers = stored(buyers.withColumns(measures), "buyers")
    facts = buyers.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in measures for f in (F.avg, F.stddev_pop)]).first()
    if facts[0] is None:
        return buyers.select("customer_id", F.lit(1).alias("cluster"), "recency_days", "orders", "spend")
    scaled = {name: (F.col(name) - facts[f"avg_{name}"]) / (facts[f"stddev_pop_{name}"] or 1.0) for name in measures}
    vectors = VectorAssembler(inputCols=list(measures), outputCol="features").transform(buyers.withColumns(scaled))
    vectors = stored(vectors.drop(*measures), "buyer-vectors")
    models = [KMeans(k=groups, seed=seed, maxIter=200, tol=1e-4).fit(vectors) for seed in range(starts)]
    best = min(models, key=lambda model: (-sum(size > 0 for size in model.summary.clusterSizes), model.summary.trainingCost))
    return best.transform(vectors).select("customer_id", (F.col("prediction") + 1).alias("cluster"), "recency_days", "orders", "spend")
