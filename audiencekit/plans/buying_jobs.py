"""Jobs on buying behaviour: revenue of campaigns, buyer scores, retention and likely buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.operators import buying as B
from audiencekit.operators import propensity as P
from audiencekit.operators.discovery import discovered_groups
from audiencekit.sources.tables import Tables


def campaign_revenue(spark: SparkSession, location: str, days: int = 7) -> DataFrame:
    """Orders and revenue of each campaign, by the message that last reached the buyer in the week before."""
    t = Tables(spark, location)
    return B.campaign_revenue(t.communications, t.orders, days)


def campaign_lift(spark: SparkSession, location: str, days: int = 7) -> DataFrame:
    """How many more recipients bought because of each campaign, against those whose message failed."""
    t = Tables(spark, location)
    return B.campaign_lift(t.communications, t.shop_orders, days)


def segment_discovery(spark: SparkSession, location: str, as_of: str = "2027-01-01T00:00:00Z", output: str | None = None) -> DataFrame:
    """Five groups of buyers who behave alike; with ``output`` it writes ``buyer_groups``, each group's size and means."""
    t = Tables(spark, location)
    buyers = discovered_groups(t.customers, t.orders, as_of)
    if output:
        means = [F.avg(name).alias(f"mean_{name}") for name in ("recency_days", "orders", "spend")]
        buyers.groupBy("cluster").agg(F.count("*").alias("customers"), *means).write.mode("errorifexists").parquet(f"{output}/buyer_groups.parquet")
    return buyers


def rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Recency, frequency and spend of every buyer, scored from 1 to 5 against all other buyers."""
    t = Tables(spark, location)
    return B.rfm_scores(t.customers, t.orders)


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """How many customers order again in each month after their first order, by the month of that order."""
    t = Tables(spark, location)
    return B.cohort_retention(t.customers, t.orders)


def purchase_propensity(spark: SparkSession, location: str, cutoff: str = "2026-10-03T00:00:00Z", days: int = 90) -> DataFrame:
    """Each customer's chance of buying in the ``days`` days from ``cutoff`` on, from earlier orders alone."""
    t = Tables(spark, location)
    return P.purchase_propensity(t.customers, t.orders, cutoff, days)


def item_affinity(spark: SparkSession, location: str) -> DataFrame:
    """Products that are bought together, in sets of every size, to choose what to offer to a buyer."""
    return B.item_affinity(Tables(spark, location).orders)
