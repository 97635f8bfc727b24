"""What customers buy after a message, after their first order, and compared with other buyers."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.operators.as_of import with_latest
from audiencekit.operators.numbering import rows_below
from audiencekit.session import stored

MONEY = "decimal(20,2)"


def completed(orders: DataFrame) -> DataFrame:
    """Completed orders that name a customer; ``orders`` has each order once."""
    return orders.where("status = 'completed' AND customer_id IS NOT NULL")


def reached_at() -> Column:
    """When a message reached its customer: its earliest delivery, opening or click; NULL if it never did."""
    return F.least("delivered_at", "opened_at", "clicked_at")


def campaign_revenue(messages: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Per campaign: messages that ``reached`` their customer, and ``orders``, ``buyers`` and ``revenue`` credited to it.

    An order is credited to the message that reached its customer last, at or before the order and less
    than ``days`` days before it; of two at once, to the one with the larger id.
    """
    sent = messages.select("campaign_id", "customer_id", F.struct(reached_at().alias("at"), "id", "campaign_id").alias("state"))
    bought = completed(orders).select("customer_id", "amount", F.col("ordered_at").alias("at"))
    recent = F.col("state.at") > F.col("at") - F.make_dt_interval(F.lit(days))
    credited = with_latest(bought, sent.select("customer_id", "state"), "customer_id").where(recent)
    by_buyer = credited.groupBy(F.col("state.campaign_id").alias("campaign_id"), "customer_id")
    by_buyer = by_buyer.agg(F.count("*").alias("orders"), F.sum("amount").cast(MONEY).alias("revenue"))
    sales = by_buyer.groupBy("campaign_id").agg(
        F.sum("orders").alias("orders"), F.count("*").alias("buyers"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    campaigns = sent.groupBy("campaign_id").agg(F.count("state.at").alias("reached"))
    return campaigns.join(sales, "campaign_id", "left").fillna(0, ["orders", "buyers"]).select(
        "campaign_id", "reached", "orders", "buyers", F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue")
    )


def campaign_lift(messages: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Per campaign: how much more often recipients bought whom it ``reached`` than those whose message ``failed``.

    A recipient counts once, and is a buyer with a completed order in the ``days`` days from their first message
    on: the last order before the end of that time tells, however many they have. ``margin`` is half the 95
    percent interval of ``lift``; both are NULL where a campaign reached nobody or never failed.
    """
    recipients = messages.groupBy("campaign_id", "customer_id").agg(
        F.bool_or(reached_at().isNotNull()).alias("reached"),
        F.bool_or(F.col("status") == "failed").alias("failed"),
        F.min("created_at").alias("since"),
    )
    until = F.col("since") + F.make_dt_interval(F.lit(days)) - F.expr("INTERVAL '0.000001' SECOND")
    bought = completed(orders).select("customer_id", F.struct(F.col("ordered_at").alias("at")).alias("state"))
    latest = with_latest(recipients.withColumn("at", until), bought, "customer_id")
    buyer, failed = F.coalesce(F.col("state.at") >= F.col("since"), F.lit(False)), F.col("failed") & ~F.col("reached")
    counts = latest.groupBy("campaign_id").agg(
        F.count_if("reached").alias("reached"),
        F.count_if(F.col("reached") & buyer).alias("reached_buyers"),
        F.count_if(failed).alias("failed"),
        F.count_if(failed & buyer).alias("failed_buyers"),
    )
    p, q = F.try_divide("reached_buyers", "reached"), F.try_divide("failed_buyers", "failed")
    spread = F.try_divide(p * (1 - p), F.col("reached")) + F.try_divide(q * (1 - q), F.col("failed"))
    return counts.withColumns({"lift": p - q, "margin": 1.96 * F.sqrt(spread)})


def scores(buyers: DataFrame, measure: str, levels: int = 5) -> Column:
    """The score of each buyer's ``measure``: 1 + floor(levels * buyers with a lower one / all buyers).

    Only the lowest value of each score is looked up; these few values decide all scores without a join.
    """
    lower = rows_below(buyers, measure).withColumn("all", buyers.select(F.count("*")).scalar())
    lower = lower.withColumn("score", F.expr(f"int({levels} * below div all) + 1"))
    steps = [F.min(F.when(F.col("score") >= level, F.col(measure))).alias(f"from{level}") for level in range(2, levels + 1)]
    starts = lower.agg(F.struct(*steps)).scalar()
    reached = [F.coalesce(F.col(measure) >= starts[f"from{level}"], F.lit(False)).cast("int") for level in range(2, levels + 1)]
    return sum(reached, F.lit(1))


def rfm_scores(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for each buyer's latest order, number of orders and spend, against all other buyers."""
    buyers = completed(orders).groupBy("customer_id").agg(
        F.max("ordered_at").alias("latest"), F.count("*").alias("orders"), F.sum("amount").cast(MONEY).alias("spend")
    )
    buyers = stored(buyers.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"), "buyers")
    measures = {"recency": "latest", "frequency": "orders", "monetary": "spend"}
    return buyers.select("customer_id", *[scores(buyers, measure).alias(name) for name, measure in measures.items()])


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of the first order and months since: how many of those customers ordered again, and for how much.

    Orders shrink to one row for each customer and month before a customer's months are compared.
    """
    month = F.trunc(F.col("ordered_at").cast("date"), "month")
    months = completed(orders).groupBy("customer_id", month.alias("month")).agg(F.sum("amount").alias("revenue"))
    months = months.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cells = months.withColumn("cohort_month", first).groupBy("cohort_month", since)
    cells = cells.agg(F.count("*").alias("customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))  # all of them ordered in month 0
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers", "revenue", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def item_affinity(orders: DataFrame, min_orders: int = 2, per_orders: int = 10_000) -> DataFrame:
    """Products bought together: for buyers of all ``products``, how often they buy ``also`` one more.

    A basket is a completed order with named items, each name counted once. Sets of every size are listed
    that ``min_orders`` baskets hold, and at least one in ``per_orders`` of all. ``lift`` compares the
    ``confidence`` with the share of all baskets that hold the further product.
    """
    names = F.array_distinct(F.filter(F.col("items.name"), lambda name: name != ""))
    baskets = stored(orders.where("status = 'completed'").select(names.alias("items")).where("size(items) > 0"), "baskets")
    total = baskets.count()
    least = max(min_orders, -(-total // per_orders))
    # Half an order less keeps the share from being rounded beyond the smallest count.
    model = FPGrowth(minSupport=min((least - 0.5) / max(total, 1), 1.0), minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.sort_array("antecedent").alias("products"),
        F.col("consequent")[0].alias("also"),
        F.round(F.col("support") * total).cast("long").alias("orders"),
        "confidence",
        "lift",
    )
