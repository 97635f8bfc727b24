"""When queued messages go out, so that nobody is written to too often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.scalars import as_of_literal
from audiencekit.operators.numbering import number_within


def send_plan(messages: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """``send_at`` for every queued message, ``hours`` apart for each customer and from their last contact.

    A message is a repeat, and gets NULL, if its campaign has reached out to the customer already or has an
    older message queued for them. The others go out in the order in which they were created: a message's
    place in that order gives its time, so no customer's messages have to be walked through one by one.
    """
    queued = F.col("status") == "queued"
    sent = ~F.col("status").isin("queued", "failed")
    contact = F.least("sent_at", "delivered_at", "opened_at", "clicked_at")
    pairs = messages.groupBy("campaign_id", "customer_id").agg(
        F.bool_or(sent).alias("sent"),
        F.min(F.when(queued, F.struct("created_at", "id"))).alias("first"),
        F.max(F.when(sent, contact)).alias("contact"),
    )
    due = pairs.where("first IS NOT NULL AND NOT sent").select("customer_id", "campaign_id", "first.created_at", "first.id")
    due = number_within(due, ["customer_id"], [F.col("created_at"), F.col("id")])
    contacts = pairs.groupBy("customer_id").agg(F.max("contact").alias("contact"))
    apart = lambda times: F.make_dt_interval(hours=(times * hours).cast("int"))
    start = F.greatest(as_of_literal(as_of), F.col("contact") + apart(F.lit(1)))
    times = due.join(contacts, "customer_id", "left").select("id", (start + apart(F.col("position") - 1)).alias("send_at"))
    return messages.where(queued).join(times, "id", "left").select(F.col("id").alias("communication_id"), "campaign_id", "customer_id", "send_at")
