"""How long messages take from one delivery step to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.operators.numbering import HOT_GROUP_ROWS, number_within


def _percentile(step: str, share: float) -> Column:
    """Seconds at ``share`` of a step's times in ascending order, between two neighbours linearly."""
    spot = F.lit(share) * (F.col(f"{step}_messages") - 1) + 1

    def micros(place: Column) -> Column:
        return F.max(F.when((F.col("step") == step) & (F.col("place") == place), F.col("micros")))

    low = micros(F.floor(spot))
    return (low + (micros(F.ceil(spot)) - low) * (spot - F.floor(spot))) / 1e6


def delivery_latency(messages: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Per campaign: exact median and 90th percentile of the seconds from sending to delivery and
    from delivery to opening, over the messages that have both times.

    Times are numbered in order, a campaign with more than ``hot_rows`` of them over many tasks, so
    that no task or aggregate holds all times of a large campaign.
    """
    took = {"delivery": ("sent_at", "delivered_at"), "opening": ("delivered_at", "opened_at")}
    timed = messages.select(
        "campaign_id", *[(F.unix_micros(end) - F.unix_micros(start)).alias(step) for step, (start, end) in took.items()]
    )
    sizes = timed.groupBy("campaign_id").agg(*[F.count(step).alias(f"{step}_messages") for step in took])
    steps = timed.unpivot("campaign_id", list(took), "step", "micros").where("micros IS NOT NULL")
    places = number_within(steps, ["campaign_id", "step"], [F.col("micros")], "place", hot_rows)
    places = places.withColumnRenamed("campaign_id", "of")
    found = places.join(sizes, F.col("of").eqNullSafe(F.col("campaign_id"))).groupBy("of", *[f"{s}_messages" for s in took])
    figures = {f"{step}_{name}": _percentile(step, share) for step in took for name, share in (("median", 0.5), ("p90", 0.9))}
    found = found.agg(*[figure.alias(name) for name, figure in figures.items()]).select("of", *figures)
    return sizes.join(found, F.col("of").eqNullSafe(F.col("campaign_id")), "left").select(
        "campaign_id", *[c for s in took for c in (f"{s}_messages", f"{s}_median", f"{s}_p90")]
    )
