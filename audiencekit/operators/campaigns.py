"""Campaign analytics: funnels, rates, completion, lists, timelines and references.

Message counts always come from one aggregate over communications grouped by campaign,
with a ``count_if`` per figure, so Spark combines counts map-side and a campaign holding
most messages costs no more than any other. Campaigns and segments are small dimension
tables; the planner broadcasts them when their measured size is under its threshold and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.sources.tables import values_frame
from audiencekit.functions.scalars import (
    DELIVERED_OR_LATER,
    OPENED_OR_LATER,
    contains_pattern,
    is_pending,
    message_preview,
    percent,
    percent_label,
    within_last_days,
)

FUNNEL_COLUMNS = ["total", "queued", "sent", "delivered", "failed", "opened", "clicked"]
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def _status_in(values) -> Column:
    return F.col("status").isin(list(values))


def funnel_aggregates() -> list[Column]:
    """The seven funnel counts; delivered and opened count later steps too."""
    return [
        F.count("*").alias("total"),
        F.count_if(F.col("status") == "queued").alias("queued"),
        F.count_if(F.col("status") == "sent").alias("sent"),
        F.count_if(_status_in(DELIVERED_OR_LATER)).alias("delivered"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(_status_in(OPENED_OR_LATER)).alias("opened"),
        F.count_if(F.col("status") == "clicked").alias("clicked"),
    ]


def campaign_funnel(messages: DataFrame) -> DataFrame:
    """Per campaign_id in communications: total and counts by current status."""
    return messages.groupBy("campaign_id").agg(*funnel_aggregates())


def with_rates(funnel: DataFrame) -> DataFrame:
    """Add delivery, open and click rates (percent, one decimal) to funnel counts."""
    return funnel.withColumns(
        {
            "delivery_rate": percent("delivered", "total"),
            "open_rate": percent("opened", "delivered"),
            "click_rate": percent("clicked", "opened"),
        }
    )


def campaign_rates(funnel: DataFrame) -> DataFrame:
    return with_rates(funnel).select("campaign_id", "delivery_rate", "open_rate", "click_rate")


def campaign_rate_labels(funnel: DataFrame) -> DataFrame:
    return funnel.select(
        "campaign_id",
        percent_label("delivered", "total").alias("delivery_rate"),
        percent_label("opened", "delivered").alias("open_rate"),
        percent_label("clicked", "opened").alias("click_rate"),
    )


def campaign_completion(campaigns: DataFrame, messages: DataFrame) -> DataFrame:
    """Per campaign with messages: message count, pending count and completion.

    Pending means any status other than delivered, failed, opened or clicked, but not NULL.
    """
    counts = messages.groupBy("campaign_id").agg(F.count("*").alias("messages"), F.count_if(is_pending("status")).alias("pending"))
    known = counts.join(campaigns.select(F.col("id").alias("campaign_id")), "campaign_id", "left_semi")
    return known.select("campaign_id", "messages", "pending", (F.col("pending") == 0).alias("completed"))


def mark_completed(campaigns: DataFrame, completion: DataFrame) -> DataFrame:
    """Campaigns with status set to 'completed' where ``completion`` says so."""
    done = completion.where("completed").select(F.col("campaign_id").alias("id"), F.lit(True).alias("_done"))
    joined = campaigns.join(done, "id", "left")
    return joined.select(
        *[
            F.when(F.col("_done"), F.lit("completed")).otherwise(F.col("status")).alias("status")
            if c == "status"
            else F.col(c)
            for c in campaigns.columns
        ]
    )


def campaign_activity(campaigns: DataFrame, as_of) -> DataFrame:
    """One row: all campaigns, completed ones, sending or sent ones created this week."""
    active = F.col("status").isin("sending", "sent") & within_last_days("created_at", as_of, 7)
    return campaigns.agg(
        F.count("*").alias("total_campaigns"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count_if(active).alias("active_this_week"),
    )


def message_totals(messages: DataFrame, as_of) -> DataFrame:
    """One row of message headline counts and the settled delivery rate."""
    totals = messages.agg(
        F.count("*").alias("total_messages"),
        F.count_if(within_last_days("created_at", as_of, 7)).alias("messages_this_week"),
        F.count_if(_status_in(DELIVERED_OR_LATER)).alias("delivered"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(_status_in(OPENED_OR_LATER)).alias("opened"),
        F.count_if(F.col("status") == "clicked").alias("clicked"),
    )
    return totals.withColumn("avg_delivery_rate", percent(F.col("delivered"), F.col("delivered") + F.col("failed")))


def _message_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("campaign_id").agg(
        F.count("*").alias("total_sent"),
        F.count_if(_status_in(DELIVERED_OR_LATER)).alias("total_delivered"),
        F.count_if(F.col("status") == "failed").alias("total_failed"),
        F.count_if(_status_in(OPENED_OR_LATER)).alias("total_opened"),
        F.count_if(F.col("status") == "clicked").alias("total_clicked"),
    )


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def newest_first() -> list[Column]:
    """Sort order newest first, ties by id descending."""
    return [F.col("created_at").desc(), F.col("id").desc()]


def campaign_list(campaigns: DataFrame, segments: DataFrame, messages: DataFrame, status: str = "") -> DataFrame:
    """Campaigns (optionally of one status) newest first, with segment name and cached
    size and message totals (0 without messages)."""
    chosen = campaigns.where(F.col("status") == status) if status else campaigns
    numbered = chosen.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("bigint"))
    seg = segments.select(F.col("id").alias("segment_id"), F.col("name").alias("segment_name"), F.col("customer_count").alias("segment_size"))
    counts = _message_counts(messages).withColumnRenamed("campaign_id", "id")
    joined = numbered.join(seg, "segment_id", "left").join(counts, "id", "left")
    totals = ["total_sent", "total_delivered", "total_failed", "total_opened", "total_clicked"]
    return joined.select(
        "id", "position", "name", "status", "channel", "created_at", "segment_name", "segment_size", *[_zero(c) for c in totals]
    )


def campaign_timeline(events: DataFrame, messages: DataFrame, n: int = 50) -> DataFrame:
    """Each campaign's ``n`` newest logged events (occurred_at, then event id, descending).

    The rank filter over a per-campaign window becomes a partial top-k before the shuffle,
    so a campaign with most of the log still sends at most ``n`` rows per task.
    """
    owners = messages.select(F.col("id").alias("communication_id"), "campaign_id")
    logged = events.join(owners, "communication_id", "inner")
    w = Window.partitionBy("campaign_id").orderBy(F.col("occurred_at").desc(), F.col("id").desc())
    ranked = logged.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select(
        "campaign_id", F.col("position").cast("int"), F.col("id").alias("event_id"), "event_type", "occurred_at"
    )


def recent_campaigns(campaigns: DataFrame, segments: DataFrame, messages: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest campaigns with segment name, recipients, delivered and opened."""
    newest = campaigns.orderBy(*newest_first()).limit(n)
    numbered = newest.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))
    seg = segments.select(F.col("id").alias("segment_id"), F.col("name").alias("segment_name"))
    counts = messages.groupBy("campaign_id").agg(
        F.count("*").alias("recipients"),
        F.count_if(_status_in(DELIVERED_OR_LATER)).alias("delivered"),
        F.count_if(_status_in(OPENED_OR_LATER)).alias("opened"),
    ).withColumnRenamed("campaign_id", "id")
    # Only the n chosen campaigns' counts are needed: a semi join keeps the aggregate small.
    counts = counts.join(newest.select("id"), "id", "left_semi")
    joined = numbered.join(seg, "segment_id", "left").join(counts, "id", "left")
    return joined.select(
        "position", "id", "name", "channel", "status", "sent_at", "created_at", "segment_name",
        *[_zero(c) for c in ("recipients", "delivered", "opened")],
    )


def campaign_details(campaigns: DataFrame, segments: DataFrame, how: str = "left") -> DataFrame:
    """Campaigns with segment name and rules; ``how='inner'`` keeps only those with a segment."""
    seg = segments.select(F.col("id").alias("segment_id"), F.col("name").alias("segment_name"), F.col("rules").alias("segment_rules"))
    return campaigns.join(seg, "segment_id", how).select(*campaigns.columns, "segment_name", "segment_rules")


def campaign_drafts(drafts: DataFrame, segments: DataFrame) -> DataFrame:
    """Check draft definitions: required fields, an existing segment; echo the segment's
    stored size and a 200-character preview of the template."""
    seg = segments.select(F.col("id").alias("segment_id"), F.col("customer_count").alias("_size"), F.lit(True).alias("_known"))
    joined = drafts.join(seg, "segment_id", "left")

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    reason = (
        F.when(blank("name"), F.lit("missing_name"))
        .when(blank("segment_id"), F.lit("missing_segment"))
        .when(blank("message_template"), F.lit("missing_template"))
        .when(blank("channel"), F.lit("missing_channel"))
        .when(F.col("_known").isNull(), F.lit("unknown_segment"))
    )
    return joined.select(
        F.col("id").alias("campaign_id"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.lit("draft").alias("status"),
        F.when(reason.isNull(), F.col("_size")).alias("audience"),
        message_preview("message_template").alias("message_preview"),
    )


def resolve_references(campaigns: DataFrame, refs: list[str]) -> DataFrame:
    """Resolve free-text campaign references to ids in one scan of campaigns.

    A UUID-shaped reference passes through unchanged. Any other reference resolves to the
    campaign whose name contains it ignoring case with the latest created_at (ties by the
    larger id). Each reference becomes a match test in a single projection, so no join
    between references and campaigns is needed.
    """
    spark = campaigns.sparkSession
    refs_df = values_frame(spark, "ref", refs)
    text_refs = [r for r in refs if not re.match(UUID_PATTERN, r)]
    if text_refs:
        tests = [F.when(F.col("name").ilike(contains_pattern(r)), F.lit(r)) for r in text_refs]
        hits = campaigns.select("id", "created_at", F.explode(F.array_compact(F.array(*tests))).alias("ref"))
        best = hits.groupBy("ref").agg(F.max_by("id", F.struct("created_at", "id")).alias("match_id"))
    else:
        best = values_frame(spark, "ref", []).withColumn("match_id", F.lit(None).cast("string"))
    passthrough = F.col("ref").rlike(UUID_PATTERN)
    resolved = F.when(passthrough, F.col("ref")).otherwise(F.col("match_id"))
    return refs_df.join(best, "ref", "left").select("ref", resolved.alias("resolved_id"), resolved.isNotNull().alias("found"))


def double_sends(messages: DataFrame) -> DataFrame:
    """(campaign, customer) pairs with two or more messages, their ids and first send."""
    pairs = messages.groupBy("campaign_id", "customer_id").agg(
        F.count("*").alias("messages"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.min("created_at").alias("first_created"),
    )
    return pairs.where(F.col("messages") >= 2)


def campaign_report(campaigns: DataFrame, messages: DataFrame, events: DataFrame, n: int = 50) -> DataFrame:
    """Per campaign: funnel counts, three rates and the ``n`` newest logged events."""
    funnel = campaign_funnel(messages)
    timeline = campaign_timeline(events, messages, n).groupBy("campaign_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "event_type", "occurred_at"))).alias("t")
    )
    timeline = timeline.select(
        "campaign_id",
        F.transform("t", lambda x: F.struct(x["event_type"].alias("event_type"), x["occurred_at"].alias("occurred_at"))).alias("timeline"),
    )
    ids = campaigns.select(F.col("id").alias("campaign_id"))
    joined = ids.join(funnel, "campaign_id", "left").join(timeline, "campaign_id", "left")
    counts = joined.select("campaign_id", *[_zero(c) for c in FUNNEL_COLUMNS], "timeline")
    empty = F.array().cast("array<struct<event_type:string,occurred_at:timestamp>>")
    return with_rates(counts).select(
        "campaign_id", *FUNNEL_COLUMNS, "delivery_rate", "open_rate", "click_rate",
        F.coalesce("timeline", empty).alias("timeline"),
    )


def dashboard_overview(customers: DataFrame, campaigns: DataFrame, messages: DataFrame, segments: DataFrame, as_of, n: int = 5) -> DataFrame:
    """One row of headline figures plus the ``n`` newest campaigns as an array.

    Each source contributes one scalar subquery (a struct of its figures), so the row is
    assembled without joining the one-row aggregates.
    """
    people = customers.agg(F.count("*").alias("total_customers")).select(F.struct("*")).scalar()
    activity = campaign_activity(campaigns, as_of).select(F.struct("*")).scalar()
    totals = message_totals(messages, as_of).select(F.struct("*")).scalar()
    recent = recent_campaigns(campaigns, segments, messages, n)
    fields = ["id", "name", "channel", "status", "sent_at", "created_at", "segment_name", "recipients", "delivered", "opened"]
    listed = recent.agg(F.sort_array(F.collect_list(F.struct("position", *fields))).alias("r")).select(
        F.transform("r", lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    ).scalar()
    return customers.sparkSession.range(1).select(
        people["total_customers"].alias("total_customers"),
        activity["total_campaigns"].alias("total_campaigns"),
        activity["active_this_week"].alias("active_campaigns"),
        activity["completed"].alias("completed_campaigns"),
        totals["total_messages"].alias("total_messages"),
        totals["messages_this_week"].alias("messages_this_week"),
        totals["avg_delivery_rate"].alias("avg_delivery_rate"),
        listed.alias("recent_campaigns"),
    )


def channel_mismatch(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Per campaign: messages, and those sent on a channel other than the recipient's
    preferred one (a NULL preference or unknown recipient counts as no mismatch)."""
    prefs = customers.select(F.col("id").alias("customer_id"), "channel_preference")
    joined = messages.select("campaign_id", "customer_id", "channel").join(prefs, "customer_id", "left")
    differs = F.coalesce(F.col("channel") != F.col("channel_preference"), F.lit(False))
    return joined.groupBy("campaign_id").agg(
        F.count("*").alias("messages"), F.count_if(differs).alias("mismatched")
    )
