"""Campaign reporting jobs over a table location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from audiencekit.operators import campaigns as C
from audiencekit.operators import latency
from audiencekit.sources.tables import Tables, having

AS_OF = "2027-01-01T00:00:00Z"


def campaign_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Per campaign: message totals by current status, delivered and opened inclusive."""
    return C.campaign_funnel(Tables(spark, location).communications)


def campaign_rates(spark: SparkSession, location: str) -> DataFrame:
    """Per campaign: delivery, open and click rates in percent with one decimal."""
    return C.campaign_rates(C.campaign_funnel(Tables(spark, location).communications))


def campaign_rate_labels(spark: SparkSession, location: str) -> DataFrame:
    """Per campaign: the three rates as whole-percent labels."""
    return C.campaign_rate_labels(C.campaign_funnel(Tables(spark, location).communications))


def campaign_activity(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """Campaign headline counts."""
    return C.campaign_activity(Tables(spark, location).campaigns, as_of)


def message_totals(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """Message headline counts and the settled delivery rate."""
    return C.message_totals(Tables(spark, location).communications, as_of)


def campaign_completion(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Pending messages and completion per campaign; with ``output`` writes campaigns with
    completed ones marked."""
    t = Tables(spark, location)
    completion = C.campaign_completion(t.campaigns, t.communications)
    if output:
        C.mark_completed(t.campaigns, completion).write.mode("errorifexists").parquet(f"{output}/campaigns.parquet")
    return completion


def campaign_list(spark: SparkSession, location: str, status: str = "sent") -> DataFrame:
    """Campaigns of one status (all when empty), newest first, with segment and totals."""
    t = Tables(spark, location)
    return C.campaign_list(t.campaigns, t.segments, t.communications, status)


def campaign_timeline(spark: SparkSession, location: str, n: int = 50) -> DataFrame:
    """Each campaign's newest logged delivery events."""
    t = Tables(spark, location)
    return C.campaign_timeline(t.communication_events, t.communications, n)


def recent_campaigns(spark: SparkSession, location: str, n: int = 5) -> DataFrame:
    """The newest campaigns with segment name and engagement counts."""
    t = Tables(spark, location)
    return C.recent_campaigns(t.campaigns, t.segments, t.communications, n)


def campaign_details(spark: SparkSession, location: str) -> DataFrame:
    """Campaigns with their segment's name and rules."""
    t = Tables(spark, location)
    return C.campaign_details(t.campaigns, t.segments)


def campaign_drafts(spark: SparkSession, location: str) -> DataFrame:
    """Every draft campaign checked as a definition."""
    t = Tables(spark, location)
    return C.campaign_drafts(t.campaigns.where("status = 'draft'"), t.segments)


REFS = ("broadcast", "WINTER", "push", "Nothing Like This", "00000000-0000-4000-8000-00000000000A")


def resolve_references(spark: SparkSession, location: str, refs=REFS) -> DataFrame:
    """Free-text campaign references resolved to ids."""
    return C.resolve_references(Tables(spark, location).campaigns, list(refs))


def double_sends(spark: SparkSession, location: str) -> DataFrame:
    """Recipients with more than one message from the same campaign."""
    return C.double_sends(Tables(spark, location).communications)


def channel_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Per campaign: messages sent on a channel other than the recipient's preference."""
    t = Tables(spark, location)
    return C.channel_mismatch(t.communications, t.customers)


def campaign_report(spark: SparkSession, location: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Per campaign, or for those with the given ids: funnel, rates and the 50 newest logged events."""
    t = Tables(spark, location)
    messages = having(t.communications, "campaign_id", ids)
    return C.campaign_report(having(t.campaigns, "id", ids), messages, t.communication_events)


def dashboard_overview(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """Headline figures and the five newest campaigns."""
    t = Tables(spark, location)
    return C.dashboard_overview(t.customers, t.campaigns, t.communications, t.segments, as_of)


def delivery_latency(spark: SparkSession, location: str) -> DataFrame:
    """Per campaign: median and 90th percentile seconds to delivery and from there to opening."""
    return latency.delivery_latency(Tables(spark, location).communications)
