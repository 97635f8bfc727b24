"""Segment jobs: metrics, single-rule audiences, saved-segment evaluation and upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.operators import rules as R
from audiencekit.operators import segments as seg
from audiencekit.operators import stats
from audiencekit.sources.tables import Tables, values_frame

AS_OF = "2027-01-01T00:00:00Z"


def customer_stats(spark: SparkSession, location: str) -> DataFrame:
    """Per-customer completed-order metrics as segment rules see them."""
    t = Tables(spark, location)
    return stats.customer_stats(t.customers, t.shop_orders)


def _rule_job(spark, location, field, op, value, columns, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, location)
    rules = {"operator": "AND", "conditions": [{"field": field, "op": op, "value": value}]}
    ruleset = R.parse_rules(rules)
    orders = t.shop_orders if ruleset.needs_metrics else None
    return seg.segment_members(t.customers, orders, ruleset, as_of, with_stats=ruleset.needs_metrics).select(*columns)


def city_eq(spark: SparkSession, location: str, value: str = "Velmora") -> DataFrame:
    """Customers whose city equals ``value`` exactly."""
    return _rule_job(spark, location, "city", "eq", value, ["id", "city"])


def city_in(spark: SparkSession, location: str, values=("Velmora", "São Verano", "Lumeria")) -> DataFrame:
    """Customers whose city is one of ``values``; an empty list is an invalid rule."""
    return _rule_job(spark, location, "city", "in", list(values), ["id", "city"])


def channel_eq(spark: SparkSession, location: str, value: str = "sms") -> DataFrame:
    """Customers whose preferred channel equals ``value`` exactly (NULL is not 'email')."""
    return _rule_job(spark, location, "channel_preference", "eq", value, ["id", "channel_preference"])


def tag_contains(spark: SparkSession, location: str, value: str = "vip") -> DataFrame:
    """Customers whose tags hold ``value`` exactly."""
    return _rule_job(spark, location, "tags", "contains", value, ["id", "tags"])


def tag_not_contains(spark: SparkSession, location: str, value: str = "vip") -> DataFrame:
    """Customers with non-NULL tags lacking ``value``."""
    return _rule_job(spark, location, "tags", "not_contains", value, ["id", "tags"])


def last_order_date_cmp(spark: SparkSession, location: str, op: str = "lt", value: str = "90_days_ago", as_of: str = AS_OF) -> DataFrame:
    """Customers by recency of their latest completed order (1970-01-01 when none)."""
    return _rule_job(spark, location, "last_order_date", op, value, ["id", "last_order_date"], as_of)


def first_order_date_cmp(spark: SparkSession, location: str, op: str = "gte", value: str = "2026-01-01T00:00:00Z", as_of: str = AS_OF) -> DataFrame:
    """Customers by the date of their first completed order."""
    return _rule_job(spark, location, "first_order_date", op, value, ["id", "first_order_date"], as_of)


def total_orders_cmp(spark: SparkSession, location: str, op: str = "gte", value="3") -> DataFrame:
    """Customers by number of completed orders."""
    return _rule_job(spark, location, "total_orders", op, value, ["id", "total_orders"])


def total_spend_cmp(spark: SparkSession, location: str, op: str = "gte", value=20000) -> DataFrame:
    """Customers by lifetime spend on completed orders."""
    return _rule_job(spark, location, "total_spend", op, value, ["id", "total_spend"])


def avg_order_value_cmp(spark: SparkSession, location: str, op: str = "gt", value=2500) -> DataFrame:
    """Customers by exact mean completed-order value."""
    return _rule_job(spark, location, "avg_order_value", op, value, ["id", "total_orders", "total_spend"])


MEMBERS_RULES = {
    "operator": "OR",
    "conditions": [
        {"field": "city", "op": "in", "value": ["Velmora", "São Verano"]},
        {"field": "avg_order_value", "op": "gt", "value": 2500},
        {"field": "tags", "op": "not_contains", "value": "vip"},
    ],
}
IDS_RULES = {
    "operator": "OR",
    "conditions": [
        {"field": "last_order_date", "op": "gt", "value": "7_days_ago"},
        {"field": "tags", "op": "contains", "value": "new"},
    ],
}


def segment_members(spark: SparkSession, location: str, rules=None, as_of: str = AS_OF) -> DataFrame:
    """Customers matching a rule set, with profile columns and all five metrics."""
    t = Tables(spark, location)
    return seg.segment_members(t.customers, t.shop_orders, rules or MEMBERS_RULES, as_of)


def segment_ids(spark: SparkSession, location: str, rules=None, as_of: str = AS_OF) -> DataFrame:
    """Ids of customers matching a rule set."""
    t = Tables(spark, location)
    return seg.segment_ids(t.customers, t.shop_orders, rules or IDS_RULES, as_of)


def segment_drift(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """Per valid saved segment: the cached customer_count, the fresh count and their
    difference (fresh minus stored), to flag stale cached sizes."""
    t = Tables(spark, location)
    fresh = seg.segment_counts(t.segments, t.customers, t.shop_orders, as_of)
    stored = t.segments.select(F.col("id").alias("segment_id"), F.col("customer_count").alias("stored_count"))
    return fresh.join(stored, "segment_id").select(
        "segment_id",
        "stored_count",
        F.col("customer_count").alias("fresh_count"),
        (F.col("customer_count") - F.col("stored_count")).alias("difference"),
    )


def segment_changes(spark: SparkSession, location: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Who entered or left each valid saved segment in the ``days`` days before ``as_of``."""
    t = Tables(spark, location)
    now = dt.datetime.fromisoformat(as_of)
    return seg.segment_changes(t.segments, t.customers, t.shop_orders, now, now - dt.timedelta(days=days))


def segment_rule_check(spark: SparkSession, location: str) -> DataFrame:
    """Validity and reason for every saved segment's rules."""
    return R.rule_check(Tables(spark, location).segments)


def segment_preview(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """Exact size and first five members by name of every valid saved segment."""
    t = Tables(spark, location)
    return seg.segment_preview(t.segments, t.customers, t.shop_orders, as_of)


def segment_counts(spark: SparkSession, location: str, as_of: str = AS_OF, output: str | None = None) -> DataFrame:
    """Fresh audience size of every valid saved segment; with ``output``, writes the
    segments table with the refreshed ``customer_count``."""
    t = Tables(spark, location)
    counts = seg.segment_counts(t.segments, t.customers, t.shop_orders, as_of)
    if output:
        write_segment_sizes(t.segments, counts, f"{output}/segments.parquet")
    return counts


def write_segment_sizes(segments: DataFrame, counts: DataFrame, path: str) -> None:
    """Write ``segments`` with ``customer_count`` replaced where ``counts`` has a value."""
    fresh = counts.select(F.col("segment_id").alias("id"), F.col("customer_count").alias("fresh"))
    updated = segments.join(fresh, "id", "left").select(
        *[
            F.coalesce(F.col("fresh").cast("int"), F.col("customer_count")).alias("customer_count")
            if c == "customer_count"
            else F.col(c)
            for c in segments.columns
        ]
    )
    updated.write.mode("errorifexists").parquet(path)


def segment_membership(spark: SparkSession, location: str, as_of: str = AS_OF, output: str | None = None) -> DataFrame:
    """The hourly membership batch: (segment_id, customer_id) for every valid segment.

    With ``output`` it writes ``segment_membership.parquet`` (partitioned by nothing, sorted
    within files by segment), the segments table with each valid segment's
    ``customer_count`` set to its member count, and ``segment_rule_errors.parquet`` listing
    segments with invalid rules and why. The membership is written once and read back for
    the counts, so customers and orders are evaluated a single time.
    """
    t = Tables(spark, location)
    members = seg.segment_membership(t.segments, t.customers, t.shop_orders, as_of)
    if not output:
        return members
    path = f"{output}/segment_membership.parquet"
    members.sortWithinPartitions("segment_id").write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    sizes = written.groupBy("segment_id").agg(F.count("*").alias("customer_count"))
    valid = seg.valid_segments(t.segments).select(F.col("id").alias("segment_id"))
    counts = valid.join(sizes, "segment_id", "left").select(
        "segment_id", F.coalesce("customer_count", F.lit(0).cast("bigint")).alias("customer_count")
    )
    write_segment_sizes(t.segments, counts, f"{output}/segments.parquet")
    R.rule_check(t.segments).where(~F.col("valid")).write.mode("errorifexists").parquet(
        f"{output}/segment_rule_errors.parquet"
    )
    return written


def segment_save(spark: SparkSession, location: str, as_of: str = AS_OF, output: str | None = None) -> DataFrame:
    """Save every segments row again as a definition: refuse a missing name or invalid
    rules, store the current audience size of the rest.

    Output columns: segment_id, saved, reason (NULL if saved), customer_count (NULL if refused).
    With ``output`` the saved definitions are written with rules and fresh customer_count.
    """
    t = Tables(spark, location)
    definitions = t.segments
    checked = R.rule_check(definitions)
    counts = seg.segment_counts(definitions, t.customers, t.shop_orders, as_of)
    name_missing = F.col("name").isNull() | (F.col("name") == "")
    reason = F.when(name_missing, F.lit("missing_name")).otherwise(F.col("reason"))
    result = (
        definitions.select(F.col("id").alias("segment_id"), "name")
        .join(checked, "segment_id", "left")
        .join(counts, "segment_id", "left")
        .select(
            "segment_id",
            reason.isNull().alias("saved"),
            reason.alias("reason"),
            F.when(reason.isNull(), F.col("customer_count")).alias("customer_count"),
        )
    )
    if output:
        saved = result.where("saved").select(F.col("segment_id").alias("id"), "customer_count")
        stored = definitions.drop("customer_count").join(saved, "id", "inner").select(
            *[F.col(c).cast("int").alias(c) if c == "customer_count" else F.col(c) for c in definitions.columns]
        )
        stored.write.mode("errorifexists").parquet(f"{output}/segments.parquet")
    return result


def segment_delete(
    spark: SparkSession,
    location: str,
    name_prefix: str = "Auto segment",
    extra_ids=("no-such-id",),
    output: str | None = None,
) -> DataFrame:
    """Delete segments in bulk: those whose name starts with ``name_prefix`` plus
    ``extra_ids``. A segment any campaign references is refused ('in_use'); an unknown id
    is 'not_found' and changes nothing. With ``output`` writes segments without the
    deleted rows."""
    t = Tables(spark, location)
    by_name = t.segments.where(F.col("name").startswith(name_prefix)).select(F.col("id").alias("segment_id"))
    extra = values_frame(spark, "segment_id", extra_ids)
    requested = by_name.unionByName(extra).distinct()
    outcomes = seg.segment_delete_outcomes(t.segments, t.campaigns, requested)
    if output:
        deleted = outcomes.where(F.col("outcome") == "deleted").select(F.col("segment_id").alias("id"))
        t.segments.join(deleted, "id", "left_anti").write.mode("errorifexists").parquet(f"{output}/segments.parquet")
    return outcomes


def segment_list(spark: SparkSession, location: str) -> DataFrame:
    """Saved segments newest first, numbered from 1 (ties by id descending).

    The segments table holds saved definitions, a small dimension, so a single ordered
    window over it is cheap.
    """
    segments = Tables(spark, location).segments
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").desc())
    return segments.select(F.row_number().over(w).cast("bigint").alias("position"), *segments.columns)
