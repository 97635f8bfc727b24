"""Audience selection: one rule set, or every saved segment in one pass.

Rules compile to Column expressions (see :mod:`audiencekit.operators.rules`), so Catalyst
plans segment evaluation like any filter. Order metrics are only joined in when a rule
needs them. Saved segments are evaluated together: each customer row is tested against a
chunk of segments in one projection and exploded into (segment_id, customer_id) pairs, so
customers and orders are scanned once per chunk rather than once per segment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.scalars import as_of_literal
from audiencekit.operators import rules as R
from audiencekit.operators import stats
from audiencekit.session import cut_lineage
from audiencekit.sources.tables import values_frame

# Segments compiled into one projection; bounded so the generated code stays small.
SEGMENT_CHUNK = 64


def segment_members(customers: DataFrame, raw_orders: DataFrame | None, rules, as_of, with_stats: bool = True) -> DataFrame:
    """Customers matching ``rules`` with profile columns and (by default) all five metrics."""
    ruleset = rules if isinstance(rules, R.RuleSet) else R.parse_rules(rules)
    if with_stats or ruleset.needs_metrics:
        if raw_orders is None:
            raise ValueError("these rules need order history")
        base = stats.with_segment_metrics(customers, raw_orders)
    else:
        base = customers
    return base.where(R.rules_column(ruleset, as_of))


def segment_ids(customers: DataFrame, raw_orders: DataFrame | None, rules, as_of) -> DataFrame:
    """Ids of the matching customers only; order metrics are joined only when needed."""
    return segment_members(customers, raw_orders, rules, as_of, with_stats=False).select("id")


def valid_segments(segments: DataFrame) -> DataFrame:
    """Segments whose rules are valid (a filter, no join)."""
    valid, _ = R.check_columns()
    return segments.where(valid)


def iter_rule_chunks(segments: DataFrame, chunk: int = SEGMENT_CHUNK) -> Iterator[list[tuple[str, R.RuleSet]]]:
    """Valid segment definitions in chunks of about ``chunk``, fetched a bucket at a time.

    Only (id, rules) reach the driver, because the rules become part of the query plan.
    Segments are counted first and then fetched in hash buckets of about ``chunk`` rows, so
    no single fetch grows with the segments table. Validity is decided by
    :func:`rules.parse_rules`, which agrees with the Spark-side :func:`rules.rule_check`.
    """
    definitions = segments.select("id", "rules")
    total = definitions.count()
    if total == 0:
        return
    buckets = -(-total // chunk)
    batch: list[tuple[str, R.RuleSet]] = []
    for b in range(buckets):
        part = definitions if buckets == 1 else definitions.where(F.pmod(F.xxhash64("id"), F.lit(buckets)) == b)
        for row in sorted(part.collect(), key=lambda r: r["id"] or ""):
            try:
                batch.append((row["id"], R.parse_rules(row["rules"])))
            except R.RuleError:
                continue
            if len(batch) >= chunk:
                yield batch
                batch = []
    if batch:
        yield batch


def matching_segments(chunk: list[tuple[str, R.RuleSet]], as_of) -> Column:
    """Ids of the segments in ``chunk`` whose rules a customer with metrics matches."""
    return F.array_compact(F.array(*[F.when(R.rules_column(rs, as_of), F.lit(seg_id)) for seg_id, rs in chunk]))


def _membership_chunk(base: DataFrame, chunk: list[tuple[str, R.RuleSet]], as_of, keep: list[str]) -> DataFrame:
    return base.select(*keep, F.explode(matching_segments(chunk, as_of)).alias("segment_id"))


def segment_membership(
    segments: DataFrame,
    customers: DataFrame,
    raw_orders: DataFrame,
    as_of,
    keep: tuple[str, ...] = (),
    chunk: int = SEGMENT_CHUNK,
    chunks: list[list[tuple[str, R.RuleSet]]] | None = None,
) -> DataFrame:
    """(segment_id, customer_id, *keep) for every valid saved segment and matching customer.

    With more than one chunk of segments the customer metrics are materialised once in the
    shared checkpoint folder and every chunk reads them from there.
    """
    chunks = chunks if chunks is not None else list(iter_rule_chunks(segments, chunk))
    base = stats.with_segment_metrics(customers, raw_orders).withColumnRenamed("id", "customer_id")
    cols = ["customer_id", *keep]
    if not chunks:
        return base.select(F.lit(None).cast("string").alias("segment_id"), *cols).where(F.lit(False))
    if len(chunks) > 1:
        base = cut_lineage(base)
    parts = [_membership_chunk(base, c, as_of, cols) for c in chunks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("segment_id", *cols)


def segment_changes(
    segments: DataFrame, customers: DataFrame, raw_orders: DataFrame, as_of: dt.datetime, earlier: dt.datetime, chunk: int = SEGMENT_CHUNK
) -> DataFrame:
    """(segment_id, customer_id, change) for customers who ``entered`` or ``left`` a segment since ``earlier``.

    The earlier members are those by the customers and orders of that time; profiles have no history and
    count as they are now. A customer's segments at both times are compared in one row, so that only
    customers are shuffled, never the far more numerous members.
    """
    now = stats.with_segment_metrics(customers, raw_orders)
    then = as_of_literal(earlier)
    known = stats.with_segment_metrics(customers.where(F.col("created_at") < then), raw_orders.where(F.col("ordered_at") < then))
    none = F.array().cast("array<string>")

    def marked(ids: Column, change: str) -> Column:
        return F.transform(ids, lambda segment: F.struct(segment.alias("segment_id"), F.lit(change).alias("change")))

    out = segments.sparkSession.createDataFrame([], "segment_id string, customer_id string, change string")
    for definitions in iter_rule_chunks(segments, chunk):
        after = now.select("id", matching_segments(definitions, as_of).alias("after"))
        both = after.join(known.select("id", matching_segments(definitions, earlier).alias("before")), "id", "left")
        before = F.coalesce("before", none)
        changes = [marked(F.array_except("after", before), "entered"), marked(F.array_except(before, "after"), "left")]
        rows = both.select(F.col("id").alias("customer_id"), F.explode(F.concat(*changes)).alias("c"))
        out = out.unionByName(rows.select("c.segment_id", "customer_id", "c.change"))
    return out


def segment_counts(segments: DataFrame, customers: DataFrame, raw_orders: DataFrame, as_of, chunk: int = SEGMENT_CHUNK) -> DataFrame:
    """(segment_id, customer_count) for every valid segment, zeros kept.

    Each chunk is one global aggregate with a ``count_if`` per segment (partial counts are
    combined map-side), then unpivoted to rows.
    """
    chunks = list(iter_rule_chunks(segments, chunk))
    if not chunks:
        return valid_segments(segments).select(
            F.col("id").alias("segment_id"), F.lit(0).cast("bigint").alias("customer_count")
        )
    base = stats.with_segment_metrics(customers, raw_orders)
    if len(chunks) > 1:
        base = cut_lineage(base)
    parts = []
    for c in chunks:
        names = [f"s{i}" for i in range(len(c))]
        counts = base.agg(*[F.count_if(R.rules_column(rs, as_of)).alias(n) for n, (_, rs) in zip(names, c)])
        ids = F.create_map(*[x for n, (seg_id, _) in zip(names, c) for x in (F.lit(n), F.lit(seg_id))])
        rows = counts.unpivot([], names, "slot", "customer_count")
        parts.append(rows.select(ids[F.col("slot")].alias("segment_id"), F.col("customer_count").cast("bigint")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def segment_preview(segments: DataFrame, customers: DataFrame, raw_orders: DataFrame, as_of, sample: int = 5) -> DataFrame:
    """(segment_id, count, sample) per valid segment: exact size and the first ``sample``
    members by name (binary order, ties by id).

    The sample comes from a per-segment top-k window, which Spark runs as a partial limit
    before the shuffle, so an all-customers segment sends only ``sample`` rows per task.
    """
    chunks = list(iter_rule_chunks(segments))
    members = segment_membership(segments, customers, raw_orders, as_of, keep=("name",), chunks=chunks)
    counts = members.groupBy("segment_id").agg(F.count("*").alias("count"))
    w = Window.partitionBy("segment_id").orderBy("name", "customer_id")
    top = members.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= sample)
    samples = top.groupBy("segment_id").agg(
        F.sort_array(F.collect_list(F.struct("rn", F.col("customer_id").alias("id"), "name"))).alias("s")
    ).select(
        "segment_id",
        F.transform("s", lambda x: F.struct(x["id"].alias("id"), x["name"].alias("name"))).alias("sample"),
    )
    empty = F.array().cast("array<struct<id:string,name:string>>")
    ids = values_frame(segments.sparkSession, "segment_id", [seg_id for c in chunks for seg_id, _ in c])
    return (
        ids.join(counts, "segment_id", "left")
        .join(samples, "segment_id", "left")
        .select(
            "segment_id",
            F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
            F.coalesce("sample", empty).alias("sample"),
        )
    )


def segment_delete_outcomes(segments: DataFrame, campaigns: DataFrame, requested: DataFrame) -> DataFrame:
    """(segment_id, outcome) for each requested id: deleted, in_use or not_found."""
    existing = segments.select(F.col("id").alias("segment_id")).withColumn("exists", F.lit(True))
    used = campaigns.where(F.col("segment_id").isNotNull()).select("segment_id").distinct().withColumn("used", F.lit(True))
    joined = requested.join(existing, "segment_id", "left").join(used, "segment_id", "left")
    outcome = (
        F.when(F.col("exists").isNull(), F.lit("not_found"))
        .when(F.col("used").isNotNull(), F.lit("in_use"))
        .otherwise(F.lit("deleted"))
    )
    return joined.select("segment_id", outcome.alias("outcome"))
