"""Data quality and retention: schema constraint checks and cascading deletes.

Parquet enforces no keys, so the CRM schema's rules are checked as a job. Primary keys and
row-level rules (NOT NULL, length limits) come from one aggregate by id per table; unique
rules are grouped counts; foreign keys are anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# NOT NULL columns beyond the ids, per table.
NOT_NULL = {
    "customers": ["name"],
    "shop_orders": ["amount", "ordered_at"],
    "segments": ["name", "rules"],
    "campaigns": ["name", "message_template", "channel"],
    "communications": ["channel", "message"],
    "communication_events": ["event_type"],
}
# Length limits in characters, per table.
MAX_LENGTH = {
    "customers": [("name", 255), ("email", 255), ("phone", 20), ("channel_preference", 20), ("city", 100)],
    "campaigns": [("name", 255), ("channel", 20), ("status", 20)],
    "communications": [("channel", 20), ("status", 20)],
    "communication_events": [("event_type", 30)],
}
# (table, column) -> referenced table, by id.
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "customers"),
    ("campaigns", "segment_id", "segments"),
    ("communications", "campaign_id", "campaigns"),
    ("communications", "customer_id", "customers"),
    ("communication_events", "communication_id", "communications"),
]

RESULT_COLUMNS = ["table_name", "rule", "key_value", "rows"]


def _out(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "rule", "key_value", F.col("rows").cast("bigint"))


def _key_and_row_rules(name: str, df: DataFrame) -> DataFrame:
    """Primary-key, NOT NULL and length breaches of one table from a single aggregate by id.

    Each id group counts its rows (more than one, or a NULL id, breaks the primary key) and,
    per row-level rule, the rows breaking it. The rules are this module's own constants, so
    they are written as SQL expressions, which keeps plan building cheap.
    """
    tests = [(f"not_null:{c}", f"{c} IS NULL") for c in NOT_NULL.get(name, [])]
    tests += [(f"too_long:{c}", f"length({c}) > {n}") for c, n in MAX_LENGTH.get(name, [])]
    per_id = df.groupBy("id").agg(
        F.expr("count(*) AS _n"), *[F.expr(f"count_if({test}) AS _r{i}") for i, (_, test) in enumerate(tests)]
    )
    broken = ["named_struct('rule', 'primary_key', 'rows', CASE WHEN id IS NULL OR _n > 1 THEN _n END)"]
    broken += [
        f"named_struct('rule', '{rule}', 'rows', CASE WHEN _r{i} > 0 THEN _r{i} END)" for i, (rule, _) in enumerate(tests)
    ]
    found = per_id.selectExpr("coalesce(id, '') AS key_value", f"explode(array({', '.join(broken)})) AS b").selectExpr(
        "b.rule AS rule", "key_value", "b.rows AS rows"
    ).where("rows IS NOT NULL")
    return _out(found, name)


def _repeated(name: str, df: DataFrame, rule: str, key: Column, where: Column) -> DataFrame:
    counts = df.where(where).groupBy(key.alias("key_value")).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    return _out(counts.select(F.lit(rule).alias("rule"), "key_value", "rows"), name)


def _foreign_key(name: str, df: DataFrame, column: str, target: DataFrame) -> DataFrame:
    dangling = df.where(F.col(column).isNotNull()).join(
        target.select(F.col("id").alias(column)), column, "left_anti"
    )
    counts = dangling.groupBy(F.coalesce("id", F.lit("")).alias("key_value")).agg(F.count("*").alias("rows"))
    return _out(counts.select(F.lit(f"foreign_key:{column}").alias("rule"), "key_value", "rows"), name)


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, key_value, rows) for every breach of the CRM schema's rules."""
    parts: list[DataFrame] = []
    for name, df in tables.items():
        parts.append(_key_and_row_rules(name, df))
    customers = tables["customers"]
    parts.append(_repeated("customers", customers, "unique_email", F.col("email"), F.col("email").isNotNull()))
    events = tables["communication_events"]
    pair = F.concat_ws("|", "communication_id", "event_type")
    both = F.col("communication_id").isNotNull() & F.col("event_type").isNotNull()
    parts.append(_repeated("communication_events", events, "unique_event", pair, both))
    for name, column, target in FOREIGN_KEYS:
        parts.append(_foreign_key(name, tables[name], column, tables[target]))
    return reduce(DataFrame.unionByName, parts)


def _flagged(df: DataFrame, column: str, removed_ids: DataFrame, flag: str) -> DataFrame:
    marks = removed_ids.select(F.col("id").alias(column), F.lit(True).alias(flag))
    return df.join(marks, column, "left")


def cascade_plan(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with a boolean ``_removed`` column for the cascading delete of churned
    customers (tags hold 'churned' exactly) and completed campaigns."""
    customers = tables["customers"].withColumn(
        "_removed", F.coalesce(F.array_position("tags", "churned") > 0, F.lit(False))
    )
    campaigns = tables["campaigns"].withColumn("_removed", F.coalesce(F.col("status") == "completed", F.lit(False)))
    gone_customers = customers.where("_removed").select("id").distinct()
    gone_campaigns = campaigns.where("_removed").select("id").distinct()
    orders = _flagged(tables["shop_orders"], "customer_id", gone_customers, "_c").withColumn(
        "_removed", F.coalesce("_c", F.lit(False))
    ).drop("_c")
    messages = _flagged(tables["communications"], "customer_id", gone_customers, "_c")
    messages = _flagged(messages, "campaign_id", gone_campaigns, "_k").withColumn(
        "_removed", F.coalesce("_c", F.lit(False)) | F.coalesce("_k", F.lit(False))
    ).drop("_c", "_k")
    gone_messages = messages.where("_removed").select("id").distinct()
    events = _flagged(tables["communication_events"], "communication_id", gone_messages, "_m").withColumn(
        "_removed", F.coalesce("_m", F.lit(False))
    ).drop("_m")
    return {
        "customers": customers,
        "shop_orders": orders,
        "campaigns": campaigns,
        "communications": messages,
        "communication_events": events,
    }


def cascade_report(plan: dict[str, DataFrame]) -> DataFrame:
    """(table_name, removed, remaining) per table of the cascade."""
    parts = [
        df.agg(F.count_if("_removed").alias("removed"), F.count_if(~F.col("_removed")).alias("remaining")).select(
            F.lit(name).alias("table_name"), "removed", "remaining"
        )
        for name, df in plan.items()
    ]
    return reduce(DataFrame.unionByName, parts)
