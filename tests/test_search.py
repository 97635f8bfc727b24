"""Search texts with wildcards and backslashes, for customers and campaign references."""

import pytest
from pyspark.sql import functions as F

from audiencekit.operators.campaigns import resolve_references
from audiencekit.operators.customers import customer_orders, customer_search

NAMES = {"1": "a\\b", "2": "ab", "3": "a%", "4": "end\\", "5": "end of"}


@pytest.mark.parametrize(
    "text, found",
    [("a\\b", {"2"}), ("a\\\\b", {"1"}), ("a\\%", {"3"}), ("end\\", {"4", "5"}), ("end\\\\", {"4"}), ("A_B", {"1"})],
)
def test_backslashes_escape_only_wildcards_and_themselves(spark, text, found):
    people = spark.createDataFrame(list(NAMES.items()), "id string, name string").withColumn("email", F.lit(None).cast("string"))
    assert {r.id for r in customer_search(people, text).collect()} == found
    campaigns = people.withColumn("created_at", F.to_timestamp(F.concat(F.lit("2026-01-0"), "id")))
    assert resolve_references(campaigns, [text]).first().resolved_id == max(found)


def test_orders_are_numbered_newest_first_without_unknown_customers(spark):
    customers = spark.createDataFrame([("c",), ("d",)], "id string")
    orders = spark.createDataFrame(
        [("o1", "c", 1), ("o2", "c", 3), ("o3", "c", 3), ("o4", "x", 1), ("o5", None, 1)], "id string, customer_id string, day int"
    ).selectExpr("id", "customer_id", "1 AS amount", "'completed' AS status", "timestamp_seconds(day) AS ordered_at")
    rows = customer_orders(customers, orders).orderBy("position").collect()
    assert [(r.customer_id, r.position, r.order_id) for r in rows] == [("c", 1, "o3"), ("c", 2, "o2"), ("c", 3, "o1")]
