"""Segment rules: validity reasons, matching semantics and errors."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from audiencekit.operators import rules as R
from audiencekit.operators import segments as seg
from audiencekit.sources import schemas

UTC = dt.timezone.utc
AS_OF = "2027-01-01T00:00:00Z"


def customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


def cust(i, city=None, tags=None, channel="email", name=None):
    return (i, name or f"n{i}", None, None, channel, city, tags, dt.datetime(2026, 1, 1, tzinfo=UTC))


def order(oid, cid, amount, status="completed", when=dt.datetime(2026, 6, 1, tzinfo=UTC)):
    from decimal import Decimal
    return (oid, cid, Decimal(amount), None, status, when, when)


@pytest.mark.parametrize(
    "rules,reason",
    [
        ({"operator": "AND", "conditions": []}, None),
        ({"operator": "or", "conditions": [{"field": "city", "op": "eq", "value": "X"}]}, None),
        ({"conditions": [{"field": "email", "op": "eq", "value": "x"}]}, "unknown_field"),
        ({"conditions": [{"field": "channel_preference", "op": "in", "value": ["sms"]}]}, "unsupported_op"),
        ({"conditions": [{"field": "total_spend", "op": "contains", "value": 5}]}, "unsupported_op"),
        ({"conditions": [{"field": "city", "op": "in", "value": []}]}, "bad_in_list"),
        ({"conditions": [{"field": "city", "op": "in", "value": "Velmora"}]}, "bad_in_list"),
        ({"conditions": [{"field": "last_order_date", "op": "lt", "value": "x_days_ago"}]}, "bad_relative_date"),
        ({"conditions": [{"field": "last_order_date", "op": "lt", "value": "30_days_ago"}]}, None),
        ({"conditions": [{"field": "city", "op": "eq", "value": "A"}, {"field": "nope", "op": "eq"}]}, "unknown_field"),
        ({"conditions": [5]}, "unknown_field"),
        ({"operator": "AND"}, "bad_json"),
        ("not json", "bad_json"),
        ([1, 2], "bad_json"),
    ],
)
def test_python_and_spark_checks_agree(spark, rules, reason):
    text = rules if isinstance(rules, str) else json.dumps(rules)
    assert R.rule_reason(text) == reason
    df = spark.createDataFrame([("s", text)], "id string, rules string")
    row = R.rule_check(df).first()
    assert (row["valid"], row["reason"]) == (reason is None, reason)


def test_spark_check_agrees_with_parser_on_saved_segments(spark, sf001):
    from audiencekit.sources.tables import Tables

    segments = Tables(spark, sf001).segments
    spark_reasons = {r["segment_id"]: r["reason"] for r in R.rule_check(segments).collect()}
    for row in segments.select("id", "rules").collect():
        assert spark_reasons[row["id"]] == R.rule_reason(row["rules"])


def test_invalid_rules_raise_before_running(spark):
    empty = customers(spark, [])
    for rules in (
        {"conditions": [{"field": "channel_preference", "op": "in", "value": ["a"]}]},
        {"conditions": [{"field": "total_spend", "op": "contains", "value": 1}]},
        {"conditions": [{"field": "last_order_date", "op": "lt", "value": "x_days_ago"}]},
    ):
        with pytest.raises(ValueError):
            seg.segment_members(empty, None, rules, AS_OF)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_or_without_conditions_matches_everyone(spark):
    c = customers(spark, [cust("a"), cust("b")])
    o = orders(spark, [])
    assert ids(seg.segment_members(c, o, {"operator": "OR", "conditions": []}, AS_OF)) == ["a", "b"]


def test_lower_case_or_means_and(spark):
    c = customers(spark, [cust("a", city="X"), cust("b", city="Y")])
    rules = {"operator": "or", "conditions": [{"field": "city", "op": "eq", "value": "X"}, {"field": "city", "op": "eq", "value": "Y"}]}
    assert ids(seg.segment_members(c, orders(spark, []), rules, AS_OF)) == []


def test_tags_not_contains_needs_tags(spark):
    c = customers(spark, [cust("null"), cust("empty", tags=[]), cust("vip", tags=["vip"]), cust("other", tags=["VIP", ""])])
    rules = {"conditions": [{"field": "tags", "op": "not_contains", "value": "vip"}]}
    assert ids(seg.segment_members(c, orders(spark, []), rules, AS_OF)) == ["empty", "other"]


def test_city_match_is_exact(spark):
    c = customers(spark, [cust("a", city="mumbai"), cust("b", city="Mumbai"), cust("c", city="Mumbai ")])
    rules = {"conditions": [{"field": "city", "op": "eq", "value": "Mumbai"}]}
    assert ids(seg.segment_members(c, orders(spark, []), rules, AS_OF)) == ["b"]


def test_only_returned_orders_count_as_lapsed(spark):
    c = customers(spark, [cust("a"), cust("b")])
    o = orders(spark, [order("o1", "a", "10.00", "returned"), order("o2", "b", "10.00", when=dt.datetime(2026, 12, 30, tzinfo=UTC))])
    rules = {"conditions": [{"field": "last_order_date", "op": "lt", "value": "90_days_ago"}]}
    assert ids(seg.segment_members(c, o, rules, AS_OF)) == ["a"]


def test_repeated_order_rows_count_once_and_mean_is_exact(spark):
    c = customers(spark, [cust("a"), cust("b")])
    o = orders(spark, [
        order("o1", "a", "100.00"), order("o1", "a", "100.00"), order("o2", "a", "0.01"),
        order("o3", "b", "100.00"),
    ])
    stats = {r["id"]: r for r in seg.segment_members(c, o, {"conditions": []}, AS_OF).collect()}
    assert stats["a"]["total_orders"] == 2
    assert str(stats["a"]["total_spend"]) == "100.01"
    assert str(stats["a"]["avg_order_value"]) == "50.005000"
    # 100.01 / 2 = 50.005 exactly: gt 50.005 is false, gte is true.
    for op, expected in (("gt", ["b"]), ("gte", ["a", "b"])):
        rules = {"conditions": [{"field": "avg_order_value", "op": op, "value": "50.005"}]}
        assert ids(seg.segment_members(c, o, rules, AS_OF)) == expected


def test_numeric_text_and_no_orders(spark):
    c = customers(spark, [cust("a"), cust("b")])
    o = orders(spark, [order("o1", "a", "5.00")])
    rules = {"conditions": [{"field": "total_orders", "op": "eq", "value": "0"}]}
    assert ids(seg.segment_members(c, o, rules, AS_OF)) == ["b"]
    rules = {"conditions": [{"field": "avg_order_value", "op": "lte", "value": 1}]}
    assert ids(seg.segment_members(c, o, rules, AS_OF)) == ["b"]


def test_date_without_time_is_midnight_utc(spark):
    c = customers(spark, [cust("a"), cust("b")])
    o = orders(spark, [
        order("o1", "a", "5.00", when=dt.datetime(2026, 3, 15, tzinfo=UTC)),
        order("o2", "b", "5.00", when=dt.datetime(2026, 3, 15, 0, 0, 1, tzinfo=UTC)),
    ])
    rules = {"conditions": [{"field": "first_order_date", "op": "eq", "value": "2026-03-15"}]}
    assert ids(seg.segment_members(c, o, rules, AS_OF)) == ["a"]


def test_membership_laws(spark, sf001):
    from audiencekit.sources.tables import Tables

    t = Tables(spark, sf001)
    members = seg.segment_membership(t.segments, t.customers, t.shop_orders, AS_OF)
    assert members.groupBy("segment_id", "customer_id").count().where("count > 1").count() == 0
    everyone = t.segments.where(F.col("rules").contains('"conditions": []')).select("id").collect()
    total = t.customers.count()
    sizes = {r["segment_id"]: r["count"] for r in members.groupBy("segment_id").count().collect()}
    for row in everyone:
        assert sizes[row["id"]] == total


def test_dates_without_zone_mean_utc_in_any_session_zone(spark):
    c = customers(spark, [cust("a"), cust("b")])
    o = orders(spark, [
        order("o1", "a", "5.00", when=dt.datetime(2026, 3, 15, tzinfo=UTC)),
        order("o2", "b", "5.00", when=dt.datetime(2026, 3, 14, 20, 0, tzinfo=UTC)),
    ])
    rules = {"conditions": [{"field": "first_order_date", "op": "gte", "value": "2026-03-15"}]}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert ids(seg.segment_members(c, o, rules, AS_OF)) == ["a"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_segments_in_many_chunks_match_one_chunk(spark, sf001):
    from audiencekit.sources.tables import Tables

    t = Tables(spark, sf001)
    one = seg.segment_membership(t.segments, t.customers, t.shop_orders, AS_OF)
    many = seg.segment_membership(t.segments, t.customers, t.shop_orders, AS_OF, chunk=7)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, one.collect()))
    counts_one = sorted(map(tuple, seg.segment_counts(t.segments, t.customers, t.shop_orders, AS_OF).collect()))
    counts_many = sorted(map(tuple, seg.segment_counts(t.segments, t.customers, t.shop_orders, AS_OF, chunk=7).collect()))
    assert counts_one == counts_many
