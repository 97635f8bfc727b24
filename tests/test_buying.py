"""Campaign revenue, buyer scores, retention and purchase chances on small hand-worked tables."""

import datetime as dt
import os
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencekit.operators import buying
from audiencekit.operators.as_of import with_latest
from audiencekit.operators.discovery import discovered_groups
from audiencekit.operators.propensity import purchase_propensity
from audiencekit.plans import buying_jobs

ORDERS = "id string, customer_id string, amount decimal(10,2), status string, ordered_at timestamp"
MESSAGES = "id string, campaign_id string, customer_id string, delivered_at timestamp, opened_at timestamp, clicked_at timestamp"


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def order(n, customer, when, amount=10, status="completed"):
    return (f"o{n}", customer, Decimal(amount), status, at(when))


@pytest.fixture
def customers(spark):
    return spark.createDataFrame([(c, at("2025-01-01")) for c in "abcd"], "id string, created_at timestamp")


def test_orders_are_credited_to_the_last_message_of_the_week_before(spark):
    messages = [
        ("m1", "first", "a", at("2026-03-01T12:00"), None, None),
        ("m2", "second", "a", None, at("2026-03-03T12:00"), at("2026-03-04")),
        ("m3", "tied", "a", at("2026-03-03T12:00"), None, None),
        ("m4", "silent", "a", None, None, None),
        ("m5", "first", "b", at("2026-03-01T12:00"), None, None),
        ("m6", "first", None, at("2026-03-01T12:00"), None, None),
    ]
    orders = [
        order(1, "a", "2026-03-01T11:59:59"),  # before any message
        order(2, "a", "2026-03-01T12:00:00", 5),  # at the moment of the first
        order(3, "a", "2026-03-03T12:00:00", 7),  # two at once: the larger id
        order(4, "a", "2026-03-10T11:59:59", 11),
        order(5, "a", "2026-03-10T12:00:00", 13),  # seven days later: too late
        order(6, "b", "2026-03-02T00:00:00", 17),
        order(7, "b", "2026-03-02T00:00:00", 19, "returned"),
        order(8, None, "2026-03-02T00:00:00", 23),
    ]
    found = buying.campaign_revenue(spark.createDataFrame(messages, MESSAGES), spark.createDataFrame(orders, ORDERS))
    assert sorted(tuple(row) for row in found.collect()) == [
        ("first", 3, 2, 2, Decimal(22)), ("second", 1, 0, 0, Decimal(0)), ("silent", 0, 0, 0, Decimal(0)), ("tied", 1, 2, 1, Decimal(18)),
    ]


def test_latest_states_of_a_customer_with_very_many_rows(spark):
    hours = F.col("id") * F.expr("INTERVAL 7 MINUTES") + F.lit("2026-01-01").cast("timestamp")
    rows = spark.range(100_000).select(F.lit("guest").alias("who"), hours.alias("at"), "id")
    states = rows.where("id % 1000 = 3").select("who", F.struct("at", F.col("id").alias("n")).alias("state"))
    found = with_latest(rows, states, "who").select("id", "state.n")
    assert found.count() == 100_000
    assert found.where("NOT n <=> IF(id < 3, NULL, id - pmod(id - 3, 1000))").isEmpty()


def test_scores_count_the_buyers_below(spark):
    rng = random.Random(4)
    people = [f"c{i}" for i in range(700)]
    orders = [order(i, rng.choice(people[:600]), f"2026-0{rng.randrange(1, 10)}-01", rng.choice([0, 5, 5, 90])) for i in range(2000)]
    orders.append(order(9999, "nobody", "2026-01-01"))
    found = buying.rfm_scores(spark.createDataFrame([(p,) for p in people], "id string"), spark.createDataFrame(orders, ORDERS))
    bought = {p: [o for o in orders if o[1] == p] for p in people}
    measures = {p: (max(o[4] for o in own), len(own), sum(o[2] for o in own)) for p, own in bought.items() if own}
    score = lambda p, i: 1 + 5 * sum(m[i] < measures[p][i] for m in measures.values()) // len(measures)
    assert {tuple(row) for row in found.collect()} == {(p, score(p, 0), score(p, 1), score(p, 2)) for p in measures}
    assert buying.rfm_scores(spark.createDataFrame([], "id string"), spark.createDataFrame(orders, ORDERS)).count() == 0


def test_retention_follows_the_month_of_the_first_order(spark, customers):
    orders = [
        order(1, "a", "2025-12-31T23:59:59", 1), order(2, "a", "2026-01-01", 2), order(3, "a", "2026-01-31", 4), order(4, "a", "2026-12-01", 8),
        order(5, "b", "2025-12-01", 16), order(6, "c", "2026-01-15", 32), order(7, "d", "2026-01-15", 64, "cancelled"), order(8, "zz", "2026-01-15"),
    ]
    december, january = dt.date(2025, 12, 1), dt.date(2026, 1, 1)
    assert sorted(tuple(row) for row in buying.cohort_retention(customers, spark.createDataFrame(orders, ORDERS)).collect()) == [
        (december, 0, 2, 2, Decimal(17), 1.0), (december, 1, 2, 1, Decimal(6), 0.5), (december, 12, 2, 1, Decimal(8), 0.5),
        (january, 0, 1, 1, Decimal(32), 1.0),
    ]


def rank_quality(pairs):
    """Chance that a random buyer's value exceeds a random other's, equal ones counting half."""
    values = sorted(pairs)
    below, wins, buyers = 0, 0.0, sum(bought for _, bought in pairs)
    while values:
        tied = [bought for value, bought in values if value == values[0][0]]
        wins += sum(tied) * (below + (len(tied) - sum(tied)) / 2)
        below += len(tied) - sum(tied)
        values = values[len(tied):]
    return wins / (buyers * (len(pairs) - buyers))


def test_purchase_chances_rank_buyers_and_know_nothing_of_later_orders(spark, sf001):
    cutoff = at("2026-10-03")
    scores = {row.customer_id: row.score for row in buying_jobs.purchase_propensity(spark, sf001).collect()}
    customers = spark.read.parquet(os.path.join(sf001, "customers.parquet"))
    orders = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet")).where("status = 'completed'").dropDuplicates(["id"])
    bought = {row[0] for row in orders.where(F.col("ordered_at").between(cutoff, cutoff + dt.timedelta(days=90))).select("customer_id").collect()}
    earlier = orders.where(F.col("ordered_at") < cutoff)
    counts = {row[0]: row[1] for row in earlier.groupBy("customer_id").count().collect()}
    assert len(scores) == customers.count() and all(0 <= score <= 1 for score in scores.values())
    by_score = rank_quality([(score, c in bought) for c, score in scores.items()])
    assert by_score > rank_quality([(counts.get(c, 0), c in bought) for c in scores]) - 0.05
    assert abs(sum(scores.values()) - len(bought & set(scores))) < 0.1 * len(scores)
    blind = {row.customer_id: row.score for row in purchase_propensity(customers, earlier, "2026-10-03T00:00:00Z").collect()}
    assert blind.keys() == scores.keys() and all(abs(blind[c] - scores[c]) < 1e-9 for c in scores)


def test_purchase_chances_without_history(spark, customers):
    found = purchase_propensity(customers, spark.createDataFrame([], ORDERS), "2026-10-03T00:00:00Z")
    assert {row.customer_id for row in found.where("score BETWEEN 0 AND 1").collect()} == set("abcd")


def test_lift_compares_reached_and_failed_recipients(spark):
    rng = random.Random(8)
    start = at("2026-03-01")
    moment = lambda: start + dt.timedelta(hours=12 * rng.randrange(60))
    messages = []
    for i in range(900):
        status = rng.choice(["queued", "failed", "failed", "delivered"])
        messages.append((f"m{i}", rng.choice("pqr"), f"c{rng.randrange(200)}", status, moment(), moment() if status == "delivered" else None))
    messages += [("x1", "all reached", "c1", "delivered", start, start), ("x2", "nobody", "c2", "queued", start, None)]
    orders = [(f"o{i}", f"c{rng.randrange(150)}", Decimal(1), rng.choice(["completed", "returned"]), moment()) for i in range(300)]
    expected = {}
    for campaign in {m[1] for m in messages}:
        counts = [0, 0, 0, 0]
        for customer in {m[2] for m in messages if m[1] == campaign}:
            own = [m for m in messages if m[1:3] == (campaign, customer)]
            since = min(m[4] for m in own)
            kind = 0 if any(m[5] for m in own) else 2 if any(m[3] == "failed" for m in own) else None
            if kind is not None:
                counts[kind] += 1
                counts[kind + 1] += any(o[1] == customer and o[3] == "completed" and since <= o[4] < since + dt.timedelta(days=7) for o in orders)
        expected[campaign] = tuple(counts)
    frame = spark.createDataFrame(messages, "id string, campaign_id string, customer_id string, status string, created_at timestamp, delivered_at timestamp")
    frame = frame.withColumns({name: F.lit(None).cast("timestamp") for name in ("opened_at", "clicked_at")})
    found = buying.campaign_lift(frame, spark.createDataFrame(orders, ORDERS)).collect()
    assert {row.campaign_id: tuple(row)[1:5] for row in found} == expected
    for row in found:
        if row.reached and row.failed:
            p, q = row.reached_buyers / row.reached, row.failed_buyers / row.failed
            assert row.lift == pytest.approx(p - q)
            assert row.margin == pytest.approx(1.96 * (p * (1 - p) / row.reached + q * (1 - q) / row.failed) ** 0.5)
        else:
            assert row.lift is None and row.margin is None


def test_discovered_groups_are_tight(spark, sf001, tmp_path):
    found = buying_jobs.segment_discovery(spark, sf001, output=str(tmp_path)).toPandas()
    raw = np.stack([found.recency_days, np.log(found.orders), np.log1p(found.spend.astype(float))], axis=1)
    points = (raw - raw.mean(0)) / raw.std(0)
    distances = lambda centres: ((points[:, None] - centres) ** 2).sum(2)
    own = found.cluster.to_numpy() - 1
    away = distances(np.stack([points[own == k].mean(0) for k in range(5)]))
    assert (away.argmin(1) != own).mean() <= 0.01
    sums = []
    for seed in range(10):
        centres = points[np.random.default_rng(seed).choice(len(points), 5, replace=False)]
        for _ in range(300):
            nearest = distances(centres).argmin(1)
            centres = np.stack([points[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(5)])
        sums.append(distances(centres).min(1).sum())
    assert away[np.arange(len(own)), own].sum() <= 1.1 * min(sums)
    assert spark.read.parquet(f"{tmp_path}/buyer_groups.parquet").agg(F.sum("customers")).first()[0] == len(found)


def test_groups_of_few_buyers(spark, customers):
    orders = [order(1, "a", "2026-01-01", 0), order(2, "b", "2026-01-01", 0), order(3, "c", "2026-02-01", 0)]
    grouped = discovered_groups(customers, spark.createDataFrame(orders, ORDERS), "2027-01-01T00:00:00Z")
    assert {row.customer_id for row in grouped.where("cluster BETWEEN 1 AND 5").collect()} == set("abc")
    assert discovered_groups(customers, spark.createDataFrame([], ORDERS), "2027-01-01T00:00:00Z").count() == 0
