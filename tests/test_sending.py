"""Sending times of queued messages, against a plan made one message after another."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from audiencekit.operators.sending import send_plan

AS_OF = dt.datetime(2027, 1, 1)
DAY = dt.timedelta(days=1)
STEPS = ("sent_at", "delivered_at", "opened_at", "clicked_at")
MESSAGES = "id string, campaign_id string, customer_id string, status string, created_at timestamp, " + ", ".join(f"{s} timestamp" for s in STEPS)


def planned(messages):
    """The plan by walking through each customer's messages in order."""
    queued = sorted((m for m in messages if m.status == "queued"), key=lambda m: (m.created_at, m.id))
    sent = [m for m in messages if m.status not in ("queued", "failed")]
    taken, free = {(m.campaign_id, m.customer_id) for m in sent}, defaultdict(lambda: AS_OF)
    for m in sent:
        times = [m[s] for s in STEPS if m[s]]
        if times:
            free[m.customer_id] = max(free[m.customer_id], min(times) + DAY)
    plan = {}
    for m in queued:
        pair = (m.campaign_id, m.customer_id)
        plan[m.id] = None if pair in taken else free[m.customer_id]
        if pair not in taken:
            free[m.customer_id] += DAY
        taken.add(pair)
    return plan


def test_messages_of_one_customer_go_out_a_day_apart(spark):
    old, late = AS_OF - 40 * DAY, AS_OF - DAY / 4
    rows = [
        ("m1", "a", "x", "queued", old, None, None, None, None), ("m2", "b", "x", "queued", old, None, None, None, None),
        ("m3", "a", "x", "queued", old, None, None, None, None),  # the same campaign again
        ("m4", "c", "x", "delivered", old, None, late, None, None), ("m5", "c", "x", "queued", old, None, None, None, None),
        ("m6", "d", "x", "failed", old, AS_OF, None, None, None), ("m7", "d", "x", "queued", old - DAY, None, None, None, None),
        ("m8", "a", "y", "queued", old, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, MESSAGES)
    found = {row.communication_id: row.send_at for row in send_plan(messages, "2027-01-01T00:00:00Z").collect()}
    assert found == planned(messages.collect())
    assert found == {"m7": late + DAY, "m1": late + 2 * DAY, "m2": late + 3 * DAY, "m3": None, "m5": None, "m8": AS_OF}
