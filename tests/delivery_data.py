"""Small made-up delivery tables for tests, and a plain sequential fold to compare with."""

import datetime as dt
import random

from audiencekit.sources import schemas

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 12, 24, tzinfo=UTC)
RANK = {"queued": 0, "sent": 1, "delivered": 2, "failed": 2, "opened": 3, "clicked": 4}
EVENTS = ["sent", "delivered", "failed", "opened", "clicked", "queued", "bounced", "Delivered", " opened"]
STATUSES = ["queued", "sent", "delivered", "failed", "opened", "clicked"]


def message(mid, status="queued", campaign="c1"):
    return (mid, campaign, f"cust-{mid}", "email", "hello", status, None, None, None, None, None, None, T0)


def receipt(seq, mid, event, occurred=None, metadata=None):
    received = T0 + dt.timedelta(seconds=seq)
    return (seq, mid, event, occurred if occurred is not None else received - dt.timedelta(seconds=5), metadata, received)


def log_row(mid, event):
    return (f"log-{mid}-{event}", mid, event, "{}", T0)


def frames(spark, messages, receipts, log):
    return (
        spark.createDataFrame(receipts, schemas.RECEIPTS),
        spark.createDataFrame(messages, schemas.COMMUNICATIONS),
        spark.createDataFrame(log, schemas.COMMUNICATION_EVENTS),
    )


def fold(messages, receipts, log):
    """Expected labelling, worked out one receipt at a time in seq order."""
    status = {m[0]: m[5] for m in messages}
    logged = {(r[1], r[2]) for r in log}
    out = {}
    for seq, mid, event, *_ in sorted(receipts):
        if not mid or not event or mid not in status:
            out[seq] = "invalid"
            continue
        cur = status[mid]
        if cur in ("failed", "clicked") or RANK.get(event) is None or RANK.get(cur) is None or RANK[event] <= RANK[cur]:
            out[seq] = "invalid_transition"
        elif (mid, event) in logged:
            out[seq] = "duplicate_event"
        else:
            out[seq] = "applied"
            status[mid] = event
            logged.add((mid, event))
    return out, status


def random_case(seed, n_messages=60, max_receipts=6):
    rng = random.Random(seed)
    messages, receipts, log = [], [], []
    seq = 0
    for i in range(n_messages):
        mid = f"m{i}"
        messages.append(message(mid, rng.choice(STATUSES), campaign=f"c{i % 4}"))
        for event in rng.sample(["sent", "delivered", "failed", "opened", "clicked"], rng.randint(0, 2)):
            log.append(log_row(mid, event))
        for _ in range(rng.randint(0, max_receipts)):
            seq += rng.randint(1, 3)
            receipts.append(receipt(seq, mid, rng.choice(EVENTS)))
    receipts.append(receipt(seq + 1, "unknown-id", "sent"))
    receipts.append(receipt(seq + 2, None, "sent"))
    receipts.append(receipt(seq + 3, "", "sent"))
    receipts.append(receipt(seq + 4, "m0", None))
    return messages, receipts, log
