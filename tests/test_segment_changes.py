"""Who enters and leaves segments within a week."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from audiencekit.operators import segments
from audiencekit.plans import segment_jobs
from audiencekit.sources.tables import Tables


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_changes_lead_from_the_members_then_to_those_now(spark, tables):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], tables))
    then = dt.datetime(2026, 12, 25, tzinfo=dt.timezone.utc)
    pairs = lambda members: {tuple(row) for row in members.select("segment_id", "customer_id").collect()}
    now = pairs(segment_jobs.segment_membership(spark, t.location))
    earlier = (t.customers.where(F.col("created_at") < F.lit(then)), t.shop_orders.where(F.col("ordered_at") < F.lit(then)))
    before = pairs(segments.segment_membership(t.segments, *earlier, then))
    found = [tuple(row) for row in segment_jobs.segment_changes(spark, t.location).collect()]
    assert set(found) == {(*pair, "entered") for pair in now - before} | {(*pair, "left") for pair in before - now}
    assert len(found) == len(set(found)) > 0
