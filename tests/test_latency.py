"""Delivery and opening times per campaign, on rows worked out by hand."""

import pytest

from audiencekit.operators.latency import delivery_latency

ROWS = """
    SELECT campaign_id, timestamp_seconds(0) AS sent_at, timestamp_millis(took) AS delivered_at,
           timestamp_millis(took + opened) AS opened_at
    FROM VALUES ('a', 1000, 500), ('a', 2000, NULL), ('a', 4500, -250), ('a', NULL, NULL), ('b', NULL, NULL),
                (NULL, 3000, NULL) AS t(campaign_id, took, opened)
"""


@pytest.mark.parametrize("hot_rows", [1, 1000])
def test_percentiles_lie_between_neighbours(spark, hot_rows):
    found = {r[0]: tuple(r)[1:] for r in delivery_latency(spark.sql(ROWS), hot_rows).collect()}
    assert found["a"] == pytest.approx((3, 2.0, 4.0, 2, 0.125, 0.425))
    assert found["b"] == (0, None, None, 0, None, None)
    assert found[None] == (1, 3.0, 3.0, 0, None, None)
