"""Products bought together against a count of every subset of every basket."""

import random
from collections import Counter
from itertools import combinations

import pytest

from audiencekit.operators.buying import item_affinity

SCHEMA = "id string, status string, items array<struct<name:string,category:string>>"


@pytest.mark.parametrize("min_orders", [2, 5])
def test_rules_of_every_size(spark, min_orders):
    rng = random.Random(min_orders)
    names = ["ä", "b", "c", "d", "e", "f", None, ""]
    rows = [(f"o{i}", "completed", [(name, None) for name in rng.choices(names, k=rng.randrange(7))]) for i in range(60)]
    rows += [("o60", "returned", [("b", None), ("c", None)]), ("o61", "completed", None)]
    baskets = [{name for name, _ in items or [] if name} for _, status, items in rows if status == "completed"]
    baskets = [basket for basket in baskets if basket]
    held = Counter(part for basket in baskets for n in range(1, 7) for part in combinations(sorted(basket), n))
    expected = {}
    for part, n in held.items():
        for also in part if len(part) > 1 and n >= min_orders else ():
            products = tuple(name for name in part if name != also)
            confidence = n / held[products]
            expected[products, also] = (n, pytest.approx(confidence), pytest.approx(confidence * len(baskets) / held[also,]))
    found = item_affinity(spark.createDataFrame(rows, SCHEMA), min_orders).collect()
    assert len(found) == len(expected)
    assert {(tuple(row.products), row.also): tuple(row[2:]) for row in found} == expected


def test_no_baskets(spark):
    assert item_affinity(spark.createDataFrame([], SCHEMA)).count() == 0
