"""Exact copies against a plain grouping of the texts, also while documents come and go."""

import hashlib
import random
import string
from collections import defaultdict

import numpy as np
import pytest

from audiencekit.llm.exact_copies import CuckooFilter, copies, delete, empty_index, insert

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, key string, shard string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()].append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids)


def frame(spark, rows):
    """Documents with extra columns whose names the index uses itself."""
    return spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA)


def found(index):
    return sorted(tuple(row) for row in copies(index).collect())


def test_texts_are_equal_but_for_the_case_of_ascii_letters(spark):
    texts = ["Same", "sAME", "same ", None, "", "É", "é", "x" * 300_000, "X" * 300_000, "alone"]
    rows = list(enumerate(texts))
    assert found(insert(empty_index(spark), frame(spark, rows))) == expected(rows)


def test_rows_come_and_go(spark):
    rng, live, index, next_id = random.Random(1), {}, empty_index(spark, shards=3), 0
    for batch in (300, 3000):  # the second batch overflows the filters that the first one left
        rows = [(next_id + i, rng.choice(["A", "a", "b"]) + str(rng.randrange(batch))) for i in range(batch)]
        next_id += batch
        index = insert(index, frame(spark, rows))
        live |= dict(rows)
        gone = rng.sample(sorted(live), len(live) // 3)
        index = delete(index, spark.createDataFrame([(i,) for i in [*gone, 10**9]], "doc_id long"))
        live = {i: text for i, text in live.items() if i not in set(gone)}
        assert found(index) == expected(live.items())
        marks = sum(np.count_nonzero(np.frombuffer(row.marks, np.uint16)) for row in index.filters.collect())
        assert marks == len({text.translate(LOWER) for text in live.values()})


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    got = [tuple(row)[:4] for row in copies(insert(empty_index(spark), frame(spark, rows))).collect()]
    assert sorted(got, key=str) == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]
    assert found(insert(empty_index(spark), frame(spark, []))) == []


@pytest.mark.parametrize("n", [0, 1, 5000, 200_000])
def test_filter_holds_what_was_added_and_not_removed(n):
    keys = np.unique(np.random.default_rng(n).integers(-(2**63), 2**63 - 1, n))
    marks = CuckooFilter.for_keys(len(keys))
    assert marks.add(keys)
    assert marks.seems_to_hold(keys).all()
    marks.remove(keys[::2])
    assert marks.seems_to_hold(keys[1::2]).all()
    assert np.count_nonzero(marks.marks) == len(keys[1::2])
    assert marks.seems_to_hold(keys[::2]).sum() <= n / 1000


def test_filter_reports_overflow():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 10_000)
    assert not CuckooFilter.for_keys(1000).add(keys)
