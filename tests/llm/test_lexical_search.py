"""Ranked search against a plain scoring of every document, term by term."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from audiencekit.llm import lexical_search
from audiencekit.llm.lexical_search import search_documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def expected(documents, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)]
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            length = 50 + 50 * sum(c.values()) * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[term] + 1)))
                * (10**9 * c[term] // (1000 * c[term] + 20 * length))
                for term in set(terms(text)) & set(c)
            )
            scores.append((-score, doc_id))
        best = [pair for pair in sorted(scores) if pair[0] < 0][:k]
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)}
    return found


def frames(spark, documents, items):
    """Both tables with extra columns whose names the search uses itself."""
    documents = spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, n long")
    return documents, spark.createDataFrame([(*row, "x") for row in items], "item_id long, text string, rank string")


def found(spark, documents, items, k):
    return [tuple(row) for row in search_documents(*frames(spark, documents, items), k).collect()]


@pytest.fixture
def made_up():
    rng = random.Random(3)
    words = ["Ant", "bee", "CAT", "été", "Ähre", "x1", "42", "दिन", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    documents = [(i, text(rng.randrange(40))) for i in range(400)]
    documents += [(i + 400, documents[i][1]) for i in range(100)]  # copies have equal scores
    documents += [(900, None), (901, ""), (902, "!? --"), (903, text(60_000))]
    return documents, [*((i, text(12)) for i in range(40)), (90, None), (91, "?"), (92, "unheard"), (-5, "ant-ant,BEE")]


def test_ranks_all_documents_for_every_item(spark, made_up):
    got = found(spark, *made_up, 20)
    assert len(got) == len(set(got))
    assert set(got) == expected(*made_up, 20)


def test_small_blocks_and_tiles_change_nothing(spark, made_up, monkeypatch):
    for name, size in {"BLOCK_TERMS": 200, "TILE_ITEMS": 3, "TILE_TERMS": 5, "TILE_DOCUMENTS": 7}.items():
        monkeypatch.setattr(lexical_search, name, size)
    assert set(found(spark, *made_up, 5)) == expected(*made_up, 5)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "ant")], 5) == []
    assert found(spark, [(1, "ant")], [], 5) == []


def test_products_stay_exact_in_doubles():
    largest = 1000 * math.log(2.0**64) * 10**6
    assert lexical_search.TILE_TERMS * largest < 2**53
    assert lexical_search.impacts(np.array([10**9]), np.array([10**9]), np.array([0]), 10**9, 10**12)[0] <= 10**6
