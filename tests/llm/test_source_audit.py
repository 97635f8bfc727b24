"""Divergence of sources against exact sums over every term."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from audiencekit.llm import source_audit
from audiencekit.llm.source_audit import shared_trees, source_divergence, tree_gaps

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def gap(p, q):
    return (p - q) * (p - q) // (p + q)


def ranked(values, most=None):
    order = sorted((-value, item.encode(), item) for item, value in values)[:most]
    return [(item, -value, rank) for rank, (value, _, item) in enumerate(order, 1)]


def expected(rows, min_docs):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((text or "", lang or "", source or "") for text, lang, source in rows):
        terms = [term.translate(LOWER) for term in TERM.findall(text)]
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in holders[lang].items() if n >= min_docs]
        sources = {source: [c[term] for term in kept] for (group, source), c in counts.items() if group == lang}
        chance = lambda ns: [1 + 10**9 * (n + 2) // (sum(ns) + 2 * len(kept)) for n in ns]
        whole = chance([sum(ns) for ns in zip(*sources.values())])
        chances = {source: chance(ns) for source, ns in sources.items()}
        for source, p in chances.items():
            pairs = [(other, sum(map(gap, p, q))) for other, q in chances.items() if other != source]
            terms = [(t, gap(a, b)) for t, n, a, b in zip(kept, sources[source], p, whole) if n and a > b]
            found |= {(lang, source, "pair", *row) for row in ranked(pairs)}
            found |= {(lang, source, "term", *row) for row in ranked(terms, 10)}
    return found


def found(spark, rows, min_docs):
    documents = spark.createDataFrame([(*row, 7) for row in rows], "text string, lang string, source string, n long")
    return [tuple(row) for row in source_divergence(documents, min_docs).collect()]


@pytest.fixture
def made_up():
    rng = random.Random(5)
    words = ["Ant", "BEE", "été", "Ähre", "दिन", "o", *map("".join, zip(string.ascii_lowercase, reversed(string.ascii_lowercase)))]
    text = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n)) + "1,2"
    rows = [(text(rng.randrange(30)), rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "ß", "z", None])) for _ in range(500)]
    return [*rows, (text(50_000), "en", "a"), (None, "en", "silent"), ("", "xx", "b"), ("rare", "xx", "c"), (None, "alone", "a")]


def test_matches_exact_sums(spark, made_up):
    got = found(spark, made_up, 10)
    assert len(got) == len(set(got))
    assert set(got) == expected(made_up, 10)
    assert ("xx", "b", "pair", "c", 0, 1) in got


def test_small_blocks_change_nothing(spark, made_up, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", 16)
    monkeypatch.setattr(source_audit, "HELD_COUNTS", 100)
    assert set(found(spark, made_up, 2)) == expected(made_up, 2)


def test_no_documents(spark):
    assert found(spark, [], 1) == []


def test_equal_subtrees_are_one_node():
    counts = np.array([[1, 2, 1, 2, 0, 0, 0, 0], [1, 2, 1, 2, 0, 0, 1, 2]])
    leaves, levels, roots = shared_trees(counts)
    assert leaves.tolist() == [0, 1, 2]
    assert [len(low) for low, _ in levels] == [2, 3, 2]
    assert roots[0] != roots[1]


def test_tree_walk_equals_a_sum_over_terms():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 3, (6, 45))
    places = counts.sum(axis=1) + 2 * counts.shape[1]
    a, b = np.triu_indices(6, 1)
    p = [[1 + 10**9 * (int(n) + 2) // int(size) for n in row] for row, size in zip(counts, places)]
    assert tree_gaps(counts, places, a, b).tolist() == [sum(map(gap, p[i], p[j])) for i, j in zip(a, b)]
