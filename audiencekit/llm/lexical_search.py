"""Rank documents for search items by weighted term matches, as products of dense matrices.

Only terms of the items matter, so each document is reduced to its counts of those. Items and their own
small vocabulary form one matrix of term weights, a tile of documents forms another of term impacts, and
their product is every score of the tile at once. All factors are whole numbers and each product sums so
few that it stays below 2**53, where doubles are exact. Tiles keep their best documents, ties included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.texts import counted, found, read_corpus, stored, word_runs
from audiencekit.session import ship_package_code

#: Bytes that end a term: everything in ASCII but digits and a-z (texts are lower-cased first).
NON_TERM = (np.arange(256) < 0x80) & ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B)])
#: Items are searched in blocks of about this many terms, which is what a task knows of them.
BLOCK_TERMS = 500_000
#: Items, terms and documents in a product. A weight is below 2**16 and an impact below 2**20, so that
#: sums over so many terms stay below 2**53.
TILE_ITEMS, TILE_TERMS, TILE_DOCUMENTS = 16, 2048, 2048
#: Parts in which the best documents of an item are chosen before they meet.
PARTS = 64


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item: ``item_id`` and ``term``, a 64-bit hash."""
    ship_package_code()

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_runs(batch["text"], NON_TERM):
                rows = pa.array(np.repeat(np.arange(first, last), words.counts))
                columns = [batch["item_id"].take(rows), pa.array(words.hashes().view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "term"])

    return items.mapInArrow(terms, "item_id long, term long").distinct()


def term_matches(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: its number of terms ``n``, and the ``places`` in the vocabulary and counts ``tf`` of those known."""
    ship_package_code()
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_runs(batch["text"], NON_TERM):
                at, there = found(words.hashes(), known.value)
                row = np.repeat(np.arange(last - first), words.counts)[there]
                width = max(len(known.value), 1)
                keys, tf = counted(row * width + at[there])
                firsts = pa.array(np.searchsorted(keys, np.arange(last - first + 1) * width), pa.int32())
                lists = [pa.ListArray.from_arrays(firsts, pa.array(v)) for v in ((keys % width).astype(np.int32), tf)]
                columns = [batch["doc_id"].slice(first, last - first), pa.array(words.counts.astype(np.int64)), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "places", "tf"])

    return documents.mapInArrow(match, "doc_id long, n long, places array<int>, tf array<long>")


def impacts(tf: np.ndarray, n: np.ndarray, rows: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """How much each count of a term adds to a document, by the document's length against the mean."""
    length = np.array([50 + 50 * one * documents // max(terms, 1) for one in n.tolist()], dtype=np.int64)
    return 1_000_000_000 * tf // (1000 * tf + 20 * length[rows])


def item_tiles(items: np.ndarray, places: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, list]]:
    """Items in tiles, each with its vocabulary, sorted and cut into tiles too, and their matrices of weights.

    ``items`` (sorted) and ``places`` are the pairs of an item and the place of a term of it.
    """
    tiles, distinct = [], np.unique(items)
    for first in range(0, len(distinct), TILE_ITEMS):
        chosen = distinct[first : first + TILE_ITEMS]
        mine = slice(*np.searchsorted(items, [chosen[0], chosen[-1] + 1]))
        vocabulary, matrices = np.unique(places[mine]), []
        for start in range(0, len(vocabulary), TILE_TERMS):
            part = vocabulary[start : start + TILE_TERMS]
            at, there = found(places[mine], part)
            matrix = np.zeros((len(chosen), len(part)))
            matrix[np.searchsorted(chosen, items[mine][there]), at[there]] = weights[part[at[there]]]
            matrices.append((part, matrix))
        tiles.append((chosen, matrices))
    return tiles


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores above 0, equal ones by ascending id."""
    at = np.flatnonzero(scores > 0)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _search_block(matches: DataFrame, pairs: tuple[np.ndarray, np.ndarray], terms: int, k: int) -> DataFrame:
    """The best documents of each task for one block of items, given as pairs of an item and a term's place."""
    documents, total = matches.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(terms, np.int64)
        for batch in batches:
            df += np.bincount(batch["places"].flatten().to_numpy(), minlength=terms)
        at = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(df[at])], names=["place", "df"])

    held = matches.select("places").mapInArrow(holders, "place long, df long").groupBy("place").agg(F.sum("df").alias("df"))
    weights = np.zeros(terms)
    for place, df in held.collect():  # at most one row for each term of the block
        weights[place] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    tiles = matches.sparkSession.sparkContext.broadcast(item_tiles(*pairs, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in (b.slice(at, TILE_DOCUMENTS) for b in batches for at in range(0, b.num_rows, TILE_DOCUMENTS)):
            ids, n = batch["doc_id"].to_numpy(zero_copy_only=False), batch["n"].to_numpy()
            rows = np.repeat(np.arange(len(n)), pa.compute.list_value_length(batch["places"]).to_numpy())
            places, tf = batch["places"].flatten().to_numpy(), batch["tf"].flatten().to_numpy()
            impact = impacts(tf, n, rows, documents, total)
            column = np.full(terms, -1)
            for chosen, matrices in tiles.value:
                scores = np.zeros((len(chosen), len(n)), np.int64)
                for part, weight in matrices:
                    column[part] = np.arange(len(part))
                    at = column[places]
                    column[part] = -1
                    dense = np.zeros((len(n), len(part)))
                    dense[rows[at >= 0], at[at >= 0]] = impact[at >= 0]
                    scores += (weight @ dense.T).astype(np.int64)
                for item, score in zip(chosen.tolist(), scores):
                    old_scores, old_ids = best.get(item, (score[:0], ids[:0]))
                    if len(old_scores) == k:
                        hopeful = score >= old_scores[-1]
                        if not hopeful.any():
                            continue
                        score, new_ids = score[hopeful], ids[hopeful]
                    else:
                        new_ids = ids
                    score, new_ids = np.concatenate([old_scores, score]), np.concatenate([old_ids, new_ids])
                    top = best_of(score, new_ids, k)
                    best[item] = score[top], new_ids[top]
        for item, (score, ids) in best.items():
            columns = [pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return matches.mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``documents`` needs integer ``doc_id`` and ``text``, ``items`` integer ``item_id`` and ``text``; other columns
    are ignored. Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case, in
    whole texts, and are compared by 64-bit hashes. Rarer terms weigh more, repeats of a term add less and
    less, and long documents count for less. Equal scores are ranked by ascending ``doc_id``. Items and
    documents without terms match nothing, nor do rows without an id. Texts of a repeated ``item_id`` are
    one item; every row of ``documents`` is a document of its own.
    """
    items = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = stored(item_terms(items), "item-terms")
    blocks = -(-pairs.count() // BLOCK_TERMS)
    results = []
    for block in range(blocks):
        table = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        item, term = table["item_id"].to_numpy(), table["term"].to_numpy().view(np.uint64)
        order = np.argsort(item, kind="stable")
        vocabulary, places = np.unique(term[order], return_inverse=True)
        matches = stored(term_matches(documents, vocabulary), "term-matches")
        results.append(stored(_search_block(matches, (item[order], places), len(vocabulary), k), "best-documents"))
    if not results:
        results = [pairs.select("item_id", F.col("term").alias("doc_id"), F.col("term").alias("score"))]
    best = results[0]
    for more in results[1:]:
        best = best.unionByName(more)
    order = [F.desc("score"), "doc_id"]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order))).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(read_corpus(spark, location, "documents"), read_corpus(spark, location, "benchmark"))
