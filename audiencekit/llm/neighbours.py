"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves, each quantised with its own codebook, so that a pair of centroids
names a cell. For a query the cells are traversed from the best sum of half scores downwards, with a
heap, until they hold enough entries; those entries are ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.texts import read_corpus, stored
from audiencekit.session import ship_package_code


def fit_codebook(points: np.ndarray, centroids: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the points by Lloyd's algorithm, started from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(centroids, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = assign(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centroid of each point."""
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def cells_in_order(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Centroid pairs by falling sum of their scores until their cells hold ``enough`` entries.

    ``left`` and ``right`` are a query's scores against the two codebooks, ``sizes`` the entries of
    each cell. A pair enters the heap once its predecessors in both orders are done, so the heap
    holds at most one pair per left centroid.
    """
    by_left, by_right = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, taken, held = [(-(left[by_left[0]] + right[by_right[0]]), 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = (int(by_left[i]), int(by_right[j]))
        if sizes[cell]:
            taken.append(cell)
            held += int(sizes[cell])
        if j + 1 < len(by_right):
            heapq.heappush(heap, (-(left[by_left[i]] + right[by_right[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(by_left):
            heapq.heappush(heap, (-(left[by_left[i + 1]] + right[by_right[0]]), i + 1, 0))
    return taken


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    centroids: int = 32,
    visited: float = 0.55,
    sample: int = 20_000,
    block: int = 4096,
) -> DataFrame:
    """The ``k`` nearest other vectors of each query vector, by largest inner product.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. ``is_query`` is a
    condition on ``vec_id`` that picks the queries. Vectors that are NULL, zero, or hold NULL or
    non-finite components, take no part, nor do those whose length is not the most common one.
    Codebooks are fitted on at most ``sample`` vectors; every vector is indexed. Traversal stops once
    the cells hold the share ``visited`` of all distinct vectors, which sets recall. Equal vectors are
    one entry with its ``k + 1`` smallest ids, which is all that a result can need of them.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double precision; equal scores
    go by smaller ``vec_id``. A query has fewer rows only if there are fewer other vectors.
    """
    spark = vectors.sparkSession
    ship_package_code()
    size = "aggregate(embedding, 0D, (s, x) -> s + x * x)"
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND size(embedding) > 1"
        f" AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf')) AND {size} > 0"
    )
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    width = (lengths.first() or [2])[0]
    usable = usable.where(F.size("embedding") == width)

    # The k + 1 smallest ids of each distinct vector, first within salted parts of its copies.
    kept = usable.distinct().withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
    for keys in (["embedding", "salt"], ["embedding"]):
        order = Window.partitionBy(*keys).orderBy("vec_id")
        kept = kept.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    entries = stored(
        kept.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors"
    ).withColumn("entry", F.get("ids", 0))

    drawn = entries.orderBy(F.xxhash64("entry"), "entry").limit(sample).select("embedding").toPandas()["embedding"]
    points = np.stack(drawn.to_numpy()) if len(drawn) else np.zeros((1, width))
    half = width // 2
    left, right = fit_codebook(points[:, :half], centroids), fit_codebook(points[:, half:], centroids)

    def cells_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["embedding"].to_numpy())
            yield batch.assign(left_cell=assign(x[:, :half], left), right_cell=assign(x[:, half:], right))

    indexed = stored(
        entries.select("entry", "embedding").mapInPandas(
            cells_of, "entry long, embedding array<double>, left_cell int, right_cell int"
        ),
        "cells",
    )
    sizes = np.zeros((len(left), len(right)), dtype=np.int64)
    for a, b, n in indexed.groupBy("left_cell", "right_cell").count().collect():
        sizes[a, b] = n
    enough = max(k + 1, int(np.ceil(visited * sizes.sum())))
    blocks = -(-sizes.sum(axis=1) // block)  # of each left centroid

    def routes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per query, left centroid and block of its entries, with the right centroids to visit."""
        for batch in batches:
            for query, vector, asked in zip(batch["entry"], batch["embedding"], batch["asked"]):
                visits: dict[int, list[int]] = {}
                for a, b in cells_in_order(left @ vector[:half], right @ vector[half:], sizes, enough):
                    visits.setdefault(a, []).append(b)
                rows = [(query, vector, asked, a, part, cells) for a, cells in visits.items() for part in range(blocks[a])]
                yield pd.DataFrame(rows, columns=["query", "vector", "asked", "left_cell", "part", "visits"])

    def ranked(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The best entries of one block for each query of one block that is routed to it."""
        out = []
        if len(queries) and len(rows):
            x, cells, ids = np.stack(rows["embedding"].to_numpy()), rows["right_cell"].to_numpy(), rows["entry"].to_numpy()
            for query, vector, visits in zip(queries["query"], queries["vector"], queries["visits"]):
                at = np.flatnonzero(np.isin(cells, visits))
                scores = (x[at] * vector).sum(axis=1)
                best = np.lexsort((ids[at], -scores))[: k + 1]
                out.append(pd.DataFrame({"query": query, "entry": ids[at][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "entry": [], "score": []})

    member = is_query(F.col("vec_id"))
    asking = usable.where(member).select("vec_id", "embedding").join(entries.select("embedding", "entry"), "embedding")
    asking = stored(asking.select("vec_id", "entry").distinct(), "queries")
    query_blocks = max(1, -(-asking.count() // block))
    queries = indexed.join(asking.select("entry").distinct(), "entry", "left_semi").select(
        "entry", "embedding", F.pmod(F.xxhash64("entry"), F.lit(query_blocks)).cast("int").alias("asked")
    )
    routed = queries.mapInPandas(
        routes, "query long, vector array<double>, asked int, left_cell int, part int, visits array<int>"
    )
    parts = F.element_at(F.lit([int(b) for b in np.maximum(blocks, 1)]), F.col("left_cell") + 1)
    blocked = indexed.withColumn("part", F.pmod(F.xxhash64("entry"), parts).cast("int"))
    blocked = blocked.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    keys = ["left_cell", "part", "asked"]
    found = routed.groupBy(*keys).cogroup(blocked.groupBy(*keys)).applyInPandas(
        ranked, "query long, entry long, score double"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "entry")
    hits = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    by_id = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = (
        hits.join(entries.select("entry", "ids"), "entry")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("place", F.row_number().over(by_id))
        .where(F.col("place") <= k + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("answer"))
    )
    others = F.slice(F.filter("answer", lambda a: a["vec_id"] != F.col("query_id")), 1, k)
    return (
        asking.withColumnRenamed("vec_id", "query_id")
        .join(answers, asking["entry"] == answers["query"])
        .select("query_id", F.posexplode(others).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(read_corpus(spark, location, "embeddings"), lambda vec_id: vec_id % 20 == 0)
