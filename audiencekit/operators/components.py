"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.session import ship_package_code, stored

#: Edges that a task replaces by stars at a time, about 100 MB with their work space.
EDGE_BLOCK = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (node, smallest node) that connect the same nodes as the edges (a, b), without loops."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while (least[left] != least[right]).any():
        lower = np.minimum(least[left], least[right])
        np.minimum.at(least, least[left], lower)
        np.minimum.at(least, least[right], lower)
        while (least[least] != least).any():
            least = least[least]
    moved = least != np.arange(len(nodes))
    return nodes[moved], nodes[least[moved]]


def contracted(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same components: every task turns its own edges, block by block, into stars."""
    ship_package_code()

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = [], 0

        def flush() -> pa.RecordBatch:
            ends = (np.concatenate([batch[side].to_numpy() for batch in block]) for side in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(side) for side in stars(*ends)], names=["a", "b"])

        for batch in batches:
            block.append(batch)
            rows += batch.num_rows
            if rows >= EDGE_BLOCK:
                yield flush()
                block, rows = [], 0
        if block:
            yield flush()

    return edges.mapInArrow(contract, "a long, b long")


def are_stars(links: DataFrame) -> bool:
    """Whether every node of the links (node, smaller node) is a root or hangs on one root alone."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(None).cast("long").alias("up"))
    )
    seen = ends.groupBy("node").agg(F.min("up").alias("low"), F.max("up").alias("high"), F.bool_or(F.isnull("up")).alias("root"))
    return seen.where("low IS NOT NULL AND (root OR low <> high)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``root``.

    ``edges`` has two long columns ``a`` and ``b``, never NULL; direction, repeats and loops do not
    matter. Each round hangs every node's larger neighbours, then its smaller ones, on its smallest
    neighbour, until only stars are left, which takes about the logarithm of the longest path. Tasks
    also contract the edges they hold, which saves rounds. Minima are combined before the shuffle, so
    a node with very many neighbours is no bottleneck.
    """
    links = stored(contracted(edges.where("a <> b").select("a", "b")).distinct(), "links")
    while not are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a")
        hung = smaller.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))
        )
        links = stored(contracted(hung.where("a <> b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
