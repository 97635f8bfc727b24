"""How far the word use of each source departs from the other sources of its language.

The counts of a language's terms are cut into blocks. In a block, every source is a segment tree over
the same term ids, and equal subtrees, of one source or of several, are one shared node. Two sources are
compared by walking their trees together, level by level: a pair of nodes that turns up again is not
walked again but counted, so that each pair of equal counts is priced once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.texts import NON_LETTERS, counted, found, read_corpus, stored, word_runs
from audiencekit.session import ship_package_code

#: Counts in a block (terms times sources), and node pairs that are walked at a time.
BLOCK_CELLS = 1 << 18
#: Term counts that a task gathers before it passes them on, about 100 MB with their texts.
HELD_COUNTS = 1_000_000
#: Marks the places that fill a tree up to a power of two.
NO_TERM = -1


def term_counts(documents: DataFrame) -> DataFrame:
    """Per task, language, source and term: ``docs`` that hold the term, and its occurrences ``n``."""
    ship_package_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        known, texts, held, rows = np.zeros(0, np.uint64), np.zeros(0, object), [], 0

        def flush() -> pa.RecordBatch:
            group, term, docs, n = (np.concatenate(part) for part in zip(*held))
            order = np.lexsort((term, group))
            group, term = group[order], term[order]
            firsts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (term[1:] != term[:-1])]))
            names = list(groups)
            codes = pa.array(group[firsts], pa.int32())
            columns = [pa.array([name[side] for name in names], pa.string()).take(codes) for side in (0, 1)]
            columns.append(pa.array(texts[found(term[firsts], known)[0]], pa.string()))
            columns += [pa.array(np.add.reduceat(values[order], firsts)) for values in (docs, n)]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "docs", "n"])

        for batch in batches:
            keys = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
            codes = np.array([groups.setdefault(key, len(groups)) for key in keys], dtype=np.int64)
            for first, last, words in word_runs(batch["text"], NON_LETTERS):
                if not len(words.starts):
                    continue
                hashes = words.hashes()
                terms, example, at = np.unique(hashes, return_index=True, return_inverse=True)
                fresh = ~found(terms, known)[1]
                spans = zip(words.starts[example[fresh]].tolist(), words.ends[example[fresh]].tolist())
                data = words.data.tobytes()
                known = np.concatenate([known, terms[fresh]])
                texts = np.concatenate([texts, np.array([data[a:b].decode() for a, b in spans], object)])
                order = np.argsort(known)
                known, texts = known[order], texts[order]
                row = np.repeat(np.arange(last - first), words.counts)
                in_row, n = counted(row * len(terms) + at)
                row, at = np.divmod(in_row, len(terms))
                held.append((codes[first:last][row], terms[at], np.ones(len(n), np.int64), n))
                rows += len(n)
                if rows >= HELD_COUNTS:
                    yield flush()
                    known, texts, held, rows = known[:0], texts[:0], [], 0
        if held:
            yield flush()

    return documents.mapInArrow(count, "lang string, source string, term string, docs long, n long")


def chances(counts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / places), exactly, for fewer than 9 * 10**15 places."""
    whole, rest = np.zeros(np.broadcast(counts, places).shape, np.int64), counts + 2
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, places)
        whole = whole * 1000 + step
    return whole + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)**2 / (p + q)) for chances of one term."""
    return (p - q) ** 2 // (p + q)


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Segment trees over the rows of ``counts``, whose equal subtrees are one node.

    Returns the count of each leaf, the two children of each node by level from the leaves up, and the
    root of each row. The number of columns must be a power of two.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    while nodes.shape[1] > 1:
        size = nodes.max() + 1
        pairs, up = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        levels.append(np.divmod(pairs, size))
        nodes = up.reshape(len(counts), -1)
    return leaves, levels, nodes[:, 0]


def tree_gaps(counts: np.ndarray, places: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of the gaps between rows ``a`` and ``b`` of ``counts``, each row with its number of places."""
    width = 1 << max(counts.shape[1] - 1, 0).bit_length()
    padded = np.full((len(counts), width), NO_TERM, np.int64)
    padded[:, : counts.shape[1]] = counts
    leaves, levels, roots = shared_trees(padded)
    sums = np.zeros(len(a), np.int64)
    step = max(BLOCK_CELLS // width, 1)
    for first in range(0, len(a), step):
        mine, theirs = a[first : first + step], b[first : first + step]
        pair, left, right, times = np.arange(len(mine)), roots[mine], roots[theirs], np.ones(len(mine), np.int64)
        for low, high in reversed(levels):
            size = int(max(low.max(), high.max())) + 1
            both = np.concatenate([(pair * size + side[left]) * size + side[right] for side in (low, high)])
            order = np.argsort(both)
            both, times = both[order], np.tile(times, 2)[order]
            firsts = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
            times = np.add.reduceat(times, firsts)
            rest, right = np.divmod(both[firsts], size)
            pair, left = np.divmod(rest, size)
        p, q = chances(leaves[left], places[mine[pair]]), chances(leaves[right], places[theirs[pair]])
        value = np.where(leaves[left] == NO_TERM, 0, gaps(p, q) * times)
        sums[first : first + step] = np.add.reduceat(value, np.searchsorted(pair, np.arange(len(mine))))
    return sums


def _compare_block(most: int):
    """Compare all sources of a language on one block of its terms."""

    def compare(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        lang, names = sources["lang"].iloc[0], sources["source"].to_numpy()
        places = sources["places"].to_numpy()
        a, b = np.triu_indices(len(names), 1)
        sums, best = np.zeros(len(a), np.int64), []
        if len(terms):
            term, texts = pd.factorize(terms["term"], sort=True)
            row, n = np.searchsorted(names, terms["source"].to_numpy()), terms["n"].to_numpy()
            counts = np.zeros((len(names), len(texts)), np.int64)
            counts[row, term] = n
            total = counts.sum(axis=0)
            sums = tree_gaps(counts[:, np.argsort(-total, kind="stable")], places, a, b)  # rare terms share most
            p, q = chances(n, places[row]), chances(total[term], sources["lang_places"].to_numpy()[row])
            value, over = gaps(p, q), p > q
            order = np.lexsort((term, -value, row))
            order = order[over[order]]
            place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            order = order[place < most]
            best = [pd.DataFrame({"source": names[row[order]], "part": "term", "item": texts[term[order]], "value": value[order]})]
        pairs = pd.DataFrame({"source": names[a], "part": "pair", "item": names[b], "value": sums})
        return pd.concat([pairs, *best]).assign(lang=lang)[["lang", "source", "part", "item", "value"]]

    return compare


def source_divergence(documents: DataFrame, min_docs: int = 10, most: int = 10) -> DataFrame:
    """Compare every source with the others of its language, and list the terms that set it apart.

    ``documents`` needs ``text``, ``lang`` and ``source``, where NULL counts as empty text; other columns are
    ignored, and each row is a document. Terms are runs of letters and of characters beyond ASCII, with
    A-Z in lower case, in whole texts; a language keeps those that ``min_docs`` of its documents hold. A
    term's chance in a source is smoothed by two more occurrences of every kept term, in parts of 10**9.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by value, ties by item). Part
    ``pair`` has all other sources of the language, with the sum of all terms' gaps. Part ``term`` has the
    ``most`` terms whose chance exceeds that in the whole language by the greatest gap. A source without
    terms is compared like any other; a language without kept terms has sums of 0.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    documents = documents.select(text("lang"), text("source"), text("text"))
    by_term = term_counts(documents).repartition("lang", "term").groupBy("lang", "term", "source")
    by_term = by_term.agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    holders = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = stored(by_term.withColumn("holders", holders).where(F.col("holders") >= min_docs).drop("docs", "holders"), "terms")

    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_n"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = documents.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    terms, count = F.coalesce("terms", F.lit(0)), F.count("*").over(Window.partitionBy("lang"))
    sources = stored(
        sources.select(
            "lang",
            "source",
            (F.coalesce("n", F.lit(0)) + 2 * terms).alias("places"),
            (F.coalesce("lang_n", F.lit(0)) + 2 * terms).alias("lang_places"),
            F.greatest(F.ceil(terms * count / BLOCK_CELLS), F.lit(1)).alias("blocks"),
        ),
        "sources",
    )
    blocks = sources.select(F.col("lang").alias("lang"), F.col("blocks").alias("parts")).distinct()
    placed = kept.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "parts")).drop("parts")
    everywhere = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found_parts = stored(
        placed.groupBy("lang", "block")
        .cogroup(everywhere.groupBy("lang", "block"))
        .applyInPandas(_compare_block(most), "lang string, source string, part string, item string, value long"),
        "block-gaps",
    )
    pairs = found_parts.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    turned = pairs.select("lang", F.col("item").alias("source"), "part", F.col("source").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(turned).unionByName(found_parts.where("part = 'term'")).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= most))


def document_source_divergence(spark: SparkSession, location: str) -> DataFrame:
    """The audit of all documents, by their language and source."""
    return source_divergence(read_corpus(spark, location, "documents"))
