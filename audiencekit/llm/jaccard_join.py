"""Documents linked by the Jaccard similarity of their word shingles, found with parity sketches.

A document's sketch has segments, and every shingle is XORed into one of them. A shingle that only one
of two documents has changes at most one segment, so the segments in which two sketches differ are no
more than the shingles that are not shared, and a similarity threshold bounds those by the set sizes.
With more segments than that bound, linked documents agree on at least one: an equality join on
segments, per band of set sizes, finds every linked pair. Candidates are grouped into clusters and
verified there, in blocks of bounded size: by the Hamming distance of bit sketches, then on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.texts import Words, broadcast_if_small, counted, found, mixed, read_corpus, stored, word_runs
from audiencekit.operators.components import connected_components, stars
from audiencekit.session import ship_package_code

#: Shingles that one verification task holds, about 24 MB of hashes.
BLOCK_SHINGLES = 3_000_000
#: Documents of a cluster that every one of its blocks sees, to connect the blocks early.
PIVOTS = 32
SKETCH_BITS = 4096
#: Shingles whose holders are counted together in a task, about 80 MB with their work space.
COUNT_SHINGLES = 1_500_000
#: Segment keys that a task combines before they are shuffled, about 15 MB with their work space.
KEY_BLOCK = 200_000
#: A shingle is common if one of so many documents holds it.
COMMON_SHARE = 1000
#: Common shingles that every task knows, 3 MB; the others only make more candidates.
COMMON_SHINGLES = 200_000


def size_bands(largest: int) -> np.ndarray:
    """Lower ends of the bands of set sizes, each about twice the one before."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 2 + 1)
    return np.array(ends)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, text after text, and where each text's begin.

    A text with fewer words than ``width`` has its whole sequence as its one shingle.
    """
    hashes, counts = words.hashes(), words.counts
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + words.firsts[:-1][rows]
    left = np.minimum(counts[rows], width)
    value = left.astype(np.uint64)
    for k in range(width):
        step = mixed(value * np.uint64(0x9E3779B97F4A7C15) + hashes[np.minimum(at + k, max(len(hashes) - 1, 0))])
        value = np.where(k < left, step, value)
    order = np.lexsort((value, rows))
    rows, value = rows[order], value[order]
    fresh = np.ones(len(value), dtype=bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (value[1:] != value[:-1])
    return value[fresh], np.searchsorted(rows[fresh], np.arange(len(n) + 1))


def set_ids(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values ^ np.uint64(0x5851F42D4C957F2D)))])
    return mixed(sums[firsts[1:]] - sums[firsts[:-1]] + np.diff(firsts).astype(np.uint64)).view(np.int64)


def common_shingles(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of all documents in ascending order, and about how many hold each."""
    ship_package_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, shingles, texts = [], 0, 0

        def flush() -> pa.RecordBatch:
            values, holders = counted(np.concatenate(block))
            common = holders >= max(2, texts // COMMON_SHARE)
            columns = [pa.array(values[common].view(np.int64)), pa.array(holders[common])]
            return pa.RecordBatch.from_arrays(columns, names=["shingle", "holders"])

        for batch in batches:
            for first, last, words in word_runs(batch["text"]):
                block.append(shingle_sets(words, width)[0])
                shingles += len(block[-1])
                texts += last - first
                if shingles >= COUNT_SHINGLES:
                    yield flush()
                    block, shingles, texts = [], 0, 0
        if block:
            yield flush()

    totals = documents.select("text").mapInArrow(count, "shingle long, holders long").groupBy("shingle")
    most = totals.agg(F.sum("holders").alias("holders")).orderBy(F.desc("holders"), "shingle").limit(COMMON_SHINGLES)
    table = most.toArrow()
    values = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], table["holders"].to_numpy()[order]


def segment_keys(
    values: np.ndarray, firsts: np.ndarray, percent: int, common: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each set's sketch segments, and where each set's keys begin.

    A set also gets keys for each larger band in which a partner may be. It has one key more than the
    segments in which its largest partner there can differ, and leaves out the others: those whose rarest
    shingle is the most common first, since they are often equal in documents that share just a passage,
    then those with the fewest shingles. No linked pair is lost: it agrees on more segments than either
    side leaves out, so both keep the last of those in this order. Equal sets need no keys.
    """
    at, known = found(values, common[0])
    holders = np.zeros(len(values), dtype=np.int64)
    holders[known] = common[1][at[known]]
    sizes = np.diff(firsts)
    bands = size_bands(int(sizes.max(initial=1)) * 100 // percent * 2)
    own = np.searchsorted(bands, sizes, side="right") - 1
    keys, rows = [], []
    widest = np.searchsorted(bands, sizes * 100 // percent, side="right") - 1  # where the largest partners are
    for up in range(int((widest - own).max(initial=0)) + 1):
        band = np.minimum(own + up, len(bands) - 2)
        takes = (sizes > 0) & (own + up <= widest)
        largest = bands[band + 1] - 1
        apart = 2 * largest * (100 - percent) // (100 + percent)
        partner = np.minimum(largest, sizes * 100 // percent)
        differ = (sizes + partner) * (100 - percent) // (100 + percent)
        takes &= differ > 0
        segments = np.where(takes, apart + apart // 4 + 2, 0)
        begins = np.cumsum(segments) - segments
        row = np.repeat(np.arange(len(sizes)), np.where(takes, sizes, 0))
        chosen = np.repeat(takes, sizes)
        value = values[chosen]
        slot = begins[row] + ((value >> np.uint64(8)) % segments[row].astype(np.uint64)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        codes = mixed(value[order])
        held = np.zeros(segments.sum(), dtype=np.uint64)
        rarest = np.full(len(held), np.iinfo(np.int64).max)
        slot = slot[order]
        starts = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]])) if len(slot) else np.zeros(0, int)
        if len(starts):
            held[slot[starts]] = np.bitwise_xor.reduceat(codes, starts)
            rarest[slot[starts]] = np.minimum.reduceat(holders[chosen][order], starts)
        owner = np.repeat(np.arange(len(sizes)), segments)
        place = (np.arange(len(held)) - begins[owner] + (band[owner] << 40)).astype(np.uint64)
        telling = np.lexsort((place, np.bincount(slot, minlength=len(held)), -rarest, owner))
        telling = telling[np.arange(len(held)) - begins[owner] >= (segments - differ - 1)[owner]]
        keys.append(mixed(mixed(held) + place * np.uint64(0x9E3779B97F4A7C15))[telling])
        rows.append(owner[telling])
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(keys)[order].view(np.int64), np.searchsorted(np.concatenate(rows)[order], np.arange(len(sizes) + 1))


def _lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values, pa.int64()))


def numbered_sets(documents: DataFrame, width: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``set_id``."""
    ship_package_code()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_runs(batch["text"]):
                values, firsts = shingle_sets(words, width)
                columns = [pa.array(np.diff(firsts), pa.int64()), pa.array(set_ids(values, firsts))]
                doc_ids = batch["doc_id"].slice(first, last - first)
                yield pa.RecordBatch.from_arrays([doc_ids, *columns], names=["doc_id", "n_shingles", "set_id"])

    return documents.mapInArrow(number, "doc_id long, n_shingles long, set_id long")


def combined_keys(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer keys that connect the same owners: each key once, and one more key for each link found here."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = keys[1:] != keys[:-1]
    heads = owners[fresh][np.cumsum(fresh) - 1]
    nodes, roots = stars(owners[owners != heads], heads[owners != heads])
    links = mixed(mixed(nodes.view(np.uint64)) + roots.view(np.uint64)).view(np.int64)
    return np.concatenate([keys[fresh], links, links]), np.concatenate([owners[fresh], nodes, roots])


def candidate_links(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect all sets whose sketches agree on a segment.

    The keys of all segments take more room than the texts. They are shuffled once and never stored.
    Tasks combine the keys they make, so a segment that very many documents share is no bottleneck.
    """
    ship_package_code()
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, width))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = [], 0

        def flush() -> pa.RecordBatch:
            columns = combined_keys(*(np.concatenate(side) for side in zip(*block)))
            return pa.RecordBatch.from_arrays([pa.array(side) for side in columns], names=["key", "set_id"])

        for batch in batches:
            for _, _, words in word_runs(batch["text"]):
                values, firsts = shingle_sets(words, width)
                keys, begins = segment_keys(values, firsts, percent, common.value)
                block.append((keys, np.repeat(set_ids(values, firsts), np.diff(begins))))
                rows += len(keys)
                if rows >= KEY_BLOCK:
                    yield flush()
                    block, rows = [], 0
        if block:
            yield flush()

    keyed = documents.select("text").mapInArrow(sketch, "key long, set_id long")
    least = F.min("set_id").over(Window.partitionBy("key"))
    return keyed.select(F.col("set_id").alias("a"), least.alias("b")).where("a <> b")


def link_sets(sets: list[np.ndarray], groups: np.ndarray, percent: int, asking: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all linked sets of one block, as pairs of positions.

    ``groups`` says which sets are known to be connected; pairs within a group are not compared, and
    at least one of a pair must be ``asking``. Sketches rule out most pairs, whole sets decide.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(-sizes, kind="stable")
    sizes, groups, asking = sizes[order], groups[order].copy(), asking[order]
    parity = np.zeros((len(sets), SKETCH_BITS // 64), dtype=np.uint64)
    for row, at in enumerate(order):
        bits = np.bincount((sets[at] & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
        parity[row] = np.packbits(bits.astype(np.uint8)).view(np.uint64)
    smallest = np.searchsorted(-sizes, -(sizes * percent / 100), side="right")  # partners are no smaller
    links = []
    for row in range(len(sets)):
        rest = np.arange(row + 1, smallest[row])
        rest = rest[(groups[rest] != groups[row]) & (asking[rest] | asking[row])]
        if not len(rest):
            continue
        apart = np.bitwise_count(parity[rest] ^ parity[row]).sum(axis=1, dtype=np.int64)
        rest = rest[apart * (100 + percent) <= (sizes[rest] + sizes[row]) * (100 - percent)]
        for other in rest:
            if groups[other] == groups[row]:
                continue
            shared = len(np.intersect1d(sets[order[row]], sets[order[other]], assume_unique=True))
            if 100 * shared >= percent * (sizes[row] + sizes[other] - shared):
                links.append((int(order[row]), int(order[other])))
                groups[groups == groups[other]] = groups[row]
    return links


def _compare(percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, cluster in rows.sort_values("asking", ascending=False).groupby("cluster", sort=False):
            cluster = cluster.drop_duplicates("set_id")
            ids = cluster["set_id"].to_numpy()
            sets = [np.asarray(v, dtype=np.int64).view(np.uint64) for v in cluster["shingles"]]
            asking = cluster["asking"].to_numpy(dtype=bool)
            links += [(ids[a], ids[b]) for a, b in link_sets(sets, cluster["known"].to_numpy(), percent, asking)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def verified_links(clusters: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect whatever is linked among the members of each cluster.

    ``clusters``, a stored table, has ``set_id``, ``cluster``, ``n``, the size of the set, and ``doc_id``, a
    document with it. Shingles are shuffled once, to the task that compares them. Small clusters
    are packed together; one beyond the size of a block is cut into blocks that share a few pivots.
    After that, only sets outside the cluster's largest connected group still have to meet all of its
    blocks, since pairs inside that group can add nothing.
    """
    places = ["task", "cluster", "set_id", "known", "asking"]
    columns = ["doc_id", *places]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["set_id"].to_numpy()
            for first, last, words in word_runs(batch["text"]):
                values, firsts = shingle_sets(words, width)
                placed = [batch[name].slice(first, last - first) for name in places]
                lists = _lists(values.view(np.int64), firsts)
                rows = pa.RecordBatch.from_arrays([*placed, lists], names=[*places, "shingles"])
                # Rows that repeat a doc_id can have another text.
                yield rows.filter(pa.array(set_ids(values, firsts) == wanted[first:last]))

    def compared(plan: DataFrame) -> DataFrame:
        placed = broadcast_if_small(stored(plan.select(columns), "plan"))
        rows = documents.join(placed, "doc_id").select(*places, "text").mapInArrow(
            sets, "task long, cluster long, set_id long, known long, asking boolean, shingles array<long>"
        )
        return stored(rows.groupBy("task").applyInPandas(_compare(percent), "a long, b long"), "links")

    weights = stored(clusters.groupBy("cluster").agg(F.sum("n").alias("weight")), "weights")
    small = F.col("weight") <= BLOCK_SHINGLES
    packs = (weights.where(small).agg(F.sum("weight")).first()[0] or 0) // BLOCK_SHINGLES
    packs = max(packs, clusters.sparkSession.sparkContext.defaultParallelism)
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = clusters.join(weights, "cluster").withColumns({"known": F.col("set_id"), "asking": F.lit(True)})
    packed = members.where(small).withColumn("task", F.pmod(F.xxhash64("cluster"), F.lit(packs)))
    if weights.where(~small).isEmpty():
        return compared(packed)

    place = lambda *parts: F.xxhash64("cluster", *parts)
    cut = members.where(~small).withColumn("blocks", F.ceil(F.col("weight") / BLOCK_SHINGLES))
    cut = cut.withColumn("block", F.pmod("set_id", "blocks"))
    first = Window.partitionBy("cluster").orderBy(F.xxhash64("set_id"), "set_id")
    pivots = cut.withColumn("place", F.row_number().over(first)).where(F.col("place") <= PIVOTS)
    inside = [rows.withColumn("task", place("block")) for rows in (cut, pivots.withColumn("block", everywhere))]
    links = compared(packed.select(columns).unionByName(inside[0].select(columns)).unionByName(inside[1].select(columns)))

    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    known = cut.drop("known", "asking").join(roots, "set_id", "left").withColumn("known", F.coalesce("root", "set_id"))
    known = stored(known.select("doc_id", "cluster", "blocks", "block", "set_id", "n", "known"), "known")
    most = known.groupBy("cluster", "known").count().groupBy("cluster").agg(F.max_by("known", "count").alias("main"))
    strays = known.join(most, "cluster").where("known <> main")
    chunks = strays.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("chunks"))
    each_chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    asked = known.join(chunks, "cluster").withColumn("chunk", each_chunk).withColumn("asking", F.lit(False))
    asking = (
        strays.join(chunks, "cluster")
        .withColumn("chunk", F.pmod(F.xxhash64("set_id"), "chunks"))
        .withColumn("block", everywhere)
        .withColumn("asking", F.lit(True))
    )
    meeting = [side.withColumn("task", place("block", "chunk")).select(columns) for side in (asked, asking)]
    return links.unionByName(compared(meeting[0].unionByName(meeting[1])))


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` Jaccard similarity.

    ``documents`` needs integer ``doc_id`` and ``text``; other columns are ignored. A-Z counts as
    lower case; words end at space and at the control characters from tab to carriage return. A
    document's set holds its distinct shingles of ``width`` words, or its whole sequence if that is
    shorter. NULL texts and texts without words have an empty set and are linked with nothing.

    Returns a row per input row: ``doc_id``, ``n_shingles``, and ``component_id``, the smallest
    ``doc_id`` that links reach, itself included. Shingles are compared by 64-bit hashes.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    all_sets = stored(numbered_sets(texts, width), "sets")
    grown = connected_components(candidate_links(texts, width, percent))
    grown = grown.select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))
    ids = all_sets.where("n_shingles > 0").groupBy("set_id")
    ids = stored(ids.agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n")), "set-ids")
    clusters = stored(ids.withColumnRenamed("first_id", "doc_id").join(grown, "set_id"), "clusters")
    links = verified_links(clusters, texts, width, percent)

    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    grouped = ids.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = stored(grouped.join(smallest, "root").select("set_id", "component_id"), "labels")
    return (
        all_sets.select("doc_id", "n_shingles", "set_id")
        .join(broadcast_if_small(labels), "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )


def drop_similar(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of similar ones: the one with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id``, all stay or go together.
    """
    groups = similar_documents(documents, width, percent)
    dropped = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "dropped")
    return documents.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(documents.columns)


def document_similarity(spark: SparkSession, location: str) -> DataFrame:
    """Documents grouped by 3-word shingles that are at least 90 percent alike."""
    return similar_documents(read_corpus(spark, location, "documents"), width=3, percent=90)
