"""An index of live texts that finds exact copies, kept by cuckoo filters over text digests.

Digests are spread over shards. Each shard has a cuckoo filter with a 16-bit mark for every digest that is
live there, and the rows behind them are stored beside it. A digest that the filter does not know is new,
and nothing stored has to be read for it; one that it seems to know is checked against the stored rows.
Marks can be removed again when the last row of a text goes. A filter that is too full is built anew, twice
as large, from the stored rows.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.texts import broadcast_if_small, counted, mixed, read_corpus, stored
from audiencekit.session import ship_package_code

#: Rows for which a new index has one shard.
SHARD_ROWS = 500_000
#: Digests that are added to a filter at a time.
CHUNK = 1 << 16
SLOTS = 4  # marks in a bucket
MOVES = 200  # rounds of moving marks before a filter counts as full


class CuckooFilter:
    """16-bit marks of 64-bit keys, each in one of two buckets. Adding and removing work on arrays of keys."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks  # a power of two of buckets, 0 for a free slot

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """An empty filter that ``n`` keys fill to two thirds at most."""
        return cls(np.zeros((1 << int(max(n * 3 // 2, SLOTS) // SLOTS).bit_length(), SLOTS), np.uint16))

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(mark.astype(np.uint64)) & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark, first and second bucket of each key."""
        spread = mixed(keys.view(np.uint64))
        mark = np.maximum(spread >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        bucket = (spread & np.uint64(len(self.marks) - 1)).astype(np.int64)
        return mark, bucket, self._other(bucket, mark)

    def seems_to_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every key held, and for about one in 10,000 others."""
        mark, one, two = self._places(keys)
        return ((self.marks[one] == mark[:, None]) | (self.marks[two] == mark[:, None])).any(axis=1)

    def _settle(self, mark: np.ndarray, bucket: np.ndarray, free: bool) -> np.ndarray:
        """Write marks to free slots of their buckets, or else clear equal marks there; True for those done."""
        done = np.zeros(len(mark), bool)
        for slot in range(SLOTS):
            held = self.marks[bucket, slot]
            at = np.flatnonzero(~done & (held == (0 if free else mark)))
            at = at[np.unique(bucket[at], return_index=True)[1]]  # one mark for each slot
            self.marks[bucket[at], slot] = mark[at] if free else 0
            done[at] = True
        return done

    def add(self, keys: np.ndarray) -> bool:
        """Add distinct keys that are not held; False if the filter is too full, and then of no more use."""
        mark, bucket, other = self._places(keys)
        done = self._settle(mark, bucket, True)
        mark, bucket = mark[~done], other[~done]
        chance = np.random.default_rng(len(keys))
        for _ in range(MOVES):
            done = self._settle(mark, bucket, True)
            mark, bucket = mark[~done], bucket[~done]
            if not len(mark):
                return True
            # Take the place of a mark in each full bucket; that one moves on to its other bucket.
            at = np.unique(bucket, return_index=True)[1]
            slot = chance.integers(0, SLOTS, len(at))
            moved = self.marks[bucket[at], slot]
            self.marks[bucket[at], slot] = mark[at]
            mark[at], bucket[at] = moved, self._other(bucket[at], moved)
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Remove distinct keys, all of which must be held."""
        mark, one, two = self._places(keys)
        while len(mark):
            done = self._settle(mark, one, False)
            done[~done] = self._settle(mark[~done], two[~done], False)
            mark, one, two = mark[~done], one[~done], two[~done]


@dataclass(frozen=True)
class CopyIndex:
    """The live rows, the shards' filters, and the keys of texts that were added more than once."""

    shards: int
    rows: DataFrame  # doc_id, digest, key, shard
    filters: DataFrame  # shard, marks
    repeated: DataFrame  # key


def digests(documents: DataFrame, shards: int) -> DataFrame:
    """SHA-256 of each text with A-Z in lower case (NULL counts as empty), a 64-bit key of it, and its shard."""
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(lower, 256).alias("digest"))
    rows = rows.withColumn("key", F.xxhash64("digest"))
    return rows.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))


def empty_index(spark: SparkSession, shards: int = 1) -> CopyIndex:
    """An index without rows. More shards bound what one task holds of a larger corpus."""
    empty = lambda schema: spark.createDataFrame([], schema)
    rows = empty("doc_id long, digest string, key long, shard int")
    return CopyIndex(shards, rows, empty("shard int, marks binary"), empty("key long"))


def _stored_marks(shard: int, marks: np.ndarray | None) -> pd.DataFrame:
    return pd.DataFrame({"shard": [shard], "marks": [None if marks is None else marks.tobytes()], "key": [None]})


def _filter_of(filters: pd.DataFrame, n: int) -> CuckooFilter:
    if len(filters):
        return CuckooFilter(np.frombuffer(filters["marks"].iloc[0], np.uint16).reshape(-1, SLOTS).copy())
    return CuckooFilter.for_keys(n)


def _look_up(arrivals: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """The arriving keys that the shard's filter seems to hold."""
    keys = np.unique(arrivals["key"].to_numpy(np.int64))
    held = _filter_of(filters, 0).seems_to_hold(keys)
    return pd.DataFrame({"key": keys[held]})


def _add(arrivals: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """Add arriving keys to their shard's filter: the new filter, and the keys that arrived more than once.

    A filter that overflows is returned without marks.
    """
    shard = int((arrivals if len(arrivals) else filters)["shard"].iloc[0])
    fresh = arrivals[~arrivals["live"].astype(bool)]
    keys, copies = fresh["key"].to_numpy(np.int64), fresh["copies"].to_numpy()
    index, seen, again, fits = _filter_of(filters, len(keys)), [np.zeros(0, np.int64)], [keys[copies > 1]], True
    for first in range(0, len(keys), CHUNK):
        chunk, n = counted(keys[first : first + CHUNK])
        hits = index.seems_to_hold(chunk) if fits else np.ones(len(chunk), bool)
        hits[hits] = np.isin(chunk[hits], np.concatenate(seen))
        again += [chunk[hits], chunk[n > 1]]
        seen.append(chunk[~hits])
        fits = fits and index.add(chunk[~hits])
    again = np.unique(np.concatenate(again))
    marks = _stored_marks(shard, index.marks if fits else None)
    return pd.concat([marks, pd.DataFrame({"shard": shard, "marks": None, "key": again})]).astype({"key": "Int64"})


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """A filter of a shard's keys, as large as they need."""
    keys, size = rows["key"].to_numpy(np.int64), 2 * len(rows)
    while not (index := CuckooFilter.for_keys(size)).add(keys):
        size *= 2
    return _stored_marks(int(rows["shard"].iloc[0]), index.marks)[["shard", "marks"]]


def insert(index: CopyIndex, documents: DataFrame) -> CopyIndex:
    """The index with more documents (``doc_id``, ``text``), each whole text."""
    ship_package_code()
    rows = stored(digests(documents, index.shards), "digests")

    def collapse(batches):
        for batch in batches:  # copies of one text shrink here, so that no shard receives them all
            pairs = pa.Table.from_batches([batch]).group_by(["shard", "key"]).aggregate([([], "count_all")])
            yield from pairs.rename_columns(["shard", "key", "copies"]).to_batches()

    arrivals = rows.select("shard", "key").mapInArrow(collapse, "shard int, key long, copies long")
    known = arrivals.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(_look_up, "key long")
    live = stored(index.rows.select("key").join(broadcast_if_small(stored(known, "hits")), "key", "left_semi").distinct(), "live")
    marked = arrivals.join(broadcast_if_small(live.withColumn("live", F.lit(True))), "key", "left").fillna(False, "live")
    added = marked.select("shard", "key", "copies", "live").groupBy("shard").cogroup(index.filters.groupBy("shard"))
    added = stored(added.applyInPandas(_add, "shard int, marks binary, key long"), "added")
    all_rows = index.rows.unionByName(rows)
    filters = added.where("marks IS NOT NULL").select("shard", "marks")
    full = added.where("marks IS NULL AND key IS NULL").select("shard")
    if not full.isEmpty():
        keys = all_rows.select("shard", "key").join(F.broadcast(full), "shard", "left_semi").distinct()
        filters = stored(filters.unionByName(keys.groupBy("shard").applyInPandas(_build, "shard int, marks binary")), "filters")
    repeated = added.where("key IS NOT NULL").select("key").unionByName(live)
    return CopyIndex(index.shards, all_rows, filters, stored(index.repeated.unionByName(repeated).distinct(), "repeated"))


def delete(index: CopyIndex, ids: DataFrame) -> CopyIndex:
    """The index without the rows whose ``doc_id`` is in ``ids``; unknown ids change nothing."""
    ship_package_code()
    ids = broadcast_if_small(stored(ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "ids"))
    left = stored(index.rows.join(ids, "doc_id", "left_anti"), "rows")
    gone = index.rows.join(ids, "doc_id", "left_semi").select("shard", "key").distinct()
    gone = gone.join(left.select("key").distinct(), "key", "left_anti")

    def remove(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        filters = filters[["shard", "marks"]]
        if not len(keys) or not len(filters):
            return filters
        marks = _filter_of(filters, 0)
        marks.remove(keys["key"].to_numpy(np.int64))
        return _stored_marks(int(keys["shard"].iloc[0]), marks.marks)[["shard", "marks"]]

    kept = gone.select("shard", "key").groupBy("shard").cogroup(index.filters.groupBy("shard"))
    return CopyIndex(index.shards, left, stored(kept.applyInPandas(remove, "shard int, marks binary"), "filters"), index.repeated)


def copies(index: CopyIndex) -> DataFrame:
    """What becomes of each live row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts, the one with the largest ``doc_id`` stays; rows that repeat it stay with it.
    A row without an id gives way to any that has one. Rows whose text never met a copy are settled by the
    filters alone; the others are compared by their whole digests.
    """
    repeated = broadcast_if_small(index.repeated)
    groups = index.rows.join(repeated, "key", "left_semi").groupBy("digest")
    groups = groups.agg(F.max("doc_id").alias("newest"), F.count("*").alias("n")).where("n > 1")
    rows = index.rows.join(broadcast_if_small(stored(groups, "copies")), "digest", "left")
    keep = F.coalesce("newest", "doc_id")
    return rows.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, location: str) -> DataFrame:
    """Exact copies among all documents, found by adding them to an empty index."""
    documents = read_corpus(spark, location, "documents")
    return copies(insert(empty_index(spark, 1 + documents.count() // SHARD_ROWS), documents))
