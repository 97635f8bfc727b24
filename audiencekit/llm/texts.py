"""Shared helpers: corpus tables, stored intermediate results, and words as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.session import stored
from audiencekit.sources.tables import table_path

#: Bytes that end a word: space and the control characters from tab to carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that end a word of letters: everything in ASCII but a-z (texts are lower-cased first).
NON_LETTERS = (np.arange(256) < 0x80) & ~((np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A))
#: Texts are hashed in runs of rows of about this many bytes, to bound the memory of a task.
RUN_BYTES = 1 << 20
#: Rows up to which a table of ids is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[str, np.ndarray] = {}


def read_corpus(spark: SparkSession, location: str, table: str) -> DataFrame:
    """A corpus table (``documents``, ``labels``, ``benchmark``, ``embeddings``) under ``location``."""
    return spark.read.parquet(table_path(location, table))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a stored table, marked for broadcasting if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def fold_of(column: Column, folds: int) -> Column:
    """The stable fold of a key: crc32 of its text form, modulo ``folds``; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def drawn_by_hash(df: DataFrame, group: str, most: int, parts: int = 4) -> DataFrame:
    """At most ``most`` distinct texts of each group, by hash of ``text``, with their ``place`` in a part of the group.

    ``df`` has ``text`` and ``group`` only. A threshold on the hash, from the approximate number of a group's
    distinct texts, first leaves about twice as many as are wanted. So what is shuffled, and what a task
    gets, does not grow with the table. The numbers, one for each group, are broadcast.
    """
    sizes = df.groupBy(group).agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    drawn = F.pmod(F.xxhash64("text", F.lit(2)), F.lit(1 << 30)).cast("double") * F.col("texts") < float(2 * most << 30)
    few = df.join(F.broadcast(sizes), group).where(drawn).select(df.columns).distinct()
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    order = Window.partitionBy(group, part).orderBy(F.xxhash64("text", F.lit(1)), "text")
    return few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most // parts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its row offsets; a NULL text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(ends):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def runs(offsets: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z, leaving every other byte as it is."""
    return np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data).astype(np.uint8)


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < length:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(length, RUN_BYTES) + 1, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts: byte ranges, and where each text's words begin in them."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    sums: np.ndarray

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of byte ranges (by default the words); equal bytes have equal hashes anywhere."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mixed((self.sums[ends] - self.sums[starts]) * _powers(len(self.data) + 1)[1][starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def split_words(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray = BLANKS) -> Words:
    """Split lower-cased texts, given as bytes and row offsets, at the bytes marked in ``ends_word``."""
    inside = ~ends_word[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:-1]
    closes[:-1] &= ~inside[1:] | fresh[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), sums)


def word_runs(column: pa.Array, ends_word: np.ndarray = BLANKS) -> Iterator[tuple[int, int, Words]]:
    """The words of a column of texts, A-Z in lower case, by row range (first, last, words)."""
    data, offsets = text_bytes(column)
    for first, last in runs(offsets):
        part = lower_ascii(data[offsets[first] : offsets[last]])
        yield first, last, split_words(part, offsets[first : last + 1] - offsets[first], ends_word)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    firsts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[firsts], np.diff(np.append(firsts, len(values)))


def found(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values in a sorted table, and which of them are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def row_sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of each row's values, where row i holds values[firsts[i]:firsts[i + 1]]."""
    totals = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return totals[firsts[1:]] - totals[firsts[:-1]]
