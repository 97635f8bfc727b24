"""Language-model scores from a probabilistic suffix tree over text bytes, and from word counts.

The tree grows from short contexts to long ones, up to seven bytes. A context is tried only if the one without
its first byte is in the tree. It stays if it was seen often enough and its next bytes diverge from those of
the shorter context by more than it costs to list them. Each byte of a text is predicted by the longest
context in the tree that stands before it. Counts come from the whole training corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.texts import counted, fold_of, found, lower_ascii, read_corpus, row_sums, runs, split_words, stored, text_bytes, word_runs
from audiencekit.session import ship_package_code

#: Lengths of contexts that are counted together, each group in a pass over the texts. A pass costs more than
#: counting some contexts in vain that extend none of the tree.
STEPS = ((0, 1, 2, 3, 4), (5,), (6,), (7,))
DEPTH = STEPS[-1][-1]
#: Bytes of text whose grams are counted at a time, and counts that a task gathers before it passes them on.
GRAM_BYTES, HELD_COUNTS = 1 << 21, 1 << 21
#: A byte that no UTF-8 text holds: it surrounds every text, and its prediction is the text's end.
EDGE = 0xFF
#: Bits that say which contexts may be extended. Should two contexts share one, more are counted than needed.
EXTENDED_BITS = 1 << 27
#: Chances (contexts times bytes) of the tree that a task knows at a time, 200 MB with the links.
TREE_CELLS = 25_000_000
#: Texts are scored in runs of about this many bytes: larger ones leave no room for the tree in the processor's cache.
SCORED_BYTES = 1 << 18
#: Share of the training words from which a word's count is broadcast: at most a million such words.
FREQUENT = 1e-6


def framed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with edges between them, the place of each byte and each text's end there, and where each text's begin."""
    edges = (offsets + DEPTH * np.arange(len(offsets)))[:, None] + np.arange(DEPTH)
    padded = np.full(len(data) + edges.size, EDGE, dtype=np.uint8)
    predicted = np.ones(len(padded), dtype=bool)
    predicted[edges] = False
    padded[predicted] = data
    predicted[edges[1:, 0]] = True
    return padded, np.flatnonzero(predicted), offsets + np.arange(len(offsets))


def byte_grams(padded: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The bytes at some places with their contexts of ``length`` bytes, as numbers.

    The predicted byte comes first, then its context from the nearest byte to the farthest: dropping the
    lowest byte shortens the context. Eight bytes up to a place, read with the last one highest, are this number.
    """
    eight = np.ndarray(max(len(padded) - 7, 0), "<u8", padded, strides=(1,))
    return eight[at - 7] >> np.uint64(8 * (7 - length))


def extended_bit(contexts: np.ndarray) -> np.ndarray:
    """The bit of each context among ``EXTENDED_BITS``: the highest bits of a product, which depend on all bytes."""
    return ((contexts * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - EXTENDED_BITS.bit_length())).view(np.int64)


def extended_bits(tree: DataFrame) -> np.ndarray:
    """Which contexts of a level of the tree may be extended, as packed bits."""
    ship_package_code()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = extended_bit(batch["context"].to_numpy().view(np.uint64))
            columns = [pa.array((bit >> 3).astype(np.int32)), pa.array((1 << (bit & 7)).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["at", "bits"])

    marks = tree.select("context").distinct().mapInArrow(words, "at int, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    packed = np.zeros(EXTENDED_BITS >> 3, np.uint8)
    packed[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return packed


def merged_counts(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys and counts of many parts with each key once, or once for every ``HELD_COUNTS``."""
    keys, counts, held = [], [], 0
    for key, n in chain(parts, [(None, None)]):
        if keys and (key is None or held + len(key) > HELD_COUNTS):
            values, n_values = np.concatenate(keys), np.concatenate(counts)
            order = np.argsort(values, kind="stable")  # fast on parts that are in order
            values = values[order]
            firsts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))[: len(values)]
            yield values[firsts], np.add.reduceat(n_values[order], firsts) if len(firsts) else n_values
            keys, counts, held = [], [], 0
        if key is not None:
            keys.append(key)
            counts.append(n)
            held += len(key)


def frequent_grams(texts: DataFrame, lengths: tuple[int, ...], min_count: int, tree: DataFrame | None = None) -> DataFrame:
    """The bytes after contexts of some lengths: ``length``, ``context``, ``gram``, ``n`` and ``seen``, the context's total.

    Contexts seen fewer than ``min_count`` times are left out. With ``tree``, its contexts one byte shorter than
    the first of ``lengths``, only those that extend one of these are counted.
    """
    ship_package_code()
    extended = texts.sparkSession.sparkContext.broadcast(None if tree is None else extended_bits(tree))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in runs(offsets, GRAM_BYTES):
                part = lower_ascii(data[offsets[first] : offsets[last]])
                padded, at, _ = framed(part, offsets[first : last + 1] - offsets[first])
                keys, n = counted(byte_grams(padded, at, lengths[-1]))
                if extended.value is not None:
                    shorter = lengths[0] - 1
                    context = (keys >> np.uint64(8 * (lengths[-1] - shorter))) & np.uint64((1 << 8 * shorter) - 1)
                    bit = extended_bit(context)
                    kept = (extended.value.take(bit >> 3) >> (bit & 7).astype(np.uint8) & 1).view(bool)
                    keys, n = keys[kept], n[kept]
                yield keys, n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in merged_counts(grams(batches)):
            for length in reversed(lengths):
                if length < lengths[-1]:  # the same grams without their farthest byte, which keeps their order
                    keys = keys >> np.uint64(8)
                    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[: len(keys)]
                    keys, n = keys[firsts], np.add.reduceat(n, firsts) if len(firsts) else n
                context = keys & np.uint64((1 << 8 * length) - 1)
                columns = [np.full(len(keys), length, np.int32), context.view(np.int64), (keys >> np.uint64(8 * length)).astype(np.int32), n]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["length", "context", "next", "n"])

    counts = texts.select("text").mapInArrow(count, "length int, context long, next int, n long")
    counts = counts.repartition("length", "context").groupBy("length", "context", "next").agg(F.sum("n").alias("n"))
    seen = F.sum("n").over(Window.partitionBy("length", "context"))
    counts = counts.withColumn("seen", seen).where((F.col("seen") >= min_count) | (F.col("length") == 0))
    return counts.withColumn("gram", F.expr("shiftleft(bigint(next), 8 * length) | context")).drop("next")


def tree_level(grams: DataFrame, shorter: DataFrame, cost: float, prior: float) -> DataFrame:
    """The contexts of one length that stay, with the ``chance`` of each ``gram``'s first byte.

    Chances are smoothed towards those of the ``shorter`` contexts, weighted as ``prior`` predictions.
    """
    whole = Window.partitionBy("context")
    before = shorter.select(F.col("gram").alias("short"), F.col("chance").alias("before"))
    rows = grams.withColumn("short", F.shiftrightunsigned("gram", 8)).join(before, "short")
    gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("seen") / F.col("before"))).over(whole)
    rows = rows.withColumns({"gain": gain, "bytes": F.count("*").over(whole)}).where(F.col("gain") > cost * (F.col("bytes") + 5))
    chance = (F.col("n") + prior * F.col("before")) / (F.col("seen") + prior)
    return rows.select("length", "context", "gram", "seen", chance.alias("chance"))


def fit_tree(texts: DataFrame, min_count: int = 50, cost: float = 2.0, prior: float = 5.0) -> DataFrame:
    """A suffix tree of the texts: for each context its ``length``, ``context``, ``gram``, ``seen`` and ``chance``.

    A context stays if it was seen ``min_count`` times and its gain, the log-likelihood of its next bytes over
    that by the shorter context, exceeds ``cost`` for each distinct next byte and five more. A byte that never
    followed a context has the chance by the shorter one, times ``prior / (seen + prior)``.
    """
    levels = []
    for lengths in STEPS:
        grams = stored(frequent_grams(texts, lengths, min_count, levels[-1] if levels else None), "grams")
        for length in lengths:
            here = grams.where(F.col("length") == length)
            if length:
                level = tree_level(here, levels[-1], cost, prior)
            else:
                chance = (F.col("n") + prior / 256) / (F.col("seen") + prior)
                level = here.select("length", "context", "gram", "seen", chance.alias("chance"))
            levels.append(stored(level, f"tree-{length}"))
    tree = levels[0]
    for level in levels[1:]:
        tree = tree.unionByName(level)
    return tree


def nearest_three(links: np.ndarray) -> np.ndarray:
    """The longest context within any three bytes, the nearest first; negative if no longer one can follow."""
    width = links.shape[1]
    ends = np.zeros((width, width, width), np.int32)
    for first, one in enumerate(links[0]):
        if one:
            two = links[one][:, None]
            three = np.where(two > 0, links[two[:, 0]], 0)
            ends[first] = np.where(three > 0, three, -np.where(two > 0, two, one))
    return ends.ravel()


def tree_arrays(tree: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links from each context to those with one byte more, log10 chances of all next bytes, and the column of each byte.

    Bytes that the tree never saw share column 0. The longest contexts have no links.
    """
    length, context, following, log, unseen = (tree[name].to_numpy() for name in ("length", "context", "following", "log", "unseen"))
    known = np.unique(following[length == 0])
    column = np.zeros(256, np.int64)
    column[known] = np.arange(1, len(known) + 1)
    levels = []
    for level in range(1, DEPTH + 1):
        here = length == level
        levels.append((here, *np.unique(context[here].view(np.uint64), return_index=True, return_inverse=True)))
    nodes = 1 + sum(len(contexts) for _, contexts, _, _ in levels)
    links = np.zeros((nodes - len(levels[-1][1]), len(known) + 1), np.int32)
    logs = np.zeros((nodes, len(known) + 1), np.float32)
    logs[0] = unseen[length == 0].min(initial=0) - np.log10(256)
    logs[0, column[following[length == 0]]] = log[length == 0]
    shorter, start, end = np.zeros(1, np.uint64), 0, 1
    for here, contexts, example, at in levels:
        parent = found(contexts >> np.uint64(8), shorter)[0] + start
        links[parent, column[(contexts & np.uint64(0xFF)).astype(np.int64)]] = np.arange(len(contexts)) + end
        logs[end : end + len(contexts)] = logs[parent]
        logs[end : end + len(contexts)] += unseen[here][example][:, None]
        logs[at + end, column[following[here]]] = log[here]
        shorter, start, end = contexts, end, end + len(contexts)
    return links, logs, column


def byte_scores(padded: np.ndarray, at: np.ndarray, arrays: tuple[np.ndarray, ...]) -> np.ndarray:
    """log10 chance of the byte at each place, after its longest context in the tree.

    ``arrays`` are those of :func:`tree_arrays` and :func:`nearest_three`.
    """
    links, logs, column, nearest = arrays
    symbols, width, links = column[padded], links.shape[1], links.ravel()
    three = (symbols[2:] * width + symbols[1:-1]) * width + symbols[:-2]
    node = nearest.take(three.take(at - 3)).astype(np.int64)
    active = np.flatnonzero(node > 0)
    context, place = node[active], at[active]
    node = np.abs(node)
    for back in range(4, DEPTH + 1):
        context = links.take(context * width + symbols.take(place - back)).astype(np.int64)
        longer = np.flatnonzero(context)
        context, active, place = context[longer], active[longer], place[longer]
        node[active] = context
    return logs.ravel().take(node * width + symbols.take(at))


def nearest_two(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The two bytes before each place as a number, the nearest first."""
    return padded[at - 1].astype(np.int64) * 256 + padded[at - 2]


def tree_blocks(tree: DataFrame) -> int:
    """In how many parts, by the two bytes nearest to the prediction, the tree fits in a task's memory."""
    nodes = tree.select("length", "context").distinct().count()
    return -(-nodes * (tree.where("length = 0").count() + 1) // TREE_CELLS)


def tree_block(tree: DataFrame, block: int, blocks: int, prior: float = 5.0) -> pa.Table:
    """One part of the tree, with all contexts of fewer than two bytes.

    Its columns are narrow, for the sake of the driver: a context's ``length``, the byte ``following`` it with
    the ``log`` of its chance, and what a byte that never followed it adds to its log by the shorter context.
    """
    nearest = F.expr("shiftrightunsigned(context, 8 * (length - 2))")
    return tree.where((F.col("length") < 2) | (F.pmod(nearest, F.lit(blocks)) == block)).select(
        F.col("length").cast("byte"),
        "context",
        F.expr("shiftrightunsigned(gram, 8 * length) & 255").cast("short").alias("following"),
        F.log10("chance").cast("float").alias("log"),
        F.log10(prior / (F.col("seen") + prior)).cast("float").alias("unseen"),
    ).toArrow()


def score_texts(documents: DataFrame, is_training: Column) -> DataFrame:
    """Score every whole text by a suffix tree and by smoothed word frequencies.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Both models learn from the
    rows where ``is_training``, a condition on ``doc_id``, holds. A-Z counts as lower case. Words end
    at space and at the control characters from tab to carriage return; the end of a text counts as
    one more word, so a NULL or empty text has one. Words are counted by 64-bit hashes.

    Returns a row per input row: ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (sum of log10 of the add-one word frequencies) and
    ``score`` (the suffix tree's log10 probability of the text and its end).
    """
    spark = documents.sparkSession
    ship_package_code()
    texts = documents.select("doc_id", F.coalesce(is_training, F.lit(False)).alias("is_training"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of words in the texts of a task."""
        for keys, n in merged_counts(counted(words.hashes()) for batch in batches for _, _, words in word_runs(batch["text"])):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    training = texts.where("is_training")
    trained = training.count()
    words = stored(training.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words")
    distinct, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, tokens = distinct + (trained > 0), tokens + trained
    frequent = words.where(F.col("n") >= max(2.0, FREQUENT * tokens)).toPandas().sort_values("key")
    known, known_n = frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    tree = fit_tree(training)
    blocks = tree_blocks(tree)
    part_of_tree = lambda block: spark.sparkContext.broadcast(tree_arrays(tree_block(tree, block, blocks)))
    model = spark.sparkContext.broadcast((known, np.log10(known_n + 1.0)))

    def tree_sums(part: np.ndarray, starts: np.ndarray, arrays: tuple, block: int) -> np.ndarray:
        """Sum of the byte scores of each text, over the bytes that belong to one part of the tree."""
        padded, at, begins = framed(part, starts)
        scores = byte_scores(padded, at, arrays).astype(np.float64)
        return row_sums(scores if blocks == 1 else np.where(nearest_two(padded, at) % blocks == block, scores, 0.0), begins)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Everything but the counts of rarer words, which are passed on, and other parts of the tree."""
        known, logs = model.value
        arrays = *first_part.value, nearest_three(first_part.value[0])
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in runs(offsets, SCORED_BYTES):
                part = lower_ascii(data[offsets[first] : offsets[last]])
                starts = offsets[first : last + 1] - offsets[first]
                words = split_words(part, starts)
                hashes = words.hashes().view(np.int64)
                at, there = found(hashes, known)
                value = np.where(there, logs[at], 0.0) if len(logs) else np.zeros(len(hashes))
                rare = np.concatenate([[0], np.cumsum(~there)])[words.firsts]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch[name].slice(first, last - first) for name in ("row", "text_hash", "doc_id", "is_training")),
                        pa.array(words.counts.astype(np.int64)),
                        pa.array(row_sums(value, words.firsts)),
                        pa.array(tree_sums(part, starts, arrays, 0)),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~there])),
                    ],
                    names=["row", "text_hash", "doc_id", "is_training", "n_words", "known_logs", "score", "rare"],
                )

    def other_part(block: int) -> DataFrame:
        """What another part of the tree adds to the score of each text."""
        this_part = part_of_tree(block)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrays = *this_part.value, nearest_three(this_part.value[0])
            for batch in batches:
                data, offsets = text_bytes(batch["text"])
                for first, last in runs(offsets, SCORED_BYTES):
                    part = lower_ascii(data[offsets[first] : offsets[last]])
                    sums = tree_sums(part, offsets[first : last + 1] - offsets[first], arrays, block)
                    columns = [batch["text_hash"].slice(first, last - first), pa.array(sums)]
                    yield pa.RecordBatch.from_arrays(columns, names=["text_hash", "more"])

        rows = hashed.select("text", "text_hash").mapInArrow(add, "text_hash string, more double")
        return stored(rows.groupBy("text_hash").agg(F.any_value("more").alias("more")), "tree-part")

    first_part = part_of_tree(0)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    hashed = texts.withColumn("text_hash", F.md5(F.coalesce("text", F.lit(""))) if blocks > 1 else F.lit(""))
    scored = stored(
        hashed.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            score,
            f"row long, text_hash string, doc_id {id_type}, is_training boolean, n_words long, known_logs double, score double, rare array<long>",
        ),
        "scored",
    )
    for block in range(1, blocks):
        more = scored.join(other_part(block), "text_hash").withColumn("score", F.col("score") + F.col("more"))
        scored = stored(more.select(scored.columns), "scored")
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(words.where(F.col("n") < max(2.0, FREQUENT * tokens)), "key")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    none = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "is_training",
        (F.col("n_words") + 1).alias("n_tokens"),
        (
            F.col("n_words") - F.size("rare") + F.coalesce("rare_known", none) + int(trained > 0)
        ).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (
            F.col("known_logs") + F.coalesce("rare_logs", none) + float(np.log10(trained + 1))
            - (F.col("n_words") + 1) * float(np.log10(tokens + distinct + 1))
        ).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """Scores of all documents by models trained on about six sevenths of them."""
    documents = read_corpus(spark, location, "documents")
    return score_texts(documents, fold_of(F.col("doc_id"), 7) != 2).select(
        "doc_id", (~F.col("is_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
