"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Both sides are reduced to templates: quantities with a unit, numbers, and names inside a sentence
become typed placeholders. Hashed windows of template words are joined; windows that match at one
offset between document and item line up a copy. A copy whose slots were filled anew must fill them
consistently: where the item repeats a value, the document repeats its replacement.

An item whose template says too little, because it is short or mostly placeholders, is found word
for word instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.texts import broadcast_if_small, read_corpus, stored

#: Units that make a number a quantity.
UNITS = (
    "km/h|mph|km|cm|mm|kg|mg|ml|m|g|l|s|h|min|kwh|kw|w|°c|°f|%|€|\\$|£|miles?|meters?|metres?|feet|inch(?:es)?|"
    "pounds?|ounces?|grams?|kilograms?|lit(?:er|re)s?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|"
    "dollars?|euros?|cents?|percent"
)
NUMBER = r"\p{Nd}+(?:[.,:/]\p{Nd}+)*"
QUANTITY = rf"{NUMBER}\s?(?i:{UNITS})(?![\p{{L}}\p{{N}}])"
#: A capitalised word after a word, comma or semicolon, hence not at the start of a sentence.
NAME = r"\p{Lu}(?<=[\p{L},;]\s\p{Lu})[\p{L}'’-]*"
#: Placeholders of a name, a quantity and a number: private-use characters, which texts do not use.
SLOTS = ""


def template_words(text: Column) -> Column:
    """Lower-case words of a text, with a placeholder for each name, quantity and number."""
    for pattern, slot in zip((NAME, QUANTITY, NUMBER), SLOTS):
        text = F.regexp_replace(text, pattern, f" {slot} ")
    words = F.split(F.lower(text), f"[^\\p{{L}}\\p{{N}}{SLOTS}]+")
    return F.filter(words, lambda w: w != "")


def exact_words(text: Column) -> Column:
    """Lower-case words and numbers of a text, and its signs of arithmetic; NULL for a text without words."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+|[\p{Sm}*/-]"), F.lit(0))
    return F.when(text.rlike(r"[\p{L}\p{N}]"), words)


def slot_values(text: Column, words: Column) -> Column:
    """The filled slots of a text: position among its template words, and value."""
    places = F.filter(
        F.transform(words, lambda w, i: F.when(w.isin(*SLOTS), i)), lambda i: i.isNotNull()
    )
    values = F.regexp_extract_all(text, F.lit(f"{NAME}|{QUANTITY}|{NUMBER}"), F.lit(0))
    return F.transform(places, lambda at, i: F.struct(at.alias("at"), F.lower(F.get(values, i)).alias("value")))


def _windows(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order; NULL for fewer words."""
    starts = F.sequence(F.lit(1), F.size(words) - (width - 1))
    return F.when(F.size(words) >= width, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width))))


def _exact_copies(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Pairs of a document and an item whose words all stand in it in one run.

    All windows of the item must match at one offset; an item of fewer than ``width`` words is one window.
    """
    items = items.withColumn("words", exact_words(F.col("text"))).where("words IS NOT NULL")
    items = stored(items.withColumn("size", F.least(F.size("words"), F.lit(width))), "exact-items")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    spans = lambda size: F.transform(
        F.coalesce(_windows(F.col("words"), size), F.array().cast("array<bigint>")),
        lambda window, at: F.struct(F.lit(size).alias("size"), at.alias("at"), window.alias("window")),
    )
    none = F.array().cast("array<struct<size:int,at:int,window:bigint>>")
    exploded = lambda df, *keys: df.select(*keys, F.explode(F.concat(none, *map(spans, sizes))).alias("span"))
    item_windows = exploded(items, "item_id", "version", F.col("size").alias("item_size")).where("span.size = item_size")
    item_windows = stored(
        item_windows.select("item_id", "version", "span.size", F.col("span.at").alias("item_at"), "span.window"), "exact-windows"
    )
    needed = item_windows.groupBy("item_id", "version").agg(F.count("*").alias("item_windows"))
    windows = exploded(texts.select("doc_id", exact_words(F.col("text")).alias("words")), "doc_id")
    return (
        windows.select("doc_id", "span.size", F.col("span.at").alias("doc_at"), "span.window")
        .join(broadcast_if_small(item_windows), ["size", "window"])
        .groupBy("doc_id", "item_id", "version", (F.col("doc_at") - F.col("item_at")).alias("offset"))
        .agg(F.count_distinct("item_at").alias("windows"))
        .join(needed, ["item_id", "version"])
        .where("windows = item_windows")
        .select("doc_id", "item_id", F.col("windows").cast("int"), F.lit(1.0).alias("share"), F.lit(False).alias("refilled"))
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame, width: int = 8, min_windows: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, verbatim or with new slot values.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. A copy is at least ``min_windows`` windows of ``width`` template words that
    match at one offset (by default a passage of 12 words), or all windows of a shorter item. Windows
    that are mostly placeholders do not count. An item without windows that count must stand in the
    document word for word, even if it is a single word. Texts without words match nothing, nor do rows
    without an id.

    Returns one row per pair: ``doc_id``, ``item_id``, ``windows`` (matching windows of the best copy),
    ``share`` (of the item's windows) and ``refilled`` (whether any slot holds another value).
    """
    given = (
        benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
        .select("item_id", F.xxhash64("text").alias("version"), "text", F.col("text").alias("given"))
        .dropDuplicates(["item_id", "version"])
    )
    # Inside a sentence, a capitalised first word looks like a name: such items have a second form.
    inside = given.where(F.col("text").rlike(r"^[^\p{L}\p{N}]*\p{Lu}")).select(
        "item_id",
        F.xxhash64("text", F.lit("inside")).alias("version"),
        F.regexp_replace("text", r"^[^\p{L}\p{N}]*", "a ").alias("text"),
        "given",
    )
    items = given.withColumn("words", template_words(F.col("text"))).unionByName(
        inside.withColumn("words", template_words(F.col("text"))).withColumn("words", F.expr("slice(words, 2, size(words))"))
    )
    literal = lambda at: F.size(F.filter(F.slice("words", at + 1, width), lambda w: ~w.isin(*SLOTS)))
    item_windows = stored(
        items.select("item_id", "version", "words", F.posexplode(_windows(F.col("words"), width)).alias("item_at", "window"))
        .where(2 * literal(F.col("item_at")) > width)
        .select("item_id", "version", "item_at", "window"),
        "item-windows",
    )
    needed = item_windows.groupBy("item_id", "version").agg(F.count("*").alias("item_windows"))

    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    words = texts.select("doc_id", template_words(F.col("text")).alias("words"))
    windows = words.select("doc_id", F.posexplode(_windows(F.col("words"), width)).alias("doc_at", "window"))
    copies = stored(
        windows.join(item_windows, "window")
        .groupBy("doc_id", "item_id", "version", (F.col("doc_at") - F.col("item_at")).alias("offset"))
        .agg(F.collect_set("item_at").alias("matched"))
        .join(needed, ["item_id", "version"])
        .where(F.size("matched") >= F.least(F.lit(min_windows), F.col("item_windows"))),
        "copies",
    )

    copied = texts.join(copies.select("doc_id").distinct(), "doc_id", "left_semi")
    doc_slots = copied.withColumn("words", template_words(F.col("text"))).select(
        "doc_id", slot_values(F.col("text"), F.col("words")).alias("doc_slots")
    )
    item_slots = items.select("item_id", "version", slot_values(F.col("text"), F.col("words")).alias("item_slots"))
    compared = F.filter("item_slots", lambda s: F.exists("matched", lambda m: (s["at"] >= m) & (s["at"] < m + width)))
    filled = F.transform(
        compared,
        lambda s: F.struct(
            s["value"].alias("old"),
            F.get(F.filter("doc_slots", lambda d: d["at"] == s["at"] + F.col("offset")), 0)["value"].alias("new"),
        ),
    )
    leaks = (
        copies.join(item_slots, ["item_id", "version"])
        .join(doc_slots, "doc_id")
        .withColumn("filled", F.array_distinct(filled))
        .where(F.size("filled") == F.size(F.array_distinct("filled.old")))
        .select(
            "doc_id",
            "item_id",
            F.size("matched").alias("windows"),
            (F.size("matched") / F.col("item_windows")).alias("share"),
            F.exists("filled", lambda s: ~s["old"].eqNullSafe(s["new"])).alias("refilled"),
        )
    )
    vague = items.join(item_windows, ["item_id", "version"], "left_anti")
    vague = vague.select("item_id", F.xxhash64("given").alias("version"), F.col("given").alias("text")).distinct()
    if not vague.isEmpty():
        leaks = leaks.unionByName(_exact_copies(texts, vague, width))
    return leaks.groupBy("doc_id", "item_id").agg(
        F.max("windows").alias("windows"), F.max("share").alias("share"), F.min("refilled").alias("refilled")
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """The documents without those that contain a benchmark item; rows without an id stay.

    Only items of ``min_words`` words or more count. Shorter ones, such as an answer of one word, stand in
    many texts that have nothing to do with the benchmark.
    """
    telling = benchmark.where(F.size(exact_words(F.col("text"))) >= min_words)
    leaks = stored(find_leaks(documents, telling).select("doc_id").distinct(), "leaks")
    return documents.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(documents.columns)


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    return find_leaks(read_corpus(spark, location, "documents"), read_corpus(spark, location, "benchmark"))
