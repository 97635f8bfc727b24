"""Contiguous shards of nearly equal byte size, from global prefix sums.

The documents are range-partitioned by id. Each partition contributes one total; running sums
over those totals give every partition its global start, and a running sum inside the partition
gives every document its global byte position. Cutting the positions at equal targets makes
contiguous shards. No task ever holds a shard, and only one row per partition is summed in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.texts import read_corpus
from audiencekit.session import cut_lineage


def balanced_shards(documents: DataFrame, n_shards: int = 8) -> DataFrame:
    """Put each document into one of ``n_shards`` contiguous shards of nearly equal byte size.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A document weighs its
    UTF-8 bytes plus 1, so a NULL or empty text weighs 1. A document goes where its middle byte
    falls, so no shard misses its target by more than the largest document at each end. Repeated
    rows each get a place of their own; NULL ids come first. Without rows the result is empty.

    Returns ``doc_id``, ``size``, ``text_crc32`` (0 without text), ``shard`` and ``slot``, the
    document's place in its shard counted from 0.
    """
    sized = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("tie"),
    )
    order = ["doc_id", "text_crc32", "size", "tie"]
    placed = cut_lineage(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("part")
        .agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
        )
    )
    inside = Window.partitionBy("part").orderBy(*order)
    until = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    positions = placed.select(
        "*", until.alias("bytes_here"), F.row_number().over(inside).alias("rows_here")
    ).join(starts, "part")
    middle = 2 * (F.col("bytes_before") + F.col("bytes_here")) - F.col("size")
    sharded = positions.select(
        "doc_id",
        "size",
        "text_crc32",
        F.floor(middle / (2 * F.col("all_bytes")) * n_shards).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("rows_here") - 1).alias("row"),
    )
    firsts = sharded.groupBy("shard").agg(F.min("row").alias("first_row"))
    return sharded.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes."""
    return balanced_shards(read_corpus(spark, location, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
