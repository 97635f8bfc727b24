"""Token totals by source, language and tokenizer version, kept current by batches of changes.

A batch of inserted, revised and deleted documents becomes signed rows: what a document counted
before is taken back, what it counts now is added. Totals are sums of signed rows, so no batch reads
or rewrites them. A batch is committed once, as a whole: a repeated or crashed attempt changes nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.session import ship_package_code
from audiencekit.sources.commits import commit_once, committed

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]


def count_tokens(documents: DataFrame, ranks_file: str, column: str = "n_tokens") -> DataFrame:
    """The documents with the number of byte-level BPE tokens of each whole ``text`` (0 for NULL).

    ``ranks_file`` holds a base64 token and its rank per line. It is read once, by the caller.
    """
    ship_package_code()
    with open(ranks_file, "rb") as lines:
        ranks = documents.sparkSession.sparkContext.broadcast(
            {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        )

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        for batch in texts:
            yield batch.map(lambda text: len(encoding.encode_ordinary(text)) if text else 0).astype("int64")

    return documents.withColumn(column, count("text"))


def _signed_rows(spark: SparkSession, store: str, kind: str, schema: str) -> DataFrame:
    """Signed rows of all committed batches."""
    paths = [f"{folder}/{kind}" for folder in committed(spark, store).values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def apply_batch(spark: SparkSession, store: str, batch_id: str, changes: DataFrame) -> bool:
    """Apply a batch of changes to the totals under ``store``, once; False if it had been applied.

    ``changes`` has ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``: the count that now
    holds for the document under that tokenizer version, or NULL to delete the document there. Other
    columns are ignored, as are rows without ``doc_id`` or ``tokenizer``. If a batch has several rows for
    one document and version, a count beats a deletion and the largest count holds. Deleting what is
    not there changes nothing. Batches must be applied one at a time.
    """
    if batch_id in committed(spark, store):
        return False
    latest = (
        changes.where("doc_id IS NOT NULL AND tokenizer IS NOT NULL")
        .groupBy(F.col("doc_id").cast("string").alias("doc_id"), "tokenizer")
        .agg(F.max(F.struct("n_tokens", "source", "lang")).alias("now"))
    )
    before = document_counts(spark, store).join(latest.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi")
    columns = ["doc_id", *KEYS, "docs", "tokens"]
    signed = (
        latest.where("now.n_tokens IS NOT NULL")
        .select("doc_id", "tokenizer", "now.*", F.lit(1).cast("long").alias("docs"))
        .withColumn("tokens", F.col("n_tokens").cast("long"))
        .select(columns)
        .unionByName(before.withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")}).select(columns))
    )

    def write(folder: str) -> None:
        signed.write.parquet(f"{folder}/documents")
        written = spark.read.schema(signed.schema).parquet(f"{folder}/documents")
        totals = written.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        totals.write.parquet(f"{folder}/totals")

    commit_once(spark, store, batch_id, write)
    return True


def document_counts(spark: SparkSession, store: str) -> DataFrame:
    """What each document counts now: ``doc_id``, source, language, tokenizer version, ``docs`` and ``tokens``."""
    rows = _signed_rows(spark, store, "documents", "doc_id string, source string, lang string, tokenizer string, docs long, tokens long")
    sums = rows.groupBy("doc_id", *KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return sums.where("docs <> 0")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, over all committed batches."""
    rows = _signed_rows(spark, store, "totals", "source string, lang string, tokenizer string, docs long, tokens long")
    sums = rows.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return sums.where("docs <> 0")
