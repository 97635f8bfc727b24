"""Clean a corpus of documents and encode it for training, one stored stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.decontamination import drop_leaks
from audiencekit.llm.jaccard_join import drop_similar
from audiencekit.llm.pieces import PieceTable, encode_texts, tokenizer_folder
from audiencekit.llm.secrets import mask_secrets
from audiencekit.llm.texts import read_corpus, stored
from audiencekit.llm.toxicity import drop_toxic, labelled_texts


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, as learnt from the labelled ones."""
    return drop_toxic(docs, labelled_texts(docs, read_corpus(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is at least 80 percent alike in 5-word shingles."""
    return drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets inside the texts; ``n_chars`` follows the text."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    table = PieceTable.read(os.path.join(tokenizer_folder(), "piece_bpe_32k.model"))
    return encode_texts(docs, table).select("doc_id", "lang", "source", "pieces")


STAGES = [
    ("toxicity", without_toxic),
    ("similar documents", without_copies),
    ("benchmark leaks", without_benchmark),
    ("secrets", without_secrets),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read by the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
