"""Language identification: known words first, then shorter and shorter parts of unknown ones.

A known word counts with its log frequency in each language. An unknown word counts with the mean
log frequency of its byte groups, of the greatest length of which any is known. All frequencies come
from a bounded sample of training texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.texts import NON_LETTERS, Words, counted, drawn_by_hash, fold_of, found, read_corpus, row_sums, word_runs
from audiencekit.session import ship_package_code

#: Lengths in bytes of the parts of an unknown word, in the order in which they are tried.
PARTS = (5, 4, 3, 2, 1)


def _parts(words: Words, which: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all parts of ``length`` bytes of chosen words, and where each word's begin."""
    counts = np.maximum(words.ends[which] - words.starts[which] - length + 1, 0)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(firsts[-1]) + np.repeat(words.starts[which] - firsts[:-1], counts)
    return words.hashes(at, at + length), firsts


@dataclass
class LanguageModel:
    """Languages by falling number of texts, and per unit (0: words) sorted hashes with log frequencies."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: dict[str, list[str]]) -> LanguageModel:
        languages = sorted(texts, key=lambda name: (-len(texts[name]), name))
        units: dict[int, list] = {unit: [] for unit in (0, *PARTS)}
        for name in languages:
            runs = [w for _, _, w in word_runs(pa.array(texts[name], pa.string()), NON_LETTERS)]
            for unit in units:
                keys = [w.hashes() if not unit else _parts(w, np.arange(len(w.starts)), unit)[0] for w in runs]
                units[unit].append(counted(np.concatenate(keys)))
        tables = {}
        for unit, by_language in units.items():
            keys = np.unique(np.concatenate([k for k, _ in by_language]))
            tallies = np.zeros((len(keys), len(languages)))
            for i, (k, n) in enumerate(by_language):
                tallies[np.searchsorted(keys, k), i] = n
            often = tallies.sum(axis=1) > 1  # what occurs once tells little
            logs = np.log((tallies + 0.5) / (tallies.sum(axis=0) + 0.5 * len(keys)))
            tables[unit] = keys[often], logs[often]
        return cls(languages, tables)

    def word_scores(self, words: Words) -> np.ndarray:
        """Each word's score in each language; 0 if not even a single byte of it is known."""
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        example = np.empty(len(hashes), dtype=np.int64)
        example[inverse] = np.arange(len(inverse))
        keys, logs = self.tables[0]
        at, known = found(hashes, keys)
        scores = np.zeros((len(hashes), len(self.languages)))
        scores[known] = logs[at[known]]
        rest = np.flatnonzero(~known)
        for length in PARTS:
            keys, logs = self.tables[length]
            parts, firsts = _parts(words, example[rest], length)
            at, known = found(parts, keys)
            n = row_sums(known.astype(float), firsts)
            has = n > 0
            if has.any():
                sums = row_sums(np.where(known[:, None], logs[at], 0), firsts)
                scores[rest[has]] = sums[has] / n[has, None]
            rest = rest[~has]
        return scores[inverse]


def fit_languages(training: DataFrame, per_language: int = 1500, longest: int = 100_000) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; None without any.

    At most ``per_language`` texts of each language, of at most ``longest`` characters, are drawn by hash.
    """
    usable = training.where(f"lang IS NOT NULL AND length(text) BETWEEN 1 AND {longest}").select("text", "lang")
    drawn = drawn_by_hash(usable, "lang", per_language).toPandas()
    return LanguageModel.of({lang: list(rows["text"]) for lang, rows in drawn.groupby("lang")}) if len(drawn) else None


def identify_languages(documents: DataFrame, training: DataFrame) -> DataFrame:
    """The likeliest language of every whole text, and its chance among the known languages.

    ``documents`` needs ``doc_id`` and ``text``; ``training`` needs ``text`` and ``lang``. A text that is
    NULL or has no letter is ``und`` with score 0, as is every text if there is nothing to learn from.
    Ties go to the language with more training texts. Returns ``doc_id``, ``lang_pred``, ``score``.
    """
    spark = documents.sparkSession
    ship_package_code()
    model = spark.sparkContext.broadcast(fit_languages(training))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_runs(batch["text"], NON_LETTERS):
                ids, letters = (batch[c].slice(first, last - first) for c in ("doc_id", "letters"))
                names, chance = np.full(last - first, "und", dtype=object), np.zeros(last - first)
                has = np.array(letters, dtype=bool)
                if model.value and has.any():
                    sums = row_sums(model.value.word_scores(words), words.firsts)
                    best = sums.argmax(axis=1)
                    spread = np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                    names[has] = np.array(model.value.languages, dtype=object)[best[has]]
                    chance[has] = 1 / spread[has]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(names, pa.string()), pa.array(chance)], names=["doc_id", "lang_pred", "score"]
                )

    rows = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Languages of all documents, learnt from about four fifths of them."""
    documents = read_corpus(spark, location, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    return identify_languages(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
