"""Toxicity of whole texts by a small bidirectional gated recurrent network with attention.

Each word enters with two kinds of inputs: how much more often the word itself, and the groups of
four bytes in it, occur in toxic training texts. The network reads overlapping windows in both
directions and pools its states by attention. A text is as toxic as its most toxic window, both in
training and in scoring. Training runs in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.texts import NON_LETTERS, Words, broadcast_if_small, counted, drawn_by_hash, fold_of, found, read_corpus, stored, word_runs
from audiencekit.session import ship_package_code

WINDOW, STRIDE = 32, 16
HIDDEN = 8
GRAM, GRAM_SLOTS = 4, 1 << 20
INPUTS = 5
#: Windows that run through the network together.
BATCH = 4096


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all groups of ``GRAM`` bytes inside words, and where each word's begin."""
    counts = np.maximum(words.ends - words.starts - GRAM + 1, 0)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(firsts[-1]) + np.repeat(words.starts - firsts[:-1], counts)
    return (words.hashes(at, at + GRAM) & np.uint64(GRAM_SLOTS - 1)).astype(np.int64), firsts


def _once_a_text(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their texts without repeats inside a text."""
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[fresh], rows[fresh]


@dataclass
class Lexicon:
    """Log odds of toxic texts for words (by hash) and for groups of bytes (by slot)."""

    words: np.ndarray
    odds: np.ndarray
    gram_odds: np.ndarray

    @classmethod
    def of(cls, runs: Iterable[tuple[Words, np.ndarray]], weight: float = 4.0) -> Lexicon:
        """Counted over labelled texts, each word once a text; rare words are drawn towards even odds."""
        pairs: list[list[np.ndarray]] = [[], []]
        totals, grams = np.zeros(2), np.zeros((2, GRAM_SLOTS))
        for words, toxic in runs:
            totals += np.bincount(toxic, minlength=2)
            row = np.repeat(np.arange(len(toxic)), words.counts)
            slots, firsts = _grams(words)
            hashes, rows = _once_a_text(words.hashes(), row)
            slots, slot_rows = _once_a_text(slots, np.repeat(row, np.diff(firsts)))
            for label in (0, 1):
                pairs[label].append(hashes[toxic[rows] == label])
                grams[label] += np.bincount(slots[toxic[slot_rows] == label], minlength=GRAM_SLOTS)
        share = totals / max(totals.sum(), 1)
        (clean, n_clean), (toxic, n_toxic) = (counted(np.concatenate(p)) for p in pairs[:2])
        words = np.union1d(clean, toxic)
        tallies = np.zeros((2, len(words)))
        tallies[0, np.searchsorted(words, clean)], tallies[1, np.searchsorted(words, toxic)] = n_clean, n_toxic
        odds = lambda n: np.log((n[1] + weight * share[1]) / (n[0] + weight * share[0]) * share[0] / share[1])
        return cls(words, odds(tallies).astype(np.float32), odds(grams).astype(np.float32))

    def inputs(self, words: Words) -> np.ndarray:
        """The network's inputs for each word; the last row is that of a missing word."""
        at, known = found(words.hashes(), self.words)
        slots, firsts = _grams(words)
        grams = np.append(self.gram_odds[slots], np.float32(0))
        has = np.diff(firsts) > 0
        out = np.zeros((len(at) + 1, INPUTS), dtype=np.float32)
        out[:-1, 0] = np.where(known, self.odds[at], 0) if len(self.odds) else 0
        out[:-1, 1] = ~known
        if has.any():
            out[:-1, 2][has] = np.maximum.reduceat(grams, firsts[:-1][has])
            out[:-1, 3][has] = np.add.reduceat(grams, firsts[:-1][has]) / np.diff(firsts)[has]
        out[:-1, 4] = 1
        return out


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all overlapping windows (-1 after a text's end), and each window's text."""
    counts = words.counts
    n = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    row = np.repeat(np.arange(len(counts)), n)
    start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRIDE + words.firsts[:-1][row]
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < words.firsts[1:][row][:, None], at, -1), row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedNetwork:
    """Two gated recurrent layers, one for each direction, attention pooling and a logistic output.

    Inputs are shaped (word of the window, window, input); ``here`` marks words that exist.
    """

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": normal(INPUTS, 3 * HIDDEN), f"{way}_state": normal(HIDDEN, 3 * HIDDEN)}

    def _read(self, x: np.ndarray, here: np.ndarray, way: str, trace: list | None) -> np.ndarray:
        """States after each word in one direction; a missing word leaves the state as it is."""
        given, weights = x @ self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        state = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((len(x), *state.shape), np.float32)
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            held = state @ weights
            gates = _sigmoid(given[t, :, : 2 * HIDDEN] + held[:, : 2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(given[t, :, 2 * HIDDEN :] + reset * held[:, 2 * HIDDEN :])
            if trace is not None:
                trace.append((t, state, keep, reset, fresh, held[:, 2 * HIDDEN :]))
            state = out[t] = np.where(here[t][:, None], fresh + keep * (state - fresh), state)
        return out

    def _back(self, x: np.ndarray, here: np.ndarray, way: str, trace: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights, given those of its states."""
        weights = self.weights[f"{way}_state"]
        d_in, d_weights = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(weights)
        later = np.zeros_like(slope[0])
        for t, state, keep, reset, fresh, held in reversed(trace):
            total = slope[t] + later
            moved = total * here[t][:, None]
            d_fresh = moved * (1 - keep) * (1 - fresh**2)
            d_keep = moved * (state - fresh) * keep * (1 - keep)
            d_reset = d_fresh * held * reset * (1 - reset)
            d_held = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
            d_in += x[t].T @ np.concatenate([d_keep, d_reset, d_fresh], axis=1)
            d_weights += state.T @ d_held
            later = total - moved + moved * keep + d_held @ weights.T
        return {f"{way}_in": d_in, f"{way}_state": d_weights}

    def run(self, x: np.ndarray, here: np.ndarray, labels: np.ndarray | None = None):
        """Chance of toxicity of each window; with labels, also the gradients of the log loss."""
        traces = {"ahead": [], "back": []} if labels is not None else {}
        states = np.concatenate([self._read(x, here, way, traces.get(way)) for way in ("ahead", "back")], axis=2)
        focus = np.where(here, states @ self.weights["attend"], -np.inf)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", focus, states)
        chance = _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])
        if labels is None:
            return chance
        slope = ((chance - labels) / len(labels)).astype(np.float32)
        d_pooled = slope[:, None] * self.weights["out"]
        d_focus = np.einsum("tbh,bh->tb", states, d_pooled)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * self.weights["attend"]
        slopes = {"attend": np.einsum("tb,tbh->h", d_focus, states), "out": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
        slopes |= self._back(x, here, "ahead", traces["ahead"], d_states[:, :, :HIDDEN])
        slopes |= self._back(x, here, "back", traces["back"], d_states[:, :, HIDDEN:])
        return chance, slopes

    def score(self, inputs: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Chances of all windows, given the inputs by word and each window's words."""
        parts = [at[i : i + BATCH].T for i in range(0, len(at), BATCH)]
        return np.concatenate([self.run(inputs[p], p >= 0) for p in parts]) if parts else np.zeros(0)


def train_network(runs: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], steps: int = 500) -> GatedNetwork:
    """Train on (inputs, windows, text of each window, labels of the texts) for at least ``steps`` steps.

    Every epoch takes, of each text, the window that now looks most toxic, and one other window.
    """
    network, draw = GatedNetwork(), np.random.default_rng(2)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    step = 0
    while step < steps:
        x, here, y = [], [], []
        for inputs, at, row, labels in runs:
            looks = network.score(inputs, at) if step else inputs[at, 0].max(axis=1)
            order = np.lexsort((looks, row))
            top = order[np.flatnonzero(np.append(row[order][1:] != row[order][:-1], True))]
            other = draw.integers(0, len(at), len(top))
            chosen = np.concatenate([top, other[labels[row[other]] == 0]])
            x.append(inputs[at[chosen]]), here.append(at[chosen] >= 0), y.append(labels[row[chosen]])
        x, here, y = np.concatenate(x), np.concatenate(here), np.concatenate(y)
        for part in np.array_split(draw.permutation(len(y)), max(1, len(y) // 64)):
            _, slopes = network.run(x[part].transpose(1, 0, 2), here[part].T, y[part])
            step += 1
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                size = (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                network.weights[name] -= np.float32(0.01) * size.astype(np.float32)
    return network


def labelled_runs(texts: pd.DataFrame) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of ``text`` with the labels of the texts, a run of texts at a time: words take many times the memory of a text."""
    labels = texts["toxic"].to_numpy()
    for first, last, words in word_runs(pa.array(texts["text"], pa.string()), NON_LETTERS):
        yield words, labels[first:last]


def learn(texts: pd.DataFrame) -> tuple[Lexicon, GatedNetwork] | None:
    """A model from ``text``, ``toxic`` and ``place`` (the rank within a label); None unless both labels occur.

    The network sees each half of the texts through word statistics of the other half, so that it
    learns how far to trust those.
    """
    if texts["toxic"].nunique() < 2:
        return None
    halves = [texts[texts["place"] % 2 == odd] for odd in (0, 1)]
    seen = []
    for half, other in zip(halves, reversed(halves)):
        lexicon = Lexicon.of(labelled_runs(other if len(other) else half))
        for words, labels in labelled_runs(half):
            at, row = windows(words)
            if len(at):
                seen.append((lexicon.inputs(words), at.astype(np.int32), row, labels))
    return (Lexicon.of(chain(*map(labelled_runs, halves))), train_network(seen)) if seen else None


def fit_toxicity(labelled: DataFrame, per_class: int = 2000, longest: int = 100_000) -> tuple[Lexicon, GatedNetwork] | None:
    """Learn from ``text`` and ``toxic`` (0 or 1); None unless both labels occur.

    At most ``per_class`` texts of each label, of at most ``longest`` characters, are drawn by hash. One
    task trains on them and hands back the model, of a few MB.
    """
    usable = labelled.where(f"toxic IN (0, 1) AND length(text) BETWEEN 1 AND {longest}")
    usable = usable.select("text", F.col("toxic").cast("int").alias("toxic"))
    drawn = drawn_by_hash(usable, "toxic", per_class).repartition(1)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = pd.concat([pd.DataFrame({"text": [], "toxic": [], "place": []}, dtype="int64"), *batches])
        yield pd.DataFrame({"model": [cloudpickle.dumps(learn(texts.sort_values(["place", "toxic", "text"])))]})

    models = drawn.mapInPandas(train, "model binary").collect()
    return cloudpickle.loads(bytes(models[0].model)) if models else None


def score_toxicity(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Toxicity of every whole text, between 0 and 1: that of its most toxic window.

    ``documents`` needs ``doc_id`` and ``text``; ``labelled`` needs ``text`` and ``toxic``. Words are runs
    of letters; A-Z counts as lower case. Texts without words, and all texts if ``labelled`` lacks one
    of the two labels, score 0. Returns a row per input row: ``doc_id``, ``score``.
    """
    spark = documents.sparkSession
    ship_package_code()
    model = spark.sparkContext.broadcast(fit_toxicity(labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_runs(batch["text"], NON_LETTERS):
                worst = np.zeros(last - first)
                if model.value and len(words.starts):
                    lexicon, network = model.value
                    at, row = windows(words)
                    np.maximum.at(worst, row, network.score(lexicon.inputs(words), at))
                ids = batch["doc_id"].slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(worst)], names=["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def labelled_texts(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """Texts with their ``toxic`` label, of the labels for which ``usable``, a condition on doc_id, holds."""
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    chosen = chosen if usable is None else chosen.where(usable)
    return documents.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select("text", "toxic")


def drop_toxic(documents: DataFrame, labelled: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``; of rows that repeat a doc_id, all go if one does."""
    toxic = score_toxicity(documents, labelled).where(F.col("score") >= threshold).select("doc_id").distinct()
    return documents.join(broadcast_if_small(stored(toxic, "toxic")), "doc_id", "left_anti").select(documents.columns)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of about two thirds of them."""
    documents, labels = read_corpus(spark, location, "documents"), read_corpus(spark, location, "labels")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    return score_toxicity(documents, labelled_texts(documents, labels, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
