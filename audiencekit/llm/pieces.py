"""SentencePiece encoding and decoding as lattices of pieces over distinct words.

Neighbouring parts of a word are joined to the piece table; each match is an edge of the word's lattice. A
fold over the edges takes the one of best rank, as the model's own training merged pairs, and looks up
its new neighbours, until no edge is left. No piece crosses the start of a word, so the pieces of the words
make up those of the text, and a task folds each distinct word once. What no piece covers is spelt in bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.texts import Words, found, read_corpus, runs, split_words, text_bytes
from audiencekit.session import ship_package_code

SPACE = 0x20
SPACE_MARK = "▁"
#: Distinct words whose pieces a task remembers, about 50 MB.
REMEMBERED_WORDS = 500_000
#: Bytes of a word from which it is folded by itself: together, words take a round for each merge of the longest.
LONG_WORD = 128


@dataclass
class PieceTable:
    """Pieces by id as bytes (a space for the mark), and by sorted hash with their ids and scores."""

    texts: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def read(cls, model_file: str) -> PieceTable:
        """The pieces of a SentencePiece model with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        texts, usable, byte_ids = [], [], np.zeros(256, dtype=np.int32)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                texts.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                texts.append(piece.replace(SPACE_MARK, " ").encode())
                usable.append(i)
        return cls.of(texts, {i: model.get_score(i) for i in usable}, byte_ids)

    @classmethod
    def of(cls, texts: list[bytes], scores: dict[int, float], byte_ids: np.ndarray) -> PieceTable:
        ids = np.array(list(scores), dtype=np.int32)
        ends = np.cumsum([0, *(len(texts[i]) for i in ids)])
        data = np.frombuffer(b"".join(texts[i] for i in ids), dtype=np.uint8)
        hashes = split_words(data, np.array([0, len(data)])).hashes(ends[:-1], ends[1:])
        order = np.argsort(hashes)
        return cls(texts, hashes[order], ids[order], np.array(list(scores.values()), dtype=np.float64)[order], byte_ids)

    @cached_property
    def by_text(self) -> dict[bytes, tuple[float, int]]:
        """Score and id of each piece by its bytes."""
        return {self.texts[i]: (score, i) for i, score in zip(self.ids.tolist(), self.scores.tolist())}

    def edges(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The score of the piece that covers each byte range, or -inf without one."""
        at, there = found(words.hashes(starts, ends), self.hashes)
        return np.where(there, self.scores[at], -np.inf) if len(self.hashes) else np.full(len(starts), -np.inf)


def piece_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut texts into words that keep the spaces before them, so that no byte is left out."""
    words = split_words(data, offsets)
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts[1:], len(data))
    return Words(data, starts, ends, np.searchsorted(starts, offsets), words.sums)


def merged_pieces(words: Words, which: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of each chosen word after all merges, and where each word's begin."""
    lengths = (words.ends - words.starts)[which]
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(firsts[-1]) + np.repeat(words.starts[which] - firsts[:-1], lengths)
    begins = (words.data[place] & 0xC0) != 0x80  # a part for each character
    begins[firsts[:-1][lengths > 0]] = True

    # Parts of the words that still merge: place among all bytes, word, and score of the edge to the next part.
    part = np.flatnonzero(begins)
    word = np.repeat(np.arange(len(which)), lengths)[part]
    end = np.append(part[1:], firsts[-1])
    edge = np.full(len(part), -np.inf)
    fresh = np.arange(len(part))
    shift = words.starts[which] - firsts[:-1]
    while len(part):
        fresh = fresh[(fresh >= 0) & (fresh < len(part) - 1)]
        edge[fresh] = -np.inf
        fresh = fresh[word[fresh] == word[fresh + 1]]
        edge[fresh] = table.edges(words, part[fresh] + shift[word[fresh]], end[fresh + 1] + shift[word[fresh]])
        edge[-1] = -np.inf
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        best = np.repeat(np.maximum.reduceat(edge, starts), np.diff(np.append(starts, len(word))))
        chosen = np.flatnonzero((edge == best) & (edge > -np.inf))
        if not len(chosen):
            break
        chosen = chosen[np.concatenate([[True], word[chosen[1:]] != word[chosen[:-1]]])]  # the leftmost of each word
        end[chosen] = end[chosen + 1]
        begins[part[chosen + 1]] = False
        stays = best > -np.inf  # words without edges are done
        stays[chosen + 1] = False
        moved = np.cumsum(stays) - 1
        part, word, end, edge = part[stays], word[stays], end[stays], edge[stays]
        fresh = np.concatenate([moved[chosen] - 1, moved[chosen]])

    start = np.flatnonzero(begins)
    end = np.append(start[1:], firsts[-1])
    at, there = found(words.hashes(place[start], place[start] + end - start), table.hashes)
    spelt = np.zeros(len(place), bool)
    spelt[start] = True
    ids = table.byte_ids[words.data[place]]
    if len(table.hashes):
        ids[start[there]] = table.ids[at[there]]
    unknown = np.repeat(~there, end - start)
    kept = spelt | unknown
    counts = np.concatenate([[0], np.cumsum(kept)])[firsts]
    return ids[kept], counts


def merged_word(word: bytes, table: PieceTable) -> np.ndarray:
    """Piece ids of one word, however long, after the same merges: the best edge first, the leftmost of equal ones."""
    pieces = table.by_text
    starts = [i for i, byte in enumerate(word) if i == 0 or byte & 0xC0 != 0x80]
    after = dict(zip(starts, [*starts[1:], len(word)]))
    before = {end: start for start, end in after.items()}
    edges: list[tuple[float, int, int, int]] = []

    def join(left: int | None) -> None:
        right = after.get(left)
        if right in after and (piece := pieces.get(word[left : after[right]])):
            heappush(edges, (-piece[0], left, right, after[right]))

    for start in starts:
        join(start)
    while edges:
        _, left, right, end = heappop(edges)
        if after.get(left) == right and after.get(right) == end:
            del after[right]
            after[left], before[end] = end, left
            join(left)
            join(before.get(left))
    spans = (word[start:end] for start, end in sorted(after.items()))
    ids = ([pieces[span][1]] if span in pieces else table.byte_ids[list(span)].tolist() for span in spans)
    return np.fromiter(chain.from_iterable(ids), dtype=np.int32)


def _gathered(values: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``values`` put one after another, and where each begins."""
    firsts = np.concatenate([[0], np.cumsum(counts)])
    return values[np.arange(firsts[-1]) + np.repeat(begins - firsts[:-1], counts)], firsts


class WordPieces:
    """The pieces of the distinct words that a task has met, up to a number of words."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begins, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, and where each word's begin."""
        hashes, example, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED_WORDS:
            self.forget()
        fresh = ~found(hashes, self.hashes)[1]
        hashes_left, example = hashes[fresh], example[fresh]
        long = (words.ends - words.starts)[example] > LONG_WORD
        ids, firsts = merged_pieces(words, example[~long], self.table)
        alone = [merged_word(words.data[words.starts[i] : words.ends[i]].tobytes(), self.table) for i in example[long]]
        counts = np.concatenate([np.diff(firsts), [len(word) for word in alone]]).astype(np.int64)
        known = np.concatenate([self.hashes, hashes_left[~long], hashes_left[long]])
        order = np.argsort(known)
        self.hashes = known[order]
        self.begins = np.concatenate([self.begins, np.cumsum(counts) - counts + len(self.ids)])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids, *alone])
        at = found(hashes, self.hashes)[0][inverse]
        return _gathered(self.ids, self.begins[at], self.counts[at])


def encode_run(data: np.ndarray, offsets: np.ndarray, pieces: WordPieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of some texts, and where each text's begin. A text that is not empty gets a space before it."""
    full = offsets[:-1][np.diff(offsets) > 0]
    data = np.insert(data, full, SPACE)
    offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    words = piece_words(data, offsets)
    ids, firsts = pieces.of(words)
    return ids, firsts[words.firsts]


def encode_texts(documents: DataFrame, table: PieceTable) -> DataFrame:
    """The documents with ``pieces``, the ids that the model's own encoder gives for each whole ``text``.

    ``table`` is that of a model trained by merging pairs, whose scores are the ranks of the merges. The mark
    that models write for a space is spelt in bytes where a text has it itself, so that all texts decode. A NULL
    text has NULL pieces and an empty text none. A column ``pieces`` is replaced. Repeated rows are encoded
    alike, and a very long text or word is one like any other.
    """
    ship_package_code()
    model = documents.sparkSession.sparkContext.broadcast(table)
    rows = documents.drop("pieces")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = WordPieces(model.value)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in runs(offsets):
                part = data[offsets[first] : offsets[last]]
                ids, firsts = encode_run(part, offsets[first : last + 1] - offsets[first], pieces)
                kept = batch.slice(first, last - first)
                lists = pa.ListArray.from_arrays(
                    pa.array(firsts, pa.int32()), pa.array(ids, pa.int32()), mask=kept["text"].is_null()
                )
                yield pa.RecordBatch.from_arrays([*kept.columns, lists], names=[*kept.schema.names, "pieces"])

    return rows.mapInArrow(encode, rows.select("*", F.lit(None).cast("array<int>").alias("pieces")).schema)


def decode_pieces(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """The rows with ``decoded``, the text that their ``pieces`` spell; NULL for NULL pieces."""
    ship_package_code()
    model = encoded.sparkSession.sparkContext.broadcast(table)
    rows = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if ids is None else b"".join(map(model.value.texts.__getitem__, ids.tolist()))[1:].decode(errors="replace")
                for ids in (row.values.to_numpy() if row.is_valid else None for row in batch["pieces"])
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return rows.mapInArrow(decode, rows.select("*", F.lit(None).cast("string").alias("decoded")).schema)


def tokenizer_folder() -> str:
    """The folder of tokenizer files that the environment variable ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]


def document_pieces(spark: SparkSession, location: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of all documents, and whether they decode to exactly the text."""
    table = PieceTable.read(model_file or os.path.join(tokenizer_folder(), "piece_bpe_32k.model"))
    documents = read_corpus(spark, location, "documents").select("doc_id", "text")
    checked = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    encoded = encode_texts(checked, table).select("doc_id", "text_hash", "pieces")
    return decode_pieces(encoded, table).select(
        "doc_id",
        F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"),
        "pieces",
        (F.xxhash64("decoded") == F.col("text_hash")).alias("restored"),
    )
