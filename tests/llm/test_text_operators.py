"""Corpus operators on small rows, compared with direct computations or exact round trips."""

import base64
import functools
import itertools
import json
import math
import os
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from audiencekit.llm.decontamination import drop_leaks, find_leaks
from audiencekit.llm.jaccard_join import drop_similar, similar_documents
from audiencekit.llm.language import identify_languages
from audiencekit.llm.neighbours import nearest_neighbours
from audiencekit.llm.pieces import PieceTable, WordPieces, decode_pieces, encode_run, encode_texts, merged_word
from audiencekit.llm.secrets import find_secrets, mask_secrets, masked, secret_spans
from audiencekit.llm.sharding import balanced_shards
from audiencekit.llm.suffix_tree import DEPTH, fit_tree, frequent_grams, score_texts
from audiencekit.llm.texts import drawn_by_hash, read_corpus
from audiencekit.llm.token_counts import apply_batch, token_totals
from audiencekit.llm.toxicity import learn, score_toxicity
from audiencekit.operators.components import connected_components
from audiencekit.session import stored

DOCS = "doc_id long, text string, row string, part int"
#: Made-up odd texts: missing, empty, blank, repeated, other scripts, one very long word.
ODD = [None, "", " \n\t ", "Été à Köln 12,5 km", "same text", "same text", "日本語 ▁ mark", "x" * 70_000, "a  b\n c "]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(ODD)] + [(5, "same text", "r", 1)], DOCS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_shards_are_contiguous_balanced_and_gapless(spark, odd):
    texts = [(i, "é" * (i * 7 % 50), None, None) for i in range(200)]
    out = rows(balanced_shards(spark.createDataFrame(texts, DOCS), 4).orderBy("doc_id"))
    assert [r[3] for r in out] == sorted(r[3] for r in out)
    sizes = Counter()
    for doc_id, size, _, shard, slot in out:
        assert size == 2 * (doc_id * 7 % 50) + 1
        sizes[shard] += size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 101
    for shard in range(4):
        assert [r[4] for r in out if r[3] == shard] == list(range(sum(r[3] == shard for r in out)))
    assert balanced_shards(odd).count() == len(ODD) + 1
    assert balanced_shards(odd.limit(0)).count() == 0


def test_secrets_need_structure(spark, odd):
    # Made-up credentials: a DER sequence of a version and two numbers, and a token header.
    key = base64.b64encode(b"\x30\x26\x02\x01\x00\x02\x10" + b"k" * 16 + b"\x02\x0f" + b"q" * 15).decode()
    broken = base64.b64encode(b"\x30\x27\x02\x01\x00\x02\x10" + b"k" * 16 + b"\x02\x0f" + b"q" * 15).decode()
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    text = f"Password = 'abcdefgh' {key} {broken} {header}.e30.c2ln AKIA{'A' * 12} {'0af' * 11} token: short"
    kinds = [k for k, _, _ in secret_spans(text)]
    assert kinds == ["assign", "encoded_key", "signed_token", "access", "hex"]
    assert secret_spans("secret: token: abcdefgh12") == []
    assert all(not r[1] for r in rows(find_secrets(odd)))
    masked = mask_secrets(spark.createDataFrame([(1, text, "r", 1), (2, None, "r", 1)], DOCS)).orderBy("doc_id").collect()
    assert masked[0].text.count("[secret]") == 5 and "abcdefgh" not in masked[0].text and masked[1].text is None


def test_private_keys_in_string_literals_and_encrypted_ones_are_secrets():
    # Made-up keys: a version and two numbers, and an algorithm for encryption by password with 60 bytes.
    plain = b"\x30\x46\x02\x01\x00\x02\x20" + b"\xff" * 32 + b"\x02\x1f" + b"q" * 31
    algorithm = b"\x30\x0d\x06\x09\x2a\x86\x48\x86\xf7\x0d\x01\x05\x0d\x30\x00"
    encrypted = b"\x30\x4d" + algorithm + b"\x04\x3c" + b"e" * 60
    digest = encrypted.replace(b"\x01\x05\x0d", b"\x02\x05\x0d")
    for key, label in ((plain, "RSA PRIVATE KEY"), (encrypted, "ENCRYPTED PRIVATE KEY")):
        body = base64.b64encode(key).decode()
        armored = f"-----BEGIN {label}-----\n{body[:64]}\n{body[64:]}\n-----END {label}-----\n"
        literal = json.dumps({"key": armored})
        for text in (armored, literal, literal.replace("/", "\\/"), json.dumps(literal), armored.replace("\n", "\\r\\n")):
            assert [k for k, _, _ in secret_spans(text)] == ["armored_key"]
            assert "PRIVATE" not in masked(text) and body[:20] not in masked(text)
        assert [k for k, _, _ in secret_spans(json.dumps(f"key:\n{body}\n"))] == ["encoded_key"]
    assert secret_spans(base64.b64encode(digest).decode()) == []


def test_leaks_with_new_values_must_be_consistent(spark, odd):
    item = "Yesterday morning our neighbour Tom bought 12 apples and 3 kg of flour, so Tom carried 12 apples home alone"
    renamed = item.replace("Tom", "Ana").replace("12", "40")
    mixed = item.replace("Tom", "Ana", 1).replace("12", "40", 1)
    docs = [(1, f"intro words here. {item}. More", "", 0), (2, renamed, "", 0), (3, mixed, "", 0), (4, "quite other text " * 9, "", 0)]
    documents = spark.createDataFrame(docs, DOCS).unionByName(odd.withColumn("doc_id", F.col("doc_id") + 100))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.refilled for r in find_leaks(documents, benchmark).collect()}
    assert found == {(1, 7): False, (2, 7): True}
    assert drop_leaks(documents, benchmark).count() == documents.count() - 2


def test_short_items_delete_no_documents(spark):
    texts = ["Yes, this is a harmless text", "is it", "the capital of this country is a large and old city indeed"]
    documents = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "is"), (3, texts[2][12:])], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == {(0, 1), (0, 2), (1, 2), (2, 2), (2, 3)}
    assert [r.doc_id for r in drop_leaks(documents, benchmark).collect()] == [0, 1]


def test_short_items_are_found_inside_sentences_and_word_for_word(spark):
    items = {
        1: "Which river flows through the old town and under seven stone bridges?",  # 12 words
        2: "What's the longest word that a child can spell?",
        3: "Who painted the ceiling?",
        4: "12 + 30 - 7 + 51 * 4 - 18 + 96 + 33 =",
        5: "Anna, Boris, Clara, David, Elena, Felix, Greta, Hugo, Irene",
        6: "?!",
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = [(i, f"They were asked {t} and nobody knew", "r", 1) for i, t in items.items()]
    docs += [(10 + i, f"A quiz. {t} Nobody knew", "r", 1) for i, t in items.items()]
    docs += [(20, "12 + 30 - 7 + 51 * 4 - 18 + 96 + 34 =", "r", 1), (21, "who painted the old ceiling", "r", 1), (22, None, "r", 1)]
    found = {(r.doc_id, r.item_id, r.share, r.refilled) for r in find_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()}
    assert found == {(i + more, i, 1.0, False) for i in range(1, 6) for more in (0, 10)}


@pytest.mark.parametrize("block", [5_000_000, 200])
def test_similar_documents_match_brute_force(spark, odd, monkeypatch, block):
    monkeypatch.setattr("audiencekit.llm.jaccard_join.BLOCK_SHINGLES", block)
    draw = np.random.default_rng(3)
    texts = []
    for base in range(6):
        words = [f"w{base}x{k}" for k in range(60 + 25 * base)]
        for _ in range(12):
            copy = list(words)
            for at in draw.integers(0, len(words), draw.integers(0, 4)):
                copy[at] = f"new{draw.integers(1000)}"
            texts.append(" ".join(copy))
    texts += [*ODD, "a b", "A  B"]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))})
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    documents = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], DOCS)
    out = rows(similar_documents(documents, width=3, percent=90).orderBy("doc_id"))
    assert out == [(i, len(sets[i]), root[i]) for i in range(len(texts))]


@pytest.mark.parametrize("percent", [40, 60])
def test_less_similar_documents_are_linked_too(spark, percent):
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(f"{i}x{word}" for word in words[:size]) for i in range(12) for size in (119 * percent // 100 + 1 - i % 2, 119)]
    documents = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], DOCS)
    sizes = [len(text.split()) for text in texts]
    linked = [100 * small >= percent * large for small, large in zip(sizes[::2], sizes[1::2])]
    assert len(set(linked)) == 2
    found = {r.doc_id: r.component_id for r in similar_documents(documents, width=1, percent=percent).collect()}
    assert found == {2 * i + side: 2 * i + side * (not linked[i]) for i in range(12) for side in (0, 1)}


def test_similar_documents_need_little_disk(spark, monkeypatch):
    monkeypatch.setattr("audiencekit.llm.texts.BROADCAST_ROWS", 0)
    texts = [" ".join(f"w{i - i % 2}x{k}" for k in range(400)) + " end" * (i % 2) for i in range(600)]
    documents = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], DOCS)
    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)
    before = size()
    found = {r.doc_id: r.component_id for r in similar_documents(documents).collect()}
    assert found == {i: i - i % 2 for i in range(600)}
    assert size() - before < sum(map(len, texts)) / 8


def test_stored_results_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = files()
    assert stored(spark.range(1000).groupBy(F.hash("id").alias("key")).count(), "counts").count() == 1000
    ends = time.time() + 20
    while files() - before and time.time() < ends:
        time.sleep(0.2)
    assert not {name for name in files() - before if name.endswith(".data") and os.path.getsize(name) > 1000}


def test_similar_documents_without_rows(odd):
    assert drop_similar(odd.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(40).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    assert {r.root for r in connected_components(edges).collect()} == {0}


def test_pieces_are_those_of_the_models_own_encoder(spark, odd, sf001):
    import sentencepiece

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, table = sentencepiece.SentencePieceProcessor(model_file=model_file), PieceTable.read(model_file)
    words = ["  two  blanks ", "abc" * 60 + " " + "the" * 5000, "日" * 300, "\t\n end", " ", "a\u0301 🙂🙂"]
    documents = odd.unionByName(spark.createDataFrame([(50 + i, t, "r", 1) for i, t in enumerate(words)], DOCS)).select("doc_id", "text")
    documents = documents.unionByName(read_corpus(spark, sf001, "documents").select("doc_id", "text"))
    for row in decode_pieces(encode_texts(documents, table), table).collect():
        assert row.decoded == row.text
        if "▁" not in (row.text or ""):
            assert row.pieces == (None if row.text is None else model.encode(row.text))


def test_merges_by_rank_on_made_up_pieces():
    texts = [b"%c" % i for i in range(256)] + [b"a", b"b", b"c", b" ", b"ab", b"bc", b"abc", b" a", b"cab", b" ab", b"bcab"]
    table = PieceTable.of(texts, {i: -float(i * 7 % 11) for i in range(256, len(texts))}, np.arange(256, dtype=np.int32))
    ranks = {texts[i]: i * 7 % 11 for i in range(256, len(texts))}
    draw = np.random.default_rng(6)
    for word in {"".join(draw.choice(list("abcx"), draw.integers(1, 12))) for _ in range(300)}:
        parts = [b" ", *(c.encode() for c in word)]
        while edges := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            at = min(edges)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        data = np.frombuffer(word.encode(), np.uint8)
        ids = encode_run(data, np.array([0, len(data)]), WordPieces(table))[0]
        assert [texts[i] for i in ids] == parts
        assert merged_word(b" " + word.encode(), table).tolist() == ids.tolist()


def test_token_totals_apply_each_batch_once(spark, tmp_path):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    load = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", None, "v1", 5), (3, "b", "en", "v1", 7)], schema)
    change = spark.createDataFrame([(1, "a", "en", "v1", 12), (3, None, None, "v1", None), (9, None, None, "v1", None)], schema)
    assert apply_batch(spark, str(tmp_path), "load/1", load)
    assert apply_batch(spark, str(tmp_path), "change", change)
    assert not apply_batch(spark, str(tmp_path), "change", change)
    assert set(rows(token_totals(spark, str(tmp_path)))) == {("a", "en", "v1", 1, 12), ("a", None, "v1", 1, 5)}


def test_word_scores_match_direct_counts(spark, odd):
    documents = odd.unionByName(spark.createDataFrame([(20, "The the cat", "r", 1), (21, "dog the", "r", 1)], DOCS))
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\0"]
    data = documents.select("doc_id", "text").collect()
    counts = Counter(w for r in data if r.doc_id != 21 for w in tokens(r.text))
    total = sum(counts.values())
    for r, text in zip(score_texts(documents, F.col("doc_id") != 21).orderBy("doc_id").collect(), [r.text for r in sorted(data, key=lambda r: r.doc_id)]):
        logs = [math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(text)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(logs), sum(counts[w] > 0 for w in tokens(text)), total)
        assert r.base_score == pytest.approx(sum(logs)) and r.score < 0


@pytest.mark.parametrize("cells", [1 << 24, 400])
def test_tree_scores_match_direct_counts_of_long_contexts(spark, monkeypatch, cells):
    monkeypatch.setattr("audiencekit.llm.suffix_tree.TREE_CELLS", cells)
    draw = np.random.default_rng(4)
    words = ["abcdef1", "xbcdef2", "日本", "日木", *("gfedcba"[-n:] + str(n) for n in range(1, 8))]  # each letter tells more
    texts = [" ".join(draw.choice(words, 12)) for _ in range(110)] + ["zbcdef1 日x"]
    marked = [b"\xff" * 7 + t.encode() + b"\xff" for t in texts]
    seen = Counter()
    for text in marked[:100]:
        seen.update((text[i - k : i], text[i]) for i in range(7, len(text)) for k in range(8))
    after = {}
    for (context, byte), n in seen.items():
        after.setdefault(context, Counter())[byte] = n

    def stays(context):
        if not context:
            return True
        tally = after.get(context, {})
        n = sum(tally.values())
        if n < 50 or not stays(context[1:]):
            return False
        return sum(k * math.log(k / n / chances(context[1:])[b]) for b, k in tally.items()) > 2 * (len(tally) + 5)

    @functools.cache
    def chances(context):
        """Chances of all bytes after a context of the tree."""
        shorter = chances(context[1:]) if context else np.full(256, 1 / 256)
        tally = np.array([after.get(context, {}).get(b, 0) for b in range(256)])
        return (tally + 5 * shorter) / (tally.sum() + 5)

    def longest(context):
        return next(context[start:] for start in range(8) if all(stays(context[at:]) for at in range(start, 8)))

    assert any(stays(text[i - 7 : i]) for text in marked for i in range(7, len(text)))
    documents = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], DOCS)
    for r in score_texts(documents, F.col("doc_id") < 100).collect():
        text = marked[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chances(longest(text[i - 7 : i]))[text[i]]) for i in range(7, len(text))), rel=1e-5)


def test_the_tree_is_the_same_in_few_passes_over_the_texts(spark, monkeypatch):
    passes = []
    count = lambda texts, lengths, *more: passes.append(lengths) or frequent_grams(texts, lengths, *more)
    monkeypatch.setattr("audiencekit.llm.suffix_tree.frequent_grams", count)
    draw = np.random.default_rng(4)
    words = ["abcdef1", "xbcdef2", "日本", "日木", *("gfedcba"[-n:] + str(n) for n in range(1, 8))]  # made up: each letter tells more
    texts = spark.createDataFrame([(" ".join(draw.choice(words, 12)),) for _ in range(100)], "text string")
    levels = lambda: {(r.length, r.context, r.gram, r.seen, round(r.chance, 9)) for r in fit_tree(texts).collect()}
    found = levels()
    assert len(passes) <= 4 and sorted(length for lengths in passes for length in lengths) == list(range(DEPTH + 1))
    monkeypatch.setattr("audiencekit.llm.suffix_tree.STEPS", tuple((length,) for length in range(DEPTH + 1)))
    assert found == levels() and {row[0] for row in found} == set(range(DEPTH + 1))


@pytest.mark.parametrize("block", [4096, 2])
def test_neighbours_match_brute_force_when_all_cells_are_visited(spark, block):
    draw = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(draw.standard_normal((60, 6)).round(2))]
    vectors += [(60 + i, vectors[0][1]) for i in range(30)] + [(200, None), (201, [0.0] * 6), (202, [float("nan")] * 6), (203, [1.0])]
    table = spark.createDataFrame([(*v, "r") for v in vectors], "vec_id long, embedding array<double>, entry string")
    out = nearest_neighbours(table, lambda vec_id: vec_id % 20 == 0, k=5, centroids=4, visited=1.0, block=block).collect()
    usable = {i: np.array(v) for i, v in vectors[:90]}
    for query in range(0, 90, 20):
        order = sorted((i for i in usable if i != query), key=lambda i: (-(usable[i] * usable[query]).sum(), i))[:5]
        assert [r.vec_id for r in sorted(out, key=lambda r: r["rank"]) if r.query_id == query] == order
    assert {r.query_id for r in out} == {0, 20, 40, 60, 80}


def test_samples_hold_distinct_texts_of_each_group(spark):
    rows = [("copied", "a")] * 500 + [(f"text {i}", "a") for i in range(2000)] + [(f"text {i}", "b") for i in range(3)]
    drawn = drawn_by_hash(spark.createDataFrame(rows, "text string, lang string"), "lang", 200).collect()
    assert len({(r.text, r.lang) for r in drawn}) == len(drawn)
    assert [sum(r.lang == lang for r in drawn) for lang in "ab"] == [200, 3]


def test_languages_and_toxicity_are_learnt(spark, odd):
    # Made-up sentences; "zorkish" stands for an insult.
    draw = np.random.default_rng(8)
    say = lambda words: " ".join(draw.choice(words, 40))
    english, german = ["the", "house", "with", "green", "river"], ["das", "Haus", "und", "grün", "Fluss"]
    training = spark.createDataFrame([(say(w), lang) for _ in range(30) for w, lang in ((english, "en"), (german, "de"))], "text string, lang string")
    ask = odd.unionByName(spark.createDataFrame([(70, say(english), "r", 1), (71, say(german), "r", 1)], DOCS))
    found = {r.doc_id: r for r in identify_languages(ask, training).collect()}
    assert (found[70].lang_pred, found[71].lang_pred) == ("en", "de")
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in found.values())

    labelled = [(say(english) + (" zorkish fool" if i % 2 else ""), i % 2) for i in range(80)]
    labels = spark.createDataFrame(labelled, "text string, toxic int")
    ask = odd.unionByName(spark.createDataFrame([(70, say(english), "r", 1), (71, say(english) + " zorkish " + say(english), "r", 1)], DOCS))
    scores = {r.doc_id: r.score for r in score_toxicity(ask, labels).collect()}
    assert scores[70] < 0.3 and scores[71] >= 0.7 and scores[0] == scores[1] == 0
    assert all(r.score == 0 for r in score_toxicity(ask, labels.where("toxic = 0")).collect())


def test_learning_toxicity_holds_the_words_of_few_texts_at_a_time(monkeypatch):
    monkeypatch.setattr("audiencekit.llm.toxicity.train_network", lambda seen: len(seen))
    draw = np.random.default_rng(9)
    words = np.array([f"{chr(97 + i % 26) * 3}{chr(97 + i // 26) * 4}" for i in range(600)])
    texts = [" ".join(draw.choice(words, 25_000)) for _ in range(80)]  # made-up words, 16 MB
    labelled = pd.DataFrame({"text": texts, "toxic": [i // 2 % 2 for i in range(80)], "place": range(80)})
    tracemalloc.start()
    try:
        learn(labelled)
        assert tracemalloc.get_traced_memory()[1] < 13 * sum(map(len, texts))
    finally:
        tracemalloc.stop()


def test_a_common_passage_links_no_documents_but_hides_no_copies(spark):
    # Made-up texts: all share a passage of 60 words; every third is a near copy of the one before.
    passage = " ".join(f"shared{k}" for k in range(60))
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(140))
    texts = [f"{own(i - (i % 3 == 2))} {passage}{' end' if i % 3 == 2 else ''}" for i in range(90)]
    documents = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.component_id for r in similar_documents(documents).collect()}
    assert found == {i: i - (i % 3 == 2) for i in range(90)}
