"""Corpus operators on long texts, small tables and repeated ids, against direct versions; all texts are made up."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np

from paddock.llm import mixing, secret_scan, tokenization, vector_search

NEEDED = {"assign": (2, 6), "access": (0, 20), "hex": (0, 24)}
DIRECT = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+",
}


def direct_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(DIRECT.items()):
        group, least = NEEDED[kind]
        found += [(m.start(), number, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def made_up_keys(rng, count):
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    return ["".join(rng.choices(alphabet, k=32)) for _ in range(count)]


def plain_model(spark):
    words = ["configuration", "identifier", "management", "international", "understanding", "development", "environment"]
    docs = spark.createDataFrame([(i, " ".join(f"{a}_{b}" for b in words)) for i, a in enumerate(words * 8)],
                                 "doc_id long, text string")
    return words, secret_scan.train_model(secret_scan.labelled_samples(docs))


def test_known_secrets_in_long_texts_equal_a_direct_search(spark):
    rng = random.Random(8)
    parts = ["token", "secret=", "API_KEY", "'", '"', " ", "  ", " : ", "=", "abc", "Zz9+/x.y-", "0f" * 13, "AKIA" + "Q7" * 9,
             "\n", "é", "日本", "😀", ",", "word word", "PassWord = 'hunter2hunter2'", "passwd :", "a" * 40]
    texts = ["".join(rng.choices(parts, k=size)) for size in [3, 30, 300, 1500, 3000, 6000] * 6]
    texts += [None, "", " ", "x" * 4096, "x" * 4097, "token = " * 2000, "a b" * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    _, model = plain_model(spark)
    for row in secret_scan.find_secrets(docs, model).collect():
        text = texts[row["doc_id"]] or ""
        assert [tuple(s) for s in row["base"]] == direct_spans(text)
        ends = [s["end"] for s in row["extra"]]
        assert all(re.fullmatch(secret_scan.TOKEN, text[s["start"]:s["end"]]) for s in row["extra"]) and ends == sorted(ends)


def test_random_strings_are_told_from_identifiers(spark):
    words, model = plain_model(spark)
    rng = random.Random(9)
    keys = made_up_keys(rng, 200)
    names = [f"{rng.choice(words)}_{rng.choice(words)}_{rng.choice(words)}" for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(keys + names)), "doc_id long, text string")
    reported = {r["doc_id"] for r in secret_scan.find_secrets(docs, model).where("size(extra) > 0").collect()}
    right = len([i for i in reported if i < 200])
    assert right >= 0.95 * 200 and right >= 0.95 * len(reported)


def test_secret_scan_time_follows_the_length(spark):
    _, model = plain_model(spark)

    def seconds(hashes):
        text = " ".join(f"{i:032x}" for i in range(hashes))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.monotonic()
        assert secret_scan.secret_report(secret_scan.find_secrets(docs, model)).first()["n_hex"] == hashes
        return time.monotonic() - start

    seconds(10)
    assert seconds(40_000) < 8 * seconds(10_000) + 2


def test_small_tables_of_vectors_are_hashed(spark):
    points = np.random.default_rng(3).normal(size=(100, 8))
    tables = vector_search.fit_tables(points, 100, 2, 1024, 10, 3)
    assert len(set(tables.cells(points, 0).tolist())) > 4
    docs = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(docs, lambda i: i % 10 == 0).collect()
    hits = 0
    for query in range(0, 100, 10):
        away = np.linalg.norm(points - points[query], axis=1)
        away[query] = np.inf
        hits += len(set(np.argsort(away)[:10].tolist()) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert len(found) == 100 and hits >= 90


def test_equally_near_vectors_go_by_id_and_odd_tables_work(spark):
    rows = [(i, [1.0, 0.0], "kept") for i in range(30)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = vector_search.nearest_neighbours(docs, lambda i: i == 0, k=5).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(i, i, 0.0) for i in range(1, 6)]
    assert vector_search.nearest_neighbours(docs.limit(0), lambda i: i == 0).collect() == []


def test_ordinary_documents_are_joined_from_leaves(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        codec = tokenization.BytePairCodec(file.read())
    joins, window = [], codec._window
    monkeypatch.setattr(codec, "_window", lambda *place: joins.append(place) or window(*place))
    text = ("An ordinary sentence, isn't it?  12 words more. " * 21)[:1000]
    assert codec.encode(text) == codec._leaf.encode_ordinary(text) and joins


def test_shards_draw_every_slot_once():
    slots = np.array([1000, 0, 37, 5], dtype=np.int64)
    for shards in (1, 2, 7):
        drawn = [mixing.drawn_slots(slots, shards, shard, 4) for shard in range(shards)]
        assert sum(count for _, count in drawn).tolist() == slots.tolist()
        assert all(abs(int(count.sum()) - 1042 / shards) <= 3 for _, count in drawn)
        for (first, count), (following, _) in zip(drawn, drawn[1:]):
            assert (first + count).tolist() == following.tolist()
    large = np.array([3 * 10 ** 11, 10 ** 10 + 1], dtype=np.int64)
    first, count = mixing.drawn_slots(large, 5_000_000, 4_999_999, 4)
    assert (first + count).tolist() == large.tolist() and 50_000 < count.sum() < 75_000


def test_targets_equal_a_direct_calculation(spark):
    words = {"a": 100, "b": 4000, "c": 30, None: 900}
    rows = [(i, "w " * 10, name) for name, size in words.items() for i in range(size // 10)]
    docs = spark.createDataFrame([(i, text, name) for i, (_, text, name) in enumerate(rows)],
                                 "doc_id long, text string, source string")
    got = {r["source"]: r["target"] for r in mixing.mix_sources(docs, block_words=8).sources.collect()}
    # Weights 5, 2, 1, 5: a and c stop at three times their size, then the null source does, and b takes what is left.
    assert got == {"a": 300, "c": 90, None: 2700, "b": 5030 - 300 - 90 - 2700}


def test_mix_of_repeated_ids(spark):
    rows = [(1, "one two three " * 40, "a"), (1, "x", "a"), (1, "x", "b"), (2, "same row " * 30, "a"), (2, "same row " * 30, "a"),
            (None, "no id here " * 20, "b"), (None, None, None), (3, "", "a"), *[(i, "more words of b " * 9, "b") for i in range(4, 40)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.words_taken(mixing.mix_sources(docs, block_words=4)).collect()
    assert len(taken) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in taken)
    assert sorted(r["size"] for r in taken) == sorted(len((t or "").split()) for _, t, _ in rows)
    mixed = mixing.mixed_documents(docs, block_words=4).collect()
    known = {(i, s): t for i, t, s in rows if t != "x"}
    assert all(r["text"] == "x" or r["text"] in known[r["doc_id"], r["source"]] for r in mixed)
    assert sum(len(r["text"].split()) for r in mixed) == sum(r["taken"] for r in taken)
