"""Corpus operators against brute-force versions on small rows.

All texts, chats, credentials and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken

from paddock.llm import (chat_format, exact_dedup, mixing, near_dedup, quality, secret_scan, sharding, tokenization,
                         toxicity, vector_search)

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu", "ra", "so") for b in ("pel", "dor", "vin", "sta", "quo", "rim")]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with exact and near copies, odd rows, and an extra column with a clashing name."""
    rng, texts = random.Random(4), []
    for _ in range(30):
        words = rng.choices(WORDS, k=80)
        texts += [" ".join(words), " ".join(words).upper(), " ".join([*words[:-2], "other", "end"])]
    texts += [None, "", " \n", "one", "ONE", "É é", "é É", "x " * 30_000]
    rows = [(i, t, f"s{i % 4}" if i % 7 else None, 0, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, digest string").repartition(5)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_exact_duplicates(docs):
    groups = {}
    for i, text in texts_of(docs).items():
        groups.setdefault(ascii_lower(text), []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == want
    left = exact_dedup.drop_exact_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(max(ids) for ids in groups.values())


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, words):
    check_near_duplicates(docs, words)


def check_near_duplicates(docs, words):
    def shingles(text):
        found = ascii_lower(text).split()
        size = min(words, len(found))
        return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set()

    sets = {i: shingles(t) for i, t in texts_of(docs).items()}
    component = {i: i for i in sets}
    for _ in range(4):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_dedup.near_duplicates(docs, words=words).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_members_of_a_group_that_miss_each_other_are_still_linked(spark):
    """Edited copies that match only their original end up in its group, as brute force says."""
    rng = random.Random(1)
    original = [f"w{i}" for i in range(150)]
    rows = [(50, " ".join(original))]
    for i in range(50):
        copy = list(original)
        for place in rng.sample(range(150), rng.choice([4, 7, 9])):
            copy[place] = f"new{i}-{place}"
        rows.append((i, " ".join(copy)))
    check_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert sharding.shard_documents(none).count() == 0


def test_shards(docs):
    rows = sharding.shard_documents(docs, 6).collect()
    for shard in range(6):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 6) for r in rows)


def test_chat_examples_read_back(spark):
    said = [(1, 0, "user", "a <|end|> b <\\|end|>"), (1, 1, "assistant", "</s>[INST] ok"), (1, 2, "assistant", None),
            (1, 3, None, "<"), (2, 0, "assistant", "|text|>"), (3, None, "user", "[\\/INST]")]
    chats = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    examples = chat_format.training_examples(chats)
    assert examples.where("loss_length > 0 OR loss_start IS NOT NULL").count() == 3
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(examples).collect()}
    for conv in (1, 2, 3):
        turns = [(r or "", t or "") for c, _, r, t in said if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        written = "".join(f"{r}\n{t}\n" for r, t in turns)
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_tokens_match_the_reference_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        codec = tokenization.BytePairCodec(file.read())
    plain: tiktoken.Encoding = codec._leaf
    rng = random.Random(2)
    parts = ["a", "b", "'", "s", "re", " ", "  ", "\n", "é", "19", "!", "日本", "'ll", "the ", " ."]
    for text in ["", *("".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(1500))]:
        ids = codec.encode(text, leaf=rng.choice([1, 3, 8]))
        assert ids == plain.encode_ordinary(text)
        assert codec.decode(ids, leaf=2) == text.encode()


def test_mix_meets_targets(docs):
    mix = mixing.mix_sources(docs, block_words=8)
    rows = mixing.words_taken(mix).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for name in set(source.values()):
        own = [r for r in rows if source[r["doc_id"]] == name]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(16, 0.01 * own[0]["target"])
    assert mixing.mixed_documents(docs, block_words=64).columns == docs.columns


def test_permutation_is_one_to_one():
    for count in (1, 2, 7, 1000):
        index = np.arange(count)
        assert sorted(mixing.permuted(index, np.full(count, count), np.full(count, 5, np.uint64))) == list(index)


def test_secrets(spark):
    random_string = "q8Zr4TxK0vLw7JpY2nBs6HdF"
    text = f"é token = \"abcdef12\" secret=ab AKIA{'Z' * 16} {'0f' * 12} {random_string} anordinarylongidentifier"
    prose = spark.createDataFrame([(i, " ".join(a + b + "ing" for b in WORDS)) for i, a in enumerate(WORDS)],
                                  "doc_id long, text string")
    model = secret_scan.train_model(secret_scan.labelled_samples(prose))
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), model)
    rows = {r["doc_id"]: r for r in secret_scan.secret_report(found).collect()}
    assert (rows[1]["n_assign"], rows[1]["n_access"], rows[1]["n_hex"]) == (1, 1, 1)
    spans = [s.split(":") for s in rows[1]["spans"].split(",")]
    assert random_string in [text[int(a):int(b)] for kind, a, b in spans if kind == "random"]
    assert rows[2]["spans"] == ""


def test_quality_and_toxicity_on_held_out_texts(spark):
    rng, rows, labels = random.Random(3), [], []
    for i in range(600):
        words = rng.choices(WORDS, k=60)
        bad, toxic = i % 5 == 0, i % 3 == 0
        if toxic:
            words[7] = words[30] = "nastyword"
        rows.append((i, " ".join(w + "###" if bad else w for w in words)))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] < 400] + [(None, 1, 1), (3, None, None)],
                                  "doc_id long, quality int, toxic int")
    good = {r["doc_id"]: r["q"] for r in quality.score_quality(docs, quality.fit_quality(docs, known), name="q").collect()}
    harm = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).collect()}
    assert len(good) == len(harm) == 602 and all(0 <= s <= 1 for s in [*good.values(), *harm.values()])
    held = [x for x in labels if x[0] >= 400]
    assert np.mean([(good[i] >= 0.5) == q for i, q, _ in held]) > 0.98
    assert np.mean([(harm[i] >= 0.5) == t for i, _, t in held]) > 0.98


def test_toxicity_uses_every_term_of_few_examples(spark):
    # Made-up texts; so few examples that no single word proves anything.
    rng = random.Random(5)
    rows = [(i, " ".join(["nastyword" if i % 4 == 0 else "kindword", *rng.choices(WORDS, k=8)])) for i in range(24)]
    docs = spark.createDataFrame([*rows, (24, "unseen")], "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(16)], "doc_id long, toxic int")
    index = toxicity.fit_toxicity(docs, known)
    judged = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, index, k=3).collect()}
    assert all(len(judged[i]["evidence"]) == 3 for i in range(24)) and judged[24]["evidence"] == []
    assert min(judged[i]["score"] for i in (16, 20)) > max(judged[i]["score"] for i in range(16, 24) if i % 4)
    vectors = [dict(zip(*(part.tolist() for part in index.vector(text)))) for _, text in rows]
    for i, vector in enumerate(vectors):
        cosines = sorted((sum(w * vectors[j].get(t, 0) for t, w in vector.items()) for j in range(16)), reverse=True)
        assert [e["cosine"] for e in judged[i]["evidence"]] == pytest.approx(cosines[:3], abs=1e-5)


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [0.0] * 8), (9002, [math.nan] * 8), (9003, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, lambda i: i % 100 == 0, rows_per_cell=100).collect()
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.linalg.norm(points - points[query], axis=1)
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert len(found) == 300 and hits >= 0.9 * 300


def test_isolated_vectors_find_neighbours_too(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 8))[np.arange(3000) % 30] + rng.normal(size=(3000, 8)) * 1e-4
    alone = np.arange(0, 3000, 300)
    points[alone] = rng.normal(size=(len(alone), 8)) * 4
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, lambda i: i % 100 == 0, rows_per_cell=20).collect()
    ranks = {query: sorted(r["rank"] for r in found if r["query_id"] == query) for query in range(0, 3000, 100)}
    assert all(r == list(range(1, 11)) for r in ranks.values())
