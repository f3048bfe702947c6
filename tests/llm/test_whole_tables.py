"""Corpus operators on columns with odd names and on repeated ids; all texts are made up."""

from __future__ import annotations

import os

import pytest

from paddock.llm import exact_dedup, tokenization

TEXTS = ["One text", "one text", "another ünïcode text, 12 words", None, "", "last " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 4, t, i, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest_of int, `a.b` int").repartition(2)


def test_only_possible_repeats_are_shuffled(spark, docs):
    docs = spark.createDataFrame(docs.collect(), docs.schema)  # read without a shuffle of its own
    left = exact_dedup.drop_exact_duplicates(docs)
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1
    assert "Exchange" not in plan[plan.index("Union"):plan.index("Scan ExistingRDD")]
    assert left.columns == docs.columns
    assert sorted(r["digest_of"] for r in left.collect()) == [1, 2, 3, 5]


def test_token_ids_of_every_text(spark, docs):
    ranks = tokenization.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    codec = tokenization.codec(ranks)
    encoded = tokenization.encode_documents(docs, ranks)
    assert encoded.columns == [*docs.columns, "token_ids"]
    rows = encoded.collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["digest_of"]] or ""
        assert row["token_ids"] == codec.encode(text) and codec.decode(row["token_ids"]) == text.encode()
    assert tokenization.encode_documents(docs.limit(0), ranks).collect() == []
