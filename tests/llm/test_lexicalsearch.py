"""Ranked search against scoring every document for every query."""

import math
from collections import Counter

import pytest

from aerolog.llm import flattext, lexicalsearch
from tests.llm import corpora


def ranking(texts, queries, most):
    docs = {i: Counter(corpora.words(t)) for i, t in enumerate(texts) if corpora.words(t)}
    every, df = sum(c.total() for c in docs.values()), Counter(w for c in docs.values() for w in c)
    found = {}
    for name, text in queries.items():
        scores = []
        for i, words in docs.items():
            m = 50 + 50 * words.total() * len(docs) // every
            weight = {w: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[w] + 1))) for w in set(corpora.words(text)) & set(words)}
            scores.append((-sum(weight[w] * (10**9 * words[w] // (1000 * words[w] + 20 * m)) for w in weight), i))
        best = sorted(s for s in scores if s[0] < 0)[:most]
        found |= {(name, rank + 1): (i, -score) for rank, (score, i) in enumerate(best)}
    return found


@pytest.mark.parametrize("short, run, slice_bytes", [(8, 1 << 14, 2 << 20), (1, 7, 20_000), (10**9, 5, 3000), (3, 4, 3000)])
def test_search_equals_scoring_every_document(spark, scratch, monkeypatch, short, run, slice_bytes):
    monkeypatch.setattr(lexicalsearch, "SHORT", short)
    monkeypatch.setattr(lexicalsearch, "RUN", run)
    monkeypatch.setattr(flattext.slices, "__defaults__", (slice_bytes,))
    texts = corpora.odd_texts() + ["rare ka", "rare to", "rare ka"]
    long = corpora.words(texts[-4])
    queries = {"a": " ".join(long[:40]).upper(), "b": "to be to", "c": None, "d": " .", "e": "nowhere", "f": "ka mi re RARE é"}
    table = spark.createDataFrame([*queries.items(), ("b", "to be to")], "item_id string, text string")
    index = lexicalsearch.build_index(corpora.documents(spark, texts), f"file://{scratch}/index")
    found = {(r["query"], r["rank"]): (r["id"], r["score"]) for r in lexicalsearch.search(index, table, most=5).collect()}
    assert found == ranking(texts, queries, 5)


def test_queries_in_blocks_and_equal_scores(spark, scratch, monkeypatch):
    monkeypatch.setattr(lexicalsearch, "BLOCK_QUERIES", 2)
    docs = spark.createDataFrame([(i, "same words") for i in (5, 3, None, 9, 3)] + [(1, "others")] * 9, "doc_id long, text string")
    queries = spark.createDataFrame([(i, "words") for i in range(7)], "item_id long, text string")
    index = lexicalsearch.build_index(docs, f"file://{scratch}/index")
    found = lexicalsearch.search(index, queries, most=4).orderBy("query", "rank").collect()
    assert [(r["query"], r["id"]) for r in found] == [(q, i) for q in range(7) for i in (None, 3, 3, 5)]


def test_nothing_to_search(spark, scratch):
    docs = corpora.documents(spark, []).limit(0)
    queries = spark.createDataFrame([(1, "words")], "item_id long, text string")
    index = lexicalsearch.build_index(docs, f"file://{scratch}/index")
    assert lexicalsearch.search(index, queries).count() == 0
    index = lexicalsearch.build_index(corpora.documents(spark, ["words"]), f"file://{scratch}/index2")
    assert lexicalsearch.search(index, queries.limit(0)).count() == 0
