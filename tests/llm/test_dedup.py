"""Near duplicates, repeated passages and common lines against plain versions over small odd corpora."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolog.llm import linededup, nearduplicates, repeatedpassages
from aerolog.llm.components import components
from aerolog.llm.suffixarray import common_prefixes, suffix_array
from tests.llm import corpora


def test_near_duplicates_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearduplicates, "BLOCK", 2)  # large buckets are compared in blocks
    texts = corpora.odd_texts()
    found = nearduplicates.near_duplicates(corpora.documents(spark, texts)).collect()
    assert {r["id"]: (r["class_id"], r["n_links"]) for r in found} == dict(enumerate(corpora.near_duplicate_classes(texts)))


def test_near_copies_link_with_each_other_not_only_with_one(spark):
    rng = corpora.random.Random(3)
    base = corpora.sentence(rng, 400).split(" ")
    texts = [" ".join([*base[: 7 * k], f"new{k}", *base[7 * k :]]) for k in range(40)]
    found = nearduplicates.near_duplicates(corpora.documents(spark, texts)).collect()
    assert {(r["class_id"], r["n_links"], r["n_similar_texts"]) for r in found} == {(0, 39, 39)}


def test_groups_of_near_copies_link_as_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(nearduplicates, "BLOCK", 8)
    rng = corpora.random.Random(4)
    texts = []
    for changes in (1, 2, 5, 9):  # from all alike to hardly any pair alike
        base = corpora.sentence(rng, 200).split(" ")
        for k in range(60):
            near = list(base)
            for at in rng.sample(range(200), changes):
                near[at] = f"new{k}"
            texts.append(" ".join(near))
    texts += texts[:5]
    found = nearduplicates.near_duplicates(corpora.documents(spark, texts), recall=0.999999).collect()
    assert {r["id"]: (r["class_id"], r["n_links"]) for r in found} == dict(enumerate(corpora.near_duplicate_classes(texts)))


def test_one_group_of_near_copies_needs_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearduplicates, "BLOCK", 50)
    members = spark.range(1000).selectExpr("encode(string(id), 'UTF-8') AS node", "0 AS band", "7L AS bucket", "1000L AS n", "5L AS centre")
    assert nearduplicates.in_blocks(members).isEmpty()
    # A text elsewhere meets each of the others once.
    other = members.withColumn("centre", F.when(F.col("node") != F.encode(F.lit("3"), "UTF-8"), F.col("centre")))
    assert nearduplicates.in_blocks(other).where("cross AND centre IS NOT NULL").count() == 999


def test_bands_reach_the_recall():
    bands = nearduplicates.bands_for(0.8, 0.999)
    assert 1 - (1 - 0.8**5) ** bands >= 0.999 > 1 - (1 - 0.8**5) ** (bands - 1)


def test_components_of_a_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)]
    found = dict(components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)}


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000, 1])
def test_repeated_passages_match_counting_every_string(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeatedpassages, "SHARD_BYTES", shard_bytes)  # small: cut again by longer anchors
    texts = corpora.odd_texts()
    found = repeatedpassages.drop_repeated(corpora.documents(spark, texts)).collect()
    want = corpora.without_repeats([(t or "").encode() for t in texts], 200)
    # The table has a column "kept" already, so the new one is "kept_".
    assert {r["doc_id"]: (bytes(r["kept_"]), r["n_spans"]) for r in found} == dict(enumerate(want))


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(0)
    for size in [*range(12), *rng.integers(12, 200, 150)]:
        text = rng.integers(97, 97 + rng.choice([1, 2, 4, 1000]), size)
        letters = text.tolist()
        assert suffix_array(text).tolist() == sorted(range(size), key=lambda i: letters[i:])


def test_common_prefixes_end_with_their_part():
    rng = np.random.default_rng(1)
    for size in rng.integers(1, 150, 150):
        text = np.tile(rng.integers(97, 99, size).astype(np.uint8), 2)
        offsets = np.unique([0, size, 2 * size, *rng.integers(0, 2 * size, 2)])
        array = suffix_array(text)
        array = array[rng.random(len(array)) < 0.8]
        parts = {int(i): text[i : offsets[offsets > i][0]].tobytes() for i in array}
        want = dict.fromkeys(range(2 * size), 0)
        want |= {int(b): len(os.path.commonprefix([parts[int(a)], parts[int(b)]])) for a, b in zip(array, array[1:])}
        assert common_prefixes(text, array, offsets).tolist() == list(want.values())


def test_common_lines_match_counting_documents(spark):
    texts = corpora.odd_texts()
    found = linededup.drop_common_lines(corpora.documents(spark, texts), min_docs=10).collect()
    assert {r["doc_id"]: (r["kept_text"], r["n_dropped"]) for r in found} == dict(enumerate(corpora.without_common_lines(texts, 10)))


def test_line_runs_merge_levels_and_keep_counts(spark, scratch):
    for k in range(7):
        # Opened anew for each batch, as later sessions do.
        runs = linededup.LineRuns(spark, f"file://{scratch}/runs", min_docs=5, fanout=2)
        runs.add(spark.createDataFrame([(1, 1, 1), (2, k, 4), (3, 3, 5)], "k1 long, k2 long, docs long"))
    assert sorted(level for level, _ in runs.runs) == [0, 1, 2]
    assert {tuple(r) for r in runs.common().collect()} == {(1, 1), (3, 3)}


def test_repeated_rows_and_null_ids(spark):
    text = "word " * 3 + corpora.sentence(corpora.random.Random(1), 100)
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (1, "alone here"), (None, None)], "doc_id long, text string")
    assert sorted(r["n_links"] for r in nearduplicates.near_duplicates(docs).collect()) == [0, 0, 3, 3, 3, 3]
    kept = repeatedpassages.drop_repeated(docs).agg(F.count("*"), F.sum(F.octet_length("kept"))).first()
    assert kept[0] == 6 and kept[1] == len("alone here")
    assert linededup.drop_common_lines(docs, min_docs=4).where("n_dropped = 1").count() == 4


def test_empty_tables(spark):
    empty = corpora.documents(spark, []).limit(0)
    assert nearduplicates.near_duplicates(empty).count() == 0
    assert repeatedpassages.drop_repeated(empty).count() == 0
    assert linededup.drop_common_lines(empty).count() == 0


def test_long_lines_made_to_collide_in_plain_sums_stay_apart(spark):
    a, b = "ab"
    while len(a) < 1024:  # made for the test: each is appended to the other
        a, b = a + b, b + a
    docs = spark.createDataFrame([(i, a if i % 2 else b) for i in range(10)], "doc_id long, text string")
    assert linededup.drop_common_lines(docs, min_docs=10).where("n_dropped > 0").count() == 0
    assert linededup.drop_common_lines(docs, min_docs=5).where("n_dropped = 1").count() == 10
