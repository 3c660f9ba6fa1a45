"""Tokenizers, benchmark leaks, rules and classifiers over small odd corpora."""

import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolog.llm import benchmarkleaks, bytebpe, compressquality, language, learning, qualityrules, tokenfiles
from aerolog.llm.rows import tokenizer_file
from tests.llm import corpora

RANKS, WORDS = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("word_bpe_49k.json")


def test_byte_tokens_equal_the_public_library_and_decode(spark):
    texts = [*corpora.odd_texts(), "it's we'll  don't\x1c x", "<|endoftext|>"]
    plain = tiktoken.Encoding("plain", pat_str=bytebpe.SPLIT_PATTERN, mergeable_ranks=bytebpe.read_ranks(RANKS), special_tokens={})
    encoded = bytebpe.encode(corpora.documents(spark, texts), RANKS, ids_col="ids")
    for row in bytebpe.decode(encoded, RANKS, ids_col="ids").collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


@pytest.mark.parametrize("file_tokens", [1 << 28, 3000])
def test_token_files_hold_all_documents_in_order(spark, scratch, monkeypatch, file_tokens):
    monkeypatch.setattr(tokenfiles, "FILE_TOKENS", file_tokens)
    texts = [*corpora.odd_texts(), "<|endoftext|> ok", "YEN\u0130. GAZETES\u0130, K\u0130!", "\u00c9cole, na\u00efve... stra\u00dfe; x\u00f7y. don't' e\u0301. \u00b5,"]
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    want, start = {}, 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[i] = (start, ids)
        start += len(ids)
    folder = f"file://{scratch}/tokens"
    manifest = tokenfiles.write_token_files(corpora.documents(spark, texts), folder, WORDS, end_token=1, files=3)
    found = {r["id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in tokenfiles.read_documents(spark, folder).collect()}
    assert found == want
    some = {r["id"]: r["start"] for r in tokenfiles.read_documents(spark, folder, [3, 17]).collect()}
    assert some == {3: want[3][0], 17: want[17][0]}
    # A reader notices damage: here one byte of the first frame, changed for the test.
    path = manifest.first()["path"].removeprefix("file://")
    with open(path, "r+b") as file:
        file.seek(20)
        byte = file.read(1)
        file.seek(20)
        file.write(bytes([byte[0] ^ 255]))
    with pytest.raises(Exception):
        list(tokenfiles.TokenFileReader(path).documents())


def test_benchmark_leaks_match_searching_every_window(spark):
    texts = corpora.odd_texts()
    long = corpora.words(texts[-1])
    items = {"a": " ".join(long[500:530]).upper(), "b": "to be to", "c": None, "d": ". !", "e": " ".join(long[900:905]), "f": "nowhere in these texts at all"}
    table = spark.createDataFrame([*items.items(), ("a", items["a"])], "item_id string, text string")
    docs = corpora.documents(spark, texts)
    found = benchmarkleaks.find_leaks(docs, table).select("id", benchmarkleaks.covered_words("spans"), "items").collect()
    assert {r[0]: (r[1], r[2]) for r in found} == dict(enumerate(corpora.leaks(texts, items)))
    assert benchmarkleaks.find_leaks(docs, table.limit(0)).where(F.size("items") > 0).count() == 0
    assert benchmarkleaks.find_leaks(docs.limit(0), table).count() == 0


def test_proximity_matches_allow_words_between(spark):
    docs = corpora.documents(spark, ["one two extra three four", "one two far far far three four"])
    item = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    assert [r["id"] for r in benchmarkleaks.find_leaks(docs, item, slop=1).where(F.size("items") > 0).collect()] == [0]
    assert benchmarkleaks.find_leaks(docs, item).where(F.size("items") > 0).count() == 0


def test_proximity_matches_use_a_word_once_and_in_order(spark):
    docs = corpora.documents(spark, ["to be", "to be or to", "be to to", "b a c", "a b b b c"])
    items = spark.createDataFrame([("x", "to be to"), ("y", "a b c")], "item_id string, text string")
    found = {r["id"]: r["items"] for r in benchmarkleaks.find_leaks(docs, items, slop=2).collect()}
    assert found == {0: [], 1: ["x"], 2: [], 3: [], 4: ["y"]}


def test_stored_index_serves_another_benchmark(spark, scratch):
    docs = corpora.documents(spark, ["one two three", "four five"])
    index = benchmarkleaks.build_index(docs, f"file://{scratch}/index")
    for text, want in (("two three", [0]), ("FOUR", [1]), ("five six", [])):
        windows = benchmarkleaks.item_windows(spark.createDataFrame([("i", text)], "item_id string, text string"))
        assert [r["id"] for r in benchmarkleaks.search_index(index, windows).where(F.size("items") > 0).collect()] == want


def test_all_labels_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(learning, "MOST_ROWS", 600)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), (F.col("id") % 60).alias("label"))
    sample = learning.labelled_sample(docs, docs.select(F.col("doc_id").alias("id"), "label"), "doc_id", "text")
    counts = Counter(sample["label"].to_pylist())
    assert len(counts) == 60 and set(counts.values()) == {10}


def test_rule_measurements_and_ablation(spark):
    texts = corpora.odd_texts()
    entries = qualityrules.ledger(corpora.documents(spark, texts))
    for row in entries.collect():
        text = texts[row["id"]] or ""
        words, lines, again = re.findall(r"[^\x20\x09-\x0D]+", text), Counter(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += lines[line] > 0
                lines[line] += 1
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        found = (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"])
        assert found == (len(words), sum(map(len, words)), again, len(repeated))
    rows = {r["rule"]: r for r in qualityrules.ablation(entries, qualityrules.STANDARD).collect()}
    alone = entries.where(F.col("failed") == 1).count()
    assert rows["few_words"]["failing_alone"] == alone and rows["few_words"]["version"] == qualityrules.STANDARD.version
    assert qualityrules.ledger(corpora.documents(spark, []).limit(0)).count() == 0


def _labelled(spark):
    """Texts of two invented languages, half of each spoilt by symbols."""
    rng = corpora.random.Random(2)
    rows = []
    for i in range(400):
        syllables = ["ka", "to", "mi", "re"] if i % 2 else ["sch", "ung", "ber", "ö"]
        words = ["".join(rng.choice(syllables) for _ in range(3)) for _ in range(60)]
        good = i % 4 < 2
        rows.append((i, " ".join(words) if good else "### ".join(words), "aa" if i % 2 else "bb", int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_language_on_texts_not_learnt_from(spark):
    docs = _labelled(spark)
    model = language.fit_documents(docs.where("doc_id < 200"), docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("label")))
    found = language.identify(docs.where("doc_id >= 200"), model).join(docs, F.col("id") == F.col("doc_id"))
    assert found.where("language = lang AND score BETWEEN 0 AND 1").count() == 200
    odd = {r["id"]: r["language"] for r in language.identify(corpora.documents(spark, corpora.odd_texts()), model).collect()}
    assert [odd[i] for i in (0, 1, 2, 8)] == ["und"] * 4 and odd[5] != "und"


def test_quality_on_texts_not_learnt_from(spark):
    docs = _labelled(spark)
    model = compressquality.fit_documents(docs.where("doc_id < 200"), docs.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    scored = compressquality.score(docs.where("doc_id >= 200"), model)
    assert scored.where((F.col("quality_score") >= 0.5) == (F.col("quality") == 1)).count() >= 195
    odd = compressquality.score(corpora.documents(spark, corpora.odd_texts()), model)
    assert odd.where("quality_score BETWEEN 0 AND 1").count() == len(corpora.odd_texts())


def test_classifiers_without_labels(spark):
    docs = _labelled(spark)
    none = docs.select(F.col("doc_id").alias("id"), F.lit(None).cast("string").alias("label"))
    assert {r["language"] for r in language.identify(docs, language.fit_documents(docs, none)).collect()} == {"und"}
    model = compressquality.fit_documents(docs, none.withColumn("label", F.col("label").cast("int")))
    assert {round(r["quality_score"], 6) for r in compressquality.score(docs, model).collect()} == {0.5}
