"""The stages one after the other on the smallest tables: clean documents stay, spoilt ones and copies go."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from aerolog.llm import bytebpe, compressquality, language, queries, tokenfiles
from aerolog.llm.rows import tokenizer_file
from tests.conftest import data_dir
from tests.llm import corpora


def test_pipeline_keeps_clean_documents_and_restores_texts(spark):
    folder = data_dir("sf0.01")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where(~F.col("restored")).count() == 0
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    kept = {r["quality"]: r["count"] for r in labels.join(tokens, "doc_id").groupBy("quality").count().collect()}
    every = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    assert kept[1] >= 0.85 * every[1] and kept.get(0, 0) <= 0.15 * every[0]


def test_stages_keep_the_columns(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_repeated_rows_leave_one_document(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).limit(20)
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    twice = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs), "")
    assert twice.count() == once.count()


def test_stages_take_odd_texts_and_clashing_names(spark):
    folder, texts = data_dir("sf0.001"), corpora.odd_texts()
    docs = corpora.documents(spark, texts).drop("n_chars")
    good, lines, near, leaks, tokens = (stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES)
    rows = set(docs.collect())
    assert set(good.collect()) <= rows and set(near.collect()) <= rows
    assert set(leaks.collect()) == rows  # none has a benchmark passage
    common = {"shared line"}  # in eleven documents; the long shared passage is in twelve
    after = {r["doc_id"]: r["text"] for r in lines.collect()}
    assert after[0] is None and len(after) == len(texts)
    assert not any(line.strip().lower() in common for text in after.values() for line in (text or "").split("\n"))
    classes = [c for c, _ in corpora.near_duplicate_classes(texts)]
    assert sorted(r["doc_id"] for r in near.collect()) == sorted(set(classes))
    found = tokens.collect()
    assert len(found) == len(texts) and all(r["n_tokens"] == 0 for r in found if not texts[r["doc_id"]])
    assert all(r["restored"] for r in found)


def test_stages_and_classifiers_take_empty_tables(spark, scratch):
    folder = data_dir("sf0.001")
    docs = corpora.documents(spark, []).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
    no_labels = docs.selectExpr("doc_id AS id", "lang AS label")
    some = corpora.documents(spark, [None, "", "a few words"])
    assert {r["language"] for r in language.identify(some, language.fit_documents(docs, no_labels)).collect()} == {"und"}
    model = compressquality.fit_documents(docs, no_labels.withColumn("label", F.lit(1)))
    assert {r["quality"] for r in compressquality.score(some, model, score_col="quality").collect()} == {0.5}
    assert bytebpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    tokenfiles.write_token_files(docs, scratch, tokenizer_file("word_bpe_49k.json"), end_token=1)
    assert tokenfiles.read_documents(spark, scratch).count() == 0


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    languages = queries.identify_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    quality = queries.score_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] >= 0.9
