"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
kept and ``folder`` holds the other tables, and returns the documents that go
on, with the columns of ``documents``. The last returns their tokens. ``run``
writes each stage's result as Parquet below ``spark.checkpoint.dir`` and reads it
back, so a stage starts from stored rows and lost executors cost one stage at
most.

Defined cases: a null text counts as an empty one, and stays null. A text without words has no near
duplicate and no leak, so it goes on unless the quality classifier rejects it.
Rows that repeat an id and its text are one document from the third stage on;
documents that share only an id keep apart. Of equally similar documents the
one with the smallest id stays, an id before none. Empty tables give empty
results. Columns beside ``doc_id`` and ``text`` may have any names and pass
through; ``n_chars``, if there, is kept true to the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm import benchmarkleaks, bytebpe, compressquality, linededup, nearduplicates, queries
from aerolog.llm.rows import attach, free_name, tokenizer_file
from aerolog.session import fresh_folder
from aerolog.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    score = free_name(docs, "quality_score")
    scored = compressquality.score(docs, queries.quality_model(spark, docs, folder), score_col=score)
    return scored.where(F.col(score) >= queries.GOOD_FROM).drop(score)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    cleaned = linededup.drop_common_lines(docs)
    text = cleaned.columns[len(docs.columns)]
    new = {"text": F.when(F.col("text").isNotNull(), F.col(text))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(new["text"]).cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest id."""
    found = nearduplicates.near_duplicates(docs)
    kept = found.where(F.col("id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key")))
    mark = free_name(docs, "kept")
    kept = kept.select("id", "text_key").distinct().withColumn(mark, F.lit(True))
    # Rows that repeat an id and its text are one document.
    return attach(docs, kept, "doc_id", "text").where(F.col(mark)).drop(mark).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    leaks = benchmarkleaks.find_leaks(docs, read_table(spark, folder, "benchmark")).where(F.size("spans") > 0)
    mark = free_name(docs, "leaks")
    leaks = leaks.select("id", "text_key").distinct().withColumn(mark, F.lit(True))
    return attach(docs, leaks, "doc_id", "text").where(F.col(mark).isNull()).drop(mark)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids, restored): ``restored`` says that the ids decode to the text again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bytebpe.decode(bytebpe.encode(docs.select("doc_id", "text"), ranks), ranks)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", (F.col("decoded") == text).alias("restored"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs, results = read_table(spark, folder, "documents"), fresh_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{results}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
