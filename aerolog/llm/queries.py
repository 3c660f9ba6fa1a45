"""The corpus jobs over a folder of tables, with production settings.

Every job is a function of (spark, folder) returning a DataFrame; the folder
holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm import benchmarkleaks, bytebpe, compressquality, language, lexicalsearch, linededup, nearduplicates, qualityrules, repeatedpassages, tokenfiles, warc
from aerolog.llm.rows import tokenizer_file
from aerolog.session import fresh_folder
from aerolog.sources.tables import read_table


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to boilerplate shared by ten or more, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = linededup.drop_common_lines(docs, min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def judge_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements, failed rules and whether the current policy keeps it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    entries = qualityrules.ledger(docs)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = ~qualityrules.passes(qualityrules.BASE)
    kept = ~base_failed & qualityrules.passes(qualityrules.STANDARD)
    return entries.select(F.col("id").alias("doc_id"), *counts, base_failed.alias("base_failed"), kept.alias("kept"), "failed")


def write_and_read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids lie in the training stream, read back from the files written."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    folder = fresh_folder(spark, "token-files")
    tokenfiles.write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_token=1)
    stored = tokenfiles.read_documents(spark, folder)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return stored.select(F.col("id").alias("doc_id"), "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_and_decode_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Each document's byte-level token ids and the text they decode to, as digests."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bytebpe.decode(bytebpe.encode(docs, ranks).drop("text"), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the web archive holds of each page: its own payload, or a reference to an equal one."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    files = warc.write_archives(warc.payloads(pages), fresh_folder(spark, "archives"))
    records = warc.read_archives(files)

    def page(record_id: str):
        kind = pages.schema["page_id"].dataType
        return F.regexp_extract(record_id, r"^<urn:page:(.*)>$", 1).cast(kind)

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words they cover."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    leaks = benchmarkleaks.find_leaks(docs, read_table(spark, root, "benchmark"))
    n_hit = benchmarkleaks.covered_words("spans")
    return leaks.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _fold(parts: int):
    """The part, out of ``parts``, that a document's id falls in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the documents; the rest are marked ``held_out``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _fold(3) == 1
    labels = docs.where(~held_out).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    found = language.identify(docs, language.fit_documents(docs, labels))
    found = found.withColumnsRenamed({"id": "doc_id", "language": "lang_pred"})
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> compressquality.CompressionModel:
    """Learnt from three quarters of the labelled documents."""
    labels = read_table(spark, root, "labels").where(_fold(4) != 2)
    return compressquality.fit_documents(docs, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))


# Documents are kept from this probability of being good.
GOOD_FROM = 0.7


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being good text; documents not learnt from are marked ``held_out``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = compressquality.score(docs, quality_model(spark, docs, root), score_col="score")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates, and how many documents it is linked with."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return nearduplicates.near_duplicates(docs).select(F.col("id").alias("doc_id"), "class_id", "n_links", "n_similar_texts")


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands elsewhere in the corpus too, in stretches of 200 bytes or more, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = repeatedpassages.drop_repeated(docs, length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, by the rarity of the words they share."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    index = lexicalsearch.build_index(docs, fresh_folder(spark, "search-index"))
    found = lexicalsearch.search(index, read_table(spark, root, "benchmark"), most=50)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
