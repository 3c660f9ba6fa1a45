"""Documents that share most of their word sequences: a Jaccard join by MinHash banding.

A text's set is its runs of ``SHINGLE`` words. Its MinHash signature is cut into
bands; two texts of similarity s agree on a band of r values with probability
s**r, so texts above the threshold meet in some band's bucket with the chosen
recall. Texts that meet are compared on their full sets.

Copies (texts of the same words) are one text from the start. In a bucket the
similar pairs are counted, not listed: a group of thousands of near copies
gives a row for each text. Where a bucket holds more texts than ``BLOCK``, those
that are close to its centre are linked through it (see ``nearcopies``); the
other texts are compared with all of the bucket in blocks, by several tasks.

Defined cases: words are compared in lower case; a text of fewer words than a
run has one run, all its words; a text without words is like no other, so each
null or empty document is a class of its own. Repeated rows are copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.components import components
from aerolog.llm.flattext import SpanHasher, binary_column, byte_class, flat, lower_ascii, mix, per_text, runs, slices
from aerolog.llm.nearcopies import links_within, near_copies
from aerolog.llm.rows import ID, TEXT, TEXT_KEY, identified
from aerolog.session import fresh_folder

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
# Texts of a bucket that are compared with each other at once.
BLOCK = 1000


def bands_for(similarity: float, recall: float, rows: int = 5) -> int:
    """How many bands of ``rows`` values find a pair of that similarity with that probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _shingler(size: int):
    """A function from a flat text to its word hashes and run hashes, each with every text's first one."""
    hasher = SpanHasher(translate=lower_ascii())
    inside = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

    def shingles(data, offsets):
        starts, ends = runs(inside[data], offsets)
        words = hasher.spans(hasher.prefix(data), starts, ends)
        first = np.searchsorted(starts, offsets)
        counts = np.diff(first)
        # A run starts at each word that has size - 1 words after it; in a
        # short text at the first word, and it ends with the text.
        number = np.arange(len(words)) - np.repeat(first[:-1], counts)
        left = np.repeat(counts, counts) - number
        at = np.flatnonzero((left >= size) | (number == 0))
        hashes = np.zeros(len(at), np.uint64)
        for k in range(size):
            there = left[at] > k
            hashes[there] = mix(hashes[there] + words[at[there] + k])
        return words, first, hashes, np.searchsorted(at, first)

    return shingles


def signatures(docs: DataFrame, id_col: str, text_col: str, bands: int, rows: int = 5, size: int = SHINGLE) -> DataFrame:
    """(id, text_key, node, bands): ``node`` is a 128-bit hash of the text's words, null if it has none."""
    texts = identified(docs, id_col, text_col)

    def sign(batches):
        shingles = _shingler(size)
        factors = np.random.default_rng(11).integers(1, 2**31, bands * rows).astype(np.uint32) * np.uint32(2) + np.uint32(1)
        for batch in slices(batches, TEXT):
            words, first, hashes, begin = shingles(*flat(batch.column(TEXT)))
            number = (np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64)
            node = np.stack([per_text(mix(words + number * np.uint64(k)).view(np.int64), first) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)], axis=1)
            some = np.diff(first) > 0
            found = np.zeros((some.sum(), bands), np.uint64)
            if len(hashes):
                short, at = (hashes >> np.uint64(32)).astype(np.uint32), begin[:-1][some]
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(short * factor, at)
                    found[:, k // rows] = mix(found[:, k // rows] + least)
            kept = batch.filter(pa.array(some))
            yield pa.record_batch(
                [kept.column(ID), kept.column(TEXT_KEY), binary_column(node[some], np.arange(some.sum() + 1) * 16), pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, bands, dtype=np.int32)), pa.array(found.view(np.int64).ravel()))],
                names=[ID, TEXT_KEY, "node", "bands"],
            )
            bare = batch.filter(pa.array(~some))
            empty = len(bare)
            yield pa.record_batch([bare.column(ID), bare.column(TEXT_KEY), pa.nulls(empty, pa.binary()), pa.nulls(empty, pa.list_(pa.int64()))], names=[ID, TEXT_KEY, "node", "bands"])

    return texts.mapInArrow(sign, f"{ID} {texts.schema[ID].dataType.simpleString()}, {TEXT_KEY} long, node binary, bands array<long>")


def _text_sets(docs: DataFrame, size: int) -> DataFrame:
    """(node, copies, met, shingles) for rows of (text, node, copies, met): the sorted set of run hashes."""

    def collect(batches):
        shingles = _shingler(size)
        for batch in slices(batches, TEXT):
            _, _, hashes, first = shingles(*flat(batch.column(TEXT)))
            sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
            ends = np.append(0, np.cumsum([len(s) * 8 for s in sets]))
            yield pa.record_batch([*(batch.column(c) for c in ("node", "copies", "met")), binary_column(np.concatenate(sets), ends)], names=["node", "copies", "met", "shingles"])

    return docs.select(TEXT, "node", "copies", "met").mapInArrow(collect, "node binary, copies long, met array<long>, shingles binary")


def _similar(sets: list[np.ndarray], wanted: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the wanted pairs of sets reach the similarity, as a symmetric matrix."""
    sizes = np.array(list(map(len, sets)))
    member = np.repeat(np.arange(len(sets)), sizes)
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    common = np.flatnonzero(uses > 1)  # the others are in no intersection
    place = np.full(len(values), -1)
    place[common] = np.arange(len(common))
    column = place[column]
    member, column = member[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    for low in range(0, len(common), 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        part = np.zeros((len(sets), min(2048, len(common) - low)), np.float32)
        part[member[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    # shared / (a + b - shared) >= s, without dividing
    return wanted & (shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-3)


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest member that each member is connected with."""
    root = np.arange(len(linked))
    while True:
        after = np.minimum(root, np.where(linked, root, len(linked)).min(axis=1, initial=len(linked)))
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _compare(similarity: float):
    """Reads members bucket by bucket and gives (node, links, texts, root) for those that are similar to another."""

    def bucket(rows: list[dict]):
        met = np.array([r["met"] for r in rows])
        half = np.array([r["half"] for r in rows])
        # Texts without a centre get numbers of their own.
        centre = np.array([k if r["centre"] is None else r["centre"] for k, r in enumerate(rows)])
        alone = np.array([r["centre"] is None for r in rows])
        band, cross = rows[0]["band"], rows[0]["cross"]
        # A pair counts in the first bucket where it meets.
        wanted = ~np.eye(len(rows), dtype=bool)
        for k in range(band):
            wanted &= (met[:, k, None] != met[:, k]) | (met[:, k, None] == 0)
        # Texts of one centre are linked already.
        wanted &= (centre[:, None] != centre) | alone[:, None] | alone
        if cross:
            wanted &= half[:, None] != half
        some = np.flatnonzero(wanted.any(axis=1))
        if not len(some):
            return
        linked = _similar([np.frombuffer(rows[i]["shingles"], np.uint64) for i in some], wanted[np.ix_(some, some)], similarity)
        copies = np.array([rows[i]["copies"] for i in some])
        root = _roots(linked)
        for k in np.flatnonzero(linked.any(axis=1)):
            yield rows[some[k]]["node"], int(linked[k] @ copies), int(linked[k].sum()), rows[some[root[k]]]["node"]

    def run(batches):
        waiting, current = [], None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                key = (row["band"], row["bucket"], row["low"], row["high"])
                if key != current:
                    found += bucket(waiting) if len(waiting) > 1 else ()
                    waiting, current = [], key
                waiting.append(row)
            yield _links(found)
        yield _links(list(bucket(waiting)) if len(waiting) > 1 else [])

    return run


def _links(rows: list[tuple]) -> pa.RecordBatch:
    node, links, texts, root = zip(*rows) if rows else ((), (), (), ())
    return pa.record_batch([pa.array(node, pa.binary()), pa.array(links, pa.int64()), pa.array(texts, pa.int64()), pa.array(root, pa.binary())], names=["node", "links", "texts", "root"])


def in_blocks(members: DataFrame) -> DataFrame:
    """(node, band, bucket, centre, half, low, high, cross) for every pair of blocks that a member takes part in.

    ``members`` are (node, band, bucket, n, centre). The texts of a bucket's
    largest centre are in blocks of their own, which meet all other blocks but
    not each other: if the whole bucket has one centre, nothing is left to
    compare.
    """
    here = ["band", "bucket"]
    main = members.where("centre IS NOT NULL").groupBy(*here, "centre").agg(F.count(F.lit(1)).alias("size"))
    main = main.groupBy(*here).agg(F.max(F.struct("size", "centre")).alias("main"))
    size = F.coalesce("main.size", F.lit(0))
    members = members.join(main, here, "left").where(F.col("n") > size)
    inside = F.coalesce(F.col("centre") == F.col("main.centre"), F.lit(False))
    small = F.col("n") <= BLOCK
    first = F.when(small, 0).otherwise(F.ceil(size / BLOCK)).cast("int")
    others = F.when(small, 1).otherwise(F.ceil((F.col("n") - size) / BLOCK)).cast("int")
    members = members.withColumns({"inside": inside & ~small, "first": first, "blocks": first + others})
    half = F.when(F.col("inside"), F.pmod(F.hash("node"), "first")).otherwise(F.col("first") + F.pmod(F.hash("node"), F.col("blocks") - F.col("first")))
    met = F.sequence(F.when(F.col("inside"), F.col("first")).otherwise(0), F.col("blocks") - 1)
    members = members.select("node", *here, "centre", half.alias("half"), F.explode(met).alias("other"))
    low, high = F.least("half", "other"), F.greatest("half", "other")
    return members.select("node", *here, "centre", "half", low.alias("low"), high.alias("high"), (low != high).alias("cross"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, recall: float = RECALL, size: int = SHINGLE) -> DataFrame:
    """(id, text_key, class_id, class_key, n_links, n_similar_texts) for every document.

    ``class_id`` is the smallest id that the document is connected with, its
    own if there is none; ``class_key`` is the hash of that document's text. ``n_links`` counts the other documents that reach the
    similarity, copies included; ``n_similar_texts`` the different texts among
    them that aren't copies.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    bands = bands_for(similarity, recall)
    signed = stored(signatures(docs, id_col, text_col, bands, size=size), "signed")
    # The first document: ids before rows without one, then the smallest.
    first = F.struct(F.col(ID).isNull().alias("no_id"), ID, TEXT_KEY)
    texts = signed.where("node IS NOT NULL").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min(first).alias("sample"), F.any_value("bands").alias("bands"))
    texts = stored(texts, "texts")

    # Buckets with more than one text; of those with the same texts, the first.
    places = texts.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = places.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who")).where("n > 1")
    buckets = buckets.groupBy("n", "who").agg(F.min(F.struct("band", "bucket")).alias("at")).select("at.band", "at.bucket", "n")
    buckets = stored(buckets, "buckets")
    met = places.join(buckets, ["band", "bucket"]).groupBy("node").agg(F.collect_list(F.struct("band", "bucket", "n")).alias("buckets"))
    kept = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda k: F.coalesce(F.element_at(F.map_from_entries(F.transform("buckets", lambda b: F.struct(b["band"], b["bucket"]))), k), F.lit(0)))
    candidates = texts.select("node", "copies", "sample").join(met, "node").select("copies", F.col("node"), F.col(f"sample.{ID}").alias("sample_id"), F.col(f"sample.{TEXT_KEY}").alias("sample_key"), kept.alias("met"), "buckets")
    candidates = stored(candidates, "candidates")

    # One document for each candidate text gives its set; repeated rows give it once.
    rows = identified(docs, id_col, text_col)
    chosen = rows.join(candidates.select("node", "copies", "met", "sample_id", "sample_key"), rows[ID].eqNullSafe(F.col("sample_id")) & (rows[TEXT_KEY] == F.col("sample_key")))
    sets = stored(_text_sets(chosen, size).dropDuplicates(["node"]), "sets")

    members = candidates.select("node", F.explode("buckets").alias("b")).select("node", "b.band", "b.bucket", "b.n")
    grouped = stored(near_copies(members.where(F.col("n") > BLOCK), sets, similarity), "grouped")
    members = in_blocks(members.join(grouped.select("node", "centre"), "node", "left"))
    key = ["band", "bucket", "low", "high"]
    compared = sets.join(members, "node").repartition(*key).sortWithinPartitions(*key)
    links = compared.mapInArrow(_compare(similarity), "node binary, links long, texts long, root binary")
    links = stored(links.unionByName(links_within(grouped)), "links")

    roots = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"), F.sum("texts").alias("similar"))
    joined = texts.select("node", "copies", "sample").join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = joined.groupBy("root").agg(F.min("sample").alias("kept"))
    joined = joined.join(classes, "root").select("node", "copies", "links", "similar", "kept")
    zero = F.lit(0).cast("long")
    return signed.select(ID, TEXT_KEY, "node").join(joined, "node", "left").select(
        ID,
        TEXT_KEY,
        F.when(F.col("node").isNull(), F.col(ID)).otherwise(F.col(f"kept.{ID}")).alias("class_id"),
        F.when(F.col("node").isNull(), F.col(TEXT_KEY)).otherwise(F.col(f"kept.{TEXT_KEY}")).alias("class_key"),
        (F.coalesce("links", zero) + F.coalesce(F.col("copies") - 1, zero)).alias("n_links"),
        F.coalesce("similar", zero).alias("n_similar_texts"),
    )
