"""Byte strings that stand more than once in a corpus, removed everywhere.

Each string of ``length`` bytes is known by its anchor, the ``ANCHOR``-byte
string inside it with the smallest hash. Neighbouring strings share anchors, so
a text falls into pieces of some hundred bytes, and equal strings always lie in
pieces with the same anchor:

1. pieces whose anchor occurs once in the corpus hold nothing that repeats;
2. pieces that are equal as a whole repeat as a whole;
3. what is left, mostly where a repeated passage begins or ends, is sorted:
   pieces with the same anchor go to one shard, the shard's suffix array is
   made by induced sorting, and strings that share all their bytes with their
   neighbour in it (by the permuted common prefixes) repeat.

Pieces with one anchor that would overfill a shard are cut again by longer
anchors, at last as long as the strings themselves.

Defined cases: null and empty texts have no bytes; matches never cross
documents; repeated rows repeat each other, so both lose their text where it is
long enough. What repeats is judged on the texts as given.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.llm.flattext import SLICE_BYTES, SpanHasher, binary_column, flat, gather, slices
from aerolog.llm.rows import ID, TEXT, TEXT_KEY, attach, free_name, identified
from aerolog.llm.suffixarray import common_prefixes, suffix_array
from aerolog.session import fresh_folder

LENGTH = 200
ANCHOR = 40
# How much longer the anchors get that cut an overfull shard.
LONGER = 80
# Bytes from which a shard is full; it holds less than twice as many.
SHARD_BYTES = 1 << 20
# Strings in a piece at most; only texts that repeat themselves have longer runs.
MOST_STRINGS = 4096


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def pieces(docs: DataFrame, length: int = LENGTH, anchor_length: int = ANCHOR) -> DataFrame:
    """(id, text_key, anchor, content, start, strings, again) for rows of (id, text_key, text).

    The piece's strings start at ``start`` and the ``strings`` - 1 bytes after
    it; ``again`` says that its anchor stands in it twice.
    """
    width = length - anchor_length + 1

    def cut(batches):
        hashers = SpanHasher(0), SpanHasher(1)
        # Longer anchors cut more pieces.
        for batch in slices(batches, TEXT, SLICE_BYTES * ANCHOR // anchor_length):
            data, offsets = flat(batch.column(TEXT))
            sums, other = (h.prefix(data) for h in hashers)
            doc, start, strings, anchor, content, again = [], [], [], [], [], []
            if len(data) >= length:
                at = np.arange(len(data) - anchor_length + 1)
                grams = hashers[0].spans(sums, at, at + anchor_length)
                least = _window_minimum(grams, width)
                text = np.searchsorted(offsets, np.arange(len(least)), "right") - 1
                inside = np.arange(len(least)) + length <= offsets[text + 1]
                new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1])
                start = np.flatnonzero(new & inside)
                # A piece ends where the next begins or its text has no further string.
                ends = np.minimum(np.append(np.flatnonzero(new), len(least))[np.searchsorted(np.flatnonzero(new), start, "right")], offsets[text[start] + 1] - length + 1)
                parts = -(-(ends - start) // MOST_STRINGS)
                step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                start, ends = np.repeat(start, parts) + step * MOST_STRINGS, np.repeat(ends, parts)
                strings = np.minimum(ends - start, MOST_STRINGS)
                anchor, doc = least[start], text[start]
                content = hashers[1].spans(other, start, start + strings + length - 1)
                spread = strings + width - 1
                same = gather(grams, start, spread) == np.repeat(anchor, spread)
                again = np.add.reduceat(same.astype(np.int64), np.cumsum(spread) - spread) > 1 if len(start) else np.zeros(0, bool)
            doc = np.asarray(doc, np.int64)
            yield pa.record_batch(
                [
                    batch.column(ID).take(pa.array(doc)),
                    batch.column(TEXT_KEY).take(pa.array(doc)),
                    pa.array(np.asarray(anchor, np.uint64).view(np.int64)),
                    pa.array(np.asarray(content, np.uint64).view(np.int64)),
                    pa.array((np.asarray(start, np.int64) - offsets[doc]).astype(np.int32)),
                    pa.array(np.asarray(strings, np.int32)),
                    pa.array(np.asarray(again, bool)),
                ],
                names=[ID, TEXT_KEY, "anchor", "content", "start", "strings", "again"],
            )

    kind = docs.schema[ID].dataType.simpleString()
    return docs.select(ID, TEXT_KEY, TEXT).mapInArrow(cut, f"{ID} {kind}, {TEXT_KEY} long, anchor long, content long, start int, strings int, again boolean")


def _piece_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(anchor, content, strings, bytes) of the wanted pieces, read from the documents that serve as their sample."""
    lists = wanted.groupBy("sample").agg(F.collect_list(F.struct("anchor", "content", "start", "strings")).alias("pieces"))
    lists = lists.select(F.col(f"sample.{ID}").alias("sample_id"), F.col(f"sample.{TEXT_KEY}").alias("sample_key"), "pieces")
    chosen = docs.join(lists, docs[ID].eqNullSafe(F.col("sample_id")) & (docs[TEXT_KEY] == F.col("sample_key")))

    def read(batches):
        for batch in slices(batches, TEXT):
            data, offsets = flat(batch.column(TEXT))
            lists = batch.column("pieces")
            rows = lists.flatten()
            start = rows.field("start").to_numpy().astype(np.int64) + np.repeat(offsets[:-1], np.diff(lists.offsets.to_numpy()))
            size = rows.field("strings").to_numpy().astype(np.int64) + length - 1
            raw = binary_column(gather(data, start, size), np.append(0, np.cumsum(size)))
            yield pa.record_batch([rows.field("anchor"), rows.field("content"), rows.field("strings"), raw], names=["anchor", "content", "strings", "bytes"])

    return chosen.select(TEXT, "pieces").mapInArrow(read, "anchor long, content long, strings int, bytes binary")


def _runs_of(flags: np.ndarray, first: np.ndarray) -> list[list[dict]]:
    """For each piece, its runs of true flags as {low, high}, counted from the piece's start."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.searchsorted(first, low, "right") - 1
    found = [[] for _ in first]
    for p, a, b in zip(piece, low - first[piece], high - first[piece]):
        found[p].append({"low": int(a), "high": int(b)})
    return found


FOUND = "anchor long, content long, found array<struct<low:int,high:int>>"


def _sort_shards(length: int):
    """Finds the repeated strings of pieces that come in order of their anchors."""

    def shard(waiting: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(waiting).combine_chunks()
        text, offsets = flat(table["bytes"].chunk(0))
        strings = table["strings"].to_numpy().astype(np.int64)
        valid = np.zeros(len(text), bool)  # the starts of whole strings
        valid[gather(np.arange(len(text)), offsets[:-1], strings)] = True
        array = suffix_array(text)
        array = array[valid[array]]
        same = common_prefixes(text, array, offsets)[array] >= length
        repeated = np.zeros(len(text), bool)
        repeated[array[same]] = repeated[array[:-1][same[1:]]] = True
        found = _runs_of(repeated, offsets[:-1])
        kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
        return pa.record_batch([table["anchor"].chunk(0), table["content"].chunk(0), pa.array(found, kind)], names=["anchor", "content", "found"])

    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), len(anchors)) if len(anchors) else np.zeros(1, int)
            ends = np.append(0, np.cumsum(batch.column("strings").to_numpy().astype(np.int64) + length - 1))
            done = 0
            for cut in cuts[:-1]:
                # A shard may end only where the anchor changes.
                full = size + ends[cut] - ends[done] >= SHARD_BYTES
                if full and (cut or waiting and waiting[-1]["anchor"][-1].as_py() != anchors[0]):
                    if cut > done:
                        waiting.append(pa.table(batch.slice(done, cut - done)))
                    yield shard(waiting)
                    waiting, size, done = [], 0, cut
            if done < batch.num_rows:
                waiting.append(pa.table(batch.slice(done)))
                size += ends[-1] - ends[done]
        if waiting:
            yield shard(waiting)

    return run


def _repeated_strings(rows: DataFrame, length: int, anchor_length: int, folder: str) -> DataFrame:
    """(id, text_key, found): where repeated strings start in the rows of (id, text_key, text), as {low, high} ranges."""
    spark = rows.sparkSession

    def stored(part: DataFrame, name: str) -> DataFrame:
        part.write.parquet(f"{folder}/{name}-{anchor_length}")
        return spark.read.parquet(f"{folder}/{name}-{anchor_length}")

    every = stored(pieces(rows, length, anchor_length), "pieces")
    often = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses"), F.bool_or("again").alias("twice")).where("uses > 1 OR twice").select("anchor")
    some = stored(every.join(often, "anchor"), "repeated-anchors")

    sample = F.min(F.struct(ID, TEXT_KEY, "start")).alias("sample")
    contents = some.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("uses"), sample, F.max("strings").alias("strings"), F.bool_or("again").alias("again"))
    contents = stored(contents, "contents")
    sizes = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.sum(F.col("strings") + (length - 1)).alias("size"))
    unclear = contents.join(sizes, "anchor").where("different > 1 OR (again AND uses = 1)")
    unclear = unclear.select("anchor", "content", "strings", F.struct(f"sample.{ID}", f"sample.{TEXT_KEY}").alias("sample"), "sample.start")
    texts = stored(_piece_texts(rows, unclear, length).join(sizes.select("anchor", "size"), "anchor"), "texts")
    overfull = F.lit(anchor_length < length) & (F.col("size") > SHARD_BYTES)
    shards = texts.where(~overfull).drop("size").repartition("anchor").sortWithinPartitions("anchor")
    found = stored(shards.mapInArrow(_sort_shards(length), FOUND), "found")
    large = texts.where(overfull).select(F.col("anchor").alias(ID), F.col("content").alias(TEXT_KEY), F.col("bytes").alias(TEXT))
    if not large.isEmpty():
        parts = _repeated_strings(large, length, min(anchor_length + LONGER, length), folder)
        found = found.unionByName(parts.withColumnsRenamed({ID: "anchor", TEXT_KEY: "content"}))

    whole = F.array(F.struct(F.lit(0).alias("low"), F.col("strings").alias("high")))
    verdicts = contents.join(found, ["anchor", "content"], "left").select("anchor", "content", F.when(F.col("uses") > 1, whole).otherwise(F.col("found")).alias("found")).where(F.size("found") > 0)
    moved = F.transform("found", lambda f: F.struct((F.col("start") + f["low"]).alias("low"), (F.col("start") + f["high"]).alias("high")))
    marked = some.select(ID, TEXT_KEY, "anchor", "content", "start").distinct().join(verdicts, ["anchor", "content"])
    return marked.select(ID, TEXT_KEY, moved.alias("found")).groupBy(ID, TEXT_KEY).agg(F.flatten(F.collect_list("found")).alias("found"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, text_key, spans): for documents with repeated strings, the {low, high} byte ranges that they cover."""
    found = _repeated_strings(identified(docs, id_col, text_col), length, min(ANCHOR, length), fresh_folder(docs.sparkSession, "passages"))
    spans = F.transform("found", lambda f: F.struct(f["low"].alias("low"), (f["high"] + (length - 1)).alias("high")))
    return found.select(ID, TEXT_KEY, F.array_sort(spans).alias("spans"))


def drop_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left), ``n_bytes`` (before), ``n_removed`` and ``n_spans``.

    Should ``docs`` have columns of these names, the new ones get ``_`` appended.
    """
    spans = free_name(docs, "spans")
    joined = attach(docs, repeated_spans(docs, id_col, text_col, length).withColumnRenamed("spans", spans), id_col, text_col)
    names = [free_name(docs, c) for c in ("kept", "n_bytes", "n_removed", "n_spans")]

    def remove(batches):
        for batch in slices(batches, text_col):
            data, offsets = flat(batch.column(text_col))
            lists = batch.column(spans)
            rows = lists.flatten()
            base = np.repeat(offsets[:-1], np.nan_to_num(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64))
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, rows.field("low").to_numpy() + base, 1)
            np.add.at(depth, rows.field("high").to_numpy() + base, -1)
            gone = np.cumsum(depth[:-1]) > 0
            begins = gone & ~np.append(False, gone[:-1])
            begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
            lost, starts = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(begins))
            removed = np.diff(lost[offsets])
            kept = binary_column(data[~gone], offsets - lost[offsets])
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != spans]
            new = [kept, pa.array(np.diff(offsets)), pa.array(removed), pa.array(np.diff(starts[offsets]))]
            yield pa.RecordBatch.from_arrays([*columns, *new], names=[*(n for n in batch.schema.names if n != spans), *names])

    schema = T.StructType([*docs.schema.fields, T.StructField(names[0], T.BinaryType()), *(T.StructField(n, T.LongType()) for n in names[1:])])
    return joined.mapInArrow(remove, schema)
