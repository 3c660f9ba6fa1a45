"""Benchmark passages found in training documents by a positional inverted index.

``build_index`` cuts the documents into segments of a few megabytes and stores,
for every segment and term, the places (document and word number) where the
term stands. A passage is then found without reading texts again: the places
of its rarest term, moved back by the term's offset, are candidate starts, and
the lists of the other terms, rarest first, each moved by its own offset, are
intersected with them. With ``slop`` a term may stand that many words from its
place (a proximity match).

A benchmark item is searched as windows of ``WINDOW`` consecutive words; an
item of fewer words is one window.

Defined cases: a null or empty text has no words, an item without words is
never found; repeated items count once; items without an id are searched, and
mark words, but are not listed. Repeated documents are each reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.flattext import binary_column, flat, slices, term_finder
from aerolog.llm.rows import ID, TEXT, TEXT_KEY, identified
from aerolog.session import fresh_folder

WINDOW = 10
# Windows searched in a segment by one task.
BLOCK_WINDOWS = 250_000


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes and returns the index of all terms, in which any benchmark can be searched.

    A row with a ``term`` is a posting list: ``n`` places as 64-bit integers,
    the document's number in its segment above the word's number in the
    document. A row without one is a document of ``n`` words.
    """
    rows = identified(docs, id_col, text_col)
    kind = rows.schema[ID].dataType.simpleString()

    def index(batches):
        terms = term_finder()
        for number, batch in enumerate(slices(batches, TEXT)):
            found, first = terms(*flat(batch.column(TEXT)))
            texts = len(first) - 1
            doc = np.repeat(np.arange(texts), np.diff(first))
            places = (doc << 32) | (np.arange(len(found)) - first[doc])
            order = np.argsort(found, kind="stable")
            found, places = found[order], places[order]
            new = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
            ends = np.append(new, len(found))
            lists = len(new)
            yield pa.record_batch(
                [
                    pa.array(np.full(texts + lists, number)),
                    pa.concat_arrays([pa.nulls(texts, pa.int64()), pa.array(found[new])]),
                    pa.array(np.concatenate([np.diff(first), np.diff(ends)])),
                    pa.concat_arrays([pa.nulls(texts, pa.binary()), binary_column(places, ends * 8)]),
                    pa.concat_arrays([pa.array(np.arange(texts)), pa.nulls(lists, pa.int64())]),
                    pa.concat_arrays([pa.array(batch.column(ID)), pa.nulls(lists, batch.column(ID).type)]),
                    pa.concat_arrays([pa.array(batch.column(TEXT_KEY)), pa.nulls(lists, pa.int64())]),
                ],
                names=["slice", "term", "n", "places", "doc", ID, TEXT_KEY],
            )

    built = rows.mapInArrow(index, f"slice long, term long, n long, places binary, doc long, {ID} {kind}, {TEXT_KEY} long")
    segment = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("slice")
    built.select(segment.alias("segment"), "term", "n", "places", "doc", ID, TEXT_KEY).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """(terms, items): each different window with the ids of the items that have it."""
    rows = items.select(F.col(f"`{id_col}`").cast("string").alias(ID), F.col(f"`{text_col}`").alias(TEXT))

    def split(batches):
        terms = term_finder()
        for batch in slices(batches, TEXT):
            found, first = terms(*flat(batch.column(TEXT)))
            yield pa.record_batch([batch.column(ID), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(found))], names=[ID, "all"])

    words = rows.mapInArrow(split, f"{ID} string, all array<long>").where(F.size("all") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1))))
    windows = words.select(ID, "all", starts.alias("start")).select(ID, F.slice("all", F.col("start"), size).alias("terms"))
    return windows.groupBy("terms").agg(F.sort_array(F.collect_set(ID)).alias("items"))


def _occurrences(lists: dict[int, np.ndarray], terms: list[int], rarest: int, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the window's occurrences, given each term's sorted places."""
    starts = lists[terms[rarest]] - rarest
    low = high = starts + rarest
    for k in sorted(range(len(terms)), key=lambda k: len(lists[terms[k]])):
        if k == rarest:
            continue
        places = lists[terms[k]]
        at = np.searchsorted(places, starts + k - slop)
        found = places[np.minimum(at, len(places) - 1)]
        good = (at < len(places)) & (found <= starts + k + slop)
        starts, found = starts[good], found[good]
        low, high = np.minimum(low[good], found), np.maximum(high[good], found)
        if not len(starts):
            break
    return _in_order(lists, terms, rarest, slop, starts) if slop else (low, high)


def _in_order(lists: dict[int, np.ndarray], terms: list[int], rarest: int, slop: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the candidate starts, those whose terms have places of their own, one after the other."""
    last = starts - slop - 1
    first = None
    for k, term in enumerate(terms):
        if k == rarest:
            found, good = starts + k, starts + k > last
        else:
            # The earliest place leaves most room for the terms that follow.
            at = np.searchsorted(lists[term], np.maximum(starts + k - slop, last + 1))
            found = lists[term][np.minimum(at, len(lists[term]) - 1)]
            good = (at < len(lists[term])) & (found <= starts + k + slop)
        starts, last = starts[good], found[good]
        first = last if first is None else first[good]
    return first, last


def find_windows(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """(segment, doc, items, start, end): runs of words that windows of the same items cover.

    Each segment's lists meet the windows whose rarest term it has; a large
    set of windows is dealt out in blocks.
    """
    postings = index.where("term IS NOT NULL").select("segment", "term", "n", "places")
    frequency = postings.groupBy("term").agg(F.sum("n").alias("n"))
    # Segments get the number of a window's items, not their ids.
    owner = F.xxhash64("items").alias("owner")
    offsets = windows.select("terms", owner, F.posexplode("terms").alias("k", "term")).join(frequency, "term")
    # A window with a term that no document has cannot occur.
    known = offsets.groupBy("terms").agg(F.count(F.lit(1)).alias("found"), F.min(F.struct("n", "k", "term")).alias("rarest"), F.any_value("owner").alias("owner"))
    known = known.where(F.col("found") == F.size("terms"))
    spark = windows.sparkSession
    folder = fresh_folder(spark, "windows")
    known.select("terms", "owner", F.col("rarest.k").alias("k"), F.col("rarest.term").alias("term")).write.parquet(folder)
    known = spark.read.parquet(folder)
    blocks = 1 + known.count() // BLOCK_WINDOWS
    block = F.pmod(F.hash("terms"), F.lit(blocks))

    needed = known.select(F.explode("terms").alias("term"), block.alias("block")).distinct()
    lists = postings.select("segment", "term", "places").join(needed, "term")
    wanted = known.join(postings.select("segment", "term"), "term")
    wanted = wanted.select(F.col("segment").alias("segment"), block.alias("block"), "terms", "owner", "k")

    def search(lists: pa.Table, windows: pa.Table) -> pa.Table:
        places = {term: np.frombuffer(raw, np.int64) for term, raw in zip(lists["term"].to_pylist(), lists["places"].to_pylist())}
        found: dict[int, list] = {}
        for terms, owner, k in zip(windows["terms"].to_pylist(), windows["owner"].to_pylist(), windows["k"].to_pylist()):
            if all(term in places for term in terms):
                low, high = _occurrences(places, terms, k, slop)
                if len(low):
                    found.setdefault(owner, []).append((low, high + 1))
        owners, starts, ends = [], [], []
        for owner, parts in found.items():
            low, high = _joined(*map(np.concatenate, zip(*parts)))
            owners += [owner] * len(low)
            starts.append(low)
            ends.append(high)
        low = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        high = np.concatenate(ends) if ends else low
        segment = lists["segment"][0].as_py() if len(lists) else 0
        return pa.table({"segment": pa.array([segment] * len(low), pa.int64()), "doc": low >> 32, "owner": pa.array(owners, pa.int64()), "start": low & 0xFFFFFFFF, "end": high & 0xFFFFFFFF})

    both = ["segment", "block"]
    found = lists.groupBy(*both).cogroup(wanted.groupBy(*both)).applyInArrow(search, "segment long, doc long, owner long, start long, end long")
    owners = windows.select(owner, "items").dropDuplicates(["owner"])
    return found.join(owners, "owner").select("segment", "doc", "items", "start", "end")


def _joined(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of the spans, as separate spans in order."""
    order = np.argsort(low, kind="stable")
    low, reach = low[order], np.maximum.accumulate(high[order])
    new = np.append(True, low[1:] > reach[:-1])
    return low[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(low) - 1)]


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", slop: int = 0) -> DataFrame:
    """(id, text_key, n_words, items, spans) for every document.

    ``items`` are the ids, as sorted strings, of the benchmark items found in
    it; ``spans`` the word ranges they cover, as {start, end, item}.
    """
    windows = item_windows(items)
    folder = fresh_folder(docs.sparkSession, "postings")
    return search_index(build_index(docs, folder, id_col, text_col), windows, slop)


def search_index(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """What ``find_leaks`` returns, for windows of any benchmark and an index built before."""
    spans = F.sort_array(F.collect_list(F.struct("start", "end", "item")))
    found = find_windows(index, windows, slop).select("segment", "doc", "start", "end", F.explode_outer("items").alias("item"))
    found = found.groupBy("segment", "doc").agg(F.sort_array(F.collect_set("item")).alias("items"), spans.alias("spans"))
    documents = index.where("term IS NULL").select("segment", "doc", ID, TEXT_KEY, F.col("n").alias("n_words"))
    joined = documents.join(found, ["segment", "doc"], "left")
    return joined.select(
        ID,
        TEXT_KEY,
        "n_words",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:long,end:long,item:string>>")).alias("spans"),
    )


def covered_words(spans: str):
    """How many words the spans, sorted by their start, cover together."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach"))

    def add(seen, span):
        more = F.greatest(span["end"] - F.greatest(seen["reach"], span["start"]), F.lit(0).cast("long"))
        return F.struct((seen["words"] + more).alias("words"), F.greatest(seen["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, start, add, lambda seen: seen["words"])
