"""Ranked search for documents by the words of a query.

``build_index`` cuts the documents into segments of a few megabytes and stores,
for every segment and term, the documents that have it and how often. ``search``
weighs each query's terms by their rarity in the whole corpus and returns its
best documents.

In a segment, a query's short lists are added up once, term by term; the sums
then act as one more list with a known largest value. Together with the long
lists it is walked document by document: lists that cannot lift a document
above the worst one kept so far are only looked up for documents that others
bring in, and the rest of them is skipped. What a task keeps for a query it
carries from one segment to the next. Results are exact.

Scores are whole numbers: with N documents that have a word, L words in all, n
words in a document, and a term that df documents have and that stands tf times
in this one,

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m      = 50 + 50 * n * N // L
    score  = sum of weight * (10**9 * tf // (1000 * tf + 20 * m))

Defined cases: a null or empty text has no words and is never found; a query's
term counts once, rows that share a query id are one query, a query without
words finds nothing; equal scores are ordered by document id, null first;
repeated documents are each ranked.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.llm.flattext import binary_column, flat, slices, term_finder
from aerolog.llm.rows import ID, TEXT

# Segments searched by one task, of about two megabytes of text each.
SEGMENTS_PER_TASK = 8
# Queries searched at once; more are taken in blocks.
BLOCK_QUERIES = 5_000
# A list is short if at most one in so many documents of the segment is on it.
SHORT = 8
# Documents walked through before the worst score kept is looked at again.
RUN = 1 << 14
# Stands for a null id.
NO_ID = -(2**63)

INDEX = "slice long, term long, documents long, words long, docs binary, counts binary"


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes and returns the index of documents with integer ids.

    A row with a ``term`` lists the numbers of the segment's documents that
    have it in ``docs`` and how often in ``counts``, as 32-bit integers. The
    row without one holds the documents' ids and lengths, as 64-bit integers.
    ``documents`` and ``words`` count those of the row.
    """
    rows = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias(ID), F.col(f"`{text_col}`").alias(TEXT))

    def index(batches):
        terms = term_finder()
        for number, batch in enumerate(slices(batches, TEXT)):
            found, first = terms(*flat(batch.column(TEXT)))
            lengths = np.diff(first)
            order = np.argsort(found, kind="stable")
            term, doc = found[order], np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[order]
            new_term = np.append(True, term[1:] != term[:-1])[: len(term)]
            entries = np.flatnonzero(new_term | np.append(True, doc[1:] != doc[:-1])[: len(term)])
            counts = np.diff(np.append(entries, len(term))).astype(np.int32)
            lists = np.flatnonzero(new_term[entries])
            ends = np.append(lists, len(entries))
            sums = np.append(0, np.cumsum(counts, dtype=np.int64))
            ids = batch.column(ID).to_numpy(zero_copy_only=False)
            everything = [ids.astype("<i8").tobytes()], [lengths.astype("<i8").tobytes()]
            yield pa.record_batch(
                [
                    pa.array(np.full(1 + len(lists), number)),
                    pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(term[entries[lists]])]),
                    pa.array(np.append(np.count_nonzero(lengths), np.diff(ends))),
                    pa.array(np.append(len(found), np.diff(sums[ends]))),
                    pa.concat_arrays([pa.array(everything[0], pa.binary()), binary_column(doc[entries], ends * 4)]),
                    pa.concat_arrays([pa.array(everything[1], pa.binary()), binary_column(counts, ends * 4)]),
                ],
                names=["slice", "term", "documents", "words", "docs", "counts"],
            )

    segment = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("slice")
    rows.mapInArrow(index, INDEX).withColumn("slice", segment).withColumnRenamed("slice", "segment").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _added_up(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list with the sums of several."""
    docs, scores = (np.concatenate(part) for part in zip(*lists))
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    new = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    return docs[new], np.add.reduceat(scores[order], new)


class Best:
    """The best documents found so far for one query."""

    def __init__(self, most: int):
        self.most, self.ids, self.scores = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> int:
        """Documents that score less are out."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids, self.scores = ids[order], scores[order]

    def search(self, lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray) -> None:
        """Adds the best of a segment, given each term's documents and what the term adds to their scores."""
        short = [entry for entry in lists if len(entry[0]) * SHORT <= len(ids)]
        lists = [entry for entry in lists if len(entry[0]) * SHORT > len(ids)]
        if short:
            lists.append(_added_up(short))
        lists.sort(key=lambda entry: int(entry[1].max()))
        reach = np.cumsum([int(scores.max()) for _, scores in lists])
        for low in range(0, len(ids), RUN):
            floor = self.floor
            # A document that only the first lists have cannot come up to the floor.
            leading = int(np.searchsorted(reach, floor))
            if leading == len(lists):
                return
            sums = np.zeros(min(RUN, len(ids) - low), np.int64)
            for docs, scores in lists[leading:]:
                part = slice(*np.searchsorted(docs, (low, low + RUN)))
                sums[docs[part] - low] += scores[part]
            found = np.flatnonzero(sums)
            sums = sums[found]
            found += low
            for number in reversed(range(leading)):
                hopeful = sums + reach[number] >= floor
                found, sums = found[hopeful], sums[hopeful]
                docs, scores = lists[number]
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                sums = sums + np.where(docs[at] == found, scores[at], 0)
            good = sums >= floor
            self.add(ids[found[good]], sums[good])


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(query, term): each query's different terms, hashed as in the index."""
    rows = queries.select(F.col(f"`{id_col}`").alias(ID), F.col(f"`{text_col}`").alias(TEXT))
    kind = rows.schema[ID].dataType.simpleString()

    def split(batches):
        terms = term_finder()
        for batch in slices(batches, TEXT):
            found, first = terms(*flat(batch.column(TEXT)))
            owner = pa.array(np.repeat(np.arange(len(first) - 1), np.diff(first)))
            yield pa.record_batch([batch.column(ID).take(owner), pa.array(found)], names=["query", "term"])

    return rows.mapInArrow(split, f"query {kind}, term long").distinct()


def search(index: DataFrame, queries: DataFrame, most: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(query, rank, id, score): the ``most`` best documents of each query, best first.

    The queries are held in the tasks' memory, ``BLOCK_QUERIES`` at a time; the
    documents never are.
    """
    totals = index.where("term IS NULL").agg(F.sum("documents"), F.sum("words"), F.count(F.lit(1))).first()
    documents, words, segments = (value or 0 for value in totals)
    tasks = 1 + segments // SEGMENTS_PER_TASK
    terms = query_terms(queries, id_col, text_col)
    blocks = 1 + terms.select("query").distinct().count() // BLOCK_QUERIES
    found = None
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        part = _search_block(index, part, most, documents, words, tasks)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("query", "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score")


def _search_block(index: DataFrame, terms: DataFrame, most: int, documents: int, words: int, tasks: int) -> DataFrame:
    """(query, id, score): the best documents that each task finds for each query."""
    kind = terms.schema["query"].dataType
    lists = index.join(F.broadcast(terms.select("term").distinct()), "term")  # at most a block of queries
    frequency = lists.groupBy("term").agg(F.sum("documents").alias("df"))
    pairs = terms.join(F.broadcast(frequency), "term").toArrow().combine_chunks()
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * pairs["df"].to_numpy() + 1))).astype(np.int64)
    weights = dict(zip(pairs["term"].to_pylist(), weight.tolist()))
    by_query = defaultdict(list)
    for query, term in zip(pairs["query"].to_pylist(), pairs["term"].to_pylist()):
        if weights[term] > 0:
            by_query[query].append(term)

    def run(batches):
        best = {query: Best(most) for query in by_query}

        def finish(ids, entries):
            for query, terms in by_query.items():
                found = [entries[term] for term in terms if term in entries]
                if found:
                    best[query].search(found, ids)

        # Rows come by segment, the one with its documents first.
        ids, entries = None, {}
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("term", "docs", "counts"))
            for term, docs, counts in zip(*columns):
                if term is None:
                    if entries:
                        finish(ids, entries)
                    ids, entries = np.frombuffer(docs, "<i8"), {}
                    base = 20 * (50 + 50 * np.frombuffer(counts, "<i8") * documents // max(words, 1))
                elif weights[term] > 0:
                    docs, counts = np.frombuffer(docs, "<i4"), np.frombuffer(counts, "<i4").astype(np.int64)
                    entries[term] = docs, weights[term] * (1_000_000_000 * counts // (1000 * counts + base[docs]))
        if entries:
            finish(ids, entries)
        for query, top in best.items():
            yield pa.record_batch([pa.array([query] * len(top.ids), pa_kind), pa.array(top.ids), pa.array(top.scores)], names=["query", "id", "score"])

    pa_kind = pairs.schema.field("query").type
    wanted = index.where("term IS NULL").union(lists.select(*index.columns))
    wanted = wanted.select("segment", "term", "docs", "counts").repartition(tasks, "segment").sortWithinPartitions("segment", F.asc_nulls_first("term"))
    return wanted.mapInArrow(run, f"query {kind.simpleString()}, id long, score long")
