"""Lines that many documents share, dropped everywhere.

How many documents hold each line is kept in runs: Parquet tables of (line
hash, documents), sorted by hash, on levels as in a log-structured merge tree.
A new batch first drops by an anti-join the lines that a run already knows to
be common, then adds the rest as a run of its own; when a level has ``fanout``
runs they are merged into one of the next level. Batches can so arrive over
months, and each line is rewritten once per level only.

Defined cases: a null or empty text is one empty line. Lines are compared by
their key: white space stripped at both ends, A-Z lower-cased. A line with
fewer than ``min_chars`` characters in its key is never dropped. A line that
one document repeats counts once for it; repeated rows count as documents.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.flattext import SpanHasher, byte_class, flat, line_spans, lower_ascii, slices
from aerolog.llm.rows import ID, TEXT, TEXT_KEY, attach, free_name, identified
from aerolog.session import fresh_folder

KEY = ["k1", "k2"]
LOG = "written long, runs array<struct<level:int,path:string>>"


def _line_keyer(min_chars: int):
    """A function from a flat text to its lines' spans, 128-bit keys and whether they count."""
    hashers = [SpanHasher(seed, lower_ascii()) for seed in (0, 1)]
    space = byte_class((0x20, 0x20), (0x09, 0x0D))

    def keys(data, offsets):
        starts, ends, first = line_spans(data, offsets)
        solid = np.flatnonzero(~space[data])
        if len(solid):
            # Strip: from the first to the last byte that isn't white space.
            left = np.searchsorted(solid, starts, "left")
            right = np.searchsorted(solid, ends, "left")
            some = right > left
            begin = np.where(some, solid[np.minimum(left, len(solid) - 1)], starts)
            end = np.where(some, solid[np.maximum(right, 1) - 1] + 1, starts)
        else:
            begin = end = starts
        chars = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
        counts = chars[end] - chars[begin] >= min_chars
        pair = [h.spans(h.prefix(data), begin, end).view(np.int64) for h in hashers]
        return starts, ends, first, pair, counts

    return keys


def line_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 1) -> DataFrame:
    """(k1, k2, docs, part): line keys with their number of documents, summed up within each slice of the input.

    ``part`` numbers the task that read the documents.
    """

    def count(batches):
        keyer = _line_keyer(min_chars)
        for batch in slices(batches, TEXT):
            _, _, first, (k1, k2), counts = keyer(*flat(batch.column(TEXT)))
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[counts]
            k1, k2 = k1[counts], k2[counts]
            order = np.lexsort((doc, k2, k1))
            k1, k2, doc = k1[order], k2[order], doc[order]
            new_key = np.ones(len(k1), bool)
            new_key[1:] = (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])
            new_doc = new_key.copy()
            new_doc[1:] |= doc[1:] != doc[:-1]
            at = np.flatnonzero(new_key)
            n = np.add.reduceat(new_doc.astype(np.int64), at) if len(at) else at
            yield pa.record_batch([pa.array(k1[at]), pa.array(k2[at]), pa.array(n)], names=[*KEY, "docs"])

    text = docs.select(F.col(f"`{text_col}`").alias(TEXT))
    return text.mapInArrow(count, "k1 long, k2 long, docs long").withColumn("part", F.spark_partition_id())


@dataclass
class LineRuns:
    """Document counts of all lines seen so far, as sorted runs on levels below ``root``.

    A log beside the runs says which of them count, so any later session that
    opens the same ``root`` goes on where the last one stopped.
    """

    spark: SparkSession
    root: str
    min_docs: int = 10
    fanout: int = 4

    def __post_init__(self):
        self.runs: list[tuple[int, str]] = []
        self.written = 0
        try:
            last = self.spark.read.schema(LOG).json(f"{self.root}/log").orderBy(F.desc("written")).first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            self.runs, self.written = [tuple(run) for run in last["runs"]], last["written"]

    def add(self, counts: DataFrame) -> None:
        """Adds a batch's (k1, k2, docs), except lines that one run alone already shows to be common."""
        batch = counts.groupBy(*KEY).agg(F.sum("docs").alias("docs"))
        if self.runs:
            common = self._read(self.runs).where(F.col("docs") >= self.min_docs)
            batch = batch.join(common, KEY, "left_anti")
        self._write(batch, 0)
        self._log()
        level = 0
        while len(full := [run for run in self.runs if run[0] == level]) >= self.fanout:
            self._write(self._read(full).groupBy(*KEY).agg(F.sum("docs").alias("docs")), level + 1)
            self.runs = [run for run in self.runs if run not in full]
            self._log()
            level += 1

    def common(self) -> DataFrame:
        """Keys (k1, k2) of the lines found in at least ``min_docs`` documents."""
        total = self._read(self.runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"))
        return total.where(F.col("docs") >= self.min_docs).select(*KEY)

    def _read(self, runs: list[tuple[int, str]]) -> DataFrame:
        return self.spark.read.schema("k1 long, k2 long, docs long").parquet(*(path for _, path in runs))

    def _write(self, counts: DataFrame, level: int) -> None:
        # A name of its own: what a broken-off attempt has written is not read.
        path = f"{self.root}/level={level}-run={self.written}-{uuid.uuid4().hex}"
        counts.sortWithinPartitions(*KEY).write.parquet(path)
        self.written += 1
        self.runs.append((level, path))

    def _log(self) -> None:
        """Notes the runs that count now."""
        self.spark.createDataFrame([(self.written, self.runs)], LOG).coalesce(1).write.mode("append").json(f"{self.root}/log")


def count_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10, min_chars: int = 1, batches: int = 5) -> LineRuns:
    """The runs over a whole table, added in ``batches`` parts after one scan of its texts."""
    spark = docs.sparkSession
    root = fresh_folder(spark, "line-runs")
    line_counts(docs, text_col, min_chars).write.parquet(f"{root}/scanned")
    scanned = spark.read.schema("k1 long, k2 long, docs long, part int").parquet(f"{root}/scanned")
    runs = LineRuns(spark, root, min_docs)
    for k in range(batches):
        runs.add(scanned.where(F.col("part") % batches == k).drop("part"))
    return runs


def common_line_numbers(docs: DataFrame, common: DataFrame, id_col: str, text_col: str, min_chars: int = 1) -> DataFrame:
    """(id, text_key, lines): for each document with common lines, their numbers from 0."""
    rows = identified(docs, id_col, text_col)

    def number(batches):
        keyer = _line_keyer(min_chars)
        for batch in slices(batches, TEXT):
            _, _, first, (k1, k2), counts = keyer(*flat(batch.column(TEXT)))
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
            line = np.arange(len(doc)) - first[doc]
            doc = doc[counts]
            yield pa.record_batch(
                [batch.column(ID).take(pa.array(doc)), batch.column(TEXT_KEY).take(pa.array(doc)), pa.array(line[counts].astype(np.int32)), pa.array(k1[counts]), pa.array(k2[counts])],
                names=[ID, TEXT_KEY, "line", *KEY],
            )

    schema = f"{ID} {rows.schema[ID].dataType.simpleString()}, {TEXT_KEY} long, line int, k1 long, k2 long"
    lines = rows.mapInArrow(number, schema)
    return lines.join(common, KEY, "left_semi").groupBy(ID, TEXT_KEY).agg(F.collect_set("line").alias("lines"))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with three columns more: ``kept_text``, ``n_lines`` (before) and ``n_dropped``.

    Should ``docs`` have columns of these names, the new ones get ``_`` appended.
    """
    common = count_lines(docs, text_col, min_docs, min_chars).common()
    found = common_line_numbers(docs, common, id_col, text_col, min_chars)
    kept, total, dropped = (free_name(docs, c) for c in ("kept_text", "n_lines", "n_dropped"))
    marks = free_name(docs, "lines")
    joined = attach(docs, found.withColumnRenamed("lines", marks), id_col, text_col)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return joined.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        without_lines(text, F.col(marks)).alias(kept),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias(total),
        F.coalesce(F.size(marks), F.lit(0)).cast("long").alias(dropped),
    )


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of the given numbers (null: all lines stay)."""
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(numbers, i))
    return F.when(numbers.isNull(), text).otherwise(F.array_join(kept, "\n"))
