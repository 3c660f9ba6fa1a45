"""Quality rules as a ledger of bits, with policies applied afterwards.

``ledger`` measures every text once, evaluates every rule once, and stores the
measurements with one integer whose bits say which rules failed. A policy is a
version and the rules it enforces, so a changed policy, or a comparison of
several, reads the ledger's integers and never the texts. ``ablation`` says
what each rule of a policy costs: documents that it alone removes.

Defined cases: a null or empty text has no words and fails ``few_words``;
repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.flattext import SpanHasher, byte_class, flat, line_spans, mix, per_text, runs, slices
from aerolog.llm.rows import ID, TEXT

# What is counted in each text.
MEASURES = {
    "n_words": "runs of characters other than white space",
    "word_chars": "characters in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside three-word windows that the text holds twice or more",
    "n_upper": "letters A-Z",
    "n_lower": "letters a-z",
    "n_lines": "lines with a word",
}


@dataclass(frozen=True)
class Rule:
    """A document fails where ``fails`` is true of its measurements. ``bit`` never changes its meaning."""

    name: str
    bit: int
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """The rules that a version of the filter enforces."""

    version: str
    rules: tuple[str, ...]


def _share(part: str, whole: str, percent: int) -> Callable[[], Column]:
    return lambda: 100 * F.col(part) > percent * F.col(whole)


RULES = (
    Rule("few_words", 0, lambda: F.col("n_words") < 50),
    Rule("repeated_windows", 1, _share("n_repeat_words", "n_words", 50)),
    Rule("many_symbols", 2, _share("n_symbols", "n_words", 10)),
    Rule("repeated_lines", 3, _share("n_dup_lines", "n_lines", 50)),
    Rule("mostly_capitals", 4, lambda: F.col("n_upper") > F.col("n_lower")),
    Rule("odd_word_length", 5, lambda: ~F.col("word_chars").between(3 * F.col("n_words"), 10 * F.col("n_words"))),
)
BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("2027-01", tuple(rule.name for rule in RULES))


def _measure(batches):
    space = byte_class((0x20, 0x20), (0x09, 0x0D))
    symbols = np.zeros(256, bool)
    symbols[list(b"#*$%&|<>")] = True
    hasher = SpanHasher()
    for batch in slices(batches, TEXT):
        data, offsets = flat(batch.column(TEXT))
        solid = ~space[data]
        starts, ends = runs(solid, offsets)
        first = np.searchsorted(starts, offsets)
        sums = hasher.prefix(data)
        words = hasher.spans(sums, starts, ends)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))

        repeated = np.zeros(len(words), bool)
        if len(words) > 2:
            with np.errstate(over="ignore"):
                salt = mix(doc[:-2].astype(np.uint64) + np.uint64(1))
                windows = mix(mix(words[:-2] + salt) + words[1:-1]) + words[2:]
            at = np.flatnonzero(doc[:-2] == doc[2:])
            at = at[_found_twice(windows[at])]
            repeated[at] = repeated[at + 1] = repeated[at + 2] = True

        begin, end, first_line = line_spans(data, offsets)
        line_doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first_line))
        filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
        lines = hasher.spans(sums, begin, end)[filled] + mix(line_doc[filled].astype(np.uint64) + np.uint64(1))
        again = np.ones(len(lines), bool)
        again[np.unique(lines, return_index=True)[1]] = False

        def count(places):
            """How many of the (sorted) byte places lie in each text."""
            return np.diff(np.searchsorted(places, offsets))

        texts = len(offsets) - 1
        found = {
            "n_words": np.diff(first),
            "word_chars": per_text(solid & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": count(np.flatnonzero(symbols[data])),
            "n_dup_lines": np.bincount(line_doc[filled][again], minlength=texts),
            "n_repeat_words": per_text(repeated, first),
            "n_upper": count(np.flatnonzero((data >= 65) & (data <= 90))),
            "n_lower": per_text((data >= 97) & (data <= 122), offsets),
            "n_lines": np.bincount(line_doc[filled], minlength=texts),
        }
        yield pa.record_batch([batch.column(ID), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)], names=[ID, *MEASURES])


def _found_twice(values: np.ndarray) -> np.ndarray:
    """True for every value that occurs more than once."""
    order = np.argsort(values)
    ordered = values[order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(values), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, measurements, failed): ``failed`` has the bit of every rule that the document fails."""
    rows = docs.select(F.col(f"`{id_col}`").alias(ID), F.col(f"`{text_col}`").alias(TEXT))
    measures = ", ".join(f"{m} long" for m in MEASURES)
    measured = rows.mapInArrow(_measure, f"{ID} {rows.schema[ID].dataType.simpleString()}, {measures}")
    failed = F.lit(0).cast("long")
    for rule in RULES:
        failed = failed.bitwiseOR(F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed", failed)


def policy_mask(policy: Policy) -> int:
    return sum(1 << rule.bit for rule in RULES if rule.name in policy.rules)


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row passes all rules of the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """(version, rule, failing, failing_alone) for each rule of the policy.

    ``failing_alone`` documents would be kept if the rule were dropped. The
    ledger is first summed up by its bits, of which there are few combinations.
    """
    counts = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long")).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in RULES if r.name in policy.rules)))
    return (
        counts.select("bits", "count", rules.alias("r"))
        .groupBy(F.lit(policy.version).alias("version"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failing_alone"),
        )
    )
