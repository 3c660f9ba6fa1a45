"""Verdicts on web pages by their URL: a short policy of rules, and a long list of blocked pages.

A rule names a host with its subdomains and the beginning of a path. The list
names single pages and may hold hundreds of millions. Its URLs are brought to a
canonical form and set bits in a blocked Bloom filter, which is sent to all
executors: the bits of a URL lie in one block of 512, so a look-up reads one row.
Only pages that the filter lets through, those listed and a few others, are joined
with the list itself, which settles them.

Defined cases: a null URL, or one without ``://``, has an empty host and path, fits
no rule and is not listed; repeated pages are each judged; with an empty list only
the rules decide.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.rows import free_name
from aerolog.session import fresh_folder

ALLOW, BLOCK = "allow", "block"

# Of a filter: 64-bit words in a block, bits set for a URL, URLs for each block,
# and blocks at most (38 MB with their numbers). A longer list fills the blocks more: more pages
# then reach the join, and the verdicts stay the same.
WORDS, BITS, URLS_PER_BLOCK, MOST_BLOCKS = 8, 6, 40, 1 << 19


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the pages of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: str) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: str) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """The page's name whatever the scheme, a leading ``www.``, the port 80 or 443, and slashes at the end; null without a host."""
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    return F.when(host != "", F.concat(host, F.rtrim(path, F.lit("/"))))


def fitting_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """{verdict, name} of the longest rule that fits, the one with the longer host if two are as long; null if none does."""
    chosen = F.lit(None).cast("struct<verdict:string,name:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("name"))).otherwise(chosen)
    return chosen


def _masks(key: Column) -> list[Column]:
    """The bits that a URL sets in its block, as one mask for each word."""
    hashed = F.xxhash64(key, F.lit("bits"))
    # Nine bits of the hash choose one of the block's 512.
    picks = [F.shiftrightunsigned(hashed, 9 * i).bitwiseAND(511) for i in range(BITS)]
    bits = [(F.shiftright(pick, 6), F.call_function("shiftleft", F.lit(1).cast("long"), pick.bitwiseAND(63).cast("int"))) for pick in picks]
    none = F.lit(0).cast("long")
    return [reduce(Column.bitwiseOR, (F.when(word == w, bit).otherwise(none) for word, bit in bits)) for w in range(WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """(block, word0, word1, ...): the blocks in which a key of (key) sets bits, ``blocks`` rows at most."""
    words = keys.select(_block(F.col("key"), blocks).alias("block"), *(mask.alias(f"word{w}") for w, mask in enumerate(_masks(F.col("key")))))
    return words.groupBy("block").agg(*(F.bit_or(f"word{w}").alias(f"word{w}") for w in range(WORDS)))


def judge(pages: DataFrame, rules: Iterable[Rule], listed: DataFrame, url_col: str = "url", listed_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` as their last columns.

    The longest fitting rule decides. Without one, pages whose canonical URL is
    in ``listed`` are blocked and all others allowed. Columns of ``pages`` that
    have the new names already keep them; the new ones are then lengthened.
    """
    names = {name: free_name(pages, name) for name in ("host", "path", "rule", "verdict")}
    key, block, fitting, is_listed = (free_name(pages, name) for name in ("listed_key", "listed_block", "fitting_rule", "is_listed"))
    here, there = F.col(names["host"]), F.col(names["path"])

    keys = listed.select(canonical(host(listed_col), path(listed_col)).alias("key")).where("key IS NOT NULL").distinct()
    folder = fresh_folder(pages.sparkSession, "listed-urls")
    keys.write.parquet(folder)  # read for the filter and again for the join
    keys = pages.sparkSession.read.parquet(folder)
    blocks = min(MOST_BLOCKS, 1 + keys.count() // URLS_PER_BLOCK)
    found = bloom_filter(keys, blocks).withColumnsRenamed({"block": block} | {f"word{w}": f"{block}{w}" for w in range(WORDS)})

    read = pages.withColumn(names["host"], host(url_col)).withColumn(names["path"], path(url_col))
    read = read.withColumn(fitting, fitting_rule(here, there, rules))
    read = read.withColumn(key, F.when(F.col(fitting).isNull(), canonical(here, there)))
    same_block = _block(F.col(key), blocks) == F.col(block)
    all_set = reduce(Column.__and__, (F.col(f"{block}{w}").bitwiseAND(mask) == mask for w, mask in enumerate(_masks(F.col(key)))))
    # At most MOST_BLOCKS rows of nine numbers.
    read = read.join(F.broadcast(found), F.col(key).isNotNull() & same_block, "left")
    possible = F.coalesce(all_set, F.lit(False))

    def verdicts(rows: DataFrame, otherwise: Column) -> DataFrame:
        rule, verdict = F.col(f"{fitting}.name"), F.coalesce(F.col(f"{fitting}.verdict"), otherwise)
        return rows.select(*(F.col(f"`{c}`") for c in pages.columns), here, there, rule.alias(names["rule"]), verdict.alias(names["verdict"]))

    clear = verdicts(read.where(~possible), F.lit(ALLOW))
    hits = read.where(possible).join(keys.select(F.col("key").alias(key), F.lit(BLOCK).alias(is_listed)), key, "left")
    return clear.union(verdicts(hits, F.coalesce(is_listed, F.lit(ALLOW))))
