"""Small corpora that the tests build, and plain versions of what the operators compute."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import types as T

# Extra columns have the names that operators use inside.
SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
        *(T.StructField(n, T.StringType()) for n in ("id", "text_key", "term", "node", "lines", "spans", "kept", "score", "token_ids", "found_id")),
    ]
)


def sentence(rng: random.Random, words: int) -> str:
    """Invented words, made up for the tests."""
    return " ".join("".join(rng.choice(["ka", "to", "mi", "re", "su", "é", "na"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny and long texts, copies, near copies, shared passages and self-repetition."""
    rng = random.Random(5)
    shared, base = sentence(rng, 80), sentence(rng, 300)
    near = base.split(" ")
    near[150] = "changed"
    texts = [None, "", " ", "\n", "\n\n", "a", "Ab\x00c", "日本語 🙂 text", " .,;! ", "x" * 900, "ab" * 3000, "to be " * 400]
    texts += [base, base, base + " end", " ".join(near), base.upper()]
    texts += [f"{sentence(rng, 40)}\n{shared}\n{sentence(rng, 40)}" for _ in range(12)]
    texts += ["\n".join([" Shared LINE \t", sentence(rng, 9), "shared line", ""]) for _ in range(11)]
    texts += [sentence(rng, 30000)]
    return texts


def documents(spark, texts):
    rows = [(i, t, "xx", "s", None if t is None else len(t)) + ("other",) * 10 for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def near_duplicate_classes(texts: list[str | None], similarity: float = 0.8) -> list[tuple[int, int]]:
    """Each text's class and number of links, by comparing all pairs."""
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(sets))), Counter()

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and both >= similarity * len(sets[a] | sets[b]):
                links.update((a, b))
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return [(find(i), links[i]) for i in range(len(sets))]


def without_repeats(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    """Each text without the bytes that repeated strings cover, and the number of stretches removed."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        stretches = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        result.append((bytes(b for b, g in zip(t, gone) if not g), stretches))
    return result


def without_common_lines(texts: list[str | None], min_docs: int) -> list[tuple[str, int]]:
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    lines = [(t or "").split("\n") for t in texts]
    documents_with = Counter(k for ls in lines for k in {key(x) for x in ls})
    kept = [[x for x in ls if not key(x) or documents_with[key(x)] < min_docs] for ls in lines]
    return [("\n".join(k), len(ls) - len(k)) for ls, k in zip(lines, kept)]


def leaks(texts: list[str | None], items: dict[str, str | None], size: int = 10) -> list[tuple[int, list[str]]]:
    """Each text's number of words that occurrences of item windows cover, and the items."""
    windows = defaultdict(set)
    for item, text in items.items():
        w = words(text)
        for i in range(max(1, len(w) - size + 1)) if w else ():
            windows[tuple(w[i : i + size])].add(item)
    result = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        result.append((len(hit), sorted(found)))
    return result
