"""The dataset manifest against a plain version, and what its checks notice."""

import hashlib

import pytest

from aerolog.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i : i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(levels, place):
    found = []
    for nodes in levels[:-1]:
        first = place // 8 * 8
        found.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
        place //= 8
    return found


@pytest.fixture()
def rows():
    """Groups of one, nine and many rows, null and empty among them."""
    langs = [None, "", "a", "aé", "b", "z", "zz", "Z", "one more", "last"]
    sizes = [9, 1, 73, 8, 65, 2, 1, 1, 17, 3]
    everything = [lang for lang, size in zip(langs, sizes) for _ in range(size)]
    return [(i * 7 % len(everything), lang, None if i % 11 == 0 else f"Text é {i}" * (i % 3)) for i, lang in enumerate(everything)]


def test_manifest_equals_hashing_run_by_run(spark, scratch, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    stored = manifest.write_manifest(docs, f"file://{scratch}/manifest", COLUMNS, "doc_id", "lang")
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf(r) for r in sorted(r for r in rows if r[1] == g)]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    found = {r["id"]: r for r in manifest.check_copy(stored, docs).collect()}
    assert len(found) == len(rows)
    for group in groups:
        for place, row in enumerate(sorted(r for r in rows if r[1] == group)):
            got = found[row[0]]
            assert (got["leaf"], got["subroot"], got["root"], got["verified"]) == (leaf(row), trees[group][-1][0], top[-1][0], True)
            assert [tuple(level) for level in got["path"]] == siblings(trees[group], place) + siblings(top, groups.index(group))


def test_changed_moved_and_new_rows_are_noticed(spark, scratch, rows):
    schema = "doc_id long, lang string, text string"
    stored = manifest.write_manifest(spark.createDataFrame(rows, schema), f"file://{scratch}/manifest", COLUMNS, "doc_id", "lang")
    changed = [(i, lang, "other" if i == 5 else text) for i, lang, text in rows] + [(10_000, "a", "new")]
    found = {r["id"]: r["verified"] for r in manifest.check_copy(stored, spark.createDataFrame(changed, schema)).collect()}
    assert {i for i, verified in found.items() if not verified} == {5, 10_000}


def test_repeated_rows_null_ids_and_clashing_names(spark, scratch):
    schema = "doc_id long, lang string, text string, id string, tree string, place string, path string, digest string"
    rows = [(None, None, None), (None, None, "x"), (1, "a", "same"), (1, "a", "same"), (1, "a", "other")]
    docs = spark.createDataFrame([(*r, *"abcde") for r in rows], schema)
    stored = manifest.write_manifest(docs, f"file://{scratch}/manifest", COLUMNS, "doc_id", "lang")
    found = manifest.check_copy(stored, docs).collect()
    assert len(found) == 5 and all(r["verified"] for r in found)


@pytest.mark.parametrize("size", [0, 1])
def test_hardly_any_rows(spark, scratch, size):
    docs = spark.createDataFrame([(1, "a", "x")][:size], "doc_id long, lang string, text string")
    stored = manifest.write_manifest(docs, f"file://{scratch}/manifest", COLUMNS, "doc_id", "lang")
    found = manifest.check_copy(stored, docs).collect()
    assert [(r["root"], r["path"]) for r in found] == [(leaf((1, "a", "x")), [])][:size]
