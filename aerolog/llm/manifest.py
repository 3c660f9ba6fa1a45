"""A dataset's manifest as a forest of hashes, and checks of copies against it.

``write_manifest`` hashes every row to a leaf. The leaves of a group, in the
order of their ids, are hashed in runs of ``FANOUT`` to parents, these again,
until one is left; the groups' last hashes, in the order of the groups, are
hashed to the dataset's root in the same way. Each level is a table: a row is a
parent with its children spread over ``FANOUT`` columns.

Whoever trusts the root can check a single row: ``check_copy`` hashes it again
and folds in its siblings, which are a parent's columns but its own, level by
level. The result is the root only if row, place and siblings are unchanged.

A hash is the SHA-256, in lower-case hex, of its inputs in a row. A row's inputs
are its columns: ``-`` for null, else the value's number of UTF-8 bytes, a colon
and the value.

Defined cases: rows with a null id come first in their group, null is a group
of its own and the first; rows that share an id are ordered by their leaves. An
empty dataset has no root and no row to check. In a copy, a row whose id and
content the manifest has is checked at the first such place; one with another
content at the first place with its id; one with a new id has no root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FANOUT = 8
SLOTS = [f"child{i}" for i in range(FANOUT)]
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def leaf(columns: Sequence[str]) -> Column:
    """The hash of a row's columns."""

    def field(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(field, columns))


def _sortable(name: str) -> Column:
    """A text that is never null and sorts as the column's text does, null first."""
    return F.coalesce(F.concat(F.lit("+"), F.col(f"`{name}`").cast("string")), F.lit(""))


@dataclass
class Manifest:
    """A stored manifest. ``columns`` are those hashed, in their order."""

    spark: SparkSession
    folder: str
    columns: list[str]
    id_col: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.read(name)

    def write_nodes(self, nodes: DataFrame, name: str, order: list[str]) -> DataFrame:
        """Puts the lowest nodes of trees in order and numbers them.

        All tasks share the work: each numbers its own rows, and the sums of the
        tasks before, one row for each task and tree, do the rest.
        """
        ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        rows = self.write(ordered.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")), name)
        parts = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
        tree = Window.partitionBy("tree")
        before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
        self.write(parts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")), f"{name}-tasks")
        return self.nodes(name)

    def nodes(self, name: str) -> DataFrame:
        """The nodes with their ``place`` in their ``tree`` and its ``size``."""
        rows = self.read(name).join(self.read(f"{name}-tasks"), ["tree", "task"])
        return rows.withColumn("place", F.col("row") + F.col("shift")).drop("task", "row", "shift")

    def grow(self, nodes: DataFrame, name: str) -> tuple[DataFrame, list[DataFrame]]:
        """The trees' roots (tree, digest), and the levels of parents from the lowest up."""
        roots, levels = nodes.where("size = 1").select("tree", "digest"), []
        largest = nodes.agg(F.max("size")).first()[0] or 0
        while largest > 1:
            slot = F.pmod("place", F.lit(FANOUT))
            children = [F.max(F.when(slot == i, F.col("digest"))).alias(column) for i, column in enumerate(SLOTS)]
            size = F.ceil(F.any_value("size") / FANOUT).alias("size")
            parents = nodes.where("size > 1").groupBy("tree", _parent().alias("place")).agg(size, *children)
            nodes = self.write(parents.withColumn("digest", digest(*SLOTS)), f"{name}-{len(levels) + 1}")
            levels.append(nodes)
            roots = roots.union(nodes.where("size = 1").select("tree", "digest"))
            largest = -(-largest // FANOUT)
        return roots, levels


def _parent() -> Column:
    return F.floor(F.col("place") / FANOUT)


def write_manifest(rows: DataFrame, folder: str, columns: Sequence[str], id_col: str, group_col: str) -> Manifest:
    """Hashes the ``columns`` of all rows and writes the levels of parents below ``folder``, a new folder."""
    manifest = Manifest(rows.sparkSession, folder, list(columns), id_col)
    # Hashed first, so that only ids and hashes are put in order.
    hashed = rows.select(_sortable(group_col).alias("tree"), F.col(f"`{id_col}`").alias("id"), leaf(columns).alias("digest"))
    leaves = manifest.write_nodes(manifest.write(hashed, "hashed"), "leaves", ["id", "digest"])
    subroots, levels = manifest.grow(leaves, "level")
    manifest.write(_paths(manifest.spark, levels), "families")
    # The groups are the leaves of one more tree.
    tops = manifest.write_nodes(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "groups", ["group"])
    root, top_levels = manifest.grow(tops, "top")
    tops = _with_paths(tops, _paths(manifest.spark, top_levels)).join(root.select("tree", F.col("digest").alias("root")), "tree")
    manifest.write(tops.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("top_path"), "root"), "subroots")
    return manifest


def _paths(spark: SparkSession, levels: list[DataFrame]) -> DataFrame:
    """The lowest parents with their children, and the siblings on their own way up as ``path_above``."""
    children = ", ".join(f"{c} string" for c in SLOTS)
    families = spark.createDataFrame([], f"tree string, parent long, {children}, path_above {PATH}")
    for nodes in reversed(levels):
        own = {c: f"own_{c}" for c in SLOTS}
        nodes = _with_paths(nodes.drop("size", "digest").withColumnsRenamed(own), families)
        families = nodes.withColumnsRenamed({"place": "parent", "path": "path_above"} | {new: old for old, new in own.items()})
    return families


def _with_paths(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """``nodes`` with ``path``: their siblings {before, after} on each level from their own up, none for a tree's root."""
    slot = F.pmod("place", F.lit(FANOUT))
    before = F.concat_ws("", *(F.when(slot > i, F.col(c)) for i, c in enumerate(SLOTS)))
    after = F.concat_ws("", *(F.when(slot < i, F.col(c)) for i, c in enumerate(SLOTS)))
    path = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "path_above")
    joined = nodes.withColumn("parent", _parent()).join(families, ["tree", "parent"], "left")
    return joined.withColumn("path", F.coalesce(path, F.array().cast(PATH))).drop("parent", "path_above", *SLOTS)


def check_copy(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """(id, leaf, subroot, root, path, folded_root, verified) for every row of ``copy``.

    ``leaf``, ``subroot`` and ``root`` are the manifest's, ``path`` the siblings
    {before, after} from the leaf's run up to the root's, and ``folded_root``
    what the copy's content comes to with them.
    """
    found = copy.select(F.col(f"`{manifest.id_col}`").alias("id"), _sortable(manifest.id_col).alias("key"), leaf(manifest.columns).alias("now"))
    leaves = manifest.nodes("leaves").withColumn("key", _sortable("id"))
    same = leaves.groupBy("key", F.col("digest").alias("now")).agg(F.min(F.struct("tree", "place", "digest")).alias("same"))
    first = same.groupBy("key").agg(F.min("same").alias("first"))
    found = found.join(same, ["key", "now"], "left").join(first, "key", "left").withColumn("at", F.coalesce("same", "first"))
    found = found.select("id", "now", "at.tree", "at.place", F.col("at.digest").alias("leaf"))
    found = _with_paths(found, manifest.read("families")).join(manifest.read("subroots"), "tree", "left")
    found = found.withColumn("path", F.concat("path", "top_path"))
    folded = F.aggregate("path", F.col("now"), lambda node, level: digest(level["before"], node, level["after"]))
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return found.withColumn("folded_root", folded).select("id", "leaf", "subroot", "root", "path", "folded_root", verified)


def proof_digest(path: str) -> Column:
    """The hash of all siblings of a path in a row."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))
