"""Connected components of a graph given as a table of edges.

Alternates the large-star and small-star steps (Kiveris et al., *Connected
Components in MapReduce and Beyond*, 2014): every node's edges are hung onto its
smallest neighbour until each component is a star around its smallest node.
Steps are joins and partial aggregates, written to the shared folder, so no
node's neighbours are gathered and lost executors cost one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.session import fresh_folder


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for all nodes of ``edges`` (a, b) that aren't their component's smallest node, the root."""
    spark, folder = edges.sparkSession, fresh_folder(edges.sparkSession, "components")

    def stored(rows: DataFrame, step: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    def larger_first(rows: DataFrame) -> DataFrame:
        return rows.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def hang(rows: DataFrame) -> DataFrame:
        """Each edge (a, b) as (b, a's smallest neighbour or itself)."""
        least = rows.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
        return rows.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("b"), F.col("least").alias("a"), F.col("node").alias("from"))

    now, step = stored(larger_first(edges), "step=0"), 0
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both).where(F.col("b") > F.col("from")).select("a", "b")
        large = stored(larger_first(large), f"large={step + 1}")
        small = hang(large)
        small = small.select("a", "b").unionByName(small.select("a", F.col("from").alias("b")))
        after = stored(larger_first(small), f"step={step + 1}")
        # Done when every node hangs on one node, which hangs on none.
        roots = after.select(F.col("b").alias("a")).distinct()
        if after.join(roots, "a", "left_semi").isEmpty() and after.groupBy("a").count().where("count > 1").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now, step = after, step + 1
