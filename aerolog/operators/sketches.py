"""Frequent items in bounded memory: the Misra-Gries summary.

A summary keeps at most ``k`` (item, count) counters. Adding items and then
cutting every counter by the (k+1)-th largest count (dropping those that
reach zero) undercounts each item by at most N / (k + 1) over N items, and two
summaries merge by adding counters and cutting again (Agarwal et al.,
*Mergeable Summaries*, PODS 2012).

Each Spark partition folds its Arrow batches of the item column into one
summary of at most ``k`` rows; the partition summaries are added up by item
(a shuffle of at most ``k`` rows per partition) and cut once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _summarize(k: int, item: str):
    """The per-partition fold, built as a closure so Spark ships it by value.

    Python workers then need only pandas, not this package, to run it.
    """

    def cut(counts):
        """Keep at most k counters: subtract the (k+1)-th largest count from all."""
        if len(counts) <= k:
            return counts
        threshold = counts.nlargest(k + 1).iloc[-1]
        counts = counts - threshold
        return counts[counts > 0]

    def fold(batches):
        import pandas

        counts = pandas.Series(dtype="int64")
        for batch in batches:
            seen = batch[item].value_counts()
            counts = cut(counts.add(seen, fill_value=0).astype("int64"))
        yield pandas.DataFrame({item: counts.index.astype(object), "count": counts.values.astype("int64")})

    return fold


def frequent_items(df: DataFrame, item: str, k: int) -> DataFrame:
    """Items with their Misra-Gries estimated counts (each at most N/(k+1) low)."""
    schema = f"{item} string, count long"
    partial = df.select(item).where(F.col(item).isNotNull()).mapInPandas(_summarize(k, item), schema)
    merged = partial.groupBy(item).agg(F.sum("count").alias("count"))
    # The (k+1)-th largest merged counter (a top-k, k+1 rows per task); the
    # merged summary is cut by it once more, or by 0 when it has k or fewer.
    largest = merged.orderBy(F.col("count").desc()).limit(k + 1)
    kth = largest.agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0))).scalar()
    return merged.select(item, (F.col("count") - kth).alias("count")).where(F.col("count") > 0)


def top_frequent(df: DataFrame, item: str, n: int, k: int = 2000) -> DataFrame:
    """The ``n`` items with the largest estimated counts, ranked 1 for the largest."""
    est = frequent_items(df, item, k)
    order = [F.col("count").desc(), F.col(item).asc()]
    top = est.orderBy(*order).limit(n)
    return top.select(
        item,
        F.col("count").alias("messages"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )
