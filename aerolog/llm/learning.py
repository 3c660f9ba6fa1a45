"""The bounded sample of labelled documents that the classifiers learn from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Documents learnt from: of the most frequent labels, so many of each, or fewer
# where all together would be more than MOST_ROWS, none longer.
MOST_LABELS = 1_000
PER_LABEL = 2_000
MOST_ROWS = 50_000
MOST_CHARS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> pa.Table:
    """(text, label) of documents that ``labels`` (id, label) names, drawn by a hash of their ids.

    Rows without an id, a label or a text are not learnt from.
    """
    labels = labels.where("id IS NOT NULL AND label IS NOT NULL")
    # Of a label with many documents, a share that holds about twice what is
    # wanted is taken first, so that the ranking is small for every label.
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "label").limit(MOST_LABELS)
    counts = counts.withColumn("share", F.least(F.lit(PER_LABEL), F.floor(MOST_ROWS / F.count(F.lit(1)).over(Window.partitionBy()))))
    place = F.pmod(F.xxhash64("id", F.lit("place")), F.lit(1_000_000))
    labels = labels.join(F.broadcast(counts), "label").where(place * F.col("rows") < 2_000_000 * F.col("share"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    ranked = labels.withColumn("rank", F.row_number().over(order))
    chosen = ranked.where(F.col("rank") <= F.col("share")).select("id", "label")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    texts = texts.where(F.length("text").between(1, MOST_CHARS))
    sample = texts.join(F.broadcast(chosen), "id")  # MOST_ROWS ids at most
    return sample.select("text", "label", F.xxhash64("id").alias("order")).toArrow().sort_by([("order", "ascending"), ("text", "ascending")])
