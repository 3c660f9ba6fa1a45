"""Large groups of near copies, linked through a centre instead of pair by pair.

The Jaccard distance obeys the triangle inequality: two sets that are both
within half the allowed distance of a third are within the allowed distance of
each other. A bucket of very many texts gets such a third set, its centre, which holds
what most of its texts hold. All texts close to one centre are then similar to
each other, which takes one comparison for each text.

The centre is taken from a few texts of the bucket. Any set would give right
answers; a poor one only leaves more texts to be compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.flattext import binary_column, mix
from aerolog.session import fresh_folder

# Texts, on average, from which a centre is taken.
SAMPLE = 25


def _centre(texts: pa.Table) -> pa.Table:
    """What more than half of the sets hold, named by its hash."""
    values, uses = np.unique(np.concatenate([np.frombuffer(s, np.uint64) for s in texts["shingles"].to_pylist()]), return_counts=True)
    common = values[2 * uses > len(texts)]
    name = mix(common).sum(dtype=np.uint64).astype(np.int64)
    return pa.table({"band": texts["band"][:1], "bucket": texts["bucket"][:1], "centre": [int(name)], "common": binary_column(common, np.array([0, common.nbytes]))})


def _close(similarity: float):
    """Keeps the rows whose two sets are within half the distance that ``similarity`` allows."""
    least = (1 + similarity) / 2

    def keep(batches):
        for batch in batches:
            sizes, shared = [], []
            for mine, centre in zip(batch.column("shingles"), batch.column("common")):
                mine, centre = (np.frombuffer(s.as_buffer(), np.uint64) for s in (mine, centre))
                sizes.append(len(mine) + len(centre))
                shared.append(len(np.intersect1d(mine, centre, assume_unique=True)))
            # shared / (sizes - shared) >= least, without dividing
            close = np.array(shared) * (1 + least) >= least * np.array(sizes) + 1e-6
            yield batch.select(["node", "copies", "centre", "n"]).filter(pa.array(close, pa.bool_()))

    return keep


def near_copies(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(node, copies, centre): texts with the same ``centre`` are all similar to each other.

    ``members`` (node, band, bucket, n) are the texts of large buckets of n
    texts, ``sets`` (node, copies, shingles) their sorted sets. A text that is
    close to no centre of its buckets is left out; of several, it takes that
    of the largest bucket.
    """
    some = members.where(F.pmod(F.xxhash64("node"), F.col("n")) < SAMPLE).join(sets.select("node", "shingles"), "node")
    centres = some.select("band", "bucket", "shingles").groupBy("band", "bucket").applyInArrow(_centre, "band int, bucket long, centre long, common binary")
    path = fresh_folder(members.sparkSession, "centres")
    centres.write.parquet(path)
    centres = members.sparkSession.read.parquet(path)
    # Buckets of the same near copies mostly have one centre in common.
    tried = members.join(centres.select("band", "bucket", "centre"), ["band", "bucket"]).groupBy("node", "centre").agg(F.max("n").alias("n"))
    pairs = tried.join(sets.select("node", "copies", "shingles"), "node").join(centres.groupBy("centre").agg(F.first("common").alias("common")), "centre")
    close = pairs.select("node", "copies", "centre", "n", "shingles", "common").mapInArrow(_close(similarity), "node binary, copies long, centre long, n long")
    return close.groupBy("node", "copies").agg(F.max(F.struct("n", "centre"))["centre"].alias("centre"))


def links_within(grouped: DataFrame) -> DataFrame:
    """(node, links, texts, root) of each text with all others of its centre."""
    groups = grouped.groupBy("centre").agg(F.sum("copies").alias("documents"), F.count(F.lit(1)).alias("members"), F.min("node").alias("root"))
    joined = grouped.join(groups.where("members > 1"), "centre")
    return joined.select("node", (F.col("documents") - F.col("copies")).alias("links"), (F.col("members") - 1).alias("texts"), "root")
