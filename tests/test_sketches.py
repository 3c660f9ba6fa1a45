"""The Misra-Gries summary keeps its error bound when counters must be cut.

The items are made up for the test: one item holds a third of the rows,
a few are frequent and many are rare.
"""

import random
from collections import Counter

from aerolog.operators.sketches import frequent_items, top_frequent


def test_error_bound_with_small_summary(spark):
    rng = random.Random(5)
    items = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(600)] + [f"rare{rng.randint(0, 3000)}" for _ in range(3000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "sensor_id string").repartition(6)
    truth = Counter(items)
    n, k = len(items), 20
    est = {r["sensor_id"]: r["count"] for r in frequent_items(df, "sensor_id", k).collect()}
    assert len(est) <= k
    for item, count in truth.items():
        got = est.get(item, 0)
        assert count - n / (k + 1) <= got <= count
    top = top_frequent(df, "sensor_id", 3, k).collect()
    assert top[0]["sensor_id"] == "hot" and [r["rank"] for r in top] == [1, 2, 3]
