"""Versioned tables: readers see the highest logged version; retries never delete."""

import os

from aerolog.sources import versioned


def test_versions_retries_and_history(spark, scratch):
    root = f"{scratch}/table"
    assert versioned.read_current(spark, root) is None
    one = spark.range(3).toDF("x")
    two = spark.range(5).toDF("x")
    assert versioned.replace_table(spark, one, root) == 1
    assert versioned.replace_table(spark, two, root) == 2
    assert versioned.read_current(spark, root).count() == 5
    first_try = versioned.write_version(two, root, 2)
    second_try = versioned.write_version(two, root, 2)
    assert first_try != second_try and os.path.isdir(first_try) and os.path.isdir(second_try)
    assert versioned.read_current(spark, root).count() == 5
    assert spark.read.parquet(versioned.version_path(spark, root, 1)).count() == 3
    assert versioned.current_version(spark, root, below=2) == 1
    # An attempt that never reached the commit log is not read.
    two.write.parquet(versioned.attempt_path(root, 3))
    assert versioned.current_version(spark, root) == 2
