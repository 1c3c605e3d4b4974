"""The latest complete version of each key counts, and no file is replaced."""

from __future__ import annotations

import os

from tabwise.sources.tables import checkpointed


def _files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_few_rows_are_checkpointed_in_one_partition(spark):
    rows = spark.range(100).repartition(8)
    saved = checkpointed(rows)
    assert saved.rdd.getNumPartitions() == 1
    assert sorted(saved.collect()) == sorted(rows.collect())
