"""Profiles added up from batch summaries equal those of the whole table."""

from __future__ import annotations

from tabwise.operators import quality, summaries

SCHEMA = "batch string, id long, x double, note string"
FIRST = [("a", 1, 1.0, "p"), ("a", 1, 1.0, "p"), ("a", 2, None, None), ("b", 3, float("nan"), "q"), (None, 4, -2.0, "r")]


def report(df, store):
    return summaries.combined_report(summaries.refreshed(df, "batch", ["x"], store), len(df.columns)).first().asDict()


def whole(df):
    return quality.quality_report(df).first().asDict() | quality.table_fingerprint(df).first().asDict()


def test_only_new_and_changed_batches_are_read(spark, scratch):
    store = f"{scratch}/store"
    written = lambda: sorted(str(r["batch"]) for r in spark.read.parquet(store).select("batch").collect())
    df = spark.createDataFrame(FIRST, SCHEMA)
    assert report(df, store) == whole(df)
    assert written() == ["None", "a", "b"]
    df = spark.createDataFrame([*FIRST, ("c", 5, 9.0, "s"), ("b", 3, float("nan"), "q")], SCHEMA)
    assert report(df, store) == whole(df)
    assert written() == ["None", "a", "b", "b", "c"]
    assert report(df, store) == whole(df)
    assert written() == ["None", "a", "b", "b", "c"]
    ranges = summaries.combined_ranges(summaries.refreshed(df, "batch", ["x"], store))
    assert [tuple(r) for r in ranges.collect()] == [("x", -2.0, 9.0)]
    # A batch that the table no longer has does not count.
    df = df.where("batch = 'c'")
    assert report(df, store) == whole(df)


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    assert report(df, f"{scratch}/store") == whole(df)
