"""Order statistics without one giant partition.

Exact medians, ranks, running sums for the Kolmogorov-Smirnov and
Wasserstein statistics, the ROC area and exact-size sampling all need a
total order inside a group (a column, a class, a model). A window
partitioned by that group alone puts the whole group into one task, and a
group may hold most of the rows.

``running_totals`` instead cuts each group into ordered buckets, totals each
bucket in a small aggregate, turns those totals into offsets with a window
over the (group, bucket) table, and then runs the window inside buckets
only. Every task holds one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwise.sources.tables import checkpointed

BOUNDS_ACCURACY = 2000
# Rows that one window task should sort; larger groups get more buckets.
BUCKET_ROWS = 1_000_000


def _key(names: list[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def attach(df: DataFrame, small: DataFrame, by: list[str]) -> DataFrame:
    """Equi-join ``small`` (one row per group of ``by``) onto ``df``.

    With no group columns both sides get the same constant key, so the plan
    stays an equi-join rather than a cartesian product.
    """
    if by:
        return df.join(small, by)
    return df.withColumn("_all", F.lit(0)).join(small.withColumn("_all", F.lit(0)), "_all") \
             .drop("_all")


def range_buckets(df: DataFrame, by: list[str], order: str,
                  n_buckets: int) -> DataFrame:
    """Adds ``_bucket``: the index of the approximate quantile range holding ``order``.

    Equal values always share a bucket and the index never decreases with the
    value, which is all the exact operators rely on.
    """
    if n_buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*_key(by)).agg(
        F.array_distinct(F.percentile_approx(F.col(f"`{order}`"), probs, max(BOUNDS_ACCURACY, 10 * n_buckets)))
        .alias("_bounds"))
    joined = attach(df, bounds, by)
    o = F.col(f"`{order}`")
    return joined.withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < o))) \
                 .drop("_bounds")


def largest_group(df: DataFrame, by: list[str]) -> int:
    """Rows in the largest group of ``by`` (one aggregate job)."""
    sizes = df.groupBy(*_key(by)).agg(F.count(F.lit(1)).alias("_n"))
    top = sizes.agg(F.max("_n")).first()[0]
    return int(top or 0)


def running_totals(df: DataFrame, by: list[str], order: list[str], sums: list[str],
                   bucket: Column | None = None, n_buckets: int | None = None,
                   with_next: bool = False, with_group_totals: bool = False) -> DataFrame:
    """Adds ``cum_<s>``: the sum of ``s`` over rows up to and including this one.

    Rows are ordered by the ``order`` columns within each group of ``by``;
    rows that tie on every ``order`` column are taken in an arbitrary but
    consistent order, so ties should be either identical rows or broken by
    the caller.

    Each group is cut into ordered buckets, as many as its largest group
    needs unless ``n_buckets`` says so (``bucket`` may give a precomputed
    monotone bucket index, for example the top bits of a uniform draw, else
    approximate quantiles of the first ``order`` column are used), bucket
    totals become offsets, and the window runs inside buckets only.

    ``with_next`` adds ``next_<order[0]>``, the value of the following row in
    the group (NULL on the last). ``with_group_totals`` adds ``total_<s>``.
    """
    first = order[0]
    if bucket is None:
        n_buckets = n_buckets or 1 + largest_group(df, by) // BUCKET_ROWS
        df = range_buckets(df, by, first, n_buckets)
    else:
        df = df.withColumn("_bucket", bucket)
    aggs = [F.sum(F.col(f"`{s}`")).alias(f"_t_{s}") for s in sums]
    if with_next:
        aggs.append(F.min(F.col(f"`{first}`")).alias("_first"))
    totals = df.groupBy(*_key(by), F.col("_bucket")).agg(*aggs)
    over_buckets = Window.partitionBy(*_key(by)).orderBy("_bucket")
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_o_{s}") for s in sums]
    if with_next:
        offsets.append(F.lead("_first").over(over_buckets).alias("_next_first"))
    if with_group_totals:
        group = Window.partitionBy(*_key(by))
        offsets += [F.sum(f"_t_{s}").over(group).alias(f"total_{s}") for s in sums]
    offsets_df = totals.select(*_key(by), "_bucket", *offsets)
    joined = df.join(offsets_df, by + ["_bucket"])
    inside = Window.partitionBy(*_key(by), F.col("_bucket")).orderBy(*_key(order))
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [(F.col(f"_o_{s}") + F.sum(F.col(f"`{s}`")).over(upto)).alias(f"cum_{s}") for s in sums]
    if with_next:
        cols.append(F.coalesce(F.lead(F.col(f"`{first}`")).over(inside),
                               F.col("_next_first")).alias(f"next_{first}"))
    out = joined.select("*", *cols)
    drop = ["_bucket"] + [f"_o_{s}" for s in sums] + (["_next_first"] if with_next else [])
    return out.drop(*drop)


def ranked(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its 1-based position ``name`` in the given order, which should leave no ties.

    Rows are dealt out by ranges of all ``order`` columns together, so many
    rows that are equal in the first one are still shared by several tasks.
    The ranges are saved before they are counted, as another run of the plan
    may cut them elsewhere.
    """
    parts = checkpointed(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    offsets = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order)
    return (parts.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.row_number().over(inside))
            .drop("_part", "_offset"))


def quantiles_from_counts(counts: DataFrame, by: list[str], value: str, count: str,
                          probs: list[float], n_buckets: int | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles from a table of distinct values and counts.

    ``counts`` holds one row per group and distinct ``value`` with its
    multiplicity ``count``. For probability p and n values the answer is the
    value at 0-based rank h = (n - 1) p, interpolated between the ranks
    floor(h) and ceil(h). Returns one row per group with ``q0``, ``q1``, ...
    in the order of ``probs`` and ``n``.
    """
    run = running_totals(counts, by, [value], [count], n_buckets=n_buckets,
                         with_group_totals=True)
    cum = F.col(f"cum_{count}")
    n = F.col(f"total_{count}")
    below = cum - F.col(f"`{count}`")
    v = F.col(f"`{value}`")
    aggs = [F.first(n).alias("n")]
    for i, p in enumerate(probs):
        h = (n - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs.append(F.max(F.when((below <= lo) & (lo < cum), v)).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((below <= hi) & (hi < cum), v)).alias(f"_hi{i}"))
        aggs.append(F.first(h - F.floor(h)).alias(f"_fr{i}"))
    agg = run.groupBy(*_key(by)).agg(*aggs)
    outs = [(F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
            .alias(f"q{i}") for i in range(len(probs))]
    return agg.select(*_key(by), "n", *outs)


def mode_from_counts(counts: DataFrame, by: list[str], value: str, count: str) -> DataFrame:
    """The most frequent value per group, ties to the smallest value."""
    return counts.groupBy(*_key(by)).agg(
        F.min_by(F.col(f"`{value}`"),
                 F.struct(-F.col(f"`{count}`"), F.col(f"`{value}`"))).alias("mode"))


def first_k_by_draw(df: DataFrame, by: list[str], draw: str, quota: DataFrame,
                    tiebreak: list[str] | None = None, n_buckets: int = 65536) -> DataFrame:
    """Flags ``chosen`` on the ``k`` rows with the smallest draw in each group.

    ``draw`` must be uniform on [0, 1); ``quota`` holds the groups ``by`` and
    their ``k``. Rows in buckets wholly below the cut are chosen without a
    window; only the rows of the one bucket holding the cut are ranked.
    """
    d = F.col(f"`{draw}`")
    bucket = F.least(F.floor(d * F.lit(n_buckets)).cast("int"), F.lit(n_buckets - 1))
    withb = df.withColumn("_bucket", bucket)
    counts = withb.groupBy(*_key(by), "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*_key(by)).orderBy("_bucket") \
              .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(*_key(by), "_bucket", "_n", F.sum("_n").over(w).alias("_cum"))
    cum = attach(cum, quota, by)
    # One row per group: the bucket that the quota cuts, and how many of its rows are still needed.
    # It is collected, as both parts below need it and would each count all rows again.
    within = F.col("_cum") <= F.col("k")
    cuts = cum.groupBy(*_key(by)).agg(
        F.min(F.when(~within, F.col("_bucket"))).alias("_cut"),
        (F.first("k") - F.coalesce(F.max(F.when(within, F.col("_cum"))), F.lit(0))).alias("_need"))
    cuts = cuts.withColumn("_cut", F.coalesce("_cut", F.lit(n_buckets)))
    tagged = attach(withb, F.broadcast(df.sparkSession.createDataFrame(cuts.collect(), cuts.schema)), by)
    order = [d] + [F.col(f"`{t}`") for t in (tiebreak or [])]
    inside = Window.partitionBy(*_key(by), F.col("_bucket")).orderBy(*order)
    settled = tagged.where(F.col("_bucket") != F.col("_cut")) \
                    .withColumn("chosen", F.col("_bucket") < F.col("_cut"))
    ranked = tagged.where(F.col("_bucket") == F.col("_cut")) \
                   .withColumn("chosen", F.row_number().over(inside) <= F.col("_need"))
    drop = ["_bucket", "_cut", "_need"]
    return settled.drop(*drop).unionByName(ranked.drop(*drop))
