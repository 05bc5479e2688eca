"""Ordered running totals and exact order statistics without a single-task window.

A plain ``Window.partitionBy(group).orderBy(x)`` sends every row of a group to one task, so a
feature, a model or a class with billions of rows would be sorted by one executor. Instead:

1. approximate quantiles of the ordering key, one small array per group, split each group that has
   more rows than one task should sort into order-preserving buckets of similar size; any other
   group is a single bucket;
2. rows get their bucket through a binary search compiled into the projection (log2 of the bucket
   count comparisons, whole-stage codegen, no Python);
3. each (group, bucket) is totalled, the few totals are accumulated into per-bucket offsets, and
   the offsets are broadcast back;
4. the running sum inside each (group, bucket) plus its offset is the running sum of the group.

Bucket edges only affect balance, never the result: every total is exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 128
# Rows that one task sorts at ease. Only groups with more are split, so the edges that reach the
# driver, and the offsets that are broadcast, each stand for a share of over a million rows.
SMALL_GROUP_ROWS = 1_000_000
# Medians are returned through the driver, one row per group, for at most this many groups.
MAX_GROUPS = 4096
EDGE_ACCURACY = 2000


def _bucket_expr(key: str, edges: str, n_edges: int) -> Column:
    """Number of array elements strictly below key, by binary search over a sorted array."""

    def search(lo: int, hi: int) -> str:
        if lo == hi:
            return str(lo)
        mid = (lo + hi) // 2
        return f"CASE WHEN element_at({edges}, {mid + 1}) < {key} THEN {search(mid + 1, hi)} ELSE {search(lo, mid)} END"

    return F.expr(search(0, n_edges))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    *,
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` for each c in sum_cols: the sum of c over the rows of the same group up to and
    including this row, in the order of ``order_col`` (then ``tiebreak``). ``order_col`` must be
    numeric and non-null; rows equal in (group, order_col, tiebreak) should have been aggregated.

    ``max_group_rows`` is the row count of the largest group when the caller knows it, which saves
    looking for groups to split. However many groups there are, each large one is split."""
    group_cols = list(group_cols)
    spark = df.sparkSession
    key = F.col(order_col).cast("double")
    d = df.withColumn("_rt_k", -key if descending else key)
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc(), *[F.col(t).asc() for t in tiebreak]]
    out_cols = [F.col(c) for c in df.columns]

    split = []
    if max_group_rows is None or max_group_rows > SMALL_GROUP_ROWS:
        probs = [i / buckets for i in range(1, buckets)]
        edges = d.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rt_n"), F.percentile_approx("_rt_k", probs, EDGE_ACCURACY).alias("_rt_edges"))
        edges = edges.where(F.col("_rt_n") > SMALL_GROUP_ROWS).drop("_rt_n")
        split = edges.collect()
    if not split:
        w = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return d.select(*out_cols, *[F.sum(c).over(w).alias(f"cum_{c}") for c in sum_cols])

    # A group without edges falls into bucket 0 as a whole.
    d = (d.join(F.broadcast(spark.createDataFrame(split, edges.schema)), group_cols, "left")
         .withColumn("_rt_b", _bucket_expr("_rt_k", "_rt_edges", buckets - 1))
         .drop("_rt_edges"))
    totals = d.groupBy(*group_cols, "_rt_b").agg(*[F.sum(c).alias(f"_rt_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_rt_b").rowsBetween(Window.unboundedPreceding, -1)
    # Nothing comes before bucket 0, so only split groups have offsets.
    offsets = totals.select(*group_cols, "_rt_b", *[F.sum(f"_rt_t_{c}").over(before).alias(f"_rt_o_{c}") for c in sum_cols]).where("_rt_b > 0")
    within = Window.partitionBy(*group_cols, "_rt_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (d.join(F.broadcast(offsets), [*group_cols, "_rt_b"], "left")
            .select(*out_cols, *[(F.sum(c).over(within) + F.coalesce(F.col(f"_rt_o_{c}"), F.lit(0))).alias(f"cum_{c}") for c in sum_cols]))


def ordered_parts(df: DataFrame, group_cols: Sequence[str], order_col: str, parts: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``part``: each group cut at approximate quantiles of ``order_col`` into parts of similar size whose numbers ascend with it.

    The cuts can differ when they are computed again, so write the result down before using it twice."""
    edges = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(order_col).cast("double"), [i / parts for i in range(1, parts)], EDGE_ACCURACY).alias("_edges"))
    return df.join(edges, list(group_cols)).withColumn("part", _bucket_expr(order_col, "_edges", parts - 1)).drop("_edges")


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """(group, value, n) over non-null values; map-side partial aggregation absorbs hot values."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n")))


def order_statistics(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[tuple, Sequence[int]],
    count_col: str = "n",
    max_group_rows: int | None = None,
) -> dict[tuple, dict[int, float]]:
    """Exact order statistics: for each group and 0-based rank r, the r-th smallest value.

    ``counts`` holds distinct (group, value) rows with their multiplicity. Only the requested values
    (a few per group) reach the driver."""
    group_cols = list(group_cols)
    spark = counts.sparkSession
    wanted = [(*g, [int(r) for r in rs]) for g, rs in ranks.items() if rs]
    if not wanted:
        return {}
    schema = ", ".join(f"`{c}` {counts.schema[c].dataType.simpleString()}" for c in group_cols) + ", _os_r array<bigint>"
    wanted_df = spark.createDataFrame(wanted, schema)
    cum = running_totals(counts, group_cols, value_col, [count_col], max_group_rows=max_group_rows)
    hit = (cum.join(F.broadcast(wanted_df), group_cols, "inner")
           .withColumn("_os_lo", F.col(f"cum_{count_col}") - F.col(count_col))
           .withColumn("_os_r", F.filter("_os_r", lambda r: (r >= F.col("_os_lo")) & (r < F.col(f"cum_{count_col}"))))
           .where(F.size("_os_r") > 0)
           .select(*group_cols, F.explode("_os_r").alias("r"), F.col(value_col).cast("double").alias("v")))
    out: dict[tuple, dict[int, float]] = {}
    for row in hit.collect():
        g = tuple(row[c] for c in group_cols)
        out.setdefault(g, {})[int(row["r"])] = float(row["v"])
    return out


def interpolated_quantile(stats: Mapping[int, float], m: int, num: int, den: int) -> float:
    """Quantile at num/den with linear interpolation between the order statistics at
    a = floor(p) and b = ceil(p), p = (m - 1) num / den, in exact integer arithmetic."""
    a, rem = divmod((m - 1) * num, den)
    va = stats[a]
    if rem == 0:
        return va
    vb = stats[a + 1]
    return va + (rem / den) * (vb - va)


def quantile_ranks(m: int, num: int, den: int) -> list[int]:
    a, rem = divmod((m - 1) * num, den)
    return [a] if rem == 0 else [a, a + 1]


def exact_medians(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count), as a small
    DataFrame (group..., median). Groups without non-null values get a null median."""
    group_cols = list(group_cols)
    if not group_cols:
        one = exact_medians(df.withColumn("_md_g", F.lit(0)), ["_md_g"], value_col)
        return one.drop("_md_g")
    spark = df.sparkSession
    counts = value_counts(df, group_cols, value_col).persist()
    try:
        sizes = (counts.groupBy(*group_cols).agg(F.sum("n").alias("m"), F.count(F.lit(1)).alias("d"))
                 .limit(MAX_GROUPS + 1).collect())
        if len(sizes) > MAX_GROUPS:
            raise ValueError(f"exact_medians supports at most {MAX_GROUPS} groups")
        ranks = {tuple(r[c] for c in group_cols): quantile_ranks(int(r["m"]), 1, 2) for r in sizes}
        stats = order_statistics(counts, group_cols, value_col, ranks,
                                 max_group_rows=max((int(r["d"]) for r in sizes), default=0))
        rows = [(*g, interpolated_quantile(stats[g], int(r["m"]), 1, 2))
                for r in sizes for g in [tuple(r[c] for c in group_cols)]]
    finally:
        counts.unpersist()
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in group_cols) + ", median double"
    return spark.createDataFrame(rows, schema)
