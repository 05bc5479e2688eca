"""Isotonic calibration: the non-decreasing function of a score that fits the labels best, without ordering a model in one task.

Scores are cut into ordered parts. Inside a part, neighbours that fall are pooled into blocks. A block whose bad rate is neither below the
last block of an earlier part nor above the first block of a later part is final: the best fit of what lies left of it stays at or below it,
and that of what lies right of it at or above it. Only the blocks between final ones, next to the cuts, are pooled again.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..session import written
from .metrics import score_counts
from .ordered import DEFAULT_BUCKETS, ordered_parts


def pooled(blocks: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring blocks joined until the bad rate never falls; rates are compared as whole numbers."""
    out: list[list] = []
    for lo, part, last_part, n, bad in blocks.sort_values("lo")[["lo", "part", "last_part", "n", "bad"]].itertuples(index=False):
        block = [lo, part, last_part, int(n), int(bad)]
        while out and out[-1][4] * block[3] > block[4] * out[-1][3]:
            before = out.pop()
            block = [before[0], before[1], block[2], before[3] + block[3], before[4] + block[4]]
        out.append(block)
    return pd.DataFrame(out, columns=["lo", "part", "last_part", "n", "bad"])


def _pool(blocks: DataFrame, groups: list[str], by: str) -> DataFrame:
    """Pools the blocks of each (group, ``by``)."""
    kinds = ", ".join(f"`{g}` {blocks.schema[g].dataType.simpleString()}" for g in groups)

    def pool(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = pooled(rows)
        for i, g in enumerate(groups):
            out.insert(i, g, key[i])
        return out

    return blocks.groupBy(*groups, by).applyInPandas(pool, f"{kinds}, lo double, part int, last_part int, n bigint, bad bigint")


def calibrated_probabilities(scored: DataFrame, groups: Sequence[str] = ("model",), prob: str = "prob", label: str = C.LABEL,
                             parts: int = DEFAULT_BUCKETS) -> DataFrame:
    """(groups..., prob, n, bad_rate, calibrated) per distinct non-null score: ``calibrated`` never falls as the score rises and has the least
    squared distance from the labels. The number of parts changes no result."""
    groups = list(groups)
    counts = score_counts(scored, groups, prob, label).select(*groups, "prob", (F.col("bad") + F.col("good")).alias("n"), "bad")
    points = written(ordered_parts(counts, groups, "prob", parts), "scores-in-parts")
    single = points.select(*groups, F.col("prob").alias("lo"), "part", F.col("part").alias("last_part"), "n", "bad", F.col("part").alias("of_part"))
    blocks = written(_pool(single, groups, "of_part").withColumn("rate", F.col("bad") / F.col("n")), "pooled-scores")

    by_part = Window.partitionBy(*groups).orderBy("part")
    bounds = (blocks.groupBy(*groups, "part").agg(F.min("rate").alias("first"), F.max("rate").alias("last"))
              .withColumn("floor", F.coalesce(F.max("last").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("ceiling", F.coalesce(F.min("first").over(by_part.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0)))
              .withColumn("cut", (F.col("floor") <= F.col("ceiling")).cast("int"))
              .withColumn("zone", F.sum("cut").over(by_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .select(*groups, "part", "floor", "ceiling", "cut", "zone"))
    placed = blocks.join(bounds, [*groups, "part"])
    final = (F.col("cut") == 1) & F.col("rate").between(F.col("floor"), F.col("ceiling"))
    # Open blocks below the floor belong to the zone that ends in their part, the others to the one that begins there.
    zone = F.col("zone") - F.when((F.col("cut") == 1) & (F.col("rate") < F.col("floor")), 1).otherwise(0)
    columns = [*groups, "lo", "part", "last_part", "n", "bad"]
    merged = _pool(placed.where(~final).select(*columns, zone.alias("of_zone")), groups, "of_zone")
    fitted = placed.where(final).select(*columns).unionByName(merged)

    # A block that goes on over a cut is put at the head of every part that it reaches.
    starts = fitted.select(*groups, F.explode(F.sequence("part", "last_part")).alias("part"), F.col("lo").alias("prob"), (F.col("bad") / F.col("n")).alias("rate"))
    both = starts.unionByName(points.select(*groups, "part", "prob", "n", "bad"), allowMissingColumns=True)
    upwards = Window.partitionBy(*groups, "part").orderBy("prob", F.col("n").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("calibrated", F.last("rate", ignorenulls=True).over(upwards)).where("n IS NOT NULL").select(
        *groups, "prob", "n", (F.col("bad") / F.col("n")).alias("bad_rate"), "calibrated")
