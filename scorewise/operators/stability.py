"""Drift between two parts of the accounts: population stability index over bins that are fitted on one of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import case_sql, dlit, ident, slit
from .woe import BinEdges, bin_of_sql

#: A bin without accounts in one part counts as so many of them there.
FEWEST = 0.5


def binned_counts(rows: DataFrame, kind: str, names: dict[str, str], edges: BinEdges, part: str = "split") -> DataFrame:
    """(kind, name, bin, lo, hi, n_train, n_test) per column of ``names`` and non-empty bin; bin 0 takes nulls and values outside all bins."""
    items = []
    for column, name in names.items():
        cuts = edges.edges.get(column, [])
        x = f"CAST({ident(column)} AS DOUBLE)"
        number = f"coalesce({bin_of_sql(x, cuts)}, 0)" if len(cuts) > 1 else "0"
        items.append(f"named_struct('column', {slit(column)}, 'name', {slit(name)}, 'bin', {number})")
    counts = rows.select(part, F.expr(f"inline(array({', '.join(items)}))")).groupBy("column", "name", "bin").agg(
        F.count_if(F.col(part) == "train").alias("n_train"), F.count_if(F.col(part) == "test").alias("n_test"))

    def edge(upper: int) -> str:
        return case_sql([(f"`column` = {slit(c)} AND bin = {k}", dlit(edges.edges[c][k - 1 + upper])) for c in names
                         for k in range(1, len(edges.edges.get(c, [])))] or [("false", "0.0D")], "CAST(NULL AS DOUBLE)")

    return counts.select(F.lit(kind).alias("kind"), "name", "bin", F.expr(edge(0)).alias("lo"), F.expr(edge(1)).alias("hi"), "n_train", "n_test")


def stability_index(counts: DataFrame, items: Sequence[str] = ("kind", "name")) -> DataFrame:
    """Adds psi_part = (b - a) ln(b / a) for a bin's shares a of train and b of test accounts, and psi, the item's sum. An item has few bins."""
    item = Window.partitionBy(*items)
    a, b = (F.greatest(F.col(c).cast("double"), F.lit(FEWEST)) / F.greatest(F.sum(c).over(item), F.lit(1)) for c in ("n_train", "n_test"))
    shares = counts.withColumn("_a", a).withColumn("_b", b).withColumn("psi_part", (F.col("_b") - F.col("_a")) * F.log(F.col("_b") / F.col("_a")))
    return shares.drop("_a", "_b").withColumn("psi", F.sum("psi_part").over(item))
