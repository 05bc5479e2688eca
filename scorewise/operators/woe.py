"""Quantile binning, Weight of Evidence and Information Value.

A draw of the accounts tells where the quantiles of each candidate feature lie. Tasks then count the
values near them one by one and all others per gap, so few rows are shuffled. Exact quantile edges come from the distributed order statistics of
``ordered`` over these counts; only the edges (at most six per feature) and the bin table (at most five rows per
feature) reach the driver. Applying the fitted bins is a literal when-chain per feature: a narrow
projection with no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import case_sql, dlit, ident, slit
from .features import candidate_columns, candidates_long
from .ordered import interpolated_quantile, order_statistics, quantile_ranks

APPROX_ACCURACY = 10000
# Rows drawn to tell where exact quantiles lie.
DRAWN_ROWS = 250_000
# Distinct values are counted exactly for features with no more than this many among the drawn rows.
FEW_VALUES = 1000


def n_quantile_bins(n_distinct: int, n_bins: int = C.N_BINS) -> int:
    return min(n_bins, max(2, n_distinct))


def strength(iv: Column) -> Column:
    expr = None
    for bound, name in C.IV_GRADES:
        expr = F.when(iv > bound, F.lit(name)) if expr is None else expr.when(iv > bound, F.lit(name))
    return expr.otherwise(F.lit("none"))


@dataclass
class BinEdges:
    """Fitted edges per feature (distinct, increasing) and each candidate's position."""
    edges: dict[str, list[float]]
    positions: dict[str, int]
    n_distinct: dict[str, int] = field(default_factory=dict)

    def features(self) -> list[str]:
        return [f for f in sorted(self.positions, key=self.positions.get) if len(self.edges.get(f, [])) >= 2]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        for f in self.features():
            e = self.edges[f]
            rows += [(f, self.positions[f], k, e[k - 1], e[k]) for k in range(1, len(e))]
        return spark.createDataFrame(rows, "feature string, position int, bin int, lo double, hi double")


def bin_of_sql(x: str, edges: Sequence[float]) -> str:
    """Bin k (1-based) holding x: e[k-1] < x <= e[k], the first bin also holding e[0]; else null.

    One comparison per edge keeps the generated code of many features small enough for the JVM to compile."""
    branches = [(f"{x} < {dlit(edges[0])}", "CAST(NULL AS INT)")] + [(f"{x} <= {dlit(e)}", str(k)) for k, e in enumerate(edges[1:], 1)]
    return case_sql(branches, "CAST(NULL AS INT)")


def long_candidates(accounts: DataFrame, candidates: Sequence[str] = C.CANDIDATES) -> DataFrame:
    return candidates_long(accounts, candidates)


def bin_count(accounts: DataFrame, candidates: Sequence[str] = C.CANDIDATES, n_bins: int = C.N_BINS) -> DataFrame:
    """(feature, n_distinct, q): exact distinct non-null values and the bin count to request."""
    spark = accounts.sparkSession
    names = spark.createDataFrame([(f,) for _, f in candidate_columns(accounts, candidates)], "feature string")
    counts = (long_candidates(accounts, candidates).where(F.col("value").isNotNull())
              .select("feature", "value").distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct")))
    return (names.join(counts, "feature", "left")
            .select("feature", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
            .withColumn("q", F.least(F.lit(n_bins), F.greatest(F.lit(2), F.col("n_distinct"))).cast("int")))


def quantile_edges(values: DataFrame, bins: Callable[[int], int]) -> tuple[dict[str, list[float]], dict[str, int]]:
    """The edges of ``column_edges`` per ``feature`` of long rows with a ``value``."""
    names = [r["feature"] for r in values.select("feature").distinct().collect()]
    return column_edges(values.select(*[F.expr(f"CASE WHEN feature = {slit(f)} THEN CAST(value AS DOUBLE) END AS {ident(f)}") for f in names]), bins)


def column_edges(rows: DataFrame, bins: Callable[[int], int]) -> tuple[dict[str, list[float]], dict[str, int]]:
    """Exact edges of equal-frequency bins per column of doubles, repeated edges dropped, and its distinct values.

    ``bins`` gives the number of bins to request for a number of distinct values, which is an estimate above FEW_VALUES."""
    aggs = [F.expr(f"{agg}({ident(c)})") for c in rows.columns for agg in ("count", "min", "max")]
    total, *found = rows.agg(F.count(F.lit(1)), *aggs).first()
    stats = {c: {"m": m, "lo": lo, "hi": hi} for c, m, lo, hi in zip(rows.columns, found[::3], found[1::3], found[2::3]) if m}
    if not stats:
        return {}, {}
    rows = rows.select(*[F.col(ident(c)) for c in stats])
    # The draw only tells where to look, so the edges do not depend on it.
    drawn = rows.sample(DRAWN_ROWS / total, seed=C.SEED) if total > DRAWN_ROWS else rows
    for (c, s), column in zip(stats.items(), drawn.toPandas().to_numpy(float).T):
        s["drawn"] = np.sort(column[~np.isnan(column)])
    distinct = {c: len(np.unique(s["drawn"])) for c, s in stats.items()}
    few = [c for c, d in distinct.items() if d <= FEW_VALUES]

    def wanted(c: str) -> list[int]:
        q = bins(distinct[c])
        return sorted({r for i in range(q + 1) for r in quantile_ranks(stats[c]["m"], i, q)})

    everything = {c: [(s["lo"], s["hi"])] for c, s in stats.items()}
    spans = {c: everything[c] if c in few else rank_spans(stats[c], wanted(c)) for c in stats}
    # Few rows, which the order statistics read more than once.
    near = counts_within(rows, spans).persist()
    try:
        distinct |= {r["feature"]: r["count"] for r in near.where(F.col("feature").isin(few)).groupBy("feature").count().collect()}
        order = order_statistics(near, ["feature"], "value", {(c,): wanted(c) for c in stats})
    finally:
        near.unpersist()
    # A rank that fell beside its span has the value of a whole gap, so such a column is counted by every value.
    missed = [c for c in stats if not all(any(lo <= v <= hi for lo, hi in spans[c]) for v in order[(c,)].values())]
    if missed:
        counts = counts_within(rows.select(*[F.col(ident(c)) for c in missed]), {c: everything[c] for c in missed})
        order |= order_statistics(counts, ["feature"], "value", {(c,): wanted(c) for c in missed})
    edges = {}
    for c, s in stats.items():
        q = bins(distinct[c])
        edges[c] = sorted({interpolated_quantile(order[(c,)], s["m"], i, q) for i in range(q + 1)})
    return edges, distinct


def rank_spans(stats: Mapping, ranks: Sequence[int]) -> list[tuple[float, float]]:
    """Separate, ascending value ranges that hold the wanted ranks: those of the drawn values around them, four standard errors to each side."""
    spans: list[tuple[float, float]] = []
    drawn, last = stats["drawn"], stats["m"] - 1
    spare = 1 if len(drawn) > last else 2 + 2 * math.isqrt(len(drawn))
    for r in ranks:
        at = r * (len(drawn) - 1) // max(last, 1)
        lo = stats["lo"] if at < spare else float(drawn[at - spare])
        hi = stats["hi"] if at + spare >= len(drawn) else float(drawn[at + spare])
        lo, hi = (stats["lo"], stats["lo"]) if r == 0 else (stats["hi"], stats["hi"]) if r == last else (lo, hi)
        if spans and lo <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(hi, spans[-1][1]))
        else:
            spans.append((lo, hi))
    return spans


def count_near(spans: Sequence[Sequence[tuple[float, float]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Columns of doubles as (column number, gap, inside, value, n) of each batch: values inside a span one by one, all others per gap with one of them."""
    bounds = [(np.array([lo for lo, _ in s]), np.array([-np.inf, *[hi for _, hi in s]])) for s in spans]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for f, (lows, highs) in enumerate(bounds):
                x = batch.column(f).drop_null().to_numpy(zero_copy_only=False) + 0.0
                gap = np.searchsorted(lows, x, "right")
                inside = x <= highs[gap]
                values, n = np.unique(x[inside], return_counts=True)
                found.append((np.full(len(values), f), np.zeros(len(values), int), values, values, n))
                gap, x = gap[~inside], x[~inside]
                n, one = np.bincount(gap, minlength=len(highs)), np.zeros(len(highs))
                one[gap] = x
                held = np.flatnonzero(n)
                found.append((np.full(len(held), f), held, np.full(len(held), np.nan), one[held], n[held]))
            f, gap, inside, value, n = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(f, pa.int32()), pa.array(gap, pa.int32()), pa.array(inside, pa.float64(), from_pandas=True),
                                              pa.array(value, pa.float64()), pa.array(n, pa.int64())], ["f", "gap", "inside", "value", "n"])

    return count


def counts_within(rows: DataFrame, spans: Mapping[str, Sequence[tuple[float, float]]]) -> DataFrame:
    """(feature, value, n): each value inside a span of its column with its count, and all values of a gap between spans as one row under one of them."""
    counts = rows.mapInArrow(count_near([spans[c] for c in rows.columns]), "f int, gap int, inside double, value double, n bigint")
    return (counts.groupBy("f", "gap", "inside").agg(F.max("value").alias("value"), F.sum("n").alias("n"))
            .select(F.expr(f"element_at(array({', '.join(map(slit, rows.columns))}), f + 1)").alias("feature"), "value", "n"))


def fit_edges(accounts: DataFrame, candidates: Sequence[str] = C.CANDIDATES, n_bins: int = C.N_BINS,
              approx: bool = False) -> BinEdges:
    """Equal-frequency edges per candidate: interpolated quantiles at i/q (exact by default),
    repeated edges dropped. With ``approx`` the interior edges are approximate quantiles with
    rank error at most m / APPROX_ACCURACY; the outer edges stay the exact minimum and maximum."""
    positions = dict((f, p) for p, f in candidate_columns(accounts, candidates))
    if not approx:
        rows = accounts.select(*[F.expr(f"CAST({ident(f)} AS DOUBLE) AS {ident(f)}") for f in positions])
        edges, distinct = column_edges(rows, lambda d: n_quantile_bins(d, n_bins))
        return BinEdges(edges=edges, positions=positions, n_distinct=distinct)
    long_df = long_candidates(accounts, candidates)
    counts = (long_df.where(F.col("value").isNotNull()).groupBy("feature", "value")
              .agg(F.count(F.lit(1)).alias("n"))).persist()
    try:
        stats = {r["feature"]: (int(r["d"]), int(r["m"]), r["lo"], r["hi"]) for r in
                 counts.groupBy("feature").agg(F.count(F.lit(1)).alias("d"), F.sum("n").alias("m"),
                                               F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
        qs = {f: n_quantile_bins(d, n_bins) for f, (d, m, lo, hi) in stats.items()}
        edges = _approx_edges(long_df, stats, qs)
    finally:
        counts.unpersist()
    return BinEdges(edges=edges, positions=positions, n_distinct={f: s[0] for f, s in stats.items()})


def _approx_edges(long_df: DataFrame, stats: Mapping, qs: Mapping[str, int]) -> dict[str, list[float]]:
    max_q = max(qs.values(), default=0)
    if max_q == 0:
        return {}
    # All features share one aggregate: quantiles at every i/q for the q values in use.
    fracs = sorted({i / q for q in set(qs.values()) for i in range(1, q)})
    rows = (long_df.where(F.col("value").isNotNull()).groupBy("feature")
            .agg(F.percentile_approx("value", fracs or [0.5], APPROX_ACCURACY).alias("p")).collect())
    got = {r["feature"]: dict(zip(fracs, r["p"])) for r in rows}
    out = {}
    for f, q in qs.items():
        _, _, lo, hi = stats[f]
        inner = [float(got[f][i / q]) for i in range(1, q)]
        out[f] = sorted({float(lo), *inner, float(hi)})
    return out


def count_bins(edges: Sequence[Sequence[float]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (label, features...) as (feature number, bin, n_samples, n_bad) of each batch, with the bins of ``bin_of_sql``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            found = []
            for f, e in enumerate(edges):
                column = batch.column(f + 1)
                known = column.is_valid().to_numpy(zero_copy_only=False)
                x = column.to_numpy(zero_copy_only=False)
                number = np.searchsorted(e, x)
                number[x == e[0]] = 1
                number[~known | (number == len(e))] = 0
                n, bad = np.bincount(number, minlength=len(e)), np.bincount(number, label, len(e)).astype(np.int64)
                found += [(f, k, n[k], bad[k]) for k in range(1, len(e)) if n[k]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
                                                 ["f", "bin", "n_samples", "n_bad"])

    return count


def bin_counts(accounts: DataFrame, fitted: BinEdges) -> DataFrame:
    """(feature, bin, n_samples, n_bad) per non-empty bin, from one pass over the accounts: tasks count
    each batch of rows by itself, so that only counts are laid out long and added up."""
    feats = fitted.features()
    spark = accounts.sparkSession
    if not feats:
        return spark.createDataFrame([], "feature string, bin int, n_samples bigint, n_bad bigint")
    rows = accounts.select(F.col(C.LABEL).cast("bigint"), *[F.expr(f"CAST({ident(f)} AS DOUBLE)") for f in feats])
    counts = rows.mapInArrow(count_bins([fitted.edges[f] for f in feats]), "f int, bin int, n_samples bigint, n_bad bigint")
    return (counts.groupBy(F.expr(f"element_at(array({', '.join(map(slit, feats))}), f + 1)").alias("feature"), "bin")
            .agg(F.sum("n_samples").alias("n_samples"), F.sum("n_bad").alias("n_bad")))


def quantile_bins(accounts: DataFrame, fitted: BinEdges) -> DataFrame:
    """(feature, bin, lo, hi, n): every fitted bin with the number of values it holds."""
    spark = accounts.sparkSession
    counts = bin_counts(accounts, fitted)
    return (fitted.to_frame(spark).join(counts, ["feature", "bin"], "left")
            .select("feature", "bin", "lo", "hi", F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n")))


def class_totals(accounts: DataFrame, label: str = C.LABEL) -> tuple[int, int]:
    """(B, G): accounts with label 1 and 0, including those whose features are null."""
    r = accounts.agg(F.count_if(F.col(label) == 1).alias("b"), F.count_if(F.col(label) == 0).alias("g")).collect()[0]
    return int(r["b"]), int(r["g"])


def woe_table(accounts: DataFrame, fitted: BinEdges, totals: tuple[int, int] | None = None) -> DataFrame:
    """(feature, bin, lo, hi, n_samples, n_bad, bad_rate, woe, iv_bin) per non-empty bin.

    pb = max(n_bad, 0.5) / max(B, 1) and pg = max(n_good, 0.5) / max(G, 1), 0.5 being a floor;
    woe = ln(pb / pg), positive meaning riskier; iv_bin = (pb - pg) * woe."""
    spark = accounts.sparkSession
    b_tot, g_tot = totals if totals is not None else class_totals(accounts)
    counts = bin_counts(accounts, fitted)
    pb = F.greatest(F.col("n_bad").cast("double"), F.lit(0.5)) / F.lit(float(max(b_tot, 1)))
    pg = F.greatest((F.col("n_samples") - F.col("n_bad")).cast("double"), F.lit(0.5)) / F.lit(float(max(g_tot, 1)))
    return (fitted.to_frame(spark).join(counts, ["feature", "bin"], "inner")
            .withColumn("_pb", pb).withColumn("_pg", pg)
            .withColumn("woe", F.log(F.col("_pb") / F.col("_pg")))
            .select("feature", "bin", "lo", "hi", F.col("n_samples").cast("bigint"), F.col("n_bad").cast("bigint"),
                    (F.col("n_bad") / F.col("n_samples")).alias("bad_rate"), "woe",
                    ((F.col("_pb") - F.col("_pg")) * F.col("woe")).alias("iv_bin")))


def information_value(woe: DataFrame) -> DataFrame:
    """(feature, bins, iv): non-empty bins and the sum of their iv_bin."""
    return woe.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("bins"), F.sum("iv_bin").alias("iv"))


def with_positions(iv: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    spark = iv.sparkSession
    pos = spark.createDataFrame(list(positions.items()), "feature string, position int")
    return iv.join(F.broadcast(pos), "feature", "inner")


def iv_ranking(iv: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """(feature, position, iv, rank, strength): rank 1 is the highest iv, ties to the lower position.
    The input has one row per candidate (a few dozen), so the global window is tiny."""
    ranked = with_positions(iv, positions)
    w = Window.orderBy(F.col("iv").desc(), F.col("position").asc())
    return ranked.select("feature", "position", "iv", F.row_number().over(w).alias("rank"),
                         strength(F.col("iv")).alias("strength"))


def select_by_iv(iv: DataFrame, positions: Mapping[str, int], threshold: float = C.IV_THRESHOLD) -> DataFrame:
    """(feature, position, iv, woe_feature) for features with iv strictly above the threshold."""
    return (with_positions(iv, positions).where(F.col("iv") > F.lit(threshold))
            .select("feature", "position", "iv", F.concat(F.col("feature"), F.lit("_WOE")).alias("woe_feature")))


@dataclass
class WoeModel:
    """Fitted bins with their WOE: feature -> list of (bin, lo, hi, woe)."""
    bins: dict[str, list[tuple[int, float, float, float]]]

    @staticmethod
    def from_table(woe: DataFrame) -> "WoeModel":
        bins: dict[str, list] = {}
        for r in woe.select("feature", "bin", "lo", "hi", "woe").collect():
            bins.setdefault(r["feature"], []).append((int(r["bin"]), float(r["lo"]), float(r["hi"]), float(r["woe"])))
        for f in bins:
            bins[f].sort()
        return WoeModel(bins)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, b, lo, hi, w) for f, bs in sorted(self.bins.items()) for b, lo, hi, w in bs]
        return spark.createDataFrame(rows, "feature string, bin int, lo double, hi double, woe double")

    def woe_sql(self, feature: str) -> str:
        """WOE of the fitted bin holding the value by its exact edges (lo < x <= hi, the first bin
        also holding its lo); 0.0 for null, out-of-range values and unfitted features."""
        bins = self.bins.get(feature, [])
        if not bins:
            return "0.0D"
        x = f"CAST({ident(feature)} AS DOUBLE)"
        # One comparison per edge, as in bin_of_sql. Null meets no condition.
        branches = [(f"{x} < {dlit(bins[0][1])}", "0.0D")]
        for i, (_, lo, hi, w) in enumerate(bins):
            if i and lo != bins[i - 1][2]:
                branches.append((f"{x} <= {dlit(lo)}", "0.0D"))
            branches.append((f"{x} <= {dlit(hi)}", dlit(w)))
        return case_sql(branches, "0.0D")

    def woe_expr(self, feature: str) -> Column:
        return F.expr(self.woe_sql(feature))


def woe_transform(df: DataFrame, model: WoeModel, features: Sequence[str], keep: Sequence[str] = (C.KEY, C.LABEL)) -> DataFrame:
    """Project the kept columns plus ``<feature>_WOE`` for each feature."""
    return df.select(*keep, *[F.expr(f"{model.woe_sql(f)} AS {ident(f + '_WOE')}") for f in features])


def fit_woe(accounts: DataFrame, candidates: Sequence[str] = C.CANDIDATES, n_bins: int = C.N_BINS):
    """Fit edges and WOE on the given (distinct) accounts. Returns (edges, woe table, WoeModel)."""
    fitted = fit_edges(accounts, candidates, n_bins)
    woe = woe_table(accounts, fitted)
    rows = woe.collect()
    spark = accounts.sparkSession
    woe_local = spark.createDataFrame(rows, woe.schema)
    return fitted, woe_local, WoeModel.from_table(woe_local)
