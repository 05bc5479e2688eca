"""Per-account feature operators: derived behaviour features, category recoding, dummy encoding,
delinquency bands, standardisation and the long layout of binning candidates.

All but the scaler fit are narrow projections (no shuffle). The scaler fit is one aggregate whose
54 numbers reach the driver and come back as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X


DERIVED_NAMES = [n for n, _ in C.DERIVED_COLUMNS]


def derive_features(accounts: DataFrame) -> DataFrame:
    """Append avg_paid, avg_bill, utilization, repay_ratio, max_delay, delay_count, severe_delay.

    Two projections: the averages and the maximum first, then the ratios that reuse them, so no
    average is computed twice per row."""
    cols = [c for c in accounts.columns if c not in DERIVED_NAMES]
    base = accounts.select(*cols, *[F.expr(f"{sql} AS {n}") for n, sql in X.base_feature_sql().items()])
    full = base.select("*", *[F.expr(f"{sql} AS {n}") for n, sql in X.ratio_feature_sql().items()])
    return full.select(*cols, *DERIVED_NAMES)


def recode_categories(accounts: DataFrame) -> DataFrame:
    """Replace sex, education and marriage codes by their labels (unlisted codes become null)."""
    others = [c for c in accounts.columns if c not in C.CATEGORY_CODEBOOKS]
    return accounts.select(*others, *X.recoded_columns())


def one_hot_encode(recoded: DataFrame, keep_labels: bool = False) -> DataFrame:
    """Add the six k-1 dummies; drop the label columns unless asked to keep them."""
    out = recoded.select("*", *X.dummy_columns())
    return out if keep_labels else out.drop(*C.CATEGORY_CODEBOOKS)


def one_hot_decode(encoded: DataFrame) -> DataFrame:
    """Recover sex, education and marriage labels from their dummies (baseline when none is set)."""
    return encoded.select("*", *X.decoded_columns())


def delay_bands(df: DataFrame, col: str = "max_delay", edges: Sequence[float] = C.DELAY_BAND_EDGES) -> DataFrame:
    """Add band, lo, hi: the left-closed band of ``col``; null outside the edges."""
    idx = X.band_index_sql(X.ident(col), edges)
    return df.select("*", F.expr(f"{idx} AS band"), F.expr(f"{X.band_bound_sql(idx, edges, False)} AS lo"),
                     F.expr(f"{X.band_bound_sql(idx, edges, True)} AS hi"))


@dataclass(frozen=True)
class ScalerStats:
    """Mean and scale per column; scale is the population standard deviation, or 1 when it is 0."""
    columns: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, m, s) for c, m, s in zip(self.columns, self.means, self.scales)]
        return spark.createDataFrame(rows, "feature string, mean double, scale double")

    @staticmethod
    def from_frame(df: DataFrame, order: Sequence[str] | None = None) -> "ScalerStats":
        rows = {r["feature"]: r for r in df.collect()}
        cols = tuple(order) if order else tuple(sorted(rows))
        return ScalerStats(cols, tuple(rows[c]["mean"] for c in cols), tuple(rows[c]["scale"] for c in cols))


def fit_scaler(df: DataFrame, cols: Sequence[str] = C.NUMERIC_FEATURES) -> ScalerStats:
    """Population mean and standard deviation of each column's non-null values, in one aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.expr(f"avg(CAST({X.ident(c)} AS DOUBLE)) AS m_{c}"), F.expr(f"stddev_pop(CAST({X.ident(c)} AS DOUBLE)) AS s_{c}")]
    row = df.agg(*aggs).collect()[0]
    means, scales = [], []
    for c in cols:
        sd = row[f"s_{c}"]
        means.append(row[f"m_{c}"])
        scales.append(1.0 if sd is None or sd == 0 else float(sd))
    return ScalerStats(tuple(cols), tuple(means), tuple(scales))


def apply_scaler(df: DataFrame, stats: ScalerStats) -> DataFrame:
    """Replace each fitted column by (value - mean) / scale; null stays null."""
    scaled = {c: F.expr(f"(CAST({X.ident(c)} AS DOUBLE) - {X.dlit(m)}) / {X.dlit(s)} AS {X.ident(c)}")
              for c, m, s in zip(stats.columns, stats.means, stats.scales)}
    return df.select(*[scaled.get(c, c) for c in df.columns])


def candidate_columns(df: DataFrame, candidates: Sequence[str] = C.CANDIDATES) -> list[tuple[int, str]]:
    """(position, feature) for each candidate present in df; absent ones keep others' positions."""
    return [(i + 1, f) for i, f in enumerate(candidates) if f in df.columns]


def candidates_long(df: DataFrame, candidates: Sequence[str] = C.CANDIDATES,
                    key: str = C.KEY, label: str = C.LABEL) -> DataFrame:
    """(id, feature, position, value, label): one row per account and candidate, null kept."""
    present = candidate_columns(df, candidates)
    entries = ", ".join(f"named_struct('feature', {X.slit(f)}, 'position', {p}, 'value', CAST({X.ident(f)} AS DOUBLE))"
                        for p, f in present)
    return df.select(key, F.expr(f"inline(array({entries}))"), label)
