"""Exact-size seeded draws: stratified train/test splits and fixed-size samples.

Every account gets a uniform 63-bit hash of (seed, key). Taking the k smallest hashes of a stratum
is a uniform draw of exactly k accounts, and depends only on the seed and the keys, never on
partitioning or row order. The k-th smallest hash is found without a global sort: the top hash bits
form equal-sized buckets, their counts (a few thousand numbers) locate the bucket holding the k-th
hash, and only that one bucket is ranked. The draw is then a plain filter on the hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import uniform_hash

BUCKET_BITS = 12
MAX_STRATA = 64


@dataclass(frozen=True)
class Threshold:
    """Select rows whose (hash, key) is at most (h, key); ``take_all`` / ``take_none`` shortcut."""
    h: int | None
    key: int | None
    take_all: bool = False
    take_none: bool = False


def _hash_cols(df: DataFrame, key: str, seed: int) -> DataFrame:
    h = uniform_hash(seed, key)
    return df.withColumn("_hs_h", h).withColumn("_hs_b", F.shiftrightunsigned(F.col("_hs_h"), 63 - BUCKET_BITS))


def stratum_counts(df: DataFrame, strata: str | None, key: str, seed: int) -> dict:
    """Counts per (stratum, hash bucket); at most MAX_STRATA * 2**BUCKET_BITS numbers."""
    hashed = _hash_cols(df, key, seed)
    s = F.col(strata) if strata else F.lit(0)
    rows = (hashed.groupBy(s.alias("_hs_s"), "_hs_b").agg(F.count(F.lit(1)).alias("n"))
            .limit(MAX_STRATA * (1 << BUCKET_BITS) + 1).collect())
    if len(rows) > MAX_STRATA * (1 << BUCKET_BITS):
        raise ValueError(f"hash draws support at most {MAX_STRATA} strata")
    out: dict = {}
    for r in rows:
        out.setdefault(r["_hs_s"], {})[int(r["_hs_b"])] = int(r["n"])
    return out


def thresholds(df: DataFrame, strata: str | None, key: str, seed: int,
               counts: dict, quotas: dict) -> dict:
    """For each stratum, the (hash, key) of its quota-th smallest row."""
    result: dict = {}
    boundary: dict = {}
    for s, by_bucket in counts.items():
        total = sum(by_bucket.values())
        k = quotas.get(s, 0)
        if k <= 0:
            result[s] = Threshold(None, None, take_none=True)
            continue
        if k >= total:
            result[s] = Threshold(None, None, take_all=True)
            continue
        seen = 0
        for b in sorted(by_bucket):
            if seen + by_bucket[b] >= k:
                boundary[s] = (b, k - seen)
                break
            seen += by_bucket[b]
    if boundary:
        hashed = _hash_cols(df, key, seed)
        s_col = F.col(strata) if strata else F.lit(0)
        cond = None
        for s, (b, _) in boundary.items():
            c = (s_col == F.lit(s)) & (F.col("_hs_b") == F.lit(b))
            cond = c if cond is None else cond | c
        rank_w = Window.partitionBy("_hs_s").orderBy("_hs_h", key)
        ranked = (hashed.where(cond).select(s_col.alias("_hs_s"), "_hs_h", F.col(key))
                  .withColumn("_hs_rn", F.row_number().over(rank_w)))
        want = None
        for s, (_, r) in boundary.items():
            c = (F.col("_hs_s") == F.lit(s)) & (F.col("_hs_rn") == F.lit(r))
            want = c if want is None else want | c
        for row in ranked.where(want).collect():
            result[row["_hs_s"]] = Threshold(int(row["_hs_h"]), int(row[key]))
    return result


def selection(strata: str | None, key: str, seed: int, picks: dict) -> Column:
    """Boolean column: the row is among its stratum's drawn rows."""
    h = uniform_hash(seed, key)
    s_col = F.col(strata) if strata else F.lit(0)
    expr = None
    for s, t in picks.items():
        if t.take_none:
            chosen = F.lit(False)
        elif t.take_all:
            chosen = F.lit(True)
        else:
            chosen = (h < F.lit(t.h)) | ((h == F.lit(t.h)) & (F.col(key) <= F.lit(t.key)))
        expr = F.when(s_col == F.lit(s), chosen) if expr is None else expr.when(s_col == F.lit(s), chosen)
    return F.lit(False) if expr is None else expr.otherwise(F.lit(False))


def test_quotas(class_sizes: dict, test_share: float) -> dict:
    """Exact test counts per class: n_test = ceil(share * n); floor shares first, then the leftover
    places by largest remainder, ties to the lower label."""
    n = sum(class_sizes.values())
    if n == 0:
        return {}
    share = Fraction(str(test_share))
    n_test = math.ceil(share * n)
    base = {c: (n_test * nc) // n for c, nc in class_sizes.items()}
    rem = {c: (n_test * nc) % n for c, nc in class_sizes.items()}
    left = n_test - sum(base.values())
    for c in sorted(class_sizes, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(accounts: DataFrame, *, test_share: float = C.TEST_SHARE, seed: int = C.SEED,
                     key: str = C.KEY, label: str = C.LABEL) -> DataFrame:
    """Add ``split`` ('train' or 'test') to distinct accounts with exact per-class test counts."""
    counts = stratum_counts(accounts, label, key, seed)
    sizes = {s: sum(b.values()) for s, b in counts.items()}
    quotas = test_quotas(sizes, test_share)
    picks = thresholds(accounts, label, key, seed, counts, quotas)
    is_test = selection(label, key, seed, picks)
    return accounts.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(accounts: DataFrame, folds: int, *, seed: int = C.SEED, key: str = C.KEY, label: str = C.LABEL) -> DataFrame:
    """Add ``fold`` (1 to ``folds``) to distinct accounts; per label the fold sizes differ by at most one.

    Accounts are numbered in the order of their hashes, bucket by bucket, and dealt out in turn."""
    hashed = _hash_cols(accounts, key, seed)
    earlier = Window.partitionBy(label).orderBy("_hs_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hashed.groupBy(label, "_hs_b").agg(F.count(F.lit(1)).alias("_hs_n")).select(
        label, "_hs_b", F.coalesce(F.sum("_hs_n").over(earlier), F.lit(0)).alias("_hs_o"))
    place = F.row_number().over(Window.partitionBy(label, "_hs_b").orderBy("_hs_h", key)) - 1
    return hashed.join(offsets, [label, "_hs_b"]).withColumn("fold", ((F.col("_hs_o") + place) % folds + 1).cast("int")).select(*accounts.columns, "fold")


def sample_n(df: DataFrame, n: int, *, seed: int = C.SEED, key: str = C.KEY) -> DataFrame:
    """Exactly min(n, rows) rows of distinct keys, uniformly without replacement."""
    counts = stratum_counts(df, None, key, seed)
    picks = thresholds(df, None, key, seed, counts, {0: n})
    return df.where(selection(None, key, seed, picks))
