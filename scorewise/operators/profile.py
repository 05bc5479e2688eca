"""Profiling aggregates: value counts, class balance, bad rates by category, month, status and band,
per-class histograms, correlations and summaries.

Each is one or two hash aggregates with map-side partial aggregation, so a hot key (a product
tier with a tenth of all rows, a status held by half of them) costs no more than any other key.
Where several columns are profiled the wide rows are laid out long first, so one scan and one
shuffle serve every column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from .ordered import exact_medians

FEATURE_SUMMARY_DDL = ("utilization_mean double, utilization_median double, repay_ratio_mean double, "
                       "repay_ratio_median double, max_delay_mode int, severe_share double")
CORRELATION_COLUMNS = ("limit_bal", "age", "utilization", "repay_ratio", "max_delay", "delay_count", "label")
HISTOGRAM_FEATURES = ("limit_bal", "age", "avg_paid", "utilization")


def _long(df: DataFrame, cols: Sequence[str], name: str, value: str, cast: str | None = None,
          keep: Sequence[str] = (C.LABEL,)) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias(name), (F.col(c).cast(cast) if cast else F.col(c)).alias(value))
                        for c in cols])
    return df.select(*keep, F.inline(entries))


def value_counts(accounts_recoded: DataFrame) -> DataFrame:
    """(field, value, n): accounts per latest status (as text) and per sex, education and marriage label."""
    fields = ("status_1", "sex", "education", "marriage")
    return (_long(accounts_recoded, fields, "field", "value", cast="string", keep=())
            .where(F.col("value").isNotNull())
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")))


def class_balance(accounts: DataFrame, label: str = C.LABEL) -> DataFrame:
    """(label, n, share) per label present; the two-row result is scaled by its own total."""
    counts = accounts.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(label, "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def split_summary(split_accounts: DataFrame, label: str = C.LABEL) -> DataFrame:
    """(split, n, bad_rate) per part."""
    return split_accounts.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                               F.avg(F.col(label).cast("double")).alias("bad_rate"))


def rate_by_category(accounts_recoded: DataFrame, cols: Sequence[str] = ("sex", "education", "marriage"),
                     label: str = C.LABEL) -> DataFrame:
    """(feature, level, n, bad_rate_pct) per non-null level."""
    return (_long(accounts_recoded, cols, "feature", "level")
            .where(F.col("level").isNotNull())
            .groupBy("feature", "level")
            .agg(F.count(F.lit(1)).alias("n"), (F.avg(F.col(label).cast("double")) * 100).alias("bad_rate_pct")))


def rate_by_status_month(accounts: DataFrame, states: Sequence[int] = C.PROFILE_STATUSES,
                         label: str = C.LABEL) -> DataFrame:
    """(month, status, n, bad_rate_pct) for the listed statuses, exactly as coded."""
    entries = F.array(*[F.struct(F.lit(k).alias("month"), F.col(f"status_{k}").alias("status")) for k in C.MONTHS])
    return (accounts.select(label, F.inline(entries))
            .where(F.col("status").isin(*states))
            .groupBy("month", "status")
            .agg(F.count(F.lit(1)).alias("n"), (F.avg(F.col(label).cast("double")) * 100).alias("bad_rate_pct")))


def status_roll_rates(accounts: DataFrame) -> DataFrame:
    """(from_month, from_status, to_status, n, share): moves between the repayment statuses of neighbouring months, the oldest step first.

    Accounts without one of the two statuses do not count in that step; codes outside the code book are kept."""
    steps = ", ".join(f"named_struct('from_month', {m}, 'from_status', status_{m}, 'to_status', status_{m - 1})" for m in reversed(C.MONTHS[1:]))
    moves = (accounts.select(F.expr(f"inline(array({steps}))")).where("from_status IS NOT NULL AND to_status IS NOT NULL")
             .groupBy("from_month", "from_status", "to_status").agg(F.count(F.lit(1)).alias("n")))
    # One row per pair of statuses is left, a few hundred in all.
    return moves.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_month", "from_status")))


def rate_by_band(banded: DataFrame, label: str = C.LABEL) -> DataFrame:
    """(band, lo, hi, n, bad_rate_pct) per band holding at least one account."""
    return (banded.where(F.col("band").isNotNull())
            .groupBy("band", "lo", "hi")
            .agg(F.count(F.lit(1)).alias("n"), (F.avg(F.col(label).cast("double")) * 100).alias("bad_rate_pct")))


def histogram(values: DataFrame, groups: Sequence[str], value: str = "value", bins: int = C.HIST_BINS) -> DataFrame:
    """(groups..., bin, lo, hi, n, density): ``bins`` equal-width bins over each group's own range of
    non-null values, widened by 0.5 each way when constant; bins are [lo, hi), the last also holding
    the maximum; empty bins are kept; density = n / (group values * width).

    For groups that are few, such as features by class: their ranges are read first, one row per group,
    and compiled into the projection, so values are counted where they are read and never joined or
    shuffled. The bin index is arithmetic, corrected against the computed edges so it agrees with them exactly."""
    groups = list(groups)
    v = values.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_x"))
    rng = v.groupBy(*groups).agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"), F.count(F.lit(1)).alias("_m"))
    rng = (rng.withColumn("_lo", F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")))
              .withColumn("_hi", F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")))
              .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))))
    ranges = rng.where(" AND ".join(f"`{g}` IS NOT NULL" for g in groups)).collect()
    frame = v.sparkSession.createDataFrame(ranges, rng.schema)

    def edge(i: Column) -> Column:
        return F.col("_lo") + i.cast("double") * F.col("_w")

    own = F.lit(None).cast("struct<_lo: double, _w: double>")
    for row in ranges:
        here = reduce(and_, (F.col(g) == F.lit(row[g]) for g in groups))
        own = F.when(here, F.struct(F.lit(row["_lo"]).alias("_lo"), F.lit(row["_w"]).alias("_w"))).otherwise(own)
    j = v.withColumn("_own", own).where("_own IS NOT NULL").select(*groups, "_x", "_own._lo", "_own._w")
    raw = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int") + 1
    j = j.withColumn("_b0", F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    b = (F.when((F.col("_b0") > 1) & (F.col("_x") < edge(F.col("_b0") - 1)), F.col("_b0") - 1)
         .when((F.col("_b0") < F.lit(bins)) & (F.col("_x") >= edge(F.col("_b0"))), F.col("_b0") + 1)
         .otherwise(F.col("_b0")))
    counts = j.withColumn("bin", b).groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("n"))
    frame = frame.select(*groups, "_lo", "_w", "_m", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = frame.join(counts, [*groups, "bin"], "left")
    return out.select(*groups, "bin",
                      (F.col("_lo") + (F.col("bin") - 1).cast("double") * F.col("_w")).alias("lo"),
                      (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      (F.coalesce(F.col("n"), F.lit(0)) / (F.col("_m") * F.col("_w"))).alias("density"))


def class_histogram(accounts: DataFrame, features: Sequence[str] = HISTOGRAM_FEATURES, label: str = C.LABEL,
                    bins: int = C.HIST_BINS) -> DataFrame:
    """(feature, label, bin, lo, hi, n, density) per feature and class."""
    long_df = _long(accounts, features, "feature", "value", cast="double", keep=(label,))
    return histogram(long_df, ["feature", label], "value", bins)


def correlation_matrix(accounts: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """(x, y, n, r) for every ordered pair: Pearson r over rows where both are non-null; null when
    fewer than two such rows or either column is constant over them. One aggregate for all pairs,
    with numerically stable central moments."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    # Mask each pair's columns by the pair's presence once, then aggregate plain column references.
    masked = []
    for k, (a, b) in enumerate(pairs):
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        masked += [F.expr(f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) END AS _a{k}"),
                   F.expr(f"CASE WHEN {both} THEN CAST({b} AS DOUBLE) END AS _b{k}")]
    aggs = []
    for k in range(len(pairs)):
        aggs += [F.expr(f"count(_a{k}) AS n{k}"), F.expr(f"covar_samp(_a{k}, _b{k}) AS c{k}"),
                 F.expr(f"stddev_samp(_a{k}) AS sa{k}"), F.expr(f"stddev_samp(_b{k}) AS sb{k}")]
    accounts = accounts.select(*masked)
    wide = accounts.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        valid = f"n{k} >= 2 AND sa{k} > 0 AND sb{k} > 0"
        r = "1.0D" if a == b else f"least(1.0D, greatest(-1.0D, c{k} / (sa{k} * sb{k})))"
        r = f"CASE WHEN {valid} THEN {r} ELSE CAST(NULL AS DOUBLE) END"
        for x, y in ((a, b), (b, a)) if a != b else ((a, b),):
            rows.append(f"named_struct('x', '{x}', 'y', '{y}', 'n', CAST(n{k} AS BIGINT), 'r', {r})")
    return wide.select(F.expr(f"inline(array({', '.join(rows)}))"))


def feature_summary(features: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row: means and medians of utilization and repay_ratio, the most frequent max_delay (the
    smallest on ties) and the severe-delay share. Medians are exact by default (distributed order
    statistics); ``approx`` uses percentile_approx with rank error 1 / accuracy."""
    spark = features.sparkSession
    means = features.agg(F.avg("utilization").alias("utilization_mean"), F.avg("repay_ratio").alias("repay_ratio_mean"),
                         F.avg(F.col("severe_delay").cast("double")).alias("severe_share"))
    mode = (features.where(F.col("max_delay").isNotNull()).groupBy("max_delay").agg(F.count(F.lit(1)).alias("_c"))
            .agg(F.max_by("max_delay", F.struct(F.col("_c"), -F.col("max_delay"))).alias("max_delay_mode")))
    if approx:
        med = features.agg(F.percentile_approx("utilization", 0.5, accuracy).alias("utilization_median"),
                           F.percentile_approx("repay_ratio", 0.5, accuracy).alias("repay_ratio_median"))
    else:
        long_df = _long(features, ("utilization", "repay_ratio"), "feature", "value", keep=())
        got = {r["feature"]: r["median"] for r in exact_medians(long_df, ["feature"], "value").collect()}
        med = spark.createDataFrame([(got.get("utilization"), got.get("repay_ratio"))],
                                    "utilization_median double, repay_ratio_median double")
    # Three single-row frames: each is one row by construction, so the joins pair single rows.
    one = means.withColumn("_k", F.lit(1))
    return (one.join(mode.withColumn("_k", F.lit(1)), "_k").join(med.withColumn("_k", F.lit(1)), "_k")
            .select("utilization_mean", "utilization_median", "repay_ratio_mean", "repay_ratio_median",
                    F.col("max_delay_mode").cast("int"), "severe_share"))
