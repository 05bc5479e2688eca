"""Evaluation of scored rows: ROC curve, exact and approximate AUC, KS, confusion matrix,
classification report, model comparison and threshold sweeps.

Every operator takes a frame with a label column (0/1) and a probability column, grouped by any
columns (a model name, or a model and a permutation repeat). Scores are first aggregated to
distinct (group, prob) rows with bad and good counts, so tied scores form one point; the running
counts over descending probability come from the bucketed helper in ``ordered`` rather than a
window over a whole model. AUC and KS are computed in exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..session import written
from .ordered import DEFAULT_BUCKETS, ordered_parts, running_totals

EXACT = "decimal(38,0)"


def current_scores(scores: DataFrame) -> DataFrame:
    """One current row per (id, model): the non-null score with the latest scored_at. Rows equal in
    (id, model, scored_at) are copies, so the latest row is unique. Merging the output again, with or
    without the input, gives the same rows."""
    latest = F.max(F.struct("scored_at", "prob", "label")).alias("_cur")
    return (scores.where(F.col("prob").isNotNull()).groupBy("id", "model").agg(latest)
            .select("id", "model", "_cur.prob", "_cur.label", "_cur.scored_at"))


def score_counts(scored: DataFrame, groups: Sequence[str], prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., prob, bad, good) over non-null probabilities."""
    return (scored.where(F.col(prob).isNotNull())
            .groupBy(*groups, F.col(prob).alias("prob"))
            .agg(F.count_if(F.col(label) == 1).alias("bad"), F.count_if(F.col(label) == 0).alias("good")))


def class_sizes(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    return counts.groupBy(*groups).agg(F.sum("bad").alias("B"), F.sum("good").alias("G"))


def cumulative_counts(scored: DataFrame, groups: Sequence[str], prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., prob, bad, good, cum_bad, cum_good, B, G): cum_* count rows with score >= prob."""
    groups = list(groups)
    counts = score_counts(scored, groups, prob, label)
    cum = running_totals(counts, groups, "prob", ["bad", "good"], descending=True)
    # One row per group. No broadcast hint: adaptive execution broadcasts it once its measured size
    # is small, and keeps a shuffle join otherwise.
    return cum.join(class_sizes(counts, groups), groups, "inner")


def roc_curve(scored: DataFrame, groups: Sequence[str] = ("model",), prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., threshold, fpr, tpr) per distinct score plus the origin (null threshold);
    a group lacking either label has no rows."""
    groups = list(groups)
    cum = cumulative_counts(scored, groups, prob, label).where((F.col("B") > 0) & (F.col("G") > 0))
    points = cum.select(*groups, F.col("prob").alias("threshold"),
                        (F.col("cum_good") / F.col("G")).alias("fpr"), (F.col("cum_bad") / F.col("B")).alias("tpr"))
    origin = (cum.select(*groups).distinct()
              .select(*groups, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                      F.lit(0.0).alias("tpr")))
    return points.unionByName(origin)


def thinned_roc_curve(scored: DataFrame, groups: Sequence[str] = ("model",), prob: str = "prob", label: str = C.LABEL,
                      parts: int = DEFAULT_BUCKETS) -> DataFrame:
    """The points of ``roc_curve`` where the curve changes direction, with its first and last point; the curve and its area stay the same.

    A point is on the straight line between its neighbours when the rows at its own score and those at the next lower score have the same
    ratio of bad to good, compared as integers. A model is never ordered by one task: its scores are cut into parts, and one small row per
    part carries the counts, and the first score, over to the part before."""
    groups = list(groups)
    points = written(ordered_parts(score_counts(scored, groups, prob, label), groups, "prob", parts), "roc-points")
    by_part = Window.partitionBy(*groups).orderBy(F.desc("part"))
    earlier, whole = by_part.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*groups)
    totals = (points.groupBy(*groups, "part").agg(F.sum("bad").alias("b"), F.sum("good").alias("g"), F.max_by(F.struct("bad", "good"), "prob").alias("first"))
              .select(*groups, "part", F.lead("first").over(by_part).alias("after"), F.sum("b").over(whole).alias("B"), F.sum("g").over(whole).alias("G"),
                      *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "bg"])
              .where((F.col("B") > 0) & (F.col("G") > 0)))
    within = Window.partitionBy(*groups, "part").orderBy(F.desc("prob"))
    following = F.coalesce(F.lead(F.struct("bad", "good")).over(within), F.col("after"))
    curve = (points.join(totals, [*groups, "part"]).withColumn("next", following)
             .withColumn("fpr", (F.sum("good").over(within) + F.col("g_before")) / F.col("G"))
             .withColumn("tpr", (F.sum("bad").over(within) + F.col("b_before")) / F.col("B")))
    turns = F.col("bad").cast(EXACT) * F.col("next.good") != F.col("good").cast(EXACT) * F.col("next.bad")
    kept = curve.where(F.col("next").isNull() | turns).select(*groups, F.col("prob").alias("threshold"), "fpr", "tpr")
    origin = totals.select(*groups).distinct().select(*groups, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return kept.unionByName(origin)


def roc_auc(scored: DataFrame, groups: Sequence[str] = ("model",), prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., n, n_bad, auc): share of (bad, good) pairs with the bad row scored higher, a tie
    counting one half; null when a label is missing. Summed as exact integers."""
    groups = list(groups)
    cum = cumulative_counts(scored, groups, prob, label)
    # good rows at this score times bad rows scored strictly higher, plus half the tied pairs (x2).
    twice_pairs = (F.col("good").cast(EXACT) * (F.lit(2) * (F.col("cum_bad") - F.col("bad")) + F.col("bad")).cast(EXACT))
    agg = cum.groupBy(*groups).agg(F.sum(twice_pairs).alias("_w"), F.first("B").alias("B"), F.first("G").alias("G"))
    denom = F.lit(2).cast(EXACT) * F.col("B").cast(EXACT) * F.col("G").cast(EXACT)
    auc = F.when((F.col("B") > 0) & (F.col("G") > 0), F.col("_w").cast("double") / denom.cast("double"))
    return agg.select(*groups, (F.col("B") + F.col("G")).cast("bigint").alias("n"), F.col("B").cast("bigint").alias("n_bad"),
                      auc.alias("auc"))


def _ks_candidates(cum: DataFrame) -> DataFrame:
    gap_exact = (F.col("cum_bad").cast(EXACT) * F.col("G").cast(EXACT) - F.col("cum_good").cast(EXACT) * F.col("B").cast(EXACT))
    return cum.withColumn("_gap", gap_exact)


def ks_statistic(scored: DataFrame, groups: Sequence[str] = ("model",), prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., ks, ks_threshold): the largest tpr - fpr over the curve points, the origin
    included; equal gaps go to the highest threshold, the origin ranking above all. Gaps are compared
    exactly as cum_bad * G - cum_good * B. Null for a group lacking a label."""
    groups = list(groups)
    cum = _ks_candidates(cumulative_counts(scored, groups, prob, label))
    # The origin has gap 0 and ranks above every threshold, so it wins unless some gap is positive.
    best = cum.groupBy(*groups).agg(F.max(F.struct("_gap", "prob")).alias("_best"), F.first("B").alias("B"),
                                    F.first("G").alias("G"))
    positive = F.col("_best._gap") > 0
    both = (F.col("B") > 0) & (F.col("G") > 0)
    return best.select(
        *groups,
        F.when(both, F.when(positive, F.col("_best._gap").cast("double") / (F.col("B").cast("double") * F.col("G").cast("double")))
               .otherwise(F.lit(0.0))).alias("ks"),
        F.when(both & positive, F.col("_best.prob")).cast("double").alias("ks_threshold"))


def ks_curve(scored: DataFrame, groups: Sequence[str] = ("model",), prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., threshold, tpr, fpr, gap, is_max) per ROC point, the KS point marked."""
    groups = list(groups)
    curve = roc_curve(scored, groups, prob, label)
    ks = ks_statistic(scored, groups, prob, label).select(*groups, "ks_threshold")
    joined = curve.join(ks, groups, "inner")
    is_max = F.col("threshold").eqNullSafe(F.col("ks_threshold"))
    return joined.select(*groups, "threshold", "tpr", "fpr", (F.col("tpr") - F.col("fpr")).alias("gap"),
                         is_max.alias("is_max"))


def gains_table(scored: DataFrame, groups: Sequence[str] = ("model",), bands: int = 10, prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., decile, n_accounts, n_bad, bad_rate, cum_capture, lift): decile 1 is the riskiest; equal scores share a decile."""
    groups = list(groups)
    n = F.col("B") + F.col("G")
    higher = F.col("cum_bad") - F.col("bad") + F.col("cum_good") - F.col("good")
    deciles = (cumulative_counts(scored, groups, prob, label)
               .withColumn("decile", (F.floor(F.try_divide((bands * higher).cast(EXACT), n.cast(EXACT))) + 1).cast("int"))
               .groupBy(*groups, "decile").agg(F.sum(F.col("bad") + F.col("good")).alias("n_accounts"), F.sum("bad").alias("n_bad"),
                                               F.first("B").alias("B"), F.first("G").alias("G")))
    # At most one row per decile and group.
    captured = F.sum("n_bad").over(Window.partitionBy(*groups).orderBy("decile"))
    rate = F.col("n_bad") / F.col("n_accounts")
    return deciles.select(*groups, "decile", "n_accounts", "n_bad", rate.alias("bad_rate"), (captured / F.greatest("B", F.lit(1))).alias("cum_capture"),
                          F.try_divide(rate, F.col("B") / n).alias("lift"))


def confusion_counts(scored: DataFrame, groups: Sequence[str] = ("model",), prob: str = "prob",
                     label: str = C.LABEL, cutoff: float = 0.5) -> DataFrame:
    """(groups..., tp, fn, fp, tn) with bad predicted when prob > cutoff; one aggregate."""
    pred = F.col(prob) > F.lit(cutoff)
    y = F.col(label) == 1
    return (scored.where(F.col(prob).isNotNull()).groupBy(*groups)
            .agg(F.count_if(y & pred).alias("tp"), F.count_if(y & ~pred).alias("fn"),
                 F.count_if(~y & pred).alias("fp"), F.count_if(~y & ~pred).alias("tn")))


def confusion_matrix(scored: DataFrame, groups: Sequence[str] = ("model",), prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., actual, predicted, n), all four cells even when empty."""
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
                      for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return confusion_counts(scored, groups, prob, label).select(*groups, F.inline(cells))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def accuracy_f1(scored: DataFrame, groups: Sequence[str] = ("model",), prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., accuracy, f1): accuracy (TP + TN) / n; bad-class F1 2TP / (2TP + FP + FN), 0 if undefined."""
    cc = confusion_counts(scored, groups, prob, label)
    n = F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn")
    return cc.select(*groups, _ratio(F.col("tp") + F.col("tn"), n).alias("accuracy"),
                     _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))


def classification_report(scored: DataFrame, groups: Sequence[str] = ("model",), prob: str = "prob",
                          label: str = C.LABEL) -> DataFrame:
    """(groups..., row_name, precision, recall, f1, support): rows '0', '1', 'accuracy', 'macro avg'
    and 'weighted avg'."""
    groups = list(groups)
    cc = confusion_counts(scored, groups, prob, label)
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    n = tp + fn + fp + tn

    def per_class(correct: Column, predicted: Column, actual: Column):
        p = _ratio(correct, predicted)
        r = _ratio(correct, actual)
        f = F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
        return p, r, f

    p1, r1, f1 = per_class(tp, tp + fp, tp + fn)
    p0, r0, f0 = per_class(tn, tn + fn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    w1, w0 = _ratio(s1, n), _ratio(s0, n)
    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", none, none, _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n),
    )
    return cc.select(*groups, F.inline(rows)).withColumn("support", F.col("support").cast("bigint"))


def compare_models(scored: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """(groups..., auc, ks, accuracy, f1), one row per model."""
    groups = list(groups)
    auc = roc_auc(scored, groups).select(*groups, "auc")
    ks = ks_statistic(scored, groups).select(*groups, "ks", "ks_threshold")
    af = accuracy_f1(scored, groups)
    return auc.join(ks, groups, "inner").join(af, groups, "inner")


def metrics_table(scored: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """(model, auc, ks, ks_threshold, accuracy, f1), unrounded: the metrics manifest rows."""
    return compare_models(scored, groups).select(*groups, "auc", "ks", "ks_threshold", "accuracy", "f1")


def best_model(auc: DataFrame, preferred: str = "logistic") -> DataFrame:
    """One row (best_model, best_auc, auc_gap): the highest auc, ties to ``preferred`` and then the
    lowest name; the gap is the highest minus the lowest non-null auc. The input has one row per
    model, so the global aggregate is tiny."""
    rated = auc.where(F.col("auc").isNotNull())
    key = F.struct(F.col("auc"), (F.col("model") == F.lit(preferred)).cast("int"), F.lit(0) - F.dense_rank().over(
        Window.orderBy(F.col("model"))))
    ranked = rated.withColumn("_key", key)
    return ranked.agg(F.max_by("model", "_key").alias("best_model"), F.max("auc").alias("best_auc"),
                      (F.max("auc") - F.min("auc")).alias("auc_gap"))


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = C.SWEEP_THRESHOLDS,
                    groups: Sequence[str] = ("model",), prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., threshold, reject_rate, approval_rate, capture_rate, false_reject_rate): rejecting
    at prob >= t, from one aggregate with a pair of counters per threshold."""
    from ..functions.columns import dlit, ident

    groups = list(groups)
    p, y = ident(prob), f"{ident(label)} = 1"
    aggs = [F.expr("count(1) AS _n"), F.expr(f"count_if({y}) AS _b")]
    for i, t in enumerate(thresholds):
        rej = f"{p} >= {dlit(t)}"
        aggs += [F.expr(f"count_if({rej}) AS _r{i}"), F.expr(f"count_if({rej} AND {y}) AS _rb{i}")]
    wide = scored.where(F.col(prob).isNotNull()).groupBy(*groups).agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        reject = f"CAST(_r{i} AS DOUBLE) / CAST(_n AS DOUBLE)"
        rows.append(f"named_struct('threshold', {dlit(t)}, 'reject_rate', {reject}, 'approval_rate', 1.0D - {reject}, "
                    f"'capture_rate', CASE WHEN _r{i} > 0 THEN CAST(_rb{i} AS DOUBLE) / CAST(greatest(_b, 1) AS DOUBLE) ELSE 0.0D END, "
                    f"'false_reject_rate', CASE WHEN _r{i} > 0 THEN CAST(_r{i} - _rb{i} AS DOUBLE) / CAST(_r{i} AS DOUBLE) ELSE 0.0D END)")
    return wide.select(*groups, F.expr(f"inline(array({', '.join(rows)}))"))


def recommended_band(sweep: DataFrame, groups: Sequence[str] = ("model",), n_thresholds: int = len(C.SWEEP_THRESHOLDS)) -> DataFrame:
    """Per group the sweep rows at zero-based positions m = len // 3 and 2m in rising threshold
    order; positional, not optimised. The sweep has 18 rows per model."""
    groups = list(groups)
    m = n_thresholds // 3
    w = Window.partitionBy(*groups).orderBy("threshold")
    pos = sweep.withColumn("_pos", F.row_number().over(w) - 1).where(F.col("_pos").isin(m, 2 * m))
    lo, hi = F.col("_pos") == m, F.col("_pos") == 2 * m
    return pos.groupBy(*groups).agg(
        F.max(F.when(lo, F.col("threshold"))).alias("low_threshold"),
        F.max(F.when(hi, F.col("threshold"))).alias("high_threshold"),
        F.max(F.when(lo, F.col("reject_rate"))).alias("low_reject_rate"),
        F.max(F.when(lo, F.col("capture_rate"))).alias("low_capture_rate"),
        F.max(F.when(hi, F.col("reject_rate"))).alias("high_reject_rate"),
        F.max(F.when(hi, F.col("capture_rate"))).alias("high_capture_rate"))


APPROX_AUC_BINS = 1 << 16


def approx_roc_auc(scored: DataFrame, groups: Sequence[str] = ("model",), max_error: float = 0.002,
                   prob: str = "prob", label: str = C.LABEL) -> DataFrame:
    """(groups..., n, n_bad, auc) with auc within ``max_error`` of the exact value.

    Scores are counted in 65,536 fixed-width bins of [0, 1]. Pairs in different bins are ordered
    exactly; pairs in the same bin count one half, which is exact when the bin holds a single
    distinct score and otherwise off by at most B_b * G_b / (2 B G). When the summed bound of a group
    exceeds max_error the group falls back to the exact computation."""
    groups = list(groups)
    p = F.col(prob)
    binned = (scored.where(p.isNotNull())
              .withColumn("_bin", F.least(F.floor(p * APPROX_AUC_BINS), F.lit(APPROX_AUC_BINS - 1)).cast("int"))
              .groupBy(*groups, "_bin")
              .agg(F.count_if(F.col(label) == 1).alias("bad"), F.count_if(F.col(label) == 0).alias("good"),
                   F.min(p).alias("_lo"), F.max(p).alias("_hi")))
    # At most 65,536 rows per group: bounded by the bin count, never by the data.
    w = Window.partitionBy(*groups).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = binned.withColumn("_above", F.coalesce(F.sum("bad").over(w), F.lit(0)))
    twice = F.col("good").cast(EXACT) * (2 * F.col("_above") + F.col("bad")).cast(EXACT)
    slack = F.when(F.col("_lo") < F.col("_hi"), F.col("good").cast(EXACT) * F.col("bad").cast(EXACT)).otherwise(F.lit(0).cast(EXACT))
    agg = above.groupBy(*groups).agg(F.sum(twice).alias("_w"), F.sum(slack).alias("_s"), F.sum("bad").alias("B"),
                                     F.sum("good").alias("G"))
    bg = F.col("B").cast("double") * F.col("G").cast("double")
    est = agg.select(*groups, (F.col("B") + F.col("G")).cast("bigint").alias("n"), F.col("B").cast("bigint").alias("n_bad"),
                     F.when(bg > 0, F.col("_w").cast("double") / (2 * bg)).alias("auc"),
                     F.when(bg > 0, F.col("_s").cast("double") / (2 * bg)).otherwise(F.lit(0.0)).alias("_bound"))
    loose = [tuple(r[g] for g in groups) for r in est.where(F.col("_bound") > max_error).select(*groups).collect()]
    good = est.where(F.col("_bound") <= max_error).drop("_bound")
    if not loose:
        return good
    cond = None
    for key in loose:
        c = None
        for g, v in zip(groups, key):
            e = F.col(g).eqNullSafe(F.lit(v))
            c = e if c is None else c & e
        cond = c if cond is None else cond | c
    return good.unionByName(roc_auc(scored.where(cond), groups, prob, label))
