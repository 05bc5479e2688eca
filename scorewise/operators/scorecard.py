"""Scorecards from saved logistic models, credit scores, approval and watch-list decisions.

A saved model is a small (model, term, coef) table. Scoring reads it once on the driver (it is a
fitted model, a few dozen numbers per model) and compiles each model into one linear ``Column``
expression over WOE when-chains, so scoring every account is a single narrow projection with no
join and no shuffle. The coefficient table is read through a size check (``MAX_TERMS`` rows).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import clip, dlit, sigmoid, slit
from .woe import WoeModel

MAX_TERMS = 10000
SCORE_SUMMARY_DDL = "model string, score_mean double, score_median double, score_std double, score_min double, score_max double"
SCORE_HISTOGRAM_DDL = ("model string, label int, bin int, lo double, hi double, n bigint, density double, "
                       "median double")
WOE_SUFFIX = "_WOE"


def score_factor(pdo: float = C.PDO) -> float:
    return pdo / math.log(2.0)


def score_offset(base_score: float = C.BASE_SCORE, pdo: float = C.PDO, base_odds: float = C.BASE_ODDS) -> float:
    return base_score - score_factor(pdo) * math.log(base_odds)


def make_scorecard(coefficients: DataFrame, base_score: float = C.BASE_SCORE, pdo: float = C.PDO,
                   base_odds: float = C.BASE_ODDS) -> DataFrame:
    """(model, feature, coef, weight, factor, offset, intercept): weight = -factor * coef."""
    factor, offset = score_factor(pdo), score_offset(base_score, pdo, base_odds)
    intercepts = (coefficients.where(F.col("term") == "intercept")
                  .groupBy("model").agg(F.first("coef").alias("intercept")))
    terms = coefficients.where(F.col("term") != "intercept")
    return (terms.join(intercepts, "model", "left")
            .select("model", F.col("term").alias("feature"), "coef", (F.lit(-factor) * F.col("coef")).alias("weight"),
                    F.lit(factor).alias("factor"), F.lit(offset).alias("offset"), "intercept"))


def top_scorecard_weights(scorecard: DataFrame, k: int = 5) -> DataFrame:
    """(model, feature, weight, rank): the k largest |weight| per model, ties to the lower name.
    A window per model over its terms (a few dozen rows)."""
    w = Window.partitionBy("model").orderBy(F.abs("weight").desc(), F.col("feature").asc())
    return (scorecard.select("model", "feature", "weight", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k))


def coefficient_ranking(coefficients: DataFrame) -> DataFrame:
    """(model, feature, coef, abs_coef, effect, rank) per non-intercept term."""
    w = Window.partitionBy("model").orderBy(F.abs("coef").desc(), F.col("term").asc())
    return (coefficients.where(F.col("term") != "intercept")
            .select("model", F.col("term").alias("feature"), "coef", F.abs("coef").alias("abs_coef"),
                    F.when(F.col("coef") > 0, F.lit("raises risk")).otherwise(F.lit("lowers risk")).alias("effect"),
                    F.row_number().over(w).alias("rank")))


def load_models(coefficients: DataFrame) -> dict[str, dict]:
    """model -> {'intercept': b, 'terms': [(term, coef), ...]}, terms in name order. Checked small."""
    rows = coefficients.limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"coefficient table has more than {MAX_TERMS} rows; split it by model")
    models: dict[str, dict] = {}
    for r in rows:
        m = models.setdefault(r["model"], {"intercept": 0.0, "terms": []})
        if r["term"] == "intercept":
            m["intercept"] = float(r["coef"])
        else:
            m["terms"].append((r["term"], float(r["coef"])))
    for m in models.values():
        m["terms"].sort()
    return models


def log_odds_sql(model: dict, woe: Callable[[str], str]) -> str:
    """intercept + sum of coef * WOE, the terms added in name order; ``woe`` gives the SQL of a
    feature's WOE. A term that is not a WOE feature of the account contributes 0."""
    parts = [dlit(model["intercept"])]
    for term, coef in model["terms"]:
        if term.endswith(WOE_SUFFIX):
            parts.append(f"{dlit(coef)} * ({woe(term[: -len(WOE_SUFFIX)])})")
    return " + ".join(parts)


def log_odds_expr(model: dict, woe: WoeModel) -> Column:
    return F.expr(log_odds_sql(model, woe.woe_sql))


def score_with_coefficients(accounts: DataFrame, coefficients: DataFrame, woe: WoeModel,
                            keep: Sequence[str] = (C.KEY,)) -> DataFrame:
    """(keep..., model, z, prob, pred): one row per account and saved model."""
    models = load_models(coefficients)
    if not models:
        return accounts.select(*keep, F.lit(None).cast("string").alias("model"), F.lit(None).cast("double").alias("z"),
                               F.lit(None).cast("double").alias("prob"), F.lit(None).cast("int").alias("pred")).limit(0)
    # The models share their WOE columns, which are computed once and apart from the sums.
    features = sorted({term[: -len(WOE_SUFFIX)] for m in models.values() for term, _ in m["terms"] if term.endswith(WOE_SUFFIX)})
    names = {f: f"`_woe_{i}`" for i, f in enumerate(features)}
    per_model = ", ".join(f"named_struct('model', {slit(name)}, 'z', {log_odds_sql(m, names.__getitem__)})"
                          for name, m in sorted(models.items()))
    rows = accounts.select(*keep, *[F.expr(f"{woe.woe_sql(f)} AS {n}") for f, n in names.items()])
    out = rows.select(*keep, F.expr(f"inline(array({per_model}))"))
    prob = sigmoid(F.col("z"))
    return out.withColumn("prob", prob).withColumn("pred", (F.col("prob") > 0.5).cast("int"))


def credit_score_expr(z: Column, pdo: float = C.PDO, base_score: float = C.BASE_SCORE,
                      base_odds: float = C.BASE_ODDS) -> Column:
    """offset - factor * z, clipped to [300, 900], not rounded. Higher is safer."""
    return clip(F.lit(score_offset(base_score, pdo, base_odds)) - F.lit(score_factor(pdo)) * z, C.SCORE_MIN, C.SCORE_MAX)


def credit_scores(accounts: DataFrame, coefficients: DataFrame, woe: WoeModel,
                  keep: Sequence[str] = (C.KEY,)) -> DataFrame:
    """(keep..., model, score)."""
    scored = score_with_coefficients(accounts, coefficients, woe, keep)
    return scored.select(*keep, "model", credit_score_expr(F.col("z")).alias("score"))


def approval(score: Column, cutoff: float = C.APPROVAL_CUTOFF) -> Column:
    return score >= F.lit(cutoff)


def decline_reasons(accounts: DataFrame, coefficients: DataFrame, woe: WoeModel, cutoff: float = C.APPROVAL_CUTOFF, most: int = 3) -> DataFrame:
    """(id, model, rank, feature, points): for each declined account the ``most`` terms that cost it the most points, worst first, ties by name.

    Points are the term's scorecard weight times the account's WOE. Terms are ranked inside the row, so nothing is shuffled."""
    models = load_models(coefficients)
    if not models:
        return accounts.select("id", *[F.lit(None).cast(t).alias(n) for n, t in (("model", "string"), ("rank", "int"), ("feature", "string"), ("points", "double"))]).limit(0)
    structs = []
    for name, model in sorted(models.items()):
        points = ", ".join(f"named_struct('points', {dlit(-score_factor() * coef)} * ({woe.woe_sql(term[:-len(WOE_SUFFIX)])}), 'feature', {slit(term)})"
                           for term, coef in model["terms"] if term.endswith(WOE_SUFFIX))
        structs.append(f"named_struct('model', {slit(name)}, 'z', {log_odds_sql(model, woe.woe_sql)}, 'terms', array({points}))")
    declined = accounts.select("id", F.expr(f"inline(array({', '.join(structs)}))")).where(~approval(credit_score_expr(F.col("z")), cutoff))
    worst = declined.select("id", "model", F.posexplode(F.expr(f"slice(array_sort(filter(terms, t -> t.points < 0)), 1, {int(most)})")).alias("at", "term"))
    return worst.select("id", "model", (F.col("at") + 1).alias("rank"), "term.feature", "term.points")


def score_band_report(scores: DataFrame, width: int = 50, cutoff: float = C.APPROVAL_CUTOFF) -> DataFrame:
    """(model, band_low, n_accounts, bad_rate, approval_share) per non-empty score band; the last band also holds the highest score."""
    last = int(C.SCORE_MAX) - width
    low = F.least(F.floor((F.col("score") - C.SCORE_MIN) / width) * width + int(C.SCORE_MIN), F.lit(last)).cast("int")
    return scores.groupBy("model", low.alias("band_low")).agg(
        F.count(F.lit(1)).alias("n_accounts"), F.avg((F.col(C.LABEL) == 1).cast("int")).alias("bad_rate"),
        F.avg(approval(F.col("score"), cutoff).cast("int")).alias("approval_share"))


def approval_fairness(scores: DataFrame, cutoff: float = C.APPROVAL_CUTOFF) -> DataFrame:
    """(model, feature, level, n, mean_score, approval_share, approval_ratio, good_declined_share) for scored accounts with recoded categories.

    The ratio compares a level's approval share with the highest among the levels of its feature; null levels are left out."""
    levels = ", ".join(f"named_struct('feature', {slit(c)}, 'level', `{c}`)" for c in C.CATEGORY_CODEBOOKS)
    approved, good = approval(F.col("score"), cutoff), F.col(C.LABEL) == 0
    shares = (scores.select("model", "score", C.LABEL, F.expr(f"inline(array({levels}))")).where("level IS NOT NULL").groupBy("model", "feature", "level")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg(approved.cast("int")).alias("approval_share"),
                   F.avg(F.when(good, (~approved).cast("int"))).alias("good_declined_share")))
    highest = F.max("approval_share").over(Window.partitionBy("model", "feature"))
    return shares.withColumn("approval_ratio", F.try_divide("approval_share", highest)).select(
        "model", "feature", "level", "n", "mean_score", "approval_share", "approval_ratio", "good_declined_share")


def watch_flag(utilization: Column, repay: Column, util_above: float = C.WATCH_UTILIZATION,
               repay_below: float = C.WATCH_REPAY) -> Column:
    """Heavy use of the line with little repayment; false when either is null."""
    return F.coalesce((utilization > F.lit(util_above)) & (repay < F.lit(repay_below)), F.lit(False))


def watchlist(features: DataFrame, util_above: float = C.WATCH_UTILIZATION, repay_below: float = C.WATCH_REPAY) -> DataFrame:
    return (features.where(watch_flag(F.col("utilization"), F.col("repay_ratio"), util_above, repay_below))
            .select("id", "limit_bal", "utilization", "repay_ratio", "label"))


def score_summary(scores: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """(groups..., score_mean, score_median, score_std, score_min, score_max); the median is exact."""
    from .ordered import exact_medians

    groups = list(groups)
    stats = scores.groupBy(*groups).agg(F.avg("score").alias("score_mean"), F.stddev_samp("score").alias("score_std"),
                                        F.min("score").alias("score_min"), F.max("score").alias("score_max"))
    med = exact_medians(scores, groups, "score").withColumnRenamed("median", "score_median")
    # med has one row per group (a handful of models): broadcast is bounded.
    return (stats.join(F.broadcast(med), groups, "left")
            .select(*groups, "score_mean", "score_median", "score_std", "score_min", "score_max"))


def score_by_class(scores: DataFrame, groups: Sequence[str] = ("model",), label: str = C.LABEL) -> DataFrame:
    """(groups..., mean_good, mean_bad, gap = mean_good - mean_bad)."""
    agg = scores.groupBy(*groups).agg(F.avg(F.when(F.col(label) == 0, F.col("score"))).alias("mean_good"),
                                      F.avg(F.when(F.col(label) == 1, F.col("score"))).alias("mean_bad"))
    return agg.withColumn("gap", F.col("mean_good") - F.col("mean_bad"))


def score_histogram(scores: DataFrame, groups: Sequence[str] = ("model",), label: str = C.LABEL,
                    bins: int = C.HIST_BINS) -> DataFrame:
    """(groups..., label, bin, lo, hi, n, density, median): per-class histograms of the score with
    the overall median of each group on every row."""
    from .ordered import exact_medians
    from .profile import histogram

    groups = list(groups)
    hist = histogram(scores, [*groups, label], "score", bins)
    med = exact_medians(scores, groups, "score")
    return hist.join(F.broadcast(med), groups, "left")
