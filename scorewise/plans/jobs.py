"""Ready-to-run jobs: each takes a session and the folder holding the tables and returns the
result as a DataFrame. Jobs that belong to the study pipeline run (or resume) its stages and read
their results back from the run folder."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import features as FT
from ..operators import metrics as M
from ..operators import models as ML
from ..operators import profile as PR
from ..operators import sampling as SA
from ..operators import scorecard as SC
from ..operators import stability as PS
from ..operators import woe as W
from ..operators.calibration import calibrated_probabilities
from ..session import path_key, work_dir, written
from ..sources import csv_tables as CSV
from ..sources import sheet as SH
from ..sources import stages as ST
from ..sources.tables import distinct_accounts, read_accounts, read_coefficients, read_scores, read_table
from ..sources.versions import finish_version, next_version
from .batch import admit_batch
from .study import GBDT, Study, StudyConfig

log = logging.getLogger(__name__)

ACCOUNT_NAMES = [n for n, _ in C.ACCOUNT_COLUMNS]


def run_folder() -> str:
    """A fresh folder name per call: a job writes its outputs where no earlier run wrote."""
    return uuid.uuid4().hex[:12]


def published(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where the jobs over the tables of a folder publish a manifest or model; readers take its latest finished version."""
    return work_dir(spark, "published", path_key(base_dir), name)


# -- shared inputs ------------------------------------------------------------------------------
def accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accounts of card_accounts (a repeated id is an exact copy)."""
    return distinct_accounts(read_accounts(spark, base_dir))


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accounts with the seven derived behaviour features."""
    return FT.derive_features(accounts(spark, base_dir))


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current score per (id, model) of account_scores."""
    return M.current_scores(read_scores(spark, base_dir))


def fitting(df: DataFrame, fit):
    """Run ``fit`` (several passes) over df cached, then release the cache: the returned jobs read
    their input once more rather than pinning it in executor memory."""
    df = df.persist()
    try:
        return fit(df)
    finally:
        df.unpersist()


def fitted_woe(spark: SparkSession, base_dir: str) -> tuple[DataFrame, W.BinEdges, DataFrame, W.WoeModel]:
    """Bins and WOE of every candidate fitted on all distinct accounts."""
    feats = features(spark, base_dir)
    edges, woe, model = fitting(feats.select(C.LABEL, *C.CANDIDATES), W.fit_woe)
    return feats, edges, woe, model


# -- features and encodings ---------------------------------------------------------------------
def derive_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features(spark, base_dir).select("id", *[n for n, _ in C.DERIVED_COLUMNS])


def recode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.recode_categories(accounts(spark, base_dir)).select("id", "sex", "education", "marriage")


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.one_hot_encode(FT.recode_categories(accounts(spark, base_dir))).select("id", *C.DUMMY_COLS)


def one_hot_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    encoded = FT.one_hot_encode(FT.recode_categories(accounts(spark, base_dir)))
    return FT.one_hot_decode(encoded).select("id", "sex", "education", "marriage")


def delay_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.delay_bands(features(spark, base_dir)).select("id", "max_delay", "band", "lo", "hi")


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = features(spark, base_dir)
    stats = FT.fit_scaler(feats)
    return FT.apply_scaler(feats.select("id", *C.NUMERIC_FEATURES), stats)


def candidate_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.candidates_long(features(spark, base_dir)).select("id", "feature", "position", "value", "label")


def watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.watchlist(features(spark, base_dir))


# -- sources ------------------------------------------------------------------------------------
def load_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    sheet = read_table(spark, base_dir, "account_sheet")
    log.info("account_sheet: %s", SH.load_report(sheet).first().asDict())
    return SH.load_accounts(sheet)


def score_new_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decisions for the accounts of a new workbook export: checked, scored with the saved scorecards, approved or declined."""
    batch = admit_batch(read_table(spark, base_dir, "account_sheet"), work_dir(spark, "batches", path_key(base_dir)))
    return _decisions(FT.derive_features(batch), read_coefficients(spark, base_dir), fitted_woe(spark, base_dir)[3])


def backtest_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the saved scorecards rank accounts and predict default rates on a new labelled batch, beside the existing accounts."""
    feats, _, _, woe = fitted_woe(spark, base_dir)
    batch = admit_batch(read_table(spark, base_dir, "account_sheet"), work_dir(spark, "batches", path_key(base_dir))).where("label IS NOT NULL")
    both = feats.withColumn("part", F.lit("existing")).unionByName(FT.derive_features(batch).withColumn("part", F.lit("batch")))
    scored = SC.score_with_coefficients(both, read_coefficients(spark, base_dir), woe, keep=("id", "label", "part"))
    groups = ["model", "part"]
    rates = scored.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("bad_rate"), F.avg("prob").alias("mean_prob"))
    return (rates.join(M.roc_auc(scored, groups, "z").select(*groups, "auc"), groups)
            .join(M.ks_statistic(scored, groups, "z").select(*groups, "ks"), groups))


def csv_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the workbook export and the study's eight stage tables as headed CSV for other tools, and read them back; returns the export."""
    s, folder = _study(spark, base_dir, "select"), work_dir(spark, "csv", path_key(base_dir))
    labels = s.table("preprocess", "labels")
    for split in ("train", "test"):
        stages = {"encoded": s.encoded(split), "standardised": s.scaled(split), "woe": s.woe_features(split), "labels": labels.where(F.col("split") == split)}
        for name, rows in stages.items():
            CSV.exchange(rows, f"{folder}/{name}_{split}")
    return CSV.exchange(read_table(spark, base_dir, "account_sheet"), f"{folder}/account_sheet")


def validate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value outside the code book. The clean and the quarantined accounts are written apart, and counted with the repeated rows."""
    s = _study(spark, base_dir, "validate", validate=True)
    log.info("card_accounts: %s", s.report("validate"))
    return s.violations()


# -- splits and samples -------------------------------------------------------------------------
def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    acc = accounts(spark, base_dir).select("id", "label")
    return SA.stratified_split(acc).select("id", "label", "split")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.split_summary(stratified_split(spark, base_dir))


def sample_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return SA.sample_n(accounts(spark, base_dir), 5000).select(*ACCOUNT_NAMES)


def risk_scatter_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return SA.sample_n(features(spark, base_dir), 5000).select("id", "utilization", "repay_ratio", "label")


# -- profiling ----------------------------------------------------------------------------------
def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.value_counts(FT.recode_categories(accounts(spark, base_dir)))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.class_balance(accounts(spark, base_dir))


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return fitting(features(spark, base_dir), lambda f: spark.createDataFrame(PR.feature_summary(f).collect(),
                                                                              PR.FEATURE_SUMMARY_DDL))


def approx_feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.feature_summary(features(spark, base_dir), approx=True)


def bad_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.rate_by_category(FT.recode_categories(accounts(spark, base_dir)))


def bad_rate_by_status_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.rate_by_status_month(accounts(spark, base_dir))


def status_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How accounts move between repayment statuses from one month to the next."""
    return PR.status_roll_rates(accounts(spark, base_dir))


def population_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift between train and test accounts, in each model's scores and in each feature that the scorecards use."""
    parts = written(SA.stratified_split(features(spark, base_dir)), "split-accounts")
    train = parts.where("split = 'train'")
    bins = W.fit_edges(train, C.WOE_MODEL_FEATURES)
    woe = PS.binned_counts(parts, "woe", {f: f"{f}_WOE" for f in C.WOE_MODEL_FEATURES}, bins)
    scores = written(current(spark, base_dir).select("id", "model", "prob").join(parts.select("id", "split"), "id"), "split-scores")
    edges, _ = W.quantile_edges(scores.where("split = 'train'").select(F.col("model").alias("feature"), F.col("prob").alias("value")), lambda _: 10)
    counts = woe
    for model in [r.model for r in scores.select("model").distinct().collect()]:
        own = W.BinEdges({"prob": edges.get(model, [])}, {"prob": 0})
        counts = counts.unionByName(PS.binned_counts(scores.where(F.col("model") == model), "score", {"prob": model}, own))
    return PS.stability_index(counts)


def bad_rate_by_delay_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.rate_by_band(FT.delay_bands(features(spark, base_dir)))


def class_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.class_histogram(features(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.correlation_matrix(features(spark, base_dir))


def profile_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every profile table under the work folder; return (report, rows, path) per table."""
    feats = features(spark, base_dir).persist()
    recoded = FT.recode_categories(feats)
    out_dir = work_dir(spark, "profile", path_key(base_dir), run_folder())
    reports = {
        "class_balance": PR.class_balance(feats),
        "value_counts": PR.value_counts(recoded),
        "feature_summary": PR.feature_summary(feats),
        "bad_rate_by_category": PR.rate_by_category(recoded),
        "bad_rate_by_status_month": PR.rate_by_status_month(feats),
        "bad_rate_by_delay_band": PR.rate_by_band(FT.delay_bands(feats)),
        "class_histogram": PR.class_histogram(feats),
        "correlation_matrix": PR.correlation_matrix(feats),
        "risk_scatter_sample": SA.sample_n(feats, 5000).select("id", "utilization", "repay_ratio", "label"),
    }
    rows = []
    for name, df in reports.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    feats.unpersist()
    return spark.createDataFrame(rows, "report string, rows bigint, path string")


# -- binning, WOE and IV ------------------------------------------------------------------------
def bin_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.bin_count(features(spark, base_dir))


def quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = features(spark, base_dir)
    return W.quantile_bins(feats, fitting(feats.select(C.LABEL, *C.CANDIDATES), W.fit_edges))


def approx_quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = features(spark, base_dir)
    return W.quantile_bins(feats, W.fit_edges(feats, approx=True))


def woe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return fitted_woe(spark, base_dir)[2]


def information_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.information_value(fitted_woe(spark, base_dir)[2])


def feature_iv_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which features best predict default: every candidate's bins, IV and strength over all
    distinct accounts, strongest first."""
    iv = information_value(spark, base_dir)
    return iv.select("feature", "bins", "iv", W.strength(F.col("iv")).alias("strength")).orderBy(F.col("iv").desc())


def iv_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    _, edges, woe, _ = fitted_woe(spark, base_dir)
    return W.iv_ranking(W.information_value(woe), edges.positions)


def select_by_iv(spark: SparkSession, base_dir: str) -> DataFrame:
    _, edges, woe, _ = fitted_woe(spark, base_dir)
    return W.select_by_iv(W.information_value(woe), edges.positions)


def selection_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    _, edges, woe, _ = fitted_woe(spark, base_dir)
    manifest = ST.selection_manifest(W.information_value(woe), edges.positions)
    return ST.publish_manifest(manifest, published(spark, base_dir, "selection_manifest"), ST.SELECTION_MANIFEST_DDL)


def woe_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    feats, _, _, model = fitted_woe(spark, base_dir)
    return W.woe_transform(feats, model, C.WOE_MODEL_FEATURES)


# -- saved logistic models: scorecards and scores -----------------------------------------------
def make_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.make_scorecard(read_coefficients(spark, base_dir))


def top_scorecard_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.top_scorecard_weights(make_scorecard(spark, base_dir))


def coefficient_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.coefficient_ranking(read_coefficients(spark, base_dir))


def score_with_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    feats, _, _, model = fitted_woe(spark, base_dir)
    return SC.score_with_coefficients(feats, read_coefficients(spark, base_dir), model)


def credit_score(spark: SparkSession, base_dir: str) -> DataFrame:
    feats, _, _, model = fitted_woe(spark, base_dir)
    return SC.credit_scores(feats, read_coefficients(spark, base_dir), model)


def _scores_with(spark: SparkSession, base_dir: str, extra: tuple[str, ...]) -> DataFrame:
    feats, _, _, model = fitted_woe(spark, base_dir)
    scored = SC.score_with_coefficients(feats, read_coefficients(spark, base_dir), model, keep=("id", *extra))
    return scored.withColumn("score", SC.credit_score_expr(F.col("z")))


def approval_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores_with(spark, base_dir, ()).select("id", "model", "score", SC.approval(F.col("score")).alias("approved"))


def _decisions(feats: DataFrame, coefficients: DataFrame, woe: W.WoeModel) -> DataFrame:
    scored = SC.credit_scores(feats, coefficients, woe, keep=("id", "utilization", "repay_ratio"))
    return scored.select("id", "model", "score", SC.approval(F.col("score")).alias("approved"),
                         SC.watch_flag(F.col("utilization"), F.col("repay_ratio")).alias("watch"))


def account_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit score, approval and watch flag per account and saved logistic model."""
    feats, _, _, woe = fitted_woe(spark, base_dir)
    return _decisions(feats, read_coefficients(spark, base_dir), woe)


def decline_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to tell a declined applicant: the three features that cost the most points, per saved scorecard."""
    feats, _, _, woe = fitted_woe(spark, base_dir)
    return SC.decline_reasons(feats, read_coefficients(spark, base_dir), woe)


def score_band_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts, bad rate and approval share per band of 50 credit-score points."""
    return SC.score_band_report(_scores_with(spark, base_dir, ("label",)))


def approval_fairness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval shares, and declined good accounts, compared between groups of sex, education and marriage."""
    return SC.approval_fairness(FT.recode_categories(_scores_with(spark, base_dir, ("label", *C.CATEGORY_CODEBOOKS))))


def score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = _scores_with(spark, base_dir, ()).select("model", "score")
    return fitting(scores, lambda s: spark.createDataFrame(SC.score_summary(s).collect(), SC.SCORE_SUMMARY_DDL))


def score_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.score_by_class(_scores_with(spark, base_dir, ("label",)))


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = _scores_with(spark, base_dir, ("label",)).select("model", "label", "score")
    return fitting(scores, lambda s: spark.createDataFrame(SC.score_histogram(s).collect(), SC.SCORE_HISTOGRAM_DDL))


# -- score tables: evaluation -------------------------------------------------------------------
def current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the scoring runs into the current-scores table under the work folder and return it."""
    from ..operators.scores import upsert_current_scores

    table = work_dir(spark, "tables", "current_scores", path_key(base_dir))
    return upsert_current_scores(spark, read_scores(spark, base_dir), table)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.roc_curve(current(spark, base_dir))


def thinned_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ROC points where the curve changes direction: a chart of them is the chart of all points."""
    return M.thinned_roc_curve(current(spark, base_dir))


def gains_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad rate, capture and lift per score decile, riskiest first."""
    return M.gains_table(current(spark, base_dir))


def calibrate_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rates that belong to each model's scores, in the same order of accounts, so that a threshold is a risk."""
    return calibrated_probabilities(current(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.roc_auc(current(spark, base_dir))


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.approx_roc_auc(current(spark, base_dir))


def ks_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.ks_statistic(current(spark, base_dir))


def ks_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.ks_curve(current(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.confusion_matrix(current(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.classification_report(current(spark, base_dir))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.compare_models(current(spark, base_dir)).select("model", "auc", "ks", "accuracy", "f1")


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.best_model(M.roc_auc(current(spark, base_dir)))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.threshold_sweep(current(spark, base_dir))


def recommended_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.recommended_band(M.threshold_sweep(current(spark, base_dir)))


def metrics_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    manifest = ST.keyed_metrics(M.metrics_table(current(spark, base_dir)))
    return ST.metrics_rows(ST.publish_manifest(manifest, published(spark, base_dir, "metrics_manifest"), ST.METRICS_MANIFEST_DDL))


# -- the study pipeline -------------------------------------------------------------------------
def _study(spark: SparkSession, base_dir: str, until: str, validate: bool = False) -> Study:
    return Study.for_table(spark, base_dir, StudyConfig(validate=validate)).run(until)


def preprocess_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _study(spark, base_dir, "preprocess").encoded()


def feature_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _study(spark, base_dir, "preprocess")
    return ST.read_manifest(spark, s.path("preprocess", "feature_manifest"), ST.FEATURE_MANIFEST_DDL)


def stage_tables_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the encoded rows partitioned by split and read them back with the declared schema."""
    s = _study(spark, base_dir, "preprocess")
    path = s.scratch("encoded")
    ST.write_stage(s.encoded(), path)
    return ST.read_stage(spark, path, ST.ENCODED_DDL)


def woe_feature_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _study(spark, base_dir, "select")
    return s.table("select", "iv").select("feature", "bins", "iv", "strength", "selected")


def train_and_evaluate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return _study(spark, base_dir, "train").metrics()


def fit_gbt(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _study(spark, base_dir, "train")
    return s.test_scores().where(F.col("model") == GBDT).select("id", "label", "prob", "pred")


def fit_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) of default on the twelve WOE features of all distinct accounts."""
    feats, _, _, model = fitted_woe(spark, base_dir)
    woe_cols = [f"{f}_WOE" for f in C.WOE_MODEL_FEATURES]
    rows = W.woe_transform(feats, model, C.WOE_MODEL_FEATURES)
    lr = ML.fit_logistic(rows, woe_cols)
    version = next_version(spark, published(spark, base_dir, "logistic_model"))
    ML.save_model(lr, f"{version}/model")
    finish_version(spark, version)
    return ML.logistic_terms(lr, woe_cols, spark)


def tree_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _study(spark, base_dir, "train")
    from ..operators.explain import tree_importance as importance

    return importance(s.gbt(), C.MODEL_FEATURES, spark)


def permutation_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _study(spark, base_dir, "explain").table("explain", "permutation_importance")


def explain_and_set_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    return _study(spark, base_dir, "explain").summary()


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    from .roundtrip import model_roundtrip as roundtrip

    return roundtrip(_study(spark, base_dir, "train"))


def cross_validate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both models on five folds of the train accounts: a choice between them that leaves the test accounts unseen."""
    from .cross_validation import fold_metrics, fold_scores

    s = _study(spark, base_dir, "preprocess")
    folds = written(SA.stratified_folds(s.encoded("train"), 5), "folds")
    return fold_metrics(fold_scores(folds, 5, f"{s.run_dir}/cross-validation", s.config))


def credit_risk_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw accounts to per-account decisions: validate, preprocess, select, train, explain, decide."""
    return _study(spark, base_dir, "decide", validate=True).decisions()


# -- streaming ----------------------------------------------------------------------------------
def stream_score_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..streaming.scoring import run_stream_scoring

    return run_stream_scoring(spark, base_dir, model_name="woe_lr_2026a")


def stream_score_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..streaming.monitor import run_score_monitor

    return run_score_monitor(spark, base_dir)
