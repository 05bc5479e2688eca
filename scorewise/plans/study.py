"""The credit-default study as a sequence of resumable stages.

    validate -> preprocess -> select (WOE/IV) -> train -> explain -> decide

Every stage reads the tables of the stages before it from the run folder, writes its own tables,
manifests and models there, and finishes by writing a ``_STAGE_DONE`` marker. A stage whose marker
exists is not run again, so a run stopped after any stage and started again redoes no finished
stage and ends with the same saved state. Each attempt at a stage writes into its own folder and
the marker names the attempt that finished, so a rerun never overwrites or removes what an
earlier, stopped attempt left behind. The written tables also cut the lineage between stages,
so a lost executor costs at most a recomputation inside one stage.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import dlit, encoded_dummy_columns
from ..operators import explain as EX
from ..operators import features as FT
from ..operators import metrics as M
from ..operators import models as ML
from ..operators import profile as PR
from ..operators import sampling as SA
from ..operators import scorecard as SC
from ..operators import validation as VA
from ..operators import woe as W
from ..session import input_fingerprint, path_exists, read_text, work_dir, write_text
from ..sources import stages as ST
from ..sources.tables import distinct_accounts, table_path

log = logging.getLogger(__name__)

STAGES = ("validate", "preprocess", "select", "train", "explain", "decide")
LOGISTIC = "logistic_regression"
GBDT = "gbdt"
#: Raised when stages write other tables than before, so that a run does not take up state it cannot read.
LAYOUT = 3
SCORE_DDL = "id bigint, model string, label int, prob double, pred int"


@dataclass
class StudyConfig:
    validate: bool = True
    test_share: float = C.TEST_SHARE
    seed: int = C.SEED
    n_bins: int = C.N_BINS
    iv_threshold: float = C.IV_THRESHOLD
    logistic_C: float = 1.0
    gbt_params: dict = field(default_factory=dict)
    permutation_sample: int = 3000
    permutation_repeats: int = 5
    top_k: int = 15
    approval_cutoff: float = C.APPROVAL_CUTOFF

    def as_dict(self) -> dict:
        return {k: getattr(self, k) for k in self.__dataclass_fields__}


class Study:
    """A run of the study over one accounts table, kept in ``run_dir``."""

    def __init__(self, spark: SparkSession, accounts: DataFrame, run_dir: str, config: StudyConfig | None = None):
        self.spark = spark
        self.accounts = accounts
        self.run_dir = run_dir.rstrip("/")
        self.config = config or StudyConfig()
        self.ran: list[str] = []
        self.attempt = uuid.uuid4().hex[:12]
        self._finished: dict[str, str] = {}

    @staticmethod
    def for_table(spark: SparkSession, base_dir: str, config: StudyConfig | None = None) -> "Study":
        """A study of ``card_accounts`` under ``base_dir``, its run folder keyed by the input files and
        the parameters, so state is reused only for the same input."""
        from ..sources.tables import read_accounts

        config = config or StudyConfig()
        key = input_fingerprint(spark, [table_path(base_dir, "card_accounts")], config.as_dict() | {"layout": LAYOUT})
        return Study(spark, read_accounts(spark, base_dir), work_dir(spark, "study", key), config)

    # -- bookkeeping ----------------------------------------------------------------------------
    def _marker(self, stage: str) -> str:
        return f"{self.run_dir}/{stage}/_STAGE_DONE"

    def path(self, stage: str, name: str) -> str:
        """Folder of a stage output: the finished attempt's when the stage is done, else this run's."""
        if stage not in self._finished and self.done(stage):
            self._finished[stage] = self.report(stage)["attempt"]
        return f"{self.run_dir}/{stage}/{self._finished.get(stage, self.attempt)}/{name}"

    def done(self, stage: str) -> bool:
        return stage in self._finished or path_exists(self.spark, self._marker(stage))

    def _stage(self, stage: str, build: Callable[[], dict]) -> None:
        if self.done(stage):
            return
        info = dict(build() or {}, attempt=self.attempt)
        write_text(self.spark, self._marker(stage), json.dumps(info, default=str))
        self._finished[stage] = self.attempt
        self.ran.append(stage)
        log.info("stage %s finished: %s", stage, info)

    def report(self, stage: str) -> dict:
        return json.loads(read_text(self.spark, self._marker(stage)))

    def scratch(self, name: str) -> str:
        """A folder of this run only, for outputs that are not stages."""
        return f"{self.run_dir}/runs/{self.attempt}/{name}"

    def run(self, until: str = "decide") -> "Study":
        for stage in STAGES[: STAGES.index(until) + 1]:
            getattr(self, f"_run_{stage}")()
        return self

    def table(self, stage: str, name: str, ddl: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(ddl) if ddl else self.spark.read
        return reader.parquet(self.path(stage, name))

    # -- stages ---------------------------------------------------------------------------------
    def _run_validate(self) -> None:
        def build() -> dict:
            raw = self.accounts
            distinct = distinct_accounts(raw)
            if self.config.validate:
                checked = VA.with_violations(distinct)
            else:
                checked = distinct.withColumn("violations", F.filter(F.array(F.lit(None).cast(
                    "struct<field:string,value:bigint>")), lambda e: e.isNotNull()))
            # One write: accounts partitioned by whether they are quarantined.
            (checked.withColumn("quarantined", F.size("violations") > 0)
             .write.mode("overwrite").partitionBy("quarantined").parquet(self.path("validate", "accounts")))
            counts = (self.table("validate", "accounts").groupBy("quarantined").agg(F.count(F.lit(1)).alias("n"))
                      .collect())
            by = {str(r["quarantined"]).lower() == "true": r["n"] for r in counts}
            rows = raw.count()
            distinct = by.get(True, 0) + by.get(False, 0)
            return {"rows": rows, "distinct": distinct, "repeated_rows": rows - distinct,
                    "clean": by.get(False, 0), "quarantined": by.get(True, 0)}

        self._stage("validate", build)

    def _run_preprocess(self) -> None:
        def build() -> dict:
            clean = self.clean_accounts()
            split = SA.stratified_split(clean, test_share=self.config.test_share, seed=self.config.seed)
            encoded = encode_accounts(split)
            ST.write_stage(encoded, self.path("preprocess", "encoded"))
            encoded = ST.read_stage(self.spark, self.path("preprocess", "encoded"), ST.ENCODED_DDL)
            scaler = FT.fit_scaler(encoded.where(F.col("split") == "train"))
            scaler.to_frame(self.spark).coalesce(1).write.mode("overwrite").parquet(self.path("preprocess", "scaler"))
            ST.write_stage(FT.apply_scaler(encoded, scaler), self.path("preprocess", "scaled"))
            encoded.select("id", "label", "split").write.mode("overwrite").partitionBy("split").parquet(
                self.path("preprocess", "labels"))
            ST.write_manifest(ST.feature_manifest(encoded), self.path("preprocess", "feature_manifest"))
            summary = PR.split_summary(encoded).collect()
            self.spark.createDataFrame(summary, "split string, n bigint, bad_rate double").coalesce(1).write.mode(
                "overwrite").parquet(self.path("preprocess", "split_summary"))
            return {"split_summary": {r["split"]: {"n": r["n"], "bad_rate": r["bad_rate"]} for r in summary}}

        self._stage("preprocess", build)

    def clean_accounts(self) -> DataFrame:
        return (self.table("validate", "accounts").where(~F.col("quarantined").cast("boolean"))
                .drop("quarantined", "violations"))

    def quarantined_accounts(self) -> DataFrame:
        return self.table("validate", "accounts").where(F.col("quarantined").cast("boolean")).drop("quarantined")

    def violations(self) -> DataFrame:
        return VA.violation_rows(self.quarantined_accounts())

    def encoded(self, split: str | None = None) -> DataFrame:
        return ST.read_stage(self.spark, self.path("preprocess", "encoded"), ST.ENCODED_DDL, split)

    def scaled(self, split: str | None = None) -> DataFrame:
        return ST.read_stage(self.spark, self.path("preprocess", "scaled"), ST.SCALED_DDL, split)

    def scaler(self) -> FT.ScalerStats:
        return FT.ScalerStats.from_frame(self.table("preprocess", "scaler"), C.NUMERIC_FEATURES)

    def _run_select(self) -> None:
        def build() -> dict:
            train = self.encoded("train")
            fitted = W.fit_edges(train, C.CANDIDATES, self.config.n_bins)
            woe = W.woe_table(train, fitted)
            woe.coalesce(1).write.mode("overwrite").parquet(self.path("select", "woe_bins"))
            woe = self.table("select", "woe_bins")
            iv = W.information_value(woe)
            ranked = (W.with_positions(iv, fitted.positions)
                      .select("feature", "position", "bins", "iv", W.strength(F.col("iv")).alias("strength"),
                              (F.col("iv") > F.lit(self.config.iv_threshold)).alias("selected")))
            ranked.coalesce(1).write.mode("overwrite").parquet(self.path("select", "iv"))
            manifest = ST.selection_manifest(iv, fitted.positions, self.config.iv_threshold)
            ST.write_manifest(manifest, self.path("select", "selection_manifest"))
            selected = self.selected_features()
            model = W.WoeModel.from_table(woe)
            woe_rows = W.woe_transform(self.encoded(), model, selected, keep=("id", "split", "label"))
            ST.write_stage(woe_rows, self.path("select", "woe_features"))
            return {"selected": selected}

        self._stage("select", build)

    def selected_features(self) -> list[str]:
        m = ST.read_manifest(self.spark, self.path("select", "selection_manifest"), ST.SELECTION_MANIFEST_DDL).collect()[0]
        return list(m["selected_features"])

    def woe_model(self) -> W.WoeModel:
        return W.WoeModel.from_table(self.table("select", "woe_bins"))

    def woe_features(self, split: str | None = None) -> DataFrame:
        df = self.table("select", "woe_features")
        return df.where(F.col("split") == split) if split else df

    def _run_train(self) -> None:
        def build() -> dict:
            selected = self.selected_features()
            woe_cols = [f"{f}_WOE" for f in selected]
            lr = ML.fit_logistic(self.woe_features("train"), woe_cols, C_value=self.config.logistic_C)
            ML.save_model(lr, self.path("train", f"models/{LOGISTIC}"))
            terms = ML.logistic_terms(lr, woe_cols, self.spark).select(F.lit(LOGISTIC).alias("model"), "term", "coef")
            terms.coalesce(1).write.mode("overwrite").parquet(self.path("train", "logistic_terms"))
            gbt = ML.fit_gbt(self.scaled("train"), C.MODEL_FEATURES, params=self.config.gbt_params)
            ML.save_model(gbt, self.path("train", f"models/{GBDT}"))
            kept = ("id", "label", "split")
            scored = [ML.predict(model, rows, cols, kept).select("id", F.lit(name).alias("model"), "label", "prob", "pred", "split")
                      for name, model, rows, cols in ((LOGISTIC, lr, self.woe_features(), woe_cols), (GBDT, gbt, self.scaled(), C.MODEL_FEATURES))]
            scored[0].unionByName(scored[1]).write.partitionBy("split").parquet(self.path("train", "scores"))
            scores = self.test_scores()
            metrics = M.metrics_table(scores)
            ST.write_manifest(ST.keyed_metrics(metrics), self.path("train", "metrics_manifest"))
            M.roc_curve(scores).write.mode("overwrite").parquet(self.path("train", "roc"))
            M.ks_curve(scores).write.mode("overwrite").parquet(self.path("train", "ks"))
            M.confusion_matrix(scores).write.mode("overwrite").parquet(self.path("train", "confusion"))
            return {"metrics": [r.asDict() for r in self.metrics().collect()]}

        self._stage("train", build)

    def scores(self) -> DataFrame:
        """Every account's probabilities, from the models as they were fitted and before they were saved."""
        return self.table("train", "scores", f"{SCORE_DDL}, split string")

    def test_scores(self) -> DataFrame:
        return self.scores().where("split = 'test'").drop("split")

    def metrics(self) -> DataFrame:
        return ST.metrics_rows(ST.read_manifest(self.spark, self.path("train", "metrics_manifest"), ST.METRICS_MANIFEST_DDL))

    def logistic(self):
        return ML.load_logistic(self.path("train", f"models/{LOGISTIC}"))

    def gbt(self):
        return ML.load_gbt(self.path("train", f"models/{GBDT}"))

    def logistic_terms(self) -> DataFrame:
        return self.table("train", "logistic_terms")

    def test_credit_scores(self) -> DataFrame:
        """(id, label, score) of test accounts under the logistic model's scorecard."""
        terms = {r["term"]: float(r["coef"]) for r in self.logistic_terms().collect()}
        z = F.lit(terms.pop("intercept"))
        for term, coef in sorted(terms.items()):
            z = z + F.lit(coef) * F.col(term)
        return self.woe_features("test").select("id", "label", SC.credit_score_expr(z).alias("score"))

    def _run_explain(self) -> None:
        def build() -> dict:
            gbt = self.gbt()
            imp = EX.tree_importance(gbt, C.MODEL_FEATURES, self.spark, self.config.top_k)
            imp.write.mode("overwrite").parquet(self.path("explain", "tree_importance"))
            perm = EX.permutation_importance(gbt, self.scaled("test"), C.MODEL_FEATURES,
                                             n=self.config.permutation_sample, repeats=self.config.permutation_repeats,
                                             seed=self.config.seed, k=self.config.top_k)
            perm.write.mode("overwrite").parquet(self.path("explain", "permutation_importance"))
            terms = self.logistic_terms()
            SC.coefficient_ranking(terms).write.mode("overwrite").parquet(self.path("explain", "coefficient_ranking"))
            SC.make_scorecard(terms).write.mode("overwrite").parquet(self.path("explain", "scorecard"))
            sweep = M.threshold_sweep(self.test_scores().where(F.col("model") == GBDT))
            sweep.write.mode("overwrite").parquet(self.path("explain", "threshold_sweep"))
            summary = business_summary(self.metrics(), SC.score_by_class(
                self.test_credit_scores().withColumn("model", F.lit(LOGISTIC))),
                self.table("explain", "tree_importance"), M.recommended_band(self.table("explain", "threshold_sweep")),
                self.config.approval_cutoff)
            summary.coalesce(1).write.mode("overwrite").parquet(self.path("explain", "summary"))
            return {}

        self._stage("explain", build)

    def summary(self) -> DataFrame:
        return self.table("explain", "summary")

    def _run_decide(self) -> None:
        def build() -> dict:
            from .roundtrip import with_tree_probability, woe_columns

            selected = self.selected_features()
            terms = {r["term"]: float(r["coef"]) for r in self.logistic_terms().collect()}
            z = " + ".join([dlit(terms.pop("intercept"))] + [f"{dlit(c)} * `d_w_{t[:-4]}`" for t, c in sorted(terms.items())])
            # Every input comes from the encoded test rows by projection: no join on the account id.
            rows = with_tree_probability(self.gbt(), self.encoded("test"), self.scaler(), "prob").select(
                "id", "label", "prob", "utilization", "repay_ratio", *[F.expr(e) for e in woe_columns(self.woe_model(), selected, "d_")])
            score = SC.credit_score_expr(F.expr(z))
            out = rows.select("id", "label", "prob", score.alias("score"), "utilization", "repay_ratio").select(
                "id", "label", "prob", "score", SC.approval(F.col("score"), self.config.approval_cutoff).alias("approved"),
                SC.watch_flag(F.col("utilization"), F.col("repay_ratio")).alias("watch"))
            out.write.mode("overwrite").parquet(self.path("decide", "decisions"))
            return {}

        self._stage("decide", build)

    def decisions(self) -> DataFrame:
        return self.table("decide", "decisions",
                          "id bigint, label int, prob double, score double, approved boolean, watch boolean")


def encode_accounts(split_accounts: DataFrame) -> DataFrame:
    """Model-ready rows: raw numeric columns kept, behaviour features derived, categories one-hot
    encoded (null or unlisted codes give zeros); one narrow projection."""
    derived = FT.derive_features(split_accounts)
    names = [n for n, _ in ST.ENCODED_COLUMNS if n not in C.DUMMY_COLS]
    return derived.select(*names, *encoded_dummy_columns())


def business_summary(metrics: DataFrame, by_class: DataFrame, importance: DataFrame, band: DataFrame,
                     cutoff: float) -> DataFrame:
    """(section, item, value, note): metrics per model, class mean scores and gap, the top three
    features and the policy band. Every input is a few rows."""
    spark = metrics.sparkSession
    rows = []
    for r in metrics.orderBy("model").collect():
        rows += [("model", f"{r['model']}_auc", r["auc"], None), ("model", f"{r['model']}_ks", r["ks"], None)]
    bc = by_class.collect()[0]
    rows += [("score", "mean_bad", bc["mean_bad"], None), ("score", "mean_good", bc["mean_good"], None),
             ("score", "gap", bc["gap"], None)]
    for r in importance.where(F.col("rank") <= 3).orderBy("rank").collect():
        rows.append(("top_feature", str(r["rank"]), r["importance"], r["feature"]))
    b = band.collect()[0]
    rows += [("policy", "band_low", b["low_threshold"], None), ("policy", "band_high", b["high_threshold"], None),
             ("policy", "approval_cutoff", float(cutoff), None)]
    return spark.createDataFrame(rows, "section string, item string, value double, note string")
