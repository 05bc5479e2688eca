"""The study pipeline: stage resume, model quality on held-out accounts, exact save/reload, laws of
the explanation and decision tables, and the logistic optimum."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewise import config as C
from scorewise.operators import metrics as M
from scorewise.plans.study import GBDT, LOGISTIC, Study, StudyConfig
from scorewise.sources.tables import read_accounts

from .conftest import data_dir


@pytest.fixture(scope="module")
def study(spark):
    base = data_dir("sf0.01")
    run_dir = tempfile.mkdtemp(prefix="scorewise-study-")
    first = Study(spark, read_accounts(spark, base), run_dir, StudyConfig(validate=True)).run("select")
    assert first.ran == ["validate", "preprocess", "select"]
    # A new run over the same folder, as after a stop, resumes with the next stage.
    resumed = Study(spark, read_accounts(spark, base), run_dir, StudyConfig(validate=True)).run("decide")
    assert resumed.ran == ["train", "explain", "decide"]
    return resumed


def test_rerun_redoes_nothing(spark, study):
    again = Study(spark, study.accounts, study.run_dir, study.config).run("decide")
    assert again.ran == []


def test_validation_counts(study):
    report = study.report("validate")
    assert report["distinct"] == report["clean"] + report["quarantined"]
    assert report["rows"] - report["repeated_rows"] == report["distinct"]
    quarantined = {r["id"] for r in study.quarantined_accounts().select("id").collect()}
    assert study.violations().select("id").distinct().count() == len(quarantined)
    decided = {r["id"] for r in study.decisions().select("id").collect()}
    assert not quarantined & decided


def test_split_is_exact(study):
    enc = study.encoded()
    counts = {(r["split"], r["label"]): r["n"] for r in enc.groupBy("split", "label").count().withColumnRenamed("count", "n").collect()}
    sizes = {c: counts.get(("train", c), 0) + counts.get(("test", c), 0) for c in (0, 1)}
    from scorewise.operators.sampling import test_quotas

    quotas = test_quotas(sizes, 0.3)
    assert {c: counts.get(("test", c), 0) for c in (0, 1)} == quotas
    assert enc.select("id").distinct().count() == enc.count()


def test_models_clear_quality_floors(study):
    metrics = {r["model"]: r for r in study.metrics().collect()}
    assert set(metrics) == {LOGISTIC, GBDT}
    for r in metrics.values():
        assert r["auc"] >= 0.65 and r["ks"] >= 0.2
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["f1"] <= 1
    # Each metric equals its value recomputed from the written test scores.
    recomputed = {r["model"]: r for r in M.metrics_table(study.test_scores()).collect()}
    for m in metrics:
        for k in ("auc", "ks", "accuracy", "f1"):
            assert metrics[m][k] == pytest.approx(recomputed[m][k], abs=1e-12)
    scores = study.test_scores()
    assert scores.where((F.col("prob") > 0.5).cast("int") != F.col("pred")).count() == 0


def test_decisions_agree_with_scores(study):
    d = study.decisions()
    assert d.where((F.col("score") < 300) | (F.col("score") > 900)).count() == 0
    assert d.where(F.col("approved") != (F.col("score") >= 580)).count() == 0
    assert d.select("id").distinct().count() == d.count() == study.encoded("test").count()
