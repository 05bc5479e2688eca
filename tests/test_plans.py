"""Physical plans: no Python UDFs, cartesian products or nested-loop joins; per-account scoring
without joins; and running totals windowed within buckets, not over a whole model."""

from __future__ import annotations

import pytest

from scorewise.operators import metrics as M
from scorewise.operators import ordered as O
from scorewise.plans import jobs
from scorewise.sources.tables import read_scores

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["derive_features", "woe_transform", "account_decisions", "credit_score",
                                  "roc_auc", "ks_statistic", "threshold_sweep", "class_histogram",
                                  "correlation_matrix", "stratified_split", "validate_accounts", "load_accounts"])
def test_no_python_or_cross_products(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plan uses {op}"


@pytest.mark.parametrize("name", ["account_decisions", "score_with_coefficients", "woe_transform", "derive_features"])
def test_scoring_is_join_free(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "Join" not in text, f"{name} plan joins"


def test_large_groups_are_windowed_within_buckets(spark, small_dir, monkeypatch):
    monkeypatch.setattr(O, "SMALL_GROUP_ROWS", 0)
    cur = M.current_scores(read_scores(spark, small_dir))
    text = plan(M.roc_auc(cur))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("_rt_b" in line for line in windows)
