"""Operator-level checks on small hand-built rows: worked edge cases, brute-force comparisons of the
distributed algorithms (forced onto their large-data path), and laws such as exact split counts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewise import config as C
from scorewise.operators import features as FT
from scorewise.operators import metrics as M
from scorewise.operators import ordered as O
from scorewise.operators import profile as PR
from scorewise.operators import sampling as SA
from scorewise.operators import scorecard as SC
from scorewise.operators import validation as VA
from scorewise.operators import woe as W

ACCOUNT_DDL = C.ACCOUNT_DDL


def account(id_, **kw):
    row = {n: None for n, _ in C.ACCOUNT_COLUMNS}
    row.update(id=id_, label=0)
    row.update(kw)
    return tuple(row[n] for n, _ in C.ACCOUNT_COLUMNS)


@pytest.fixture
def bucketed(monkeypatch):
    """Force the ordered helper onto its bucketed path, as for groups of billions of rows."""
    monkeypatch.setattr(O, "SMALL_GROUP_ROWS", 0)
    monkeypatch.setattr(O, "DEFAULT_BUCKETS", 8)


# -- derived features and encodings -------------------------------------------------------------
def test_derived_feature_edge_cases(spark):
    rows = [
        account(1, limit_bal=0, **{f"bill_{k}": 50 for k in C.MONTHS}),
        account(2, limit_bal=1000, **{f"bill_{k}": 100 for k in C.MONTHS}, **{f"paid_{k}": 5 for k in C.MONTHS}),
        account(3, limit_bal=1000, **{f"bill_{k}": -20 for k in C.MONTHS}),
        account(4, limit_bal=1000, **{f"bill_{k}": 200 for k in C.MONTHS}, **{f"paid_{k}": 900 for k in C.MONTHS}),
        account(5, limit_bal=1000, **{f"status_{k}": -2 for k in C.MONTHS}),
        account(6, limit_bal=None, status_1=3, status_2=None, bill_1=500, paid_1=None),
    ]
    got = {r["id"]: r for r in FT.derive_features(spark.createDataFrame(rows, ACCOUNT_DDL)).collect()}
    assert got[1]["utilization"] == 50.0
    assert got[2]["repay_ratio"] == 1.0 and got[3]["repay_ratio"] == 1.0
    assert got[4]["repay_ratio"] == 2.0
    assert (got[5]["max_delay"], got[5]["delay_count"], got[5]["severe_delay"]) == (-2, 0, 0)
    # A null limit gives a null utilization; all repayments null gives a null average and ratio.
    assert got[6]["utilization"] is None and got[6]["avg_paid"] is None and got[6]["repay_ratio"] is None
    assert (got[6]["max_delay"], got[6]["delay_count"], got[6]["severe_delay"]) == (3, 1, 1)
    assert got[1]["avg_paid"] is None and got[1]["max_delay"] is None and got[1]["severe_delay"] == 0


def test_recode_encode_decode(spark):
    rows = [account(i, sex=s, education=e, marriage=m) for i, (s, e, m) in
            enumerate([(1, 0, 1), (2, 5, 2), (3, 6, 3), (None, 7, 0), (1, 1, 9), (2, 3, None)])]
    rec = FT.recode_categories(spark.createDataFrame(rows, ACCOUNT_DDL))
    got = {r["id"]: (r["sex"], r["education"], r["marriage"]) for r in rec.collect()}
    assert got[0] == ("male", "other", "married")
    assert got[1] == ("female", "other", "single")
    assert got[2] == (None, "other", "other")
    assert got[3] == (None, None, "other")
    assert got[4] == ("male", "graduate", None)
    enc = FT.one_hot_encode(rec)
    for r in enc.collect():
        assert r["education_university"] + r["education_graduate"] + r["education_high_school"] <= 1
    dec = {r["id"]: (r["sex"], r["education"], r["marriage"]) for r in FT.one_hot_decode(enc).collect()}
    base = C.BASELINES
    for i, labels in got.items():
        assert dec[i] == tuple(v if v is not None else base[g] for g, v in zip(("sex", "education", "marriage"), labels))


def test_delay_bands(spark):
    rows = [account(i, status_1=v) for i, v in enumerate([-2, -1, 0, 1, 2, 3, 8, 9, None])]
    got = {r["id"]: r["band"] for r in FT.delay_bands(FT.derive_features(spark.createDataFrame(rows, ACCOUNT_DDL))).collect()}
    assert [got[i] for i in range(9)] == [0, 1, 2, 3, 4, 5, 5, None, None]


def test_scaler(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "id bigint, x double")
    stats = FT.fit_scaler(df, ["x"])
    got = sorted((r["id"], r["x"]) for r in FT.apply_scaler(df, stats).collect())
    assert [round(v, 6) if v is not None else None for _, v in got] == [-1.224745, 0.0, 1.224745, None]
    const = FT.fit_scaler(spark.createDataFrame([(1, 5.0), (2, 5.0)], "id bigint, x double"), ["x"])
    assert const.scales == (1.0,)


def test_validation(spark):
    rows = [account(1, sex=3, age=17, paid_1=-1), account(2, age=None, education=6), account(3, marriage=4, label=1)]
    checked = VA.with_violations(spark.createDataFrame(rows, ACCOUNT_DDL))
    got = sorted((r["id"], r["field"], r["value"]) for r in VA.violation_rows(checked).collect())
    assert got == [(1, "age", 17), (1, "paid_1", -1), (1, "sex", 3), (3, "marriage", 4)]
    assert sorted(r["id"] for r in VA.clean_accounts(checked).collect()) == [2]


# -- binning and WOE ----------------------------------------------------------------------------
def _xy(spark, xs, ys):
    return spark.createDataFrame([(i, float(x) if x is not None else None, y) for i, (x, y) in enumerate(zip(xs, ys))],
                                 "id bigint, x double, label int")


@pytest.mark.parametrize("path", ["window", "bucketed"])
def test_pure_bins_and_woe(spark, request, path):
    if path == "bucketed":
        request.getfixturevalue("bucketed")
    df = _xy(spark, [1, 2, 3, 4], [0, 0, 1, 1])
    fitted = W.fit_edges(df, ["x"], n_bins=2)
    assert fitted.edges["x"] == [1.0, 2.5, 4.0]
    woe = {r["bin"]: r for r in W.woe_table(df, fitted).collect()}
    assert woe[1]["woe"] == pytest.approx(-math.log(4)) and woe[2]["woe"] == pytest.approx(math.log(4))
    iv = W.information_value(W.woe_table(df, fitted)).collect()[0]["iv"]
    assert iv == pytest.approx(2.079442, abs=1e-6)
    model = W.WoeModel.from_table(W.woe_table(df, fitted))
    apply = _xy(spark, [1, 2.5, 4, 5, None], [0] * 5)
    got = [r["x_WOE"] for r in W.woe_transform(apply, model, ["x"]).orderBy("id").collect()]
    assert got == pytest.approx([-math.log(4), -math.log(4), math.log(4), 0.0, 0.0])


def test_merged_edges_give_one_bin(spark):
    df = _xy(spark, [0, 0, 0, 1], [0, 0, 1, 1])
    fitted = W.fit_edges(df, ["x"], n_bins=5)
    assert fitted.edges["x"] == [0.0, 1.0]
    assert W.information_value(W.woe_table(df, fitted)).collect()[0]["iv"] == pytest.approx(0.0, abs=1e-12)
    # A constant column has no bins at all.
    const = W.fit_edges(_xy(spark, [3, 3, 3], [0, 1, 0]), ["x"])
    assert const.features() == []


def test_quantile_edges_match_numpy(spark, bucketed):
    rng = random.Random(7)
    xs = [rng.choice([0, 0, 0, 1, 2, 5, 10, 100, 1000, rng.randint(0, 5000)]) for _ in range(400)] + [None, None]
    df = _xy(spark, xs, [rng.randint(0, 1) for _ in xs])
    fitted = W.fit_edges(df, ["x"], n_bins=5)
    vals = np.array([x for x in xs if x is not None], dtype=float)
    q = min(5, max(2, len(set(vals))))
    expected = sorted(set(np.quantile(vals, [i / q for i in range(q + 1)]).tolist()))
    assert fitted.edges["x"] == pytest.approx(expected)
    bins = W.quantile_bins(df, fitted).collect()
    assert sum(r["n"] for r in bins) == len(vals)


def test_quantile_edges_count_few_values_one_by_one(spark, monkeypatch):
    """Most values lie far from every edge and are counted together; the edges stay exact, also where an estimate misses them."""
    rng = random.Random(11)
    xs = [rng.choice([0.0, rng.gauss(0, 1e5)]) for _ in range(20_000)]
    values = spark.createDataFrame([("x", x) for x in xs] + [("y", float(i % 3)) for i in range(90)] + [("z", 7.0)], "feature string, value double")
    expected = sorted(set(np.quantile(xs, [i / 5 for i in range(6)]).tolist()))
    counted = []
    within = W.counts_within

    def counts_within(*args):
        counted.append(within(*args).cache())
        return counted[-1]

    monkeypatch.setattr(W, "counts_within", counts_within)
    edges, distinct = W.quantile_edges(values, W.n_quantile_bins)
    assert edges["x"] == pytest.approx(expected, rel=1e-12)
    assert edges["y"] == pytest.approx([0, 2 / 3, 4 / 3, 2]) and edges["z"] == [7.0] and (distinct["y"], distinct["z"]) == (3, 1)
    assert counted[0].count() < len(set(xs)) / 10 and counted[0].agg(F.sum("n")).first()[0] == len(xs) + 91
    spans = W.rank_spans
    monkeypatch.setattr(W, "rank_spans", lambda stats, ranks: spans(stats, [0, ranks[-1]]))
    assert W.quantile_edges(values, W.n_quantile_bins)[0] == edges


def test_column_edges_are_exact_for_any_draw(spark, monkeypatch):
    """A small draw tells where the edges lie; the edges are those of all values, and most values are never shuffled."""
    monkeypatch.setattr(W, "DRAWN_ROWS", 4000)
    monkeypatch.setattr(W, "FEW_VALUES", 100)
    rng = random.Random(5)
    rows = [(rng.gauss(0, 1e5), rng.choice([0.0, 0.0, rng.expovariate(1e-3), None]), float(rng.randint(0, 30)), None) for _ in range(30_000)]
    df = spark.createDataFrame(rows, "wide double, zeros double, few double, empty double")
    counted = []
    within = W.counts_within
    monkeypatch.setattr(W, "counts_within", lambda *args: counted.append(within(*args)) or counted[-1])
    edges, distinct = W.column_edges(df, W.n_quantile_bins)
    for i, name in enumerate(["wide", "zeros", "few"]):
        values = [r[i] for r in rows if r[i] is not None]
        assert edges[name] == pytest.approx(sorted(set(np.quantile(values, [k / 5 for k in range(6)]).tolist())), rel=1e-12)
    assert distinct["few"] == 31 and "empty" not in edges
    assert counted[0].where("feature = 'wide'").count() < len(rows) / 3


def test_iv_strength_boundaries(spark):
    df = spark.createDataFrame([("a", 0.02), ("b", 0.1), ("c", 0.3), ("d", 0.31)], "feature string, iv double")
    got = {r["feature"]: r["s"] for r in df.select("feature", W.strength(F.col("iv")).alias("s")).collect()}
    assert got == {"a": "none", "b": "weak", "c": "medium", "d": "strong"}


# -- ordered totals and order statistics --------------------------------------------------------
def test_running_totals_bucketed_matches_brute_force(spark, bucketed):
    rng = random.Random(3)
    rows = [(g, float(v), rng.randint(0, 5)) for g in ("a", "b") for v in rng.sample(range(10000), 300)]
    df = spark.createDataFrame(rows, "g string, v double, n long")
    got = {(r["g"], r["v"]): r["cum_n"] for r in O.running_totals(df, ["g"], "v", ["n"]).collect()}
    for g in ("a", "b"):
        total = 0
        for _, v, n in sorted(r for r in rows if r[0] == g):
            total += n
            assert got[(g, v)] == total
    desc = {(r["g"], r["v"]): r["cum_n"] for r in O.running_totals(df, ["g"], "v", ["n"], descending=True).collect()}
    for g in ("a", "b"):
        total = 0
        for _, v, n in sorted((r for r in rows if r[0] == g), key=lambda r: -r[1]):
            total += n
            assert desc[(g, v)] == total


def test_running_totals_split_only_large_groups(spark, monkeypatch):
    """One group of 500 rows among 5,000 groups of one row, with at most 50 rows to a task."""
    monkeypatch.setattr(O, "SMALL_GROUP_ROWS", 50)
    df = spark.range(5500).selectExpr("IF(id < 500, -1, id) AS g", "CAST(id * 7 % 500 AS DOUBLE) AS v", "id % 3 AS n")
    totals = O.running_totals(df, ["g"], "v", ["n"], buckets=16).collect()
    assert len(totals) == 5500 and all(r["cum_n"] == r["n"] for r in totals if r["g"] >= 0)
    total = 0
    for r in sorted((r for r in totals if r["g"] < 0), key=lambda r: r["v"]):
        total += r["n"]
        assert r["cum_n"] == total


def test_histogram_of_groups(spark):
    rows = [("a", 0, float(x)) for x in (0, 1, 2, 3, 10)] + [("a", 1, 4.0)] * 3 + [("a", 1, None), ("b", None, 1.0), (None, 0, 1.0)]
    got = PR.histogram(spark.createDataFrame(rows, "g string, label int, value double"), ["g", "label"], bins=5)
    # The only join adds empty bins to the counts; values are not joined with their ranges.
    assert sum("Join" in line for line in got._jdf.queryExecution().executedPlan().toString().splitlines()) == 1
    found = {(r.g, r.label, r.bin): (r.lo, r.hi, r.n) for r in got.collect()}
    assert [found["a", 0, b][2] for b in range(1, 6)] == [2, 2, 0, 0, 1] and found["a", 0, 5][:2] == (8.0, 10.0)
    assert [found["a", 1, b][2] for b in range(1, 6)] == [0, 0, 3, 0, 0] and len(found) == 10
    assert PR.histogram(spark.createDataFrame([], "g string, label int, value double"), ["g", "label"]).count() == 0


def test_exact_medians(spark, bucketed):
    vals = [5.0, 1.0, 3.0, 3.0, 9.0, 2.0, None]
    df = spark.createDataFrame([("a", v) for v in vals] + [("b", 4.0)], "g string, x double")
    got = {r["g"]: r["median"] for r in O.exact_medians(df, ["g"], "x").collect()}
    assert got == {"a": 3.0, "b": 4.0}


# -- metrics ------------------------------------------------------------------------------------
def _scored(spark, probs, labels, model="m"):
    return spark.createDataFrame([(i, model, float(p), y) for i, (p, y) in enumerate(zip(probs, labels))],
                                 "id bigint, model string, prob double, label int")


@pytest.mark.parametrize("path", ["window", "bucketed"])
def test_auc_and_ks_examples(spark, request, path):
    if path == "bucketed":
        request.getfixturevalue("bucketed")
    s = _scored(spark, [0.9, 0.7, 0.4, 0.1], [1, 0, 1, 0])
    assert M.roc_auc(s).collect()[0]["auc"] == pytest.approx(0.75)
    ks = M.ks_statistic(s).collect()[0]
    assert (ks["ks"], ks["ks_threshold"]) == (pytest.approx(0.5), 0.9)
    tied = _scored(spark, [0.5, 0.5], [0, 1])
    assert M.roc_auc(tied).collect()[0]["auc"] == pytest.approx(0.5)
    kt = M.ks_statistic(tied).collect()[0]
    assert kt["ks"] == 0.0 and kt["ks_threshold"] is None
    one_class = _scored(spark, [0.2, 0.4], [1, 1])
    assert M.roc_auc(one_class).collect()[0]["auc"] is None
    assert M.roc_curve(one_class).count() == 0


def test_auc_matches_brute_force_and_is_rank_invariant(spark, bucketed):
    rng = random.Random(11)
    probs = [round(rng.random(), 2) for _ in range(500)]
    labels = [int(rng.random() < p) for p in probs]
    pos = [p for p, y in zip(probs, labels) if y == 1]
    neg = [p for p, y in zip(probs, labels) if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    s = _scored(spark, probs, labels)
    assert M.roc_auc(s).collect()[0]["auc"] == pytest.approx(brute, abs=1e-12)
    squashed = s.withColumn("prob", F.col("prob") * F.col("prob"))
    assert M.roc_auc(squashed).collect()[0]["auc"] == pytest.approx(brute, abs=1e-12)
    approx = M.approx_roc_auc(s).collect()[0]["auc"]
    assert abs(approx - brute) <= 0.002
    curve = M.roc_curve(s).where(F.col("threshold").isNotNull()).orderBy(F.col("threshold").desc()).collect()
    assert curve[-1]["fpr"] == 1.0 and curve[-1]["tpr"] == 1.0
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(curve, curve[1:]))


def test_sweep_examples(spark):
    s = _scored(spark, [0.9, 0.7, 0.4, 0.1], [1, 0, 1, 0])
    rows = {round(r["threshold"], 2): r for r in M.threshold_sweep(s, [0.4, 0.95]).collect()}
    r = rows[0.4]
    assert (r["reject_rate"], r["capture_rate"], r["approval_rate"]) == (0.75, 1.0, 0.25)
    assert r["false_reject_rate"] == pytest.approx(1 / 3)
    r = rows[0.95]
    assert (r["reject_rate"], r["capture_rate"], r["false_reject_rate"], r["approval_rate"]) == (0.0, 0.0, 0.0, 1.0)
    band = M.recommended_band(M.threshold_sweep(s)).collect()[0]
    assert (band["low_threshold"], band["high_threshold"]) == (0.35, 0.65)


def test_current_scores_merge_is_idempotent(spark):
    import datetime as dt

    t = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(1, "a", 0.1, 0, t), (1, "a", 0.3, 0, t + dt.timedelta(days=2)), (1, "a", None, 0, t + dt.timedelta(days=5)),
            (1, "a", 0.3, 0, t + dt.timedelta(days=2)), (2, "a", None, 1, t), (2, "b", 0.7, 1, t)]
    df = spark.createDataFrame(rows, "id bigint, model string, prob double, label int, scored_at timestamp")
    cur = M.current_scores(df)
    got = sorted((r["id"], r["model"], r["prob"]) for r in cur.collect())
    assert got == [(1, "a", 0.3), (2, "b", 0.7)]
    again = sorted(tuple(r) for r in M.current_scores(cur.unionByName(df)).collect())
    assert again == sorted(tuple(r) for r in cur.collect())


# -- splits and samples -------------------------------------------------------------------------
def test_test_quotas():
    assert SA.test_quotas({0: 7, 1: 3}, 0.3) == {0: 2, 1: 1}
    q = SA.test_quotas({0: 11791, 1: 3209}, 0.3)
    assert sum(q.values()) == math.ceil(0.3 * 15000)


def test_stratified_split_exact_and_partition_free(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id bigint, label int")
    a = {r["id"]: r["split"] for r in SA.stratified_split(df).collect()}
    b = {r["id"]: r["split"] for r in SA.stratified_split(df.repartition(13).orderBy(F.rand(5))).collect()}
    assert a == b
    sizes = {0: sum(1 for _, y in rows if y == 0), 1: sum(1 for _, y in rows if y == 1)}
    quotas = SA.test_quotas(sizes, 0.3)
    for c in (0, 1):
        assert sum(1 for i, y in rows if y == c and a[i] == "test") == quotas[c]


def test_sample_n_exact(spark):
    df = spark.createDataFrame([(i, i * 2) for i in range(1, 1001)], "id bigint, v bigint")
    s = [r["id"] for r in SA.sample_n(df, 137).collect()]
    assert len(s) == 137 == len(set(s))
    assert sorted(s) == sorted(r["id"] for r in SA.sample_n(df.repartition(7), 137).collect())
    assert SA.sample_n(df, 5000).count() == 1000


# -- scorecards ---------------------------------------------------------------------------------
def test_score_anchors(spark):
    probs = [0.05, 1 / 39, 0.5, 0.9, 0.0001]
    df = spark.createDataFrame([(p, math.log(p / (1 - p))) for p in probs], "p double, z double")
    got = [r["s"] for r in df.select(SC.credit_score_expr(F.col("z")).alias("s")).collect()]
    assert got == pytest.approx([600.0, 650.0, 387.603624, 300.0, 900.0], abs=1e-6)
    assert SC.score_factor() == pytest.approx(72.134752, abs=1e-6)
    assert SC.score_offset() == pytest.approx(387.603624, abs=1e-6)


def test_watch_flag(spark):
    df = spark.createDataFrame([(0.8, 0.1), (0.9, 0.3), (0.9, 0.1), (None, 0.1)], "u double, r double")
    got = [r["w"] for r in df.select(SC.watch_flag(F.col("u"), F.col("r")).alias("w")).collect()]
    assert got == [False, False, True, False]


def test_bins_take_one_comparison_per_edge(spark):
    """Bin numbers, counts and WOE agree at edges, between separate bins, outside and for null, in SQL short enough to be compiled."""
    edges, values = [0.0, 1.0, 2.5, 4.0], [None, -1.0, 0.0, 0.5, 1.0, 1.5, 2.5, 3.0, 4.0, 9.0]
    bins = [None, None, 1, 1, 1, 2, 2, 3, 3, None]
    df = spark.createDataFrame([(i, v, i % 2) for i, v in enumerate(values)], "id int, x double, label int")
    sql = W.bin_of_sql("x", edges)
    assert [r.b for r in df.select("id", F.expr(sql).alias("b")).orderBy("id").collect()] == bins
    assert sql.count("<") + sql.count(">") == len(edges)
    counts = {r.bin: (r.n_samples, r.n_bad) for r in W.bin_counts(df, W.BinEdges({"x": edges}, {"x": 1})).collect()}
    assert counts == {b: (bins.count(b), sum(i % 2 for i, k in enumerate(bins) if k == b)) for b in (1, 2, 3)}
    woe = W.WoeModel({"x": [(1, 0.0, 1.0, 0.1), (3, 2.5, 4.0, 0.3)]})
    assert [r.w for r in df.select("id", woe.woe_expr("x").alias("w")).orderBy("id").collect()] == [0.1 if b == 1 else 0.3 if b == 3 else 0.0 for b in bins]
