"""Declined and new accounts, drift, roll rates, folds and reproducible fits: brute force and laws on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorewise import config as C
from scorewise.operators import metrics as M
from scorewise.operators import profile as PR
from scorewise.operators import sampling as SA
from scorewise.operators import scorecard as SC
from scorewise.operators import stability as PS
from scorewise.operators import woe as W
from scorewise.plans import jobs
from scorewise.plans.batch import admit_batch
from scorewise.plans.study import encode_accounts
from scorewise.sources.tables import distinct_accounts, read_accounts


def test_decline_reasons_rank_terms_inside_the_row(spark):
    factor = SC.score_factor()
    points = {"a": -40, "c": -5, "d": 0, "e": 12, "b": -5}
    woe = W.WoeModel({f: [(1, 0.0, 1.0, -p / factor)] for f, p in points.items()})
    terms = [("m", f"{f}_WOE", 1.0) for f in points] + [("m", "intercept", 3.0), ("m", "z_WOE", 0.0), ("safe", "intercept", -9.0), ("safe", "a_WOE", 1.0)]
    accounts = spark.createDataFrame([(1, *[0.5] * 5), (2, None, None, None, None, None), (3, *[9.0] * 5)], "id long, a double, b double, c double, d double, e double")
    got = SC.decline_reasons(accounts, spark.createDataFrame(terms, "model string, term string, coef double"), woe).collect()
    assert sorted((r.id, r.model, r["rank"], r.feature) for r in got) == [(1, "m", 1, "a_WOE"), (1, "m", 2, "b_WOE"), (1, "m", 3, "c_WOE")]
    assert [r.points for r in sorted(got, key=lambda r: r["rank"])] == pytest.approx([-40, -5, -5])


def test_decline_reasons_query(spark, small_dir):
    declined = {(r.id, r.model) for r in jobs.approval_decision(spark, small_dir).where("NOT approved").collect()}
    rows = jobs.decline_reasons(spark, small_dir).collect()
    assert rows and {(r.id, r.model) for r in rows} <= declined and all(r.points < 0 for r in rows)
    ranks = Counter((r.id, r.model) for r in rows)
    assert all(r["rank"] <= ranks[r.id, r.model] <= 3 for r in rows)


def sheet_line(line_no, **cells):
    values = dict(zip([n for n, _ in C.ACCOUNT_COLUMNS], ["7", "50000", "1", "2", "1", "30", *["0"] * 6, *["20000"] * 6, *["100"] * 6, "0"])) | cells
    return (line_no, *values.values())


def test_new_batch_takes_the_last_line_and_keeps_bad_accounts_apart(spark, tmp_path):
    schema = "line_no long, " + ", ".join(f"c{i:02d} string" for i in range(25))
    lines = [sheet_line(3, id="7", age="30"), sheet_line(9, id=" 7 ", age=" 41"), sheet_line(5, id="8", age="7"), sheet_line(6, id="9", age="NA"),
             (1, "ID", *[None] * 24), (2, None, *["X"] * 24)]
    sheet = spark.createDataFrame(lines, schema)
    accepted = admit_batch(sheet, str(tmp_path / "b"))
    assert sorted((r.id, r.age) for r in accepted.collect()) == [(7, 41), (9, None)]
    version = str(tmp_path / "b" / "v=00000001")
    report = spark.read.json(f"{version}/_report").first()
    assert (report.lines, report.account_lines, report.dropped_lines, report.quarantined, report.accepted) == (6, 4, 2, 1, 2)
    kept_apart = spark.read.parquet(version).where("quarantined = 'true'").first()
    assert kept_apart.id == 8 and [v.field for v in kept_apart.violations] == ["age"]
    assert admit_batch(sheet.limit(0), str(tmp_path / "b")).count() == 0


def test_new_batch_rows_do_not_depend_on_each_other(spark, small_dir, tmp_path):
    whole = {(r.id, r.model): r for r in jobs.score_new_batch(spark, small_dir).collect()}
    for name in ("card_accounts", "model_coefficients"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    sheet = spark.read.parquet(f"{small_dir}/account_sheet.parquet").where("line_no % 3 = 0")
    sheet.select("line_no", *[F.concat(F.lit(" "), c, F.lit("  ")).alias(c) for c in sheet.columns[1:]]).write.parquet(f"{tmp_path}/account_sheet.parquet")
    part = jobs.score_new_batch(spark, str(tmp_path)).collect()
    repeated = {r.id for r in jobs.load_accounts(spark, small_dir).groupBy("id").count().where("count > 1").collect()}
    assert len(part) > 10 and all(r == whole[r.id, r.model] for r in part if r.id not in repeated)
    tested = {(r.model, r.part): r for r in jobs.backtest_scorecards(spark, small_dir).collect()}
    assert len(tested) == 4 and all(0 < r.auc < 1 and 0 < r.mean_prob < 1 for r in tested.values())


def test_roll_rates(spark):
    rows = [(1, 2, 1, None, 0, 0, 0), (2, 2, 1, 1, 0, 0, 9), (3, 0, 0, 0, 0, 0, 0)]
    got = PR.status_roll_rates(spark.createDataFrame(rows, "id long, " + ", ".join(f"status_{m} int" for m in range(1, 7)))).collect()
    want = Counter((m, r[m], r[m - 1]) for r in rows for m in range(2, 7) if r[m] is not None and r[m - 1] is not None)
    total = Counter((m, r[m]) for r in rows for m in range(2, 7) if r[m] is not None and r[m - 1] is not None)
    assert {(r.from_month, r.from_status, r.to_status): (r.n, r.share) for r in got} == {k: (n, n / total[k[:2]]) for k, n in want.items()}


def test_stability_index(spark):
    rows = [(float(i % 10), "train") for i in range(100)] + [(float(i % 5), "test") for i in range(50)] + [(None, "test"), (99.0, "test")]
    edges = W.BinEdges({"x": [0.0, 4.0, 9.0]}, {"x": 0})
    counts = PS.binned_counts(spark.createDataFrame(rows, "x double, split string"), "woe", {"x": "x_WOE"}, edges)
    got = {r.bin: r for r in PS.stability_index(counts).collect()}
    want = {0: (0, 2), 1: (50, 50), 2: (50, 0)}
    parts = {k: (max(b, .5) / 52 - max(a, .5) / 100) * math.log(max(b, .5) / 52 / (max(a, .5) / 100)) for k, (a, b) in want.items()}
    assert {k: (r.n_train, r.n_test) for k, r in got.items()} == want
    assert (got[0].lo, got[1].lo, got[1].hi, got[2].hi) == (None, 0, 4, 9)
    assert all(r.psi_part == pytest.approx(parts[k]) and r.psi == pytest.approx(sum(parts.values())) for k, r in got.items())


def test_population_stability_query(spark, small_dir):
    rows = jobs.population_stability(spark, small_dir).collect()
    n = distinct_accounts(read_accounts(spark, small_dir)).count()
    total = Counter()
    for r in rows:
        total[r.kind, r.name] += r.n_train + r.n_test
        assert r.psi >= 0
    assert len(total) == len(C.WOE_MODEL_FEATURES) + 2 and all(v == n for (kind, _), v in total.items() if kind == "woe")


def test_gains_example(spark):
    scored = spark.createDataFrame([("m", p, y) for p, y in ((0.9, 1), (0.7, 0), (0.4, 1), (0.1, 0))] + [("good", 0.5, 0)], "model string, prob double, label int")
    got = {(r.model, r.decile): (r.cum_capture, r.lift) for r in M.gains_table(scored).collect()}
    assert got == {("m", 1): (0.5, 2), ("m", 3): (0.5, 0), ("m", 6): (1, 2), ("m", 8): (1, 0), ("good", 1): (0, None)}


def test_bands_and_fairness(spark):
    rows = [("m", 350.0, 0, "male"), ("m", 349.9, 1, "male"), ("m", 900.0, 0, "female"), ("m", 580.0, 0, "female"), ("m", 700.0, 1, "male"), ("m", 300.0, 0, None)]
    scores = spark.createDataFrame([(*r, None, "other") for r in rows], "model string, score double, label int, sex string, education string, marriage string")
    bands = {r.band_low: (r.n_accounts, r.approval_share) for r in SC.score_band_report(scores).collect()}
    assert bands == {300: (2, 0), 350: (1, 0), 850: (1, 1), 550: (1, 1), 700: (1, 1)}
    fair = {(r.feature, r.level): r for r in SC.approval_fairness(scores).collect()}
    assert set(fair) == {("sex", "male"), ("sex", "female"), ("marriage", "other")}
    male = fair["sex", "male"]
    assert (male.n, male.good_declined_share) == (3, 1) and male.approval_ratio == pytest.approx(1 / 3)


def test_folds_are_even(spark):
    accounts = spark.range(1003).select("id", (F.col("id") % 7 == 0).cast("int").alias("label"))
    sizes = SA.stratified_folds(accounts, 5).groupBy("label", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r.label == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    assert sum(r["count"] for r in sizes) == 1003


@pytest.fixture(scope="module")
def folded(spark, small_dir):
    accounts = encode_accounts(distinct_accounts(read_accounts(spark, small_dir)).withColumn("split", F.lit("train")))
    return SA.stratified_folds(accounts, 3).cache()
