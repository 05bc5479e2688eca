"""Sources and sinks: the workbook-export loader on odd lines, stage tables, manifests and the
current-scores table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from scorewise import config as C
from scorewise.operators.scores import upsert_current_scores
from scorewise.sources import sheet as SH
from scorewise.sources import stages as ST

CELLS = ", ".join(f"c{i:02d} string" for i in range(25))


def line(no, cells):
    cells = list(cells) + [None] * (25 - len(cells))
    return (no, *cells)


def test_load_accounts_odd_lines(spark):
    # Made-up export lines for the test: banner, header, padded and signed numbers, missing cells,
    # a repeated header, a total line, a note, a blank line and a repeated account line.
    good = ["700000000001", " 50000 ", "+2", "1", "2", "35", "-1", "0", "0", "0", "0", "-2",
            "100", "-20", "0", "0", "0", "0", "10", "0", "0", "0", "0", "0", "1"]
    rows = [
        line(1, [""] + [f"X{i}" for i in range(1, 24)] + ["Y"]),
        line(2, ["ID", "LIMIT_BAL", "SEX"]),
        line(3, good),
        line(4, ["700000000002", "NA", "", " ", "1.5", "1,000", "99999999999", "0", "0", "0", "0", "0",
                 "5", "5", "5", "5", "5", "5", "1", "1", "1", "1", "1", "1", "0"]),
        line(5, ["ID", "LIMIT_BAL"]),
        line(6, ["Total", "123456"]),
        line(7, ["Note: figures are provisional " * 50]),
        line(8, []),
        line(9, good),
        line(10, ["99999999999999999999999", "1"]),
    ]
    sheet = spark.createDataFrame(rows, f"line_no bigint, {CELLS}")
    got = SH.load_accounts(sheet)
    assert [f.name for f in got.schema] == [n for n, _ in C.ACCOUNT_COLUMNS]
    assert [f.dataType.simpleString() for f in got.schema] == [
        {"bigint": "bigint", "int": "int"}[t] for _, t in C.ACCOUNT_COLUMNS]
    out = sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0], r[1] is None))
    assert len(out) == 3
    first = out[0]
    assert first[:6] == (700000000001, 50000, 2, 1, 2, 35) and first[-1] == 1 and first[13] == -20
    assert out[1] == out[0]
    odd = out[2]
    assert odd[0] == 700000000002
    # 'NA', '', ' ', a decimal, a separator and an out-of-range int all read as null.
    assert odd[1:7] == (None, None, None, None, None, None)
    report = SH.load_report(sheet).collect()[0]
    assert (report["lines"], report["account_lines"], report["dropped_lines"]) == (10, 3, 7)
    reasons = {r["line_no"]: r["reason"] for r in SH.dropped_lines(sheet).collect()}
    assert reasons[2] == "header" and reasons[8] == "blank" and reasons[10] == "account number out of range"
    assert len(reasons) == 7


def test_stage_write_replaces_and_prunes(spark):
    path = tempfile.mkdtemp(prefix="scorewise-stage-") + "/t"
    df = spark.createDataFrame([(1, "train", 0.1), (2, "test", 0.2), (3, "test", None)], "id bigint, split string, x double")
    ddl = "id bigint, split string, x double"
    ST.write_stage(df, path)
    ST.write_stage(df, path)
    back = ST.read_stage(spark, path, ddl)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    assert [f.name for f in back.schema] == ["id", "split", "x"]
    assert sorted(r["id"] for r in ST.read_stage(spark, path, ddl, "test").collect()) == [2, 3]


def test_manifest_round_trip(spark):
    path = tempfile.mkdtemp(prefix="scorewise-manifest-") + "/m"
    iv = spark.createDataFrame([("b", 0.123456789), ("a", 0.00016), ("c", 0.02)], "feature string, iv double")
    manifest = ST.selection_manifest(iv, {"a": 1, "b": 2, "c": 3})
    ST.write_manifest(manifest, path)
    back = ST.read_manifest(spark, path, ST.SELECTION_MANIFEST_DDL).collect()[0]
    assert back == manifest.collect()[0]
    assert back["selected_features"] == ["b"] and back["woe_features"] == ["b_WOE"]
    assert back["iv_results"] == {"a": 0.0002, "b": 0.1235, "c": 0.02}


def test_current_scores_upsert(spark):
    t = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "gbdt", 0.2, 0, t), (1, "gbdt", 0.4, 0, t + dt.timedelta(days=3)), (2, "gbdt", None, 1, t),
            (2, "logistic", 0.7, 1, t)]
    df = spark.createDataFrame(rows, "id bigint, model string, prob double, label int, scored_at timestamp")
    table = tempfile.mkdtemp(prefix="scorewise-current-") + "/current"
    first = sorted(tuple(r) for r in upsert_current_scores(spark, df, table).collect())
    again = sorted(tuple(r) for r in upsert_current_scores(spark, df, table).collect())
    assert first == again
    assert [(r[0], r[1], r[2]) for r in first] == [(1, "gbdt", 0.4), (2, "logistic", 0.7)]
    late = spark.createDataFrame([(1, "gbdt", 0.9, 0, t + dt.timedelta(days=1))], df.schema)
    # A score older than the current one changes nothing; a newer one replaces it.
    assert sorted(tuple(r) for r in upsert_current_scores(spark, late, table).collect()) == first
    newer = spark.createDataFrame([(1, "gbdt", 0.1, 0, t + dt.timedelta(days=9))], df.schema)
    got = {(r["id"], r["model"]): r["prob"] for r in upsert_current_scores(spark, newer, table).collect()}
    assert got[(1, "gbdt")] == 0.1 and got[(2, "logistic")] == 0.7


def test_current_scores_survive_a_stopped_write(spark):
    t = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(i, "gbdt", i / 10, 0, t) for i in range(5)], "id bigint, model string, prob double, label int, scored_at timestamp")
    table = tempfile.mkdtemp(prefix="scorewise-current-") + "/current"
    upsert_current_scores(spark, rows, table)
    os.makedirs(f"{table}/v=00000002/_temporary")
    assert upsert_current_scores(spark, rows.limit(1), table).count() == 5


def test_feature_manifest_is_read_back(spark, small_dir):
    from scorewise.plans import jobs

    row = jobs.feature_manifest(spark, small_dir).first()
    assert len(row.numeric_cols) == 27 and row.all_cols[:27] == row.numeric_cols and set(row.all_cols[27:]) <= set(jobs.C.DUMMY_COLS)
