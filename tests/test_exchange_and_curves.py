"""CSV exchange, calibrated probabilities and thinned ROC curves against brute force and their laws."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scorewise.operators import metrics as M
from scorewise.operators.calibration import calibrated_probabilities
from scorewise.plans import jobs
from scorewise.sources.csv_tables import exchange, read_csv, write_csv


def test_csv_keeps_every_value(spark, tmp_path):
    # Made-up cells that are hard to write as CSV.
    texts = [None, "", " ", "  x ", "NA", "null", '"', '""', 'a"b', '"a"', "\\", "\\\"", "a,b", ",", "a\nb", "a\r\nb", "\r", "\n", "'", "#x", "\t", "é漢🙂", " ", "\x01",
             "c00", "\\N", "x" * 5000]
    doubles = [None, 0.1, -0.0, 1e300, 5e-324, 1 / 3, 123456789012345.67, math.inf, -math.inf, math.nan]
    rows = [(i, t, texts[-i - 1], doubles[i % len(doubles)], None if i % 3 else i, bool(i % 2)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, a string, b string, d double, n int, f boolean").repartition(3)
    back = exchange(df, str(tmp_path / "t"))
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert all(r.a == texts[r.id] for r in back.collect())
    text_first = df.select("a", "b")
    assert sorted(map(repr, exchange(text_first, str(tmp_path / "s")).collect())) == sorted(map(repr, text_first.collect()))


def test_csv_write_replaces_the_table(spark, tmp_path):
    table = str(tmp_path / "t")
    write_csv(spark.range(5), table)
    write_csv(spark.range(2), table)
    assert read_csv(spark, table, spark.range(1).schema).count() == 2
    assert exchange(spark.range(0), table).count() == 0
    with pytest.raises(ValueError):
        write_csv(spark.range(1).select(F.array("id").alias("x")), table)


def test_csv_exchange_query(spark, small_dir):
    sheet = spark.read.parquet(f"{small_dir}/account_sheet.parquet")
    back = jobs.csv_exchange(spark, small_dir)
    assert back.schema.names == sheet.schema.names and back.count() == sheet.count()
    assert back.exceptAll(sheet).count() == 0


def isotonic(points):
    """Best non-decreasing fit of (prob, n, bad), by its min-max formula."""
    points = sorted(points)
    rate = lambda a, b: Fraction(sum(p[2] for p in points[a:b]), sum(p[1] for p in points[a:b]))
    return {p[0]: float(max(min(rate(a, b) for b in range(i + 1, len(points) + 1)) for a in range(i + 1))) for i, p in enumerate(points)}


@pytest.mark.parametrize("parts", [2, 5, 128])
def test_calibration_matches_brute_force(spark, parts):
    rng = random.Random(parts)
    rows = []
    shapes = {"rising": lambda p: p, "flat": lambda p: 0.3, "falling": lambda p: 1 - p, "waves": lambda p: p * 5 % 1, "all good": lambda p: 0}
    for model, shape in shapes.items():
        for _ in range(150):
            p = rng.randrange(45) / 45
            rows.append((model, p, int(rng.random() < shape(p))))
    rows += [("one", 0.5, 1), ("one", None, 0), ("example", 0.1, 0), ("example", 0.4, 1), ("example", 0.7, 0), ("example", 0.9, 1)]
    want = {}
    for model in {r[0] for r in rows}:
        probs = {r[1] for r in rows if r[0] == model and r[1] is not None}
        labels = {p: [r[2] for r in rows if r[:2] == (model, p)] for p in probs}
        fit = isotonic([(p, len(x), sum(x)) for p, x in labels.items()])
        want |= {(model, p): (len(x), sum(x) / len(x), fit[p]) for p, x in labels.items()}
    got = calibrated_probabilities(spark.createDataFrame(rows, "model string, prob double, label int"), parts=parts).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.n, r.bad_rate, r.calibrated) == pytest.approx(want[r.model, r.prob], abs=1e-12), (r.model, r.prob)


@pytest.mark.parametrize("parts", [2, 7, 128])
def test_thinned_curve(spark, parts):
    rng = random.Random(parts)
    rows = [(m, rng.randrange(60) / 60, int(rng.random() < 0.5)) for m in "ab" for _ in range(130)]
    rows += [("example", p, y) for p, y in ((0.9, 1), (0.7, 1), (0.4, 0), (0.1, 0))] + [("good only", 0.5, 0)]
    scored = spark.createDataFrame(rows, "model string, prob double, label int")
    got = {}
    for r in M.thinned_roc_curve(scored, parts=parts).collect():
        got.setdefault(r.model, set()).add((r.threshold, r.fpr, r.tpr))
    assert {t for t, _, _ in got["example"]} == {None, 0.7, 0.1} and "good only" not in got
    for model in "ab":
        steps = [(p, sum(r[2] for r in rows if r[:2] == (model, p)), sum(1 - r[2] for r in rows if r[:2] == (model, p)))
                 for p in sorted({r[1] for r in rows if r[0] == model}, reverse=True)]
        full, b, g = [(None, 0, 0)], 0, 0
        for p, bad, good in steps:
            b, g = b + bad, g + good
            full.append((p, g, b))
        kept = [x for i, x in enumerate(full) if i in (0, len(full) - 1)
                or (x[1] - full[i - 1][1]) * (full[i + 1][2] - x[2]) != (x[2] - full[i - 1][2]) * (full[i + 1][1] - x[1])]
        assert got[model] == {(p, x / g, y / b) for p, x, y in kept}


def test_csv_files_are_compressed(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "id / 7D AS x")
    assert exchange(rows, str(tmp_path / "t")).count() == 20_000
    files = list(tmp_path.rglob("part-*"))
    text = sum(len(f"{r.id},{r.x}\n") for r in rows.collect())
    assert files and sum(f.stat().st_size for f in files) < text / 2
