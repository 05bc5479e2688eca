"""Streaming jobs: results equal the batch computation, and a restart from the checkpoint with more
files neither loses nor repeats rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from scorewise.operators import features as FT
from scorewise.operators import scorecard as SC
from scorewise.operators import woe as W
from scorewise.sources.tables import distinct_accounts, read_accounts, read_coefficients, read_scores
from scorewise.streaming.monitor import daily_monitor, read_monitor, run_score_monitor, start_monitor
from scorewise.streaming.scoring import OUTPUT_DDL as SCORE_DDL
from scorewise.streaming.scoring import start_scoring

from .compare import assert_same_rows
from .conftest import data_dir


def _write_parts(df, folder, prefix, parts):
    """Write df as ``parts`` files named prefix-<i>.parquet, in arrival order, returning their paths."""
    ordered = df.withColumn("_part", F.abs(F.xxhash64("id", F.lit(9))) % parts)
    out = []
    for i in range(parts):
        path = f"{folder}/stage-{i}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(path)
        out.append(path)
    return out


def _move_into(spark, src_dir, dst_dir, name):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(src_dir)
    fs = src.getFileSystem(conf)
    part = [s.getPath() for s in fs.listStatus(src) if s.getPath().getName().endswith(".parquet")][0]
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, jvm.org.apache.hadoop.fs.Path(f"{dst_dir}/{name}"), False, conf)


def test_scoring_stream_restart(spark):
    base = data_dir("sf0.001")
    raw = read_accounts(spark, base)
    # Repeat some rows so that the stream sees each of them twice, in different files.
    raw = raw.unionByName(raw.where(F.col("id") % 5 == 0))
    feats = FT.derive_features(distinct_accounts(raw)).persist()
    _, _, woe = W.fit_woe(feats)
    model = SC.load_models(read_coefficients(spark, base))["woe_lr_2026a"]
    work = tempfile.mkdtemp(prefix="scorewise-stream-")
    staged = _write_parts(raw, f"{work}/staging", "accounts", 3)
    src = f"{work}/source"
    spark.createDataFrame([], "id bigint").limit(0).write.mode("overwrite").parquet(src)
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    for i, stage in enumerate(staged):
        _move_into(spark, stage, src, f"accounts-{i}.parquet")
        start_scoring(spark, f"{src}/accounts-*.parquet", model, woe, out, ckpt)
    got = spark.read.schema(SCORE_DDL).parquet(out)
    assert got.count() == got.select("id").distinct().count() == feats.count()
    expected = (SC.score_with_coefficients(feats, read_coefficients(spark, base).where(F.col("model") == "woe_lr_2026a"), woe)
                .select("id", SC.credit_score_expr(F.col("z")).alias("score")))
    expected = expected.withColumn("approved", F.col("score") >= 580)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns)


def test_monitor_stream_restart(spark):
    base = data_dir("sf0.001")
    scores = read_scores(spark, base)
    work = tempfile.mkdtemp(prefix="scorewise-monitor-")
    staged = _write_parts(scores, f"{work}/staging", "scores", 3)
    src = f"{work}/source"
    spark.createDataFrame([], "id bigint").limit(0).write.mode("overwrite").parquet(src)
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    for i, stage in enumerate(staged):
        _move_into(spark, stage, src, f"scores-{i}.parquet")
        start_monitor(spark, f"{src}/scores-*.parquet", out, ckpt)
    # A restart with nothing new keeps the result as it is.
    start_monitor(spark, f"{src}/scores-*.parquet", out, ckpt)
    got = read_monitor(spark, out)
    expected = daily_monitor(scores)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns)


def test_monitor_reads_a_table_of_part_files(spark):
    scores, folder = read_scores(spark, data_dir("sf0.001")), tempfile.mkdtemp(prefix="scorewise-parts-")
    scores.repartition(3).write.parquet(f"{folder}/account_scores.parquet")
    for base in (folder, data_dir("sf0.001")):
        got = run_score_monitor(spark, base)
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in daily_monitor(scores).collect()], got.columns)
