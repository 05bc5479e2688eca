"""Where jobs keep their state, and small file-system helpers that work on any Hadoop file system.

Stage tables, saved models and streaming checkpoints live under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage. Only when a session has none
(a local test session) do we create one.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder: ``spark.checkpoint.dir`` when configured, else the folder
    already given to the SparkContext, else (only then) a fresh local folder."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="scorewise-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_root(spark), "scorewise", *parts])


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the checkpoint folder and read from there: cuts lineage, and every later use sees the same rows."""
    path = work_dir(df.sparkSession, "written", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_key(path: str) -> str:
    """A short stable folder name for an input path."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:16]


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a report) that appears under its name only once it is complete."""
    fs, p = _jvm_path(spark, path)
    part = p.suffix(f".{uuid.uuid4().hex}.part")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(part, p) and not fs.exists(p):
        raise OSError(f"{path} could not be written")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        reader.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def input_fingerprint(spark: SparkSession, paths: list[str], params: dict | None = None) -> str:
    """A digest of the input files (name, length, modification time) and the job parameters, so that saved state is reused only for
    the same input. Spark lists the files and reads none of them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(F.count("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    blob = json.dumps({"files": [str(x) for x in seen], "params": params or {}}, sort_keys=True, default=str)
    return hashlib.sha1(blob.encode("utf-8")).hexdigest()[:16]
