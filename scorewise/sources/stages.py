"""Stage tables and manifests: written once by a job, read back with declared schemas by later jobs.

Row-level stage tables are Parquet folders partitioned by ``split``, so a job reading only the test
part prunes the train files. Manifests are one-row JSON documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from .versions import latest_version, next_version

ENCODED_COLUMNS = (
    ("id", "bigint"), ("split", "string"), ("label", "int"),
    *[(n, t) for n, t in C.ACCOUNT_COLUMNS if n not in ("id", "label", "sex", "education", "marriage")],
    *C.DERIVED_COLUMNS,
    *[(d, "int") for d in C.DUMMY_COLS],
)
ENCODED_DDL = ", ".join(f"{n} {t}" for n, t in ENCODED_COLUMNS)
SCALED_COLUMNS = (("id", "bigint"), ("split", "string"), ("label", "int"),
                  *[(c, "double") for c in C.NUMERIC_FEATURES], *[(d, "int") for d in C.DUMMY_COLS])
SCALED_DDL = ", ".join(f"{n} {t}" for n, t in SCALED_COLUMNS)

FEATURE_MANIFEST_DDL = "numeric_cols array<string>, all_cols array<string>"
SELECTION_MANIFEST_DDL = "selected_features array<string>, woe_features array<string>, iv_results map<string,double>"
METRICS_MANIFEST_DDL = "models map<string, struct<auc: double, ks: double, ks_threshold: double, accuracy: double, f1: double>>"


def write_stage(df: DataFrame, path: str, partition_by: str | None = "split") -> None:
    """Overwrite ``path`` with df (replacing, never adding to, earlier content)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def read_stage(spark: SparkSession, path: str, ddl: str, split: str | None = None) -> DataFrame:
    """Read a stage table with its declared schema, columns in declared order; ``split`` prunes to
    one partition folder."""
    df = spark.read.schema(ddl).parquet(path)
    if split is not None:
        df = df.where(F.col("split") == F.lit(split))
    names = [f.split(" ")[0] for f in ddl.split(", ")]
    return df.select(*names)


def write_manifest(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


def read_manifest(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).json(path)


def publish_manifest(df: DataFrame, table: str, ddl: str) -> DataFrame:
    """Writes a new version of a manifest that other jobs find under ``table``, and returns it as read back."""
    write_manifest(df, next_version(df.sparkSession, table))
    return published_manifest(df.sparkSession, table, ddl)


def published_manifest(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    """The latest finished version of a manifest."""
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no manifest was published in {table}")
    return read_manifest(spark, path, ddl)


def keyed_metrics(metrics: DataFrame) -> DataFrame:
    """One row with the metrics of every model under its name; models are few."""
    values = F.struct(*[c for c in metrics.columns if c != "model"])
    return metrics.agg(F.map_from_entries(F.collect_list(F.struct("model", values))).alias("models"))


def metrics_rows(manifest: DataFrame) -> DataFrame:
    return manifest.select(F.explode("models").alias("model", "m")).select("model", "m.*")


def feature_manifest(encoded: DataFrame) -> DataFrame:
    """One row: the 27 numeric columns, and those followed by each dummy whose level occurs."""
    present = encoded.agg(*[F.max(F.col(d)).alias(d) for d in C.DUMMY_COLS]).collect()[0]
    dummies = [d for d in C.DUMMY_COLS if present[d] == 1]
    spark = encoded.sparkSession
    return spark.createDataFrame([(list(C.NUMERIC_FEATURES), list(C.NUMERIC_FEATURES) + dummies)], FEATURE_MANIFEST_DDL)


def selection_manifest(iv: DataFrame, positions: dict[str, int], threshold: float = C.IV_THRESHOLD) -> DataFrame:
    """One row: selected features in candidate order, their WOE names, and every IV rounded to four
    places (half to even). Built from the per-candidate IV table, a few dozen rows."""
    spark = iv.sparkSession
    rows = iv.select("feature", "iv", F.bround("iv", 4).alias("iv4")).collect()
    chosen = sorted((positions[r["feature"]], r["feature"]) for r in rows if r["iv"] > threshold)
    names = [f for _, f in chosen]
    ivs = {r["feature"]: float(r["iv4"]) for r in sorted(rows, key=lambda r: positions[r["feature"]])}
    return spark.createDataFrame([(names, [f + "_WOE" for f in names], ivs)], SELECTION_MANIFEST_DDL)
