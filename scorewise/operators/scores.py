"""A current-scores table keyed by (id, model), kept up to date by upserts.

Each upsert merges the incoming scoring rows with the latest version of the table by the same
reduction as ``current_scores`` (latest non-null score wins) and writes the result as a new
version folder; readers take the highest finished version, so a stopped write loses no rows. The merge is idempotent: upserting rows
that are already merged produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.versions import latest_version, next_version
from .metrics import current_scores

CURRENT_DDL = "id bigint, model string, prob double, label int, scored_at timestamp"


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    path = latest_version(spark, table)
    return spark.read.schema(CURRENT_DDL).parquet(path) if path else None


def upsert_current_scores(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge ``incoming`` scoring rows into the table and return the new current version."""
    existing = read_current(spark, table)
    rows = incoming.select("id", "model", "prob", "label", "scored_at")
    if existing is not None:
        rows = rows.unionByName(existing)
    path = next_version(spark, table)
    current_scores(rows).write.parquet(path)
    return spark.read.schema(CURRENT_DDL).parquet(path)
