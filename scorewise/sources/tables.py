"""Readers for the account, score and coefficient tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C

SCORE_DDL = "id bigint, model string, prob double, label int, scored_at timestamp"
COEFFICIENT_DDL = "model string, term string, coef double"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """card_accounts, cast to the declared types (a no-op when the file already has them)."""
    df = read_table(spark, base_dir, "card_accounts")
    return df.select(*[F.expr(f"CAST(`{n}` AS {t}) AS `{n}`") for n, t in C.ACCOUNT_COLUMNS])


def read_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "account_scores")
    return df.select(F.col("id").cast("bigint"), F.col("model").cast("string"), F.col("prob").cast("double"),
                     F.col("label").cast("int"), F.col("scored_at").cast("timestamp"))


def read_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "model_coefficients")
    return df.select(F.col("model").cast("string"), F.col("term").cast("string"), F.col("coef").cast("double"))


def distinct_accounts(accounts: DataFrame, key: str = C.KEY) -> DataFrame:
    """One row per account. A repeated key is an exact copy of its row, so keeping any one row per
    key is exact; the hash aggregate on the key is the only shuffle."""
    return accounts.dropDuplicates([key])


def table_pattern(base_dir: str, name: str) -> str:
    """A path pattern that matches only the named table. Streams take a pattern for a single file as well as for a folder of part files."""
    return f"{base_dir}/{name}.parque[t]"
