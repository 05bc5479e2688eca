"""Helpers shared by the text operators: written tables and numbering without one-task windows."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.session import work_dir

#: Rows of one group that a single window task numbers.
ROWS_PER_TASK = 50_000
#: Places in a map of hashes, a power of two, and those in a part of it that Spark puts together.
MAP_PLACES, MAP_PART = 1 << 23, 1 << 15


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder of this run in the session's shared checkpoint folder."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written to shared storage and read from there: cuts lineage and survives lost executors."""
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_totals(df: DataFrame, group: str, key: str, totals: dict[str, str], rows: int) -> DataFrame:
    """Adds, per new column name, the total of a long column over the earlier rows of the row's group.

    `key` is a unique long that orders a group's rows within hashed parts. Large groups are cut into parts of about
    ROWS_PER_TASK rows; the parts' totals, one row each, carry the counts over from part to part.
    `rows` is the number of rows of the largest group.
    """
    parts = -(-rows // ROWS_PER_TASK) or 1
    df = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(group, "_part").agg(*(F.sum(c).alias(f"_sum_{n}") for n, c in totals.items()))
    starts = sums.select(group, "_part", *(F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_from_{n}") for n in totals))
    counted = df.select("*", *(F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_in_{n}") for n, c in totals.items()))
    added = {n: F.col(f"_from_{n}") + F.col(f"_in_{n}") for n in totals}
    return counted.join(starts, [group, "_part"]).withColumns(added).drop(
        "_part", *(f"_from_{n}" for n in totals), *(f"_in_{n}" for n in totals))


def text_bytes(column: str) -> Column:
    """UTF-8 bytes of a text, none for null."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")


def map_of(hashes: DataFrame, places: int = MAP_PLACES) -> np.ndarray:
    """A bit for each place that a `hash` of the rows has, in a map of fixed size: a filter that may let others through, but loses none."""
    place = F.pmod("hash", F.lit(places)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros(places // 8, np.uint8)
    for r in parts:
        out[(r.part - 1) * MAP_PART // 8:r.part * MAP_PART // 8] = np.frombuffer(r.bits, np.uint8)
    return out


def on_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes have their place on the map."""
    place = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
