"""Shards by fixed virtual slots: records hash into thousands of slots, and a small versioned map gives slots to shards.

The slot of a record never changes. Balancing and rebalancing only edit the map, so the bytes that move are those of the
slots that the edit names. All row work is SQL expressions; the driver sees one row per slot.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.llm.common import fresh_folder, read_table, text_bytes

SLOTS = 8192
SHARDS = 40
#: What a record takes besides its text.
RECORD_BYTES = 16


def slot_bytes(rows: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes per slot of rows with `slot` and `size`."""
    found = {r["slot"]: r["bytes"] for r in rows.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()}
    return [found.get(s, 0) for s in range(slots)]


def balanced_map(sizes: list[int], shards: int) -> list[int]:
    """A shard for every slot, largest slots first, each to the shard with the fewest bytes so far."""
    load = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        held, shard = load[0]
        placed[slot] = shard
        heapq.heapreplace(load, (held + sizes[slot], shard))
    return placed


def rebalanced_map(current: list[int], sizes: list[int], shards: int) -> list[int]:
    """The map edited for another number of shards or for grown slots, moving few bytes.

    Slots of shards that no longer exist, and slots that overfill a shard, go to the emptiest shards; all others stay.
    """
    fair = sum(sizes) / shards
    load, placed, loose = [0] * shards, list(current), []
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        if current[slot] < shards and load[current[slot]] + sizes[slot] <= fair:
            load[current[slot]] += sizes[slot]
        else:
            loose.append(slot)
    heap = [(held, shard) for shard, held in enumerate(load)]
    heapq.heapify(heap)
    for slot in loose:
        held, shard = heap[0]
        placed[slot] = shard
        heapq.heapreplace(heap, (held + sizes[slot], shard))
    return placed


def save_map(spark: SparkSession, folder: str, version: int, placed: list[int]) -> None:
    """Stores one version of the slot-to-shard map; earlier versions stay readable."""
    shards = ",".join(map(str, placed))
    spark.sql(f"SELECT posexplode(array({shards})) AS (slot, shard)").coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The given or latest version of the map: one row per slot."""
    versions = spark.read.schema("slot int, shard int, version int").parquet(folder)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("slot", "shard")


def rebalance(rows: DataFrame, folder: str, shards: int) -> DataFrame:
    """Edits the latest map in `folder` for the bytes that `rows` (`slot`, `size`) now hold and for `shards` shards, and stores it as the next version."""
    spark = rows.sparkSession
    version = spark.read.schema("slot int, shard int, version int").parquet(folder).agg(F.max("version")).first()[0]
    current = [r["shard"] for r in load_map(spark, folder, version).orderBy("slot").collect()]
    save_map(spark, folder, version + 1, rebalanced_map(current, slot_bytes(rows, len(current)), shards))
    return load_map(spark, folder, version + 1)


def assign_shards(rows: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Gives rows with `slot` their shard and their gapless position in it.

    Rows are numbered within their slot; the slots of a shard follow each other. The map has one row per slot, so it is broadcast.
    """
    counts = rows.groupBy("slot").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = slot_map.join(counts, "slot").select("slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("slot").orderBy(*order)) - 1
    return rows.withColumn("place", place).join(F.broadcast(firsts), "slot").withColumn("position", F.col("first") + F.col("place")).drop("first", "place")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spreads all documents over the shards so that the shards hold nearly equal bytes.

    The slot is a hash of the id and the text, so that rows without an id, or with the same one, still spread; rows that are equal
    in both share a slot. Null and empty texts take RECORD_BYTES.
    """
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (text_bytes("text") + RECORD_BYTES).alias("size"), F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(SLOTS)).cast("int").alias("slot"))
    maps = fresh_folder(spark, "shard-map")
    save_map(spark, maps, 1, balanced_map(slot_bytes(rows), SHARDS))
    placed = assign_shards(rows, load_map(spark, maps, 1), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))
