"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets.

One permutation spreads the shingles over a circle of 2**32 places; a second one, shifted by one place per coordinate,
gives all coordinates of a signature. Coordinates are banded, and documents that agree in a band are candidates.
With 32 bands of 4, a pair at a similarity of 0.75 is missed with a chance of 5 in a million.

Documents with equal sets are one class. Within a bucket, classes are compared with one pivot, not with each other, and a bucket is
done when all it holds is connected. Classes of other buckets are compared where they share one of their rarest shingles, as any two
sets that are similar enough do, so every pair of a bucket is either confirmed, refuted or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.common import read_table, saved
from scorewise.llm.components import connected_components
from scorewise.llm.tokens import slices
from scorewise.llm.words import HASHED_BYTES, NOT_SPACE, Words, mix, words_of

SHINGLE = 5
BANDS, ROWS = 32, 4
#: Shingles hashed at a time; they stay in a core's cache.
CHUNK = 1 << 15
SIGNED = "row long, doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Words:
    """The distinct word shingles of each text, ascending; a text of fewer words is one shingle, one without words has none."""
    words, bounds = words_of(texts, NOT_SPACE)
    sets = []
    for at, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        here = words[at:end]
        n = min(size, len(here))
        total = np.full(max(len(here) - size + 1, min(n, 1)), n, np.uint64)
        for j in range(n):
            total = mix(total + here[j:j + len(total)])
        sets.append(np.unique(total))
    return Words(np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]))


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of 32-bit values, in place."""
    shifted = x >> np.uint32(16)
    for factor, shift in ((0x85EBCA6B, 13), (0xC2B2AE35, 16)):
        x ^= shifted
        x *= np.uint32(factor)
        np.right_shift(x, np.uint32(shift), out=shifted)
    x ^= shifted
    return x


def signatures(sets: Words, coordinates: int) -> np.ndarray:
    """One row of MinHash coordinates per set; sets must not be empty."""
    places = (mix(sets.hashes) >> np.uint64(32)).astype(np.uint32)
    n = len(sets.bounds) - 1
    out, doc = np.full((n, coordinates), 0xFFFFFFFF, np.uint32), 0
    while doc < n:
        until = max(doc + 1, int(np.searchsorted(sets.bounds, sets.bounds[doc] + CHUNK, side="right")) - 1)
        here, starts = places[sets.bounds[doc]:sets.bounds[until]], sets.bounds[doc:until] - sets.bounds[doc]
        for k in range(coordinates):
            out[doc:until, k] = np.minimum.reduceat(_second_permutation(here - np.uint32(k)), starts)
        doc = until
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A bucket key per band; equal only for equal bands in the same position."""
    n, coordinates = signature.shape
    bands = signature.reshape(n, coordinates // rows, rows).astype(np.uint64)
    key = np.broadcast_to(np.arange(coordinates // rows, dtype=np.uint64), bands.shape[:2])
    for j in range(rows):
        key = mix(key + bands[:, :, j] + np.uint64(1))
    return key.view(np.int64)


def sign_documents(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document: set size, a 128-bit key of its set, and its bucket keys (none without shingles). Save it before reading it twice."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece in slices(batch, "text", HASHED_BYTES):
                sets, n = shingle_sets(piece.column("text")), piece.num_rows
                size = np.diff(sets.bounds)
                filled = np.flatnonzero(size)
                keys = np.zeros((2, n), np.uint64)
                for i, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets.hashes ^ np.uint64(salt)), dtype=np.uint64)])
                    keys[i] = total[sets.bounds[1:]] - total[sets.bounds[:-1]]
                buckets = np.zeros(0, np.int64)
                if len(filled):
                    buckets = band_keys(signatures(Words(sets.hashes, np.append(sets.bounds[filled], sets.bounds[-1])), bands * rows), rows).ravel()
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum((size > 0) * bands)]).astype(np.int32), pa.array(buckets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), piece.column("doc_id"), piece.column("text_key"), pa.array(size), *map(pa.array, keys.view(np.int64)), lists],
                    ["row", "doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"])
                row += n

    return _texts(docs).mapInArrow(sign, SIGNED)


def _texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _sets_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The shingle set of each class, from the text of the document that stands for it."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", HASHED_BYTES):
                sets = shingle_sets(piece.column("text"))
                lists = pa.ListArray.from_arrays(sets.bounds.astype(np.int32), pa.array(sets.hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([piece.column("node"), lists], ["node", "shingles"])

    texts, c = _texts(docs), classes.select("node", F.col("doc_id").alias("of"), F.col("text_key").alias("key"))
    chosen = texts.join(c, texts["doc_id"].eqNullSafe(c["of"]) & (texts["text_key"] == c["key"]))
    return chosen.select("node", "text").mapInArrow(shingle, "node long, shingles array<long>").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least `percent` of their union."""
    a, b = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    return (pairs.join(b, "b").join(a, "a")
            .withColumn("both", F.size(F.array_intersect("set_a", "set_b")))
            .where(F.col("both") * 100 >= percent * (F.size("set_a") + F.size("set_b") - F.col("both"))).select("a", "b"))


def _rare_pairs(classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of `classes` (`node`, `n_shingles`, `component`) from different components that can be links, by their rarest shingles.

    Shingles are put in one order, rare ones first. Two sets that share enough must share one of the few that come first in each: as many as
    may be missing from the other, and one more. Shingles that only one component holds need no look.
    """
    held = classes.join(sets, "node").select("node", "component", "n_shingles", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("holders"), (F.min("component") < F.max("component")).alias("apart")).where("holders > 1")
    listed = F.sort_array(F.collect_list(F.struct("holders", "shingle", "apart"))).alias("common")
    ordered = held.join(saved(common, "common-shingles"), "shingle").groupBy("node", "component", "n_shingles").agg(listed)
    ordered = ordered.withColumn("own", F.col("n_shingles") - F.size("common"))
    first = F.expr(f"slice(common, 1, int(greatest(0, n_shingles - ({percent} * n_shingles + 99) div 100 + 1 - own)))")
    entries = saved(ordered.select("node", "component", F.col("n_shingles").alias("size"), "own", F.posexplode(first).alias("at", "c")).where("c.apart")
                    .select("node", "component", "size", (F.col("own") + F.col("at")).alias("at"), "c.shingle"), "rare-shingles")
    x, y = (entries.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "size", "at")]) for side in "xy")
    shared = f"({percent} * (size_x + size_y) + {99 + percent}) div {100 + percent}"
    pairs = x.join(y, "shingle").where(f"component_x < component_y AND at_x <= size_x - {shared} AND at_y <= size_y - {shared}")
    return pairs.select(F.greatest("node_x", "node_y").alias("a"), F.least("node_x", "node_y").alias("b")).distinct()


def link_classes(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame | None:
    """Each linked class (`node`) with the smallest node it reaches as `component`; None without links."""
    entries = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = saved(entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "shared-buckets")
    entries = saved(entries.join(shared, "bucket", "left_semi"), "bucket-entries")
    if entries.isEmpty():
        return None
    sets = saved(_sets_of(docs, classes.join(entries.select("node").distinct(), "node", "left_semi")), "shingle-sets")
    pivots = entries.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node", F.lit(1)), "node", "n_shingles")).alias("p")).select(
        "bucket", F.col("p.node").alias("pivot"), F.col("p.n_shingles").alias("size"))
    near = entries.join(pivots, "bucket").where((F.col("node") != F.col("pivot")) & (100 * F.least("n_shingles", "size") >= percent * F.greatest("n_shingles", "size")))
    pairs = saved(near.select(F.least("node", "pivot").alias("b"), F.greatest("node", "pivot").alias("a")).distinct(), "pairs")
    links = saved(_confirmed(pairs, sets, percent), "links")
    joined = entries.withColumn("component", F.col("node"))
    if not links.isEmpty():
        joined = entries.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    joined = saved(joined, "entries-in-components")
    # Only classes of buckets that hold several components can have links that no pivot has shown.
    apart = joined.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("bucket")
    still_open = saved(joined.join(apart, "bucket", "left_semi").select("node", "n_shingles", "component").distinct(), "open-classes")
    links = saved(links.unionByName(_confirmed(_rare_pairs(still_open, sets, percent), sets, percent)), "all-links")
    return None if links.isEmpty() else connected_components(links)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document (`doc_id`, `text`): set size, the smallest doc_id it reaches over links, and whether it is kept.

    Null, empty and blank texts have no set and no links, and are kept. Rows with a null doc_id take part; a component of only
    such rows has a null component_id. Of rows repeated with the same doc_id, all have the same answer.
    `row` numbers the rows.
    """
    signed = saved(sign_documents(docs), "signed")
    keys = ["n_shingles", "set_a", "set_b"]
    groups = saved(signed.where("n_shingles > 0").groupBy(*keys).agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id")), "set-groups")
    classes = saved(signed.join(groups.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node"), "classes")
    linked = link_classes(docs, classes, percent)
    groups = groups.withColumn("component", F.col("node")) if linked is None else (
        groups.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")))
    groups = saved(groups, "set-components")
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = saved(groups.join(least, "component").select(*keys, "component", "component_id"), "named-sets")
    out = signed.drop("bands").join(named, keys, "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row", "text_key", "component")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents that are near copies of each other, keeping one of each group."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")
