"""Exact top-k search by inner product over an impact-ordered index, read score at a time.

Vectors are turned into whole numbers. The impact of a component is what it has above the least of its block. Impacts are quantised digit by
digit, and a segment of the index holds one digit of all of them: the first segment the highest digits, the last one the units. For a batch
of queries a segment is read by one matrix product. What is still unread can add no more, and no less, than the lower digits allow, so reading
stops as soon as few vectors can be among the best k; those are scored exactly. A block is read in tiles, each with the k-th score found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.llm.common import read_table, saved
from scorewise.llm.ranked_search import best

K = 20
#: Steps per unit of a component.
SCALE = 64
QUERY_EVERY = 20
#: Vectors in a block of the index, and queries that a task answers from one block.
BLOCK_VECTORS, BLOCK_QUERIES = 1 << 15, 1024
#: Vectors and queries of one matrix product.
TILE_VECTORS, TILE_QUERIES = 4096, 256
#: Binary places of an impact in a segment.
DIGIT_BITS = 3
#: Reading stops early when at most this share of a tile can still be among the best.
FEW = 1 / 64
INDEX = "size long, block long, n long, row binary, vec_id binary, parts binary"
FOUND = "query_row long, query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows `row, vec_id, size, parts` with components as floor(scale * x); vectors that are null or hold null or non-finite components go."""
    good = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(double(x)) < double('Infinity'))"
    return vectors.where(good).selectExpr("monotonically_increasing_id() AS row", "CAST(vec_id AS long) AS vec_id", "CAST(size(embedding) AS long) AS size",
                                          f"transform(embedding, x -> floor({scale}D * x)) AS parts")


def matrix(table: pa.Table) -> np.ndarray:
    """The `parts` of rows of equal size, one row each."""
    return table.column("parts").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def index_block(table: pa.Table) -> pa.Table:
    """One block of the index."""
    first = table.slice(0, 1)
    data = {c: table.column(c).to_numpy() for c in ("row", "vec_id")} | {"parts": matrix(table)}
    return pa.table({"size": first.column("size"), "block": first.column("block"), "n": pa.array([table.num_rows], pa.int64())}
                    | {c: pa.array([x.astype("<i8").tobytes()], pa.binary()) for c, x in data.items()})


def segments(parts: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The digits of all impacts, highest first, and the most that the lower digits of one impact can add."""
    impact = parts - parts.min(axis=0)
    low = int(impact.max(initial=0)).bit_length()
    while True:
        high, low = low, max(0, low - DIGIT_BITS)
        yield ((impact & ((1 << high) - 1)) >> low << low).astype(float), (1 << low) - 1
        if not low:
            return


def possible(tile: list[tuple[np.ndarray, int]], base: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """Which vectors of a tile can be among the best k of each query, with a score of at least `least`; ties at the last place included."""
    n = len(tile[0][0])
    total = np.repeat((queries @ base)[:, None], n, axis=1)
    rise, fall = np.maximum(queries, 0).sum(axis=1), np.minimum(queries, 0).sum(axis=1)
    for digits, unread in tile:
        total += queries @ digits.T
        floor = least
        if n > k:
            floor = np.maximum(floor, np.partition(total, n - k, axis=1)[:, n - k] + unread * fall)
        # Sums of very large components are rounded.
        blur = 1e-12 * np.abs(total).max(initial=0)
        able = total >= (floor - unread * rise - blur)[:, None]
        if np.count_nonzero(able) <= FEW * able.size:
            break
    return able


def answer_from(block: dict, rows: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query (its number), ids and exact scores of the best k vectors of a block other than its own row; ties go to smaller ids."""
    row, vec_id = (np.frombuffer(block[c], "<i8") for c in ("row", "vec_id"))
    parts = np.frombuffer(block["parts"], "<i8").reshape(block["n"], -1)
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(parts), TILE_VECTORS):
        here = parts[at:at + TILE_VECTORS]
        tile, base = list(segments(here)), here.min(axis=0).astype(float)
        for first in range(0, len(queries), TILE_QUERIES):
            asked = slice(first, first + TILE_QUERIES)
            query, place = np.nonzero(possible(tile, base, queries[asked].astype(float), least[asked], k + 1))
            other = row[at + place] != rows[first + query]
            query, place = first + query[other], place[other]
            new = query, vec_id[at + place], np.einsum("ij,ij->i", queries[query], here[place])
            found = best(*(np.concatenate(pair) for pair in zip(found, new, strict=True)), k)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        least[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
    return found


def search(vectors: DataFrame, is_query: str, k: int = K, scale: int = SCALE) -> DataFrame:
    """For each row of `vectors` (`vec_id`, `embedding`) that meets the SQL condition `is_query`, the k other rows of highest score.

    Returns `query_id, rank, vec_id, score`. Only vectors of equal size are compared. Repeated rows are rows of their own: each is answered,
    and finds the others. Rows without an id, and null vectors or those with null or non-finite components, take no part.
    """
    rows = saved(quantised(vectors, scale), "vectors")
    blocks = -(-rows.count() // BLOCK_VECTORS) or 1
    queries = rows.where(is_query)
    parts = -(-queries.count() // BLOCK_QUERIES) or 1
    index = saved(rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("long")).groupBy("size", "block").applyInArrow(index_block, INDEX), "vector-index")

    def answer(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 4
        if index.num_rows and asked.num_rows:
            rows, ids = (asked.column(c).to_numpy() for c in ("row", "vec_id"))
            query, vec_id, score = answer_from(index.to_pylist()[0], rows, matrix(asked), k)
            found = [rows[query], ids[query], vec_id, score]
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["query_row", "query_id", "vec_id", "score"])

    # Every block meets every part of the queries once.
    dealt = queries.select("*", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(parts)).cast("long").alias("part"), F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))
    held = index.withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
    keys = ["size", "block", "part"]
    found = held.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(answer, FOUND)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector, against all others."""
    return search(read_table(spark, folder, "embeddings"), f"vec_id % {QUERY_EVERY} = 0")
