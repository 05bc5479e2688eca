"""Ranked search of all documents for a set of queries, by products of dense matrix tiles.

A document's score for a query is the sum, over the query's distinct terms, of the term's weight times its impact in the document. Both
are whole numbers. A tile of queries has a compact vocabulary of its own; the queries' weights and the documents' impacts over it are
dense matrices, multiplied in double precision. A product is below 44,000 * 1,000,000, so the sums of a tile of TILE_TERMS terms stay
below 2**53 and are exact; tiles are added as 64-bit integers. A task keeps the best documents of each query with all that tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.llm.common import read_table, saved
from scorewise.llm.tokens import slices
from scorewise.llm.words import ALPHANUMERIC, HASHED_BYTES, words_of

K = 50
#: How much of the document length counts, in percent, and ten times the repeats that give a term half its greatest impact in an average document.
LENGTH_PERCENT, SATURATION = 50, 20
TILE_QUERIES, TILE_TERMS, TILE_DOCS = 256, 4096, 1024
#: Terms of the queries that are searched in one pass over the documents; bounds what is broadcast.
BLOCK_TERMS = 1 << 20
NULL_ID = np.iinfo(np.int64).min


def query_terms(items: DataFrame) -> DataFrame:
    """One row per `item_id`: the hashes of its distinct terms. Rows that repeat an item_id are one query."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", HASHED_BYTES):
                found = words_of(piece.column("text"), ALPHANUMERIC)
                yield pa.RecordBatch.from_arrays([piece.column("item_id"), pa.ListArray.from_arrays(
                    found.bounds.astype(np.int32), pa.array(found.hashes.view(np.int64)))], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    split_items = items.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(split, f"item_id {kind}, terms array<long>")
    return split_items.select("item_id", F.explode("terms").alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def query_blocks(items: DataFrame, most: int) -> Iterator[list]:
    """The queries in blocks of about `most` terms, fetched partition by partition."""
    block, size = [], 0
    for row in query_terms(items).toLocalIterator():
        if block and size + len(row.terms) > most:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.terms)
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: `n`, all its terms with repeats, and how often it holds the terms of a sorted vocabulary, by their places in it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for piece in slices(batch, "text", HASHED_BYTES):
                words = words_of(piece.column("text"), ALPHANUMERIC)
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                doc = np.repeat(np.arange(piece.num_rows), np.diff(words.bounds))
                hit = known[place] == words.hashes
                entry, times = np.unique(doc[hit] * len(known) + place[hit], return_counts=True)
                bounds = np.searchsorted(entry, np.arange(piece.num_rows + 1) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(bounds, pa.array((entry % len(known)).astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))], ["doc_id", "n", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


def best(query: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query, equal scores by ascending doc_id."""
    order = np.lexsort((doc_id, -score, query))
    query = query[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], doc_id[order][keep], score[order][keep]


def query_tiles(query: np.ndarray, term: np.ndarray, weight: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For entries sorted by query: first and last query of a tile, its vocabulary, and the matrix of weights, terms by queries."""
    for first in range(0, int(query[-1]) + 1, TILE_QUERIES):
        lo, hi = np.searchsorted(query, [first, first + TILE_QUERIES])
        vocabulary, place = np.unique(term[lo:hi], return_inverse=True)
        until = int(query[hi - 1]) + 1
        for at in range(0, len(vocabulary), TILE_TERMS):
            here = vocabulary[at:at + TILE_TERMS]
            matrix = np.zeros((len(here), until - first))
            inside = (place >= at) & (place < at + TILE_TERMS)
            matrix[place[inside] - at, query[lo:hi][inside] - first] = weight[here[place[inside] - at]]
            yield first, until, here, matrix


def best_of_tile(doc_id: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, queries: tuple, least: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (query, doc_id, score) of a tile of documents that can be among the k best: at least the query's `least` and the tile's k-th score."""
    scores = np.zeros((len(doc_id), len(least)), np.int64)
    column = np.full(len(queries[2]), -1)
    for first, until, vocabulary, weights in query_tiles(*queries):
        column[vocabulary] = np.arange(len(vocabulary))
        inside = column[term] >= 0
        impacts = np.zeros((len(doc_id), len(vocabulary)))
        impacts[doc[inside], column[term[inside]]] = impact[inside]
        scores[:, first:until] += (impacts @ weights).astype(np.int64)
        column[vocabulary] = -1
    if len(doc_id) > k:
        least = np.maximum(least, np.partition(scores, len(doc_id) - k, axis=0)[len(doc_id) - k])
    row, query = np.nonzero((scores >= least) & (scores > 0))
    return query, doc_id[row], scores[row, query]


def search_block(docs: DataFrame, block: list, k: int) -> DataFrame:
    """The k best documents of each query of a block, from every task that read some."""
    spark = docs.sparkSession
    item_ids = pa.array([r.item_id for r in block])
    query = np.repeat(np.arange(len(block)), [len(r.terms) for r in block])
    vocabulary, term = np.unique(np.array([t for r in block for t in r.terms], np.int64).view(np.uint64), return_inverse=True)
    counts = saved(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for place, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[place] = n
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1)))
    shared = spark.sparkContext.broadcast((item_ids, (query, term, weight)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.zeros(len(ids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCS):
                tile = batch.slice(at, TILE_DOCS)
                doc_id, n = (tile.column(c).fill_null(NULL_ID).to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
                terms, times = tile.column("terms"), tile.column("times").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(tile.num_rows), terms.value_lengths().to_numpy(zero_copy_only=False))
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // max(n_terms, 1)
                impact = 1_000_000_000 * times // (1000 * times + SATURATION * length[doc])
                new = best_of_tile(doc_id, doc, terms.flatten().to_numpy(), impact, queries, least, k)
                found = best(*(np.concatenate(pair) for pair in zip(found, new, strict=True)), k)
                full = np.flatnonzero(np.bincount(found[0], minlength=len(ids)) == k)
                least[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(found[0])), pa.array(found[1], mask=found[1] == NULL_ID), pa.array(found[2])],
                                         ["item_id", "doc_id", "score"])

    return counts.where("size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = K, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The `k` highest-scoring documents (`doc_id`, `text`) of each query (`item_id` long, `text`): item_id, rank, doc_id, score.

    Only scores above 0 count; equal scores are ranked by doc_id, null first. Null and empty texts have no terms. Repeated documents
    are ranked one by one; the texts of a repeated item_id are one query. Other columns are not read.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in query_blocks(items, block_terms):
        found = found.unionByName(search_block(docs, block, k))
    order = [F.desc("score"), "doc_id"]
    # Every task returns k rows of a query, so they are thinned in parts before one task ranks those of a query.
    parts = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    some = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most relevant to each benchmark item: where to look first for paraphrased leaks."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
