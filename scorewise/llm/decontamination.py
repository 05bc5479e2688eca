"""Benchmark decontamination with suffix arrays over the training texts.

Every batch of documents is a shard with its own suffix array over words. Each suffix of each benchmark item is searched
in it by binary search, word by word, which gives its longest verbatim match and all places of its windows. Words that no
item holds cannot be part of a match, nor can runs of item words shorter than the shortest window, so the array leaves them out.
Items are searched in blocks of bounded size; a document passes all blocks in one task, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.common import read_table
from scorewise.llm.tokens import slices
from scorewise.llm.words import ALPHANUMERIC, HASHED_BYTES, words_of

WINDOW = 10
#: Bytes of item texts that one block holds, unless a single item is longer.
BLOCK_BYTES = 16 << 20


class Block(NamedTuple):
    """Items' words as numbers from 1, each item followed by a 0."""

    vocabulary: np.ndarray
    words: np.ndarray
    #: Per suffix that begins a window: where, the window's length, and the item.
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    ids: list[str]


def block_of(items: list[tuple], window: int) -> Block:
    found = words_of(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC)
    vocabulary, number = np.unique(found.hashes, return_inverse=True)
    words = np.insert(number + 1, found.bounds[1:], 0)
    sizes = np.diff(found.bounds)
    first = found.bounds[:-1] + np.arange(len(sizes))
    per_item = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    item = np.repeat(np.arange(len(sizes)), per_item)
    start = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    return Block(vocabulary, np.append(words, 0), start, np.minimum(sizes, window)[item], item, [str(i) for i, _ in items])


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the sorted length; a 0 ends a suffix."""
    rank, step = np.unique(words, return_inverse=True)[1] + 1, 1
    rank[words == 0] = 0
    while True:
        later = np.zeros_like(rank)
        later[:-step] = rank[step:]
        later[rank == 0] = 0
        key = rank * (len(rank) + 2) + later
        new = np.unique(key, return_inverse=True)[1] + (key.min(initial=0) > 0)
        new[rank == 0] = 0
        step *= 2
        if step >= len(words) or new.max(initial=0) == rank.max(initial=0) and (new == rank).all():
            return np.argsort(new, kind="stable")
        rank = new


def search(words: np.ndarray, order: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window suffix of the block: its longest match in words, and the range of `order` whose suffixes begin with its window."""
    n = len(block.start)
    low, high = np.zeros(n, np.int64), np.full(n, len(order))
    first, last, longest = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    live, depth = np.arange(n), 0
    padded = np.append(words, 0)
    while len(live):
        wanted = block.words[block.start[live] + depth]
        bounds = []
        for side in (0, 1):
            lo, hi = low[live].copy(), high[live].copy()
            while (open_ := lo < hi).any():
                middle = (lo + hi) // 2
                at = padded[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words))]
                right = open_ & (at < wanted + side)
                lo, hi = np.where(right, middle + 1, lo), np.where(open_ & ~right, middle, hi)
            bounds.append(lo)
        matched = (wanted > 0) & (bounds[0] < bounds[1])
        live, depth = live[matched], depth + 1
        low[live], high[live], longest[live] = bounds[0][matched], bounds[1][matched], depth
        whole = live[block.length[live] == depth]
        first[whole], last[whole] = low[whole], high[whole]
    return longest, first, last


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, those that touch or overlap joined."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the range that each belongs to."""
    size = last - first
    owner = np.repeat(np.arange(len(size)), size)
    return first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size), owner


def find_in_shard(texts: pa.Array, block: Block) -> tuple[np.ndarray, list, list, np.ndarray]:
    """Per text: number of words, hit spans as flat (start, end) word numbers, ids of the items found, longest match."""
    found = words_of(texts, ALPHANUMERIC)
    n = len(texts)
    at = np.searchsorted(block.vocabulary, found.hashes)
    known = np.zeros(len(at), bool)
    if len(block.vocabulary):
        known = block.vocabulary[np.minimum(at, len(block.vocabulary) - 1)] == found.hashes
    number = np.insert(np.where(known, at + 1, 0), found.bounds[1:], 0)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], (number > 0).view(np.int8), [0]])))
    start, end = edge[::2], edge[1::2]
    keep = end - start >= block.length.min(initial=1)
    place, _ = _expand(start[keep], end[keep] + 1)
    words = np.append(number, 0)[place]
    spans, items, longest = [[] for _ in range(n)], [[] for _ in range(n)], np.zeros(n, np.int64)
    if len(words) and len(block.start):
        order = suffix_array(words)
        match, first, last = search(words, order, block)
        hits, suffix = _expand(first, last)
        if len(hits):
            spot = place[order[hits]]
            text_bounds = found.bounds + np.arange(n + 1)
            doc = np.searchsorted(text_bounds, spot, side="right") - 1
            np.maximum.at(longest, doc, match[suffix])
            for d, i in np.unique(np.column_stack([doc, block.item[suffix]]), axis=0).tolist():
                items[d].append(block.ids[i])
            a, b = merge_spans(spot, spot + block.length[suffix])
            owner = np.searchsorted(text_bounds, a, side="right") - 1
            for d, s, e in zip(owner.tolist(), (a - text_bounds[owner]).tolist(), (b - text_bounds[owner]).tolist(), strict=True):
                spans[d] += [s, e]
    return np.diff(found.bounds), spans, items, longest


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """The items' ids and texts in blocks of bounded size, fetched partition by partition."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text IS NOT NULL").toLocalIterator():
        if block and size + len(row.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row.item_id or "", row.text))
        size += len(row.text)
    if block:
        yield block


def find_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, into: str = "found") -> DataFrame:
    """Adds to documents with a `text` the struct `found`, or `into`: what they share with the items (`item_id`, `text`).

    A window is `window` consecutive words of an item, or a whole shorter item. `found` holds `n_words`, the merged `spans`
    of words in occurring windows (start, end, start, ...), the distinct ids of their `items`, null ids as "", and the longest
    match in words, which may be longer than a window. Null and empty texts have no words; without items nothing is found. Repeated
    rows are searched alike. A column that already has its name is replaced.
    """
    docs = docs.drop(into)
    schema = docs.schema
    out = docs.withColumn(into, F.expr("named_struct('n_words', 0L, 'spans', array(0L), 'items', array(''), 'longest', 0L)"))
    spark = docs.sparkSession
    column = next(i for i, f in enumerate(schema.fields) if f.name.lower() == "text")

    def finder(shared, first: bool):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = block_of(shared.value, window)
            for batch in batches:
                for piece in slices(batch, batch.schema.names[column], HASHED_BYTES):
                    n_words, spans, found, longest = find_in_shard(piece.column(column), block)
                    if not first:
                        for i, old in enumerate(piece.column(piece.num_columns - 1).to_pylist()):
                            both = np.array(old["spans"] + spans[i], np.int64)
                            spans[i] = np.column_stack(merge_spans(both[::2], both[1::2])).ravel().tolist()
                            found[i], longest[i] = found[i] + old["items"], max(longest[i], old["longest"])
                    result = pa.StructArray.from_arrays(
                        [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.int64())),
                         pa.array([sorted(set(f)) for f in found], pa.list_(pa.string())), pa.array(longest, pa.int64())],
                        ["n_words", "spans", "items", "longest"])
                    yield pa.RecordBatch.from_arrays([*piece.columns[:-1], result], names=piece.schema.names)
        return find

    first = True
    for block in item_blocks(items, block_bytes):
        out = out.mapInArrow(finder(spark.sparkContext.broadcast(block), first), out.schema)
        first = False
    return out if not first else out.mapInArrow(finder(spark.sparkContext.broadcast([]), True), out.schema)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and of which items."""
    found = find_benchmark(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "found.n_words",
        F.expr("aggregate(transform(found.spans, (x, i) -> if(i % 2 = 1, x, -x)), 0L, (n, x) -> n + x)").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"), F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"), F.col("found.longest").alias("longest_match"), F.col("found.spans").alias("spans"))
