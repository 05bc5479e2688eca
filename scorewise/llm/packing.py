"""Packing of token sequences by cutting-stock column generation.

Documents longer than a sequence fill whole sequences first. What remains of each document is a length to be cut from
sequences of fixed capacity: a linear program over patterns (how many pieces of each length share a sequence) is solved
over the length histogram, with new patterns priced by knapsack dynamic programming. Patterns are used a whole number of
times and given to documents ranked within their length. The few documents left over by rounding, or by lengths that fit
no pattern closely, are laid end to end and cut where a sequence is full, so only the last sequence needs much padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.llm.common import read_table, saved, with_running_totals
from scorewise.llm.tokens import encoder, slices, tokenizer_file

CAPACITY = 2048
END_ID = 1
#: Lengths are rounded up to a multiple of this for the patterns.
GRAIN = 8
#: Patterns whose sequences would be padded by more than this share are not used.
MOST_PADDING = 0.01
#: The program ends when its patterns are proven to need at most this share, or one sequence, more than the best ones.
TOLERANCE = 5e-4
ENCODED = "row long, doc_id long, n_tokens long, ids binary"
PIECES = ("doc_id long, sequence_id long, offset long, start long, length long, doc_tokens long, ids binary")


def price(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The pattern of greatest total value that fits the capacity (unbounded knapsack), and that value."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room], choice[room] = best[room - 1], -1
        fits = int(np.searchsorted(sizes, room, side="right"))
        if fits:
            gains = best[room - sizes[:fits]] + values[:fits]
            i = int(gains.argmax())
            if gains[i] > best[room] + 1e-12:
                best[room], choice[room] = gains[i], i
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        i = choice[room]
        pattern[i] += i >= 0
        room -= sizes[i] if i >= 0 else 1
    return pattern, float(best[capacity])


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product by numpy's own loops: the threads of a linear algebra library can hang in a process that has forked."""
    return np.einsum("ij,j...->i...", a, b)


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each (a fraction) so that the sizes' demand takes nearly the fewest sequences.

    Revised simplex: the basis starts with one pattern per size, and the pattern of best price enters until the
    price, or the sum of all lengths, proves the solution to be within TOLERANCE, or one sequence, of the optimum.
    """
    basis = np.diag((capacity // sizes).astype(float))
    inverse, used = np.diag(1 / np.diag(basis)), demand / np.diag(basis)
    bound = float((sizes * demand).sum()) / capacity
    for step in range(1, 50 * len(sizes) + 50):
        duals = inverse.sum(axis=0)
        pattern, value = price(np.maximum(duals, 0), sizes, capacity)
        # Dividing the solution by the best price gives a bound that no set of patterns can beat.
        total = float(used.sum())
        bound = max(bound, total / value)
        if total - bound <= max(1, TOLERANCE * total):
            break
        change = product(inverse, pattern)
        ratio = np.where(change > 1e-7, used / np.where(change > 1e-7, change, 1), np.inf)
        # Of patterns that run out together, the one with the largest share leaves: small divisors would blur the inverse.
        leaves = int(np.where(ratio <= ratio.min() + 1e-9, change, 0).argmax())
        basis[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= change[:, None] * row
        inverse[leaves] = row
        if step % 100 == 0:  # One Newton step removes the rounding errors gathered so far.
            inverse = 2 * inverse - product(inverse, product(basis, inverse))
        used = np.maximum(product(inverse, demand), 0)
    return [(basis[:, i], used[i]) for i in range(len(sizes)) if used[i] > 0]


def plan_patterns(histogram: dict[int, int], capacity: int, grain: int) -> tuple[list[tuple], int]:
    """Rows (size, first_rank, end_rank, per_sequence, first_sequence) that give ranked documents to sequences, and the number of sequences."""
    if not histogram:
        return [], 0
    sizes = np.array(sorted(histogram))
    demand = np.array([histogram[s] for s in sizes.tolist()], float)
    rank, rows, sequences = np.zeros(len(sizes), np.int64), [], 0
    for pattern, times in cutting_patterns(sizes, demand, capacity // grain):
        times, pattern = math.floor(times + 1e-6), pattern.astype(np.int64)
        here = pattern > 0
        times = min(times, int(((demand.astype(np.int64) - rank)[here] // pattern[here]).min()))
        if times > 0 and (pattern * sizes).sum() * grain >= (1 - MOST_PADDING) * capacity:
            for i in np.flatnonzero(here).tolist():
                rows.append((int(sizes[i]), int(rank[i]), int(rank[i] + times * pattern[i]), int(pattern[i]), sequences))
            rank += times * pattern
            sequences += times
    return rows, sequences


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids, closed by `end_id`, under a unique row number. The result must be saved before it is read twice."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, bounds = words.encode(piece.column("text"), end_id)
                n = piece.num_rows
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(bounds * ids.itemsize), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + n)), piece.column("doc_id"), pa.array(np.diff(bounds)), data.cast(pa.binary())],
                                                 ["row", "doc_id", "n_tokens", "ids"])
                row += n

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, grain: int = GRAIN) -> DataFrame:
    """Packs all documents (`doc_id`, `text`) into sequences of at most `capacity` tokens.

    Returns one row per piece: its document, sequence and offset there, its start in the document, and its ids as
    little-endian unsigned 32-bit integers. Null texts are empty and hold only the end id; repeated rows are packed
    separately. Sequences are to be padded at their end.
    """
    spark = docs.sparkSession
    encoded = saved(encode_documents(docs, tokenizer, end_id), "encoded")
    lengths = encoded.select("row", F.floor(F.col("n_tokens") / capacity).alias("full"), (F.col("n_tokens") % capacity).alias("rest"),
                             F.ceil(F.col("n_tokens") % capacity / grain).alias("size"))
    histogram = {r["size"]: r["n"] for r in lengths.groupBy("size").agg(F.count("*").alias("n")).collect()}
    rows = sum(histogram.values())
    plan, patterned = plan_patterns({k: n for k, n in histogram.items() if k}, capacity, grain)
    slots = spark.createDataFrame(plan, "size long, first_rank long, end_rank long, per_sequence long, first_sequence long")
    ranked = with_running_totals(lengths.withColumn("one", F.lit(1)), "size", "row", {"rank": "one"}, max(histogram.values(), default=0))
    placed = (ranked.join(F.broadcast(slots), (ranked["size"] == slots["size"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")), "left")
              .select("row", "full", "rest", (F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("per_sequence"))).alias("sequence"))
              .withColumn("loose", F.when(F.col("sequence").isNull(), F.col("rest")).otherwise(0)).withColumn("all", F.lit(0)))
    placed = saved(with_running_totals(placed, "all", "row", {"blocks": "full", "at": "loose"}, rows), "placed")
    sums = placed.agg(F.coalesce(F.sum("full"), F.lit(0)), F.coalesce(F.sum("loose"), F.lit(0))).first()
    loose_from = patterned + sums[0]

    together = Window.partitionBy("sequence").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.where("sequence IS NOT NULL").withColumn("at", F.coalesce(F.sum("rest").over(together), F.lit(0)))
    places = whole.unionByName(placed.where("sequence IS NULL")).select("row", "blocks", "sequence", "at")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = encoder(tokenizer).id_type
        names = [f.split()[0] for f in PIECES.split(", ")]
        for batch in batches:
            out: list[tuple] = []
            for doc, blocks, sequence, at, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "blocks", "sequence", "at", "ids")), strict=True):
                ids = np.frombuffer(data, kind).astype("<u4")
                full = len(ids) // capacity * capacity
                spans = [(patterned + blocks + i, 0, i * capacity, capacity) for i in range(full // capacity)]
                if full < len(ids) and sequence is not None:
                    spans.append((sequence, at, full, len(ids) - full))
                while sequence is None and full < len(ids):
                    n = min(len(ids) - full, capacity - at % capacity)
                    spans.append((loose_from + at // capacity, at % capacity, full, n))
                    full, at = full + n, at + n
                out += [(doc, s, o, start, n, len(ids), ids[start:start + n].tobytes()) for s, o, start, n in spans]
            yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.binary() if n == "ids" else pa.int64())
                                              for n, c in zip(names, zip(*out, strict=True) if out else [[]] * 7, strict=True)})

    return encoded.join(places, "row").select("doc_id", "blocks", "sequence", "at", "ids").mapInArrow(cut, PIECES)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents and returns every piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
