"""Removal of long byte strings that occur more than once in a collection, found exactly.

Every window of 400 bytes has an anchor: the 200 bytes in it with the smallest hash. Equal windows have equal anchors in
the same place, so only windows around repeated anchors can repeat. The windows of one anchor are tested together: when
their union occurs twice, all of them repeat. Where it does not, they are split into blocks and then single windows, one
occurrence standing for all equal ones. Every test counts equal hashes, with partial counts before each shuffle, so a
passage that a third of all documents share costs no more than a rare one. Windows are told apart by 128-bit hashes.

Windows can also be counted in words. A text is then a row of word hashes instead of bytes, and all else stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.common import map_of, on_map, read_table, saved
from scorewise.llm.decontamination import merge_spans
from scorewise.llm.tokens import slices
from scorewise.llm.words import (ALPHANUMERIC, BYTE_VALUES, HASHED_BYTES, LOWER, NOT_SPACE, byte_values, mix, prefix_hashes, span_hashes,
                                 text_bytes_of, word_spans)

WINDOW = 400
BLOCK = 16
PLACE = np.uint64((1 << 28) - 1)
#: Places in the map of repeated anchors, 8 MB.
CORE_PLACES = 1 << 26
OTHER_VALUES = byte_values(0x2545F4914F6CDD1D)
ANCHORS = "row long, low int, size int, place int, core long, key_a long, key_b long"
BLOCKS = "of_a long, of_b long, n long, low int, size int, core long, key_a long, key_b long"
#: Turns texts into one array of bytes or of word hashes, and the n+1 bounds of the texts in it.
Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _bare_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between white space, without the ASCII marks around them; words of marks alone stay whole."""
    start, end = word_spans(data, bounds, NOT_SPACE)
    letters = np.append(np.flatnonzero(ALPHANUMERIC[LOWER[data]]), len(data))
    first, after = np.searchsorted(letters, start), np.searchsorted(letters, end)
    lettered = first < after
    return np.where(lettered, letters[first], start), np.where(lettered, letters[after - 1] + 1, end)


def word_hashes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words, one text after another, and the texts' n+1 bounds. Null has none."""
    data, bounds = text_bytes_of(texts)
    start, end = _bare_words(data, bounds)
    return mix(span_hashes(prefix_hashes(data), start, end) + (end - start).astype(np.uint64)), np.searchsorted(start, bounds)


def _prefixes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """`prefix_hashes` for bytes or word hashes."""
    return prefix_hashes(data, values) if data.dtype == np.uint8 else prefix_hashes(np.arange(len(data)), mix(data ^ values[0]))


def _keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit hashes per span."""
    length = (end - start).astype(np.uint64)
    return [mix(span_hashes(_prefixes(data, v), start, end) + length).view(np.int64) for v in (BYTE_VALUES, OTHER_VALUES)]


def anchors(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share an anchor, as (text, first start, last start, anchor's place, anchor's hash)."""
    n, short = len(data), window // 2
    none = (np.zeros(0, np.int64),) * 5
    if n < window:
        return none
    at = np.arange(n - short + 1)
    core = mix(span_hashes(_prefixes(data), at, at + short))
    least, width, wanted = (core & ~PLACE) | at.astype(np.uint64), 1, window - short + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    text = np.searchsorted(bounds, np.arange(len(least)), side="right") - 1
    start = np.flatnonzero(np.arange(len(least)) + window <= bounds[text + 1])
    if not len(start):
        return none
    place, text = (least[start] & PLACE).astype(np.int64), text[start]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(text) != 0)]))
    last = np.append(new[1:], len(start)) - 1
    return text[new], start[new], start[last], place[new], core[place[new]].view(np.int64)


def _find_cores(window: int, units: Units):
    """The hashes of all anchors alone."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", HASHED_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(anchors(*units(piece.column("text")), window)[-1])], ["hash"])
    return find


def _find_anchors(window: int, units: Units, repeated: Broadcast):
    """The windows of the anchors that can occur again, by a map of repeated ones."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", HASHED_BYTES):
                data, bounds = units(piece.column("text"))
                found = anchors(data, bounds, window)
                again = on_map(repeated.value, found[-1].view(np.uint64))
                text, low, high, place, core = (x[again] for x in found)
                row = piece.column("row").to_numpy()[text]
                columns = [row, (low - bounds[text]).astype(np.int32), (high - low).astype(np.int32), (place - low).astype(np.int32), core,
                           *_keys(data, low, high + window)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "low", "size", "place", "core", "key_a", "key_b"])
    return find


def _cut_contexts(window: int, units: Units):
    """The bytes, or word hashes, of all windows of each chosen anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", HASHED_BYTES):
                out = []
                data, bounds = units(piece.column("text"))
                for base, chosen in zip(bounds[:-1].tolist(), piece.column("chosen").to_pylist(), strict=True):
                    out += [(c["key_a"], c["key_b"], c["n"], c["place"], data[base + c["low"]:base + c["low"] + c["size"] + window].tobytes()) for c in chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                    ["of_a", "of_b", "n", "place", "bytes"])
    return cut


def _split(window: int, step: int, unit: type):
    """Blocks of `step` windows per context, in steps from the anchor, so that equal windows fall into equal blocks.

    A row with `low` and `size` is split only there. `core` hashes the bytes that all windows of the whole block share.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                texts = batch.column("bytes")
                data = np.frombuffer(b"".join(texts.to_pylist()), unit)
                length = np.array([len(t.as_buffer()) for t in texts], np.int64) // data.itemsize
                base = np.cumsum(length) - length
                place = batch.column("place").to_numpy().astype(np.int64)
                first, last = batch.column("low").to_numpy().astype(np.int64), batch.column("high").to_numpy().astype(np.int64)
                from_, to = (first - place) // step, (last - place) // step
                count = to - from_ + 1
                row = np.repeat(np.arange(len(count)), count)
                block = from_[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                begin = block * step + place[row]
                low, high = np.maximum(begin, first[row]), np.minimum(begin + step - 1, last[row])
                core = span_hashes(_prefixes(data), base[row] + begin + step - 1, base[row] + begin + window)
                core = mix(core + mix(block.view(np.uint64))).view(np.int64)
                ids = [batch.column(c).to_numpy()[row] for c in ("of_a", "of_b", "n")]
                columns = [*ids, low.astype(np.int32), (high - low).astype(np.int32), core, *_keys(data, base[row] + low, base[row] + high + window)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["of_a", "of_b", "n", "low", "size", "core", "key_a", "key_b"])
    return split


def _texts_of(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts whose `row` is chosen, and few others: whole texts are not shuffled only to find that nobody asked for them."""
    wanted = texts.sparkSession.sparkContext.broadcast(map_of(chosen.select(F.col("row").alias("hash"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(on_map(wanted.value, batch.column("row").to_numpy().view(np.uint64))))

    return texts.mapInArrow(keep, "row long, text string")


def _undecided(groups: DataFrame, name: str) -> DataFrame:
    """Groups whose core also stands in another group: their windows may repeat there."""
    shared = saved(groups.groupBy("core").agg(F.count("*").alias("groups")).where("groups > 1").select("core"), name)
    return groups.join(shared, "core", "left_semi")


def repeated_spans(texts: DataFrame, window: int = WINDOW, in_words: bool = False) -> DataFrame:
    """For `row` (a long) and `text`: per row with repeats, the `spans` (start, end) of bytes in windows that start more than once anywhere; spans may repeat and overlap.

    With `in_words`, `window` and `spans` count words instead of bytes.
    """
    units, unit = (word_hashes_of, np.uint64) if in_words else (text_bytes_of, np.uint8)
    long = texts.select("row", "text").where(F.octet_length("text") >= window)
    cores = long.select("text").mapInArrow(_find_cores(window, units), "hash long").groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    repeated = texts.sparkSession.sparkContext.broadcast(map_of(cores, CORE_PLACES))
    found = saved(long.mapInArrow(_find_anchors(window, units, repeated), ANCHORS), "anchors")
    groups = saved(found.groupBy("core", "key_a", "key_b").agg(F.count("*").alias("n"), F.min(F.struct("row", "low", "size", "place")).alias("one")), "anchor-groups")
    whole = groups.where("n > 1").select(F.col("key_a").alias("of_a"), F.col("key_b").alias("of_b"), F.lit(0).alias("low"), F.col("one.size").alias("size"))

    chosen = saved(_undecided(groups, "shared-anchors").select("one.row", F.struct("key_a", "key_b", "n", "one.low", "one.size", "one.place").alias("c"))
                   .groupBy("row").agg(F.collect_list("c").alias("chosen")), "chosen-anchors")
    contexts = saved(_texts_of(long, chosen).join(chosen, "row").dropDuplicates(["row"]).select("text", "chosen").mapInArrow(
        _cut_contexts(window, units), "of_a long, of_b long, n long, place int, bytes binary"), "contexts")
    ranged = contexts.withColumns({"low": F.lit(0), "high": (F.octet_length("bytes") / np.dtype(unit).itemsize - window).cast("int")})
    blocks = saved(ranged.mapInArrow(_split(window, BLOCK, unit), BLOCKS), "blocks")
    block_groups = saved(blocks.groupBy("core", "key_a", "key_b").agg(F.sum("n").alias("n"), F.min(F.struct("of_a", "of_b", "low", "size")).alias("one")), "block-groups")
    open_blocks = _undecided(block_groups, "shared-blocks").select("n", "one.*")
    # Blocks equal to the one that stands for them are repeated as a whole, so only that one is looked at again.
    single = open_blocks.withColumn("high", F.col("low") + F.col("size")).drop("size").join(contexts.drop("n"), ["of_a", "of_b"])
    windows = saved(single.mapInArrow(_split(window, 1, unit), BLOCKS), "windows")
    window_groups = windows.groupBy("key_a", "key_b").agg(F.sum("n").alias("n"))

    def repeated(parts: DataFrame, counts: DataFrame) -> DataFrame:
        return parts.join(saved(counts.where("n > 1").select("key_a", "key_b"), "repeated"), ["key_a", "key_b"], "left_semi").select("of_a", "of_b", "low", "size")

    parts = whole.unionByName(repeated(blocks, block_groups)).unionByName(repeated(windows, window_groups))
    parts = saved(parts.groupBy("of_a", "of_b").agg(F.collect_set(F.struct("low", "size")).alias("parts")), "repeated-parts")
    hits = found.select("row", F.col("low").alias("base"), F.col("key_a").alias("of_a"), F.col("key_b").alias("of_b")).join(parts, ["of_a", "of_b"])
    spans = F.transform("parts", lambda p: F.struct((F.col("base") + p["low"]).alias("start"), (F.col("base") + p["low"] + p["size"] + window).alias("end")))
    return hits.select("row", spans.alias("spans")).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, words: int | None = None, into: str = "rest") -> DataFrame:
    """Adds to documents with a `doc_id` and `text` the struct `rest`, or `into`: bytes left (`kept`), `n_bytes`, `n_removed`, `n_spans` and `text`.

    Null and empty texts have no bytes. All occurrences are removed, the first one too. Rows repeated with their doc_id are
    occurrences like any other. Cuts may fall inside a character; `kept` is therefore binary, and `text` lacks such broken characters.
    With `words`, passages of so many words that occur more than once are removed as well, however few bytes they have.
    Both lengths must be over BLOCK. A column that already has its name is replaced.
    """
    docs = docs.drop(into)
    fields = "kept binary, n_bytes long, n_removed long, n_spans long, text string"
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id"), F.col("text").cast("string")))
    texts = keyed.select(F.col("_row").alias("row"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(texts, window).withColumn("in_words", F.lit(False))
    if words:
        spans = spans.unionByName(repeated_spans(texts, words, in_words=True).withColumn("in_words", F.lit(True)))
    of_kind = [F.flatten(F.collect_list(F.when(F.col("in_words") == kind, F.col("spans")))).alias(name) for name, kind in (("spans", False), ("passages", True))]
    spans = saved(spans.groupBy("row").agg(F.struct(*of_kind).alias("found")), "repeated-spans")
    names = docs.columns
    text = next(i for i, c in enumerate(names) if c.lower() == "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, found in zip(batch.column(text), batch.column(batch.num_columns - 1), strict=True):
                data = value.as_buffer().to_pybytes() if value.is_valid else b""
                if not found.is_valid:
                    out.append((data, len(data), 0, 0))
                    continue
                start, end, first, last = (found[name].values.field(i).to_numpy().astype(np.int64) for name in ("spans", "passages") for i in (0, 1))
                if len(first):
                    word_start, word_end = _bare_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                    start, end = np.concatenate([start, word_start[first]]), np.concatenate([end, word_end[last - 1]])
                start, end = merge_spans(start, end)
                kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)], strict=True))
                out.append((kept, len(data), int((end - start).sum()), len(start)))
            columns = [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            rest = pa.StructArray.from_arrays([*columns, pa.array([o[0].decode("utf-8", "ignore") for o in out], pa.string())],
                                              ["kept", "n_bytes", "n_removed", "n_spans", "text"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], rest], names=[*names, into])

    joined = keyed.join(spans.select(F.col("row").alias("_row"), F.col("found").alias("_found")), "_row", "left").select(*names, "_found")
    schema = docs.withColumn(into, F.lit(None).cast(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")).schema
    return joined.mapInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once every passage of 400 bytes that occurs elsewhere is removed."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256"))
