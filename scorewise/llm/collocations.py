"""Phrases whose words stand together more often than their parts suggest, mined from the suffixes of all texts.

A suffix is a place in a text with the words that follow, at most as many as the longest phrase has. Suffixes are routed by their leading
words, so that all that begin alike meet in one task. There, multikey quicksort parts the pointers to them by one word after another into
smaller, equal and greater; an equal part is a phrase and its size the phrase's count, and parts that are too small are abandoned.

A suffix is routed by its first word, and by one more for every leading word that is hot, so no group holds more suffixes than a word that
is not hot has occurrences. Phrases of hot words only, which such a group would see in part, are routed as suffixes of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.llm.byte_tokens import gathered
from scorewise.llm.common import map_of, on_map, read_table, saved
from scorewise.llm.tokens import slices
from scorewise.llm.words import LOWER, mix, prefix_hashes, span_hashes, text_bytes_of, word_spans

MOST_WORDS, LEAST, BEST = 5, 100, 2000
#: Words with more occurrences than this are hot.
HOT = 1 << 20
#: Suffixes that a task sorts at a time, whole groups more or less.
SORTED = 1 << 20
#: Bytes of text taken apart at a time, and words whose suffixes are put together; more of them share their leading words in one row.
TEXT_BYTES, TOGETHER = 4 << 20, 2 << 20
NO_LANGUAGE = "und"
BREAK = np.isin(np.arange(256), [*map(ord, ".,;:!?"), *range(0x0A, 0x0E)])
WORD = ~BREAK & ~np.isin(np.arange(256), [0x20, 0x09])


class TextWords:
    """The words of a batch of texts: where they stand, the text of each, and hashes that differ between languages."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, bounds = text_bytes_of(texts)
        self.data = LOWER[data]
        self.start, self.end = word_spans(self.data, bounds, WORD)
        self.text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.start, bounds)))
        coded = languages.dictionary_encode()
        seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()], np.uint64)
        seed = seeds[coded.indices.to_numpy(zero_copy_only=False)]
        self.hashes = mix(mix(span_hashes(prefix_hashes(self.data), self.start, self.end) + (self.end - self.start).astype(np.uint64)) + seed[self.text])

    def joined(self) -> np.ndarray:
        """Whether each word stands in one piece of text with the next."""
        breaks = np.concatenate([[0], np.cumsum(BREAK[self.data])])
        return np.append((breaks[self.start[1:]] == breaks[self.end[:-1]]) & (self.text[1:] == self.text[:-1]), False)[:len(self.start)]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))


def word_counts(docs: DataFrame, least: int) -> DataFrame:
    """Per language the words with at least `least` occurrences, and a row without `word` for the number of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", TEXT_BYTES):
                languages = piece.column("lang")
                words = TextWords(piece.column("text"), languages)
                distinct, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
                length = words.end[at] - words.start[at]
                spelled = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)),
                                                      pa.py_buffer(gathered(words.data, words.start[at], length)))
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), languages.take(pa.array(words.text[at])), spelled, pa.array(n)],
                                                 ["hash", "lang", "word", "n"])
                text, n = np.unique(words.text, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(text), np.int64)), languages.take(pa.array(text)), pa.nulls(len(text), pa.string()),
                                                  pa.array(n)], ["hash", "lang", "word", "n"])

    counted = _texts(docs).mapInArrow(count, "hash long, lang string, word string, n long")
    return counted.groupBy("hash", "lang", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull())


def run_lengths(joined: np.ndarray, most: int) -> np.ndarray:
    """For each place, 1 and the number of joints that follow without a gap, at most `most`."""
    length, going = np.ones(len(joined), np.int64), np.ones(len(joined), bool)
    for step in range(most - 1):
        going[:len(joined) - step] &= joined[step:]
        going[len(joined) - step:] = False
        length += going
    return length


def routed_suffixes(docs: DataFrame, frequent: np.ndarray, hot: np.ndarray, most: int) -> DataFrame:
    """Suffixes by the leading words (`head`) that route them; `tails` holds the next `most` - 1 words of each (0: none), `times` how often it occurs."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, hot))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for piece in slices(batch, "text", TEXT_BYTES):
                words = TextWords(piece.column("text"), piece.column("lang"))
                waiting.append((words.hashes, words.joined()))
                size += len(words.hashes)
                if size >= TOGETHER:
                    yield _routed(*map(np.concatenate, zip(*waiting, strict=True)), *shared.value, most)
                    waiting, size = [], 0
        if size:
            yield _routed(*map(np.concatenate, zip(*waiting, strict=True)), *shared.value, most)

    return _texts(docs).mapInArrow(route, "route long, head array<long>, tails array<long>, times array<int>")


def _routed(words: np.ndarray, joined: np.ndarray, frequent: np.ndarray, hot: np.ndarray, most: int) -> pa.RecordBatch:
    known = on_map(frequent, words)
    length = run_lengths(joined & known & np.append(known[1:], False), most)
    depth = np.minimum(run_lengths(on_map(hot, words), most), length)
    at = np.flatnonzero(length > 1)
    length, depth = length[at], depth[at]
    short = [(at[depth > size], size) for size in range(2, most)]
    at = np.concatenate([at, *(a for a, _ in short)])
    length, depth = (np.concatenate([x, *(np.full(len(a), size) for a, size in short)]) for x in (length, depth))
    padded = np.append(words, np.zeros(2 * most, np.uint64))
    key = depth.astype(np.uint64)
    for i in range(most):
        key = np.where(i < depth, mix(key + padded[at + i]), key)
    tails = np.column_stack([np.where(depth + i < length, padded[at + depth + i], 0) for i in range(most - 1)]).astype(np.uint64)
    whole = key
    for i in range(most - 1):
        whole = mix(whole + tails[:, i])
    _, one, times = np.unique(whole, return_index=True, return_counts=True)
    order = np.argsort(key[one], kind="stable")
    one, times = one[order], times[order]
    first = np.flatnonzero(np.append(True, key[one][1:] != key[one][:-1])[:len(one)])
    bounds = np.append(first, len(one))
    sizes = depth[one[first]]
    return pa.RecordBatch.from_arrays(
        [pa.array(key[one[first]].view(np.int64)),
         pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(gathered(padded, at[one[first]], sizes).view(np.int64))),
         pa.ListArray.from_arrays((bounds * (most - 1)).astype(np.int32), pa.array(tails[one].ravel().view(np.int64))),
         pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(times.astype(np.int32)))], ["route", "head", "tails", "times"])


def frequent_beginnings(columns: np.ndarray, times: np.ndarray, pointers: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Sorts suffixes by multikey quicksort as far as needed. For each beginning with `least` occurrences: a suffix, its words, and the count.

    `columns` holds the suffixes' first words, second words and so on, 0 after the last.
    """
    parts = [(pointers, 0)]
    while parts:
        here, depth = parts.pop()
        words = columns[depth][here]
        pivot = sorted((words[0], words[len(words) // 2], words[-1]))[1]
        equal = words == pivot
        same = here[equal]
        n = int(times[same].sum())
        if pivot and n >= least:
            yield int(same[0]), depth + 1, n
            if depth + 1 < len(columns):
                parts.append((same, depth + 1))
        if len(same) < len(here):
            smaller = words < pivot
            for side in (here[smaller], here[~(smaller | equal)]):
                if len(side) and times[side].sum() >= least:
                    parts.append((side, depth))


def mined(batches: Iterator[pa.RecordBatch], least: int, most: int, enough: int) -> Iterator[pa.RecordBatch]:
    """The frequent phrases of suffixes that come sorted by `route`, taking whole routes of about `enough` suffixes at a time."""
    def phrases(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        route, heads, tails, times = (table.column(c).combine_chunks() for c in ("route", "head", "tails", "times"))
        columns = np.ascontiguousarray(tails.flatten().to_numpy().view(np.uint64).reshape(-1, most - 1).T)
        row_ends = np.cumsum(times.value_lengths().to_numpy())
        times, route = times.flatten().to_numpy().astype(np.int64), route.to_numpy()
        first = np.flatnonzero(np.append(True, route[1:] != route[:-1]))
        bounds = np.concatenate([[0], row_ends[np.append(first[1:], len(route)) - 1]])
        totals = np.add.reduceat(times, bounds[:-1])
        words, counts = [], []
        for i in np.flatnonzero(totals >= least).tolist():
            head = heads[int(first[i])].as_py()
            if len(head) > 1:
                words.append(head)
                counts.append(int(totals[i]))
            for suffix, size, n in frequent_beginnings(columns, times, np.arange(bounds[i], bounds[i + 1]), least):
                words.append(head + columns[:size, suffix].view(np.int64).tolist())
                counts.append(n)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.int64())), pa.array(counts, pa.int64())], ["words", "a"])

    waiting, size = [], 0
    for batch in batches:
        while batch.num_rows:
            if waiting and size >= enough:
                route = batch.column("route").to_numpy()
                border = int(np.searchsorted(route, waiting[-1].column("route")[-1].as_py(), side="right"))
                waiting.append(batch.slice(0, border))
                batch = batch.slice(border)
                if batch.num_rows:
                    yield phrases(waiting)
                    waiting, size = [], 0
                continue
            ends = np.cumsum(batch.column("times").value_lengths().to_numpy())
            until = int(np.searchsorted(ends, enough - size)) + 1
            waiting.append(batch.slice(0, until))
            size += int(ends[min(until, len(ends)) - 1])
            batch = batch.slice(until)
    if waiting:
        yield phrases(waiting)


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int, most: int, hot: int, enough: int) -> DataFrame:
    """All phrases of 2 to `most` words with at least `least` occurrences `a`, as hashes of their words."""
    spelled = words.where("word IS NOT NULL")
    suffixes = routed_suffixes(docs, map_of(spelled), map_of(spelled.where(F.col("n") > hot)), most)
    return suffixes.repartition("route").sortWithinPartitions("route").mapInArrow(
        lambda batches: mined(batches, least, most, enough), "words array<long>, a long")


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, most: int = MOST_WORDS, percent: int = 100, hot: int = HOT,
                 enough: int = SORTED) -> DataFrame:
    """The `best` phrases of each language of `docs` (`text`, `lang`): lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to `most` words and `a` >= `least` occurrences, and does not cross a mark or a line end. Of the ways to cut it in two, with
    `l` and `r` occurrences of the parts, the one counts that explains it best: the lowest 1000 * a * n / (l * r), `n` being all words of the
    language. A phrase goes if a longer frequent one that holds it has at least `percent` % of its occurrences. Null and empty texts have no
    words; a null language is `und`; repeated rows count each time; other columns are not read.
    """
    words = saved(word_counts(docs, least), "words")
    phrases = saved(frequent_phrases(docs, words, least, most, hot, enough), "phrases")
    counts = phrases.unionByName(words.where("word IS NOT NULL").select(F.array("hash").alias("words"), F.col("n").alias("a")))
    longer = phrases.where("size(words) > 2").select(F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))")).alias("words"), "a")
    covered = longer.groupBy("words").agg(F.max("a").alias("within"))
    left = phrases.join(covered, "words", "left").where(F.col("within").isNull() | (100 * F.col("within") < percent * F.col("a"))).select("words", "a")

    spelling = left.select("words", "a", F.posexplode("words").alias("at", "hash")).join(words.select("hash", "lang", "word"), "hash")
    named = spelling.groupBy("words", "a").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    named = named.select("words", "a", "lang", F.array_join("spelled.word", " ").alias("phrase"))
    totals = words.where("word IS NULL").select("lang", "n")
    cuts = named.join(totals, "lang").select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    parts = (cuts.withColumn("head", F.expr("slice(words, 1, cut)")).withColumn("rest", F.expr("slice(words, cut + 1, size(words) - cut)"))
             .join(counts.select(F.col("words").alias("head"), F.col("a").alias("l")), "head")
             .join(counts.select(F.col("words").alias("rest"), F.col("a").alias("r")), "rest"))
    score = F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * n) div (CAST(l AS DECIMAL(38, 0)) * r)")
    scored = parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest fixed phrases of each language: candidates for a glossary, and boilerplate that a corpus repeats."""
    return collocations(read_table(spark, folder, "documents"))
