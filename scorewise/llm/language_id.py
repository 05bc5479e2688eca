"""Language identification by fusing evidence with Bayes' rule.

The likelihood of a text comes from counts of letter trigrams per declared language, over all documents. The declared language
is a witness of known reliability. The prior is that of the host: its own counts, smoothed towards those of its address suffix, which
are smoothed towards those of the whole collection. All counts are grouped aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.common import read_table, saved
from scorewise.llm.tokens import slices
from scorewise.llm.words import HASHED_BYTES, LOWER, text_bytes_of

IDENTIFIED = pa.struct([("language", pa.string()), ("probability", pa.float64()), ("accepted", pa.bool_())])
BUCKETS = 1 << 14
#: A language is known when so many documents declare it; in small collections, this share of the declared documents is enough.
LEAST_DOCUMENTS, LEAST_SHARE = 20, 0.001
#: Distinct trigrams of languages that a task counts before it passes them on, and scores that it holds at a time; both bound its memory.
COUNTED, SCORES = 1 << 21, 1 << 21
#: How often a declared language is right.
DECLARED_RIGHT = 0.9
#: Trigrams overlap, so each counts as a third of independent evidence.
TRIGRAM_WEIGHT = 1 / 3
#: Weight, in documents, of the level above in the prior of a host or suffix.
SMOOTHING = 20
LEAST_PROBABILITY = 0.5
IS_LETTER = (np.arange(256) >= 0x80) | ((np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A))
LETTERS = np.where(IS_LETTER, np.arange(256), 0x20).astype(np.uint32)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all trigrams that hold a letter, and the text that each belongs to.

    A space is put before and after each text, so that every text with a letter has a trigram.
    """
    data, bounds = text_bytes_of(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    number, size = np.arange(len(texts)), np.diff(bounds)
    letter = np.full(len(data) + 2 * len(texts), 0x20, np.uint32)
    letter[np.arange(len(data)) + 2 * np.repeat(number, size) + 1] = LETTERS[LOWER[data]]
    code = letter[:-2] << 16 | letter[1:-1] << 8 | letter[2:]
    text = np.repeat(number, size + 2)
    good = (code != 0x202020) & (text[:-2] == text[2:])
    return ((code[good] * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int64), text[:-2][good]


def declared_language(declared: Column, text: Column) -> Column:
    """The primary tag of the language that the markup names, else of the declared one; null if none."""
    attributes = F.regexp_extract(F.coalesce(text, F.lit("")), r"(?i)<html(\s[^>]*)", 1)
    markup = F.regexp_extract(attributes, r"(?i)\slang\s*=\s*[\"']?([a-z]{2,3})", 1)
    return F.lower(F.nullif(F.coalesce(F.nullif(markup, F.lit("")), F.regexp_extract(F.coalesce(declared, F.lit("")), "^[A-Za-z]{2,3}", 0)), F.lit("")))


class Trigrams(NamedTuple):
    """What the trigrams say for each language. Only counted ones are stored: entries `bounds[i]` to `bounds[i + 1]` are those of language i."""
    bounds: np.ndarray
    bucket: np.ndarray
    #: By how much a counted trigram's log-likelihood is above that of an uncounted one.
    above: np.ndarray
    #: Per language the log-likelihood of an uncounted trigram.
    least: np.ndarray

    def rows(self) -> Iterator[np.ndarray]:
        """Per language the log-likelihood of every bucket."""
        for i, least in enumerate(self.least):
            row, own = np.full(BUCKETS, least), slice(self.bounds[i], self.bounds[i + 1])
            row[self.bucket[own]] += self.above[own]
            yield row


def learn_trigrams(docs: DataFrame, languages: list[str]) -> Trigrams:
    """Counts the trigrams of each language in all documents with `declared` and `text`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {x: i for i, x in enumerate(languages)}
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys // BUCKETS), pa.array(keys % BUCKETS), pa.array(counts)], ["language", "bucket", "n"])

        for batch in batches:
            for piece in slices(batch, "text", HASHED_BYTES):
                bucket, text = trigrams(piece.column("text"))
                language = np.array([number[x] for x in piece.column("declared").to_pylist()], np.int64)
                new, n = np.unique(language[text] * BUCKETS + bucket, return_counts=True)
                keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
                if len(keys) > COUNTED:
                    yield found()
                    keys, counts = keys[:0], counts[:0]
        yield found()

    known = docs.join(F.broadcast(docs.sparkSession.createDataFrame([(x,) for x in languages], "declared string")), "declared").select("declared", "text")
    counted = known.mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    language, bucket, n = (counted.column(c).to_numpy() for c in ("language", "bucket", "n"))
    order = np.argsort(language, kind="stable")
    least = -np.log(BUCKETS + np.bincount(language, n, len(languages)))
    return Trigrams(np.searchsorted(language[order], np.arange(len(languages) + 1)), bucket[order].astype(np.int16), np.log1p(n[order]).astype(np.float32), least)


def likelihoods(texts: pa.Array, model: Trigrams) -> tuple[np.ndarray, np.ndarray]:
    """One log-likelihood per text and language, and which texts have no letters."""
    bucket, text = trigrams(texts)
    found = np.empty((len(texts), len(model.least)))
    for i, row in enumerate(model.rows()):
        found[:, i] = np.bincount(text, row[bucket], len(texts))
    return found * TRIGRAM_WEIGHT, np.bincount(text, minlength=len(texts)) == 0


def scored_slices(batch: pa.RecordBatch, n_languages: int) -> Iterator[pa.RecordBatch]:
    """Slices with a bounded number of bytes, and of scores for all languages."""
    rows = max(1, SCORES // n_languages)
    for at in range(0, batch.num_rows, rows):
        yield from slices(batch.slice(at, rows), "_text", HASHED_BYTES)


def likeliest(rows: DataFrame, model: Trigrams) -> DataFrame:
    """Per document its `host`, `suffix` and the number of the language that its text alone speaks for, null without letters."""
    shared = rows.sparkSession.sparkContext.broadcast(tuple(model))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Trigrams(*shared.value)
        for batch in batches:
            for piece in scored_slices(batch, len(model.least)):
                likely, blank = likelihoods(piece.column("_text"), model)
                best = pa.array(likely.argmax(axis=1).astype(np.int32), mask=blank)
                yield pa.RecordBatch.from_arrays([piece.column("host"), piece.column("suffix"), best], ["host", "suffix", "best"])

    return rows.select("_text", "host", "suffix").mapInArrow(choose, "host string, suffix string, best int")


def host_counts(likely: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Per `host` the documents of each language, as `own`, and those of its address suffix, as `near`; and those of the whole collection.

    Documents have `host`, `suffix` and the `best` language's number.
    """
    counts = saved(likely.where("best IS NOT NULL").groupBy("host", "suffix", "best").agg(F.count("*").alias("n")), "host-counts")
    listed = F.collect_list(F.struct("best", "n"))
    suffixes = counts.groupBy("suffix", "best").agg(F.sum("n").alias("n")).groupBy("suffix").agg(listed.alias("near"))
    hosts = counts.groupBy("host", "suffix").agg(listed.alias("own")).join(suffixes, "suffix").select("host", "own", "near")
    return hosts, {r.best: r.n for r in counts.groupBy("best").agg(F.sum("n").alias("n")).collect()}


def smoothed(counts: pa.Array, above: np.ndarray) -> np.ndarray:
    """Shares of each language from lists of counts, one list per row, smoothed towards the shares `above`."""
    size, flat = counts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), counts.flatten()
    own = np.zeros((len(counts), above.shape[-1]))
    own[np.repeat(np.arange(len(counts)), size), flat.field("best").to_numpy(zero_copy_only=False)] = flat.field("n").to_numpy(zero_copy_only=False)
    return (own + SMOOTHING * above) / (own.sum(axis=1, keepdims=True) + SMOOTHING)


def identify_languages(docs: DataFrame, text: str = "text", declared: str = "lang", host: str = "source", into: str = "identified") -> DataFrame:
    """Adds the struct `identified`, or `into`, to documents: `language`, its `probability`, and whether the document is `accepted`.

    Null, empty and letterless texts have no language and are not accepted; neither are texts whose best language stays under
    an even chance. A language that too few documents declare cannot be learned; such documents keep it, as declarations are mostly right.
    A null host is a host of its own. Without any declared language nothing can be learned, and all languages are null. Repeated rows
    have the same language. A column that already has its name is replaced.
    """
    docs = docs.drop(into)
    names = docs.columns
    body = F.col(text).cast("string")
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), body.alias("_text"), declared_language(F.col(declared).cast("string"), body).alias("declared"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    rows = rows.withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
    named = rows.where("declared IS NOT NULL").groupBy("declared").agg(F.count("*").alias("n"))
    total = named.agg(F.sum("n")).first()[0] or 0
    languages = sorted(r.declared for r in named.where(F.col("n") >= min(LEAST_DOCUMENTS, LEAST_SHARE * total)).collect())
    if not languages:
        return docs.withColumn(into, F.struct(F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted")))
    model = learn_trigrams(rows.select("declared", F.col("_text").alias("text")), languages)
    hosts, totals = host_counts(likeliest(rows, model))
    hosts = saved(hosts, "host-counts-listed")
    shares = np.array([totals.get(i, 0) for i in range(len(languages))]) / max(1, sum(totals.values()))
    whole = (shares + 1e-3) / (1 + 1e-3 * len(languages))
    shared = docs.sparkSession.sparkContext.broadcast((tuple(model), languages, whole))

    def identify(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        model, languages, whole = shared.value
        model = Trigrams(*model)
        # How much more a declared language speaks for itself than for any other.
        witness = math.log(DECLARED_RIGHT) - math.log((1 - DECLARED_RIGHT) / max(1, len(languages) - 1))
        number = {x: i for i, x in enumerate(languages)}
        for columns in batches:
            found = []
            for piece in scored_slices(pa.RecordBatch.from_arrays(list(columns), ["_text", "declared", "own", "near"]), len(languages)):
                likely, blank = likelihoods(piece.column("_text"), model)
                total = likely + np.log(smoothed(piece.column("own"), smoothed(piece.column("near"), whole)))
                names = piece.column("declared").to_pylist()
                declared = np.array([number.get(x, -1) for x in names], np.int64)
                named = np.flatnonzero(declared >= 0)
                total[named, declared[named]] += witness
                best = total.argmax(axis=1)
                probability = np.where(blank, 0, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1))
                language = [None if b else languages[i] for b, i in zip(blank.tolist(), best.tolist(), strict=True)]
                for i in np.flatnonzero(~blank & (declared < 0)).tolist():
                    if names[i]:
                        language[i], probability[i] = names[i], DECLARED_RIGHT
                found.append(pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(probability), pa.array(probability >= LEAST_PROBABILITY)],
                                                        ["language", "probability", "accepted"]))
            yield pa.concat_arrays(found) if found else pa.array([], IDENTIFIED)

    identify.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    identified = F.arrow_udf(identify, "struct<language:string,probability:double,accepted:boolean>")("_text", "declared", "own", "near")
    joined = rows.select("_doc", "_text", "declared", "host").join(hosts, "host", "left").select("_doc", identified.alias("identified"))
    return joined.select(*(F.col("_doc").getField(c).alias(c) for c in names), F.col("identified").alias(into))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with its probability."""
    return identify_languages(read_table(spark, folder, "documents")).select("doc_id", "identified.*")
