"""Quality classification by co-training two views of a document.

One classifier sees only the text (its words and the mix of its bytes), the other only what the page says about itself (source, declared
language, length). Each labels documents for the other: in every round, all unlabelled documents are scored, and a view's confident
answers join the other's training rows.

A view learns in two steps. Over all its training rows, Spark counts how many good and poor documents hold each feature; the logarithm of
their ratio scales the feature. A logistic regression on a bounded draw of labelled documents then weighs the scaled features, each and all. A part of the
labelled documents is never trained on; it calibrates each view and weighs the two against each other, so a view that knows little
neither teaches nor counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.common import read_table, saved
from scorewise.llm.tokens import slices
from scorewise.llm.words import ALPHANUMERIC, HASHED_BYTES, mix, text_bytes_of, words_of

#: At most so many labelled documents weigh the features; all labelled ones, and all that a view is sure of, are counted.
MOST_FITTED = 10_000
#: How probable an answer must be for a view to teach it to the other, by round.
CONFIDENT = (0.99, 0.97, 0.95)
#: One labelled document in so many calibrates and is not trained on.
HELD_OUT = 5
WORD_FEATURES, PAGE_FEATURES = 1 << 16, 1 << 12
#: Word buckets, byte values, and ten steps of the share of distinct words.
TEXT_FEATURES = WORD_FEATURES + 256 + 10
FEATURES = (TEXT_FEATURES, PAGE_FEATURES)
STEPS, RATE, PENALTY = 120, 0.3, 1e-5
#: Documents whose features are in a worker's memory at a time.
ROWS_AT_A_TIME = 2_000


class Rows(NamedTuple):
    """Sparse feature rows: entry i adds `value[i]` of feature `index[i]` to row `row[i]`."""
    row: np.ndarray
    index: np.ndarray
    value: np.ndarray
    n: int

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.index] * self.value, self.n) + weights[-1]

    def only(self, chosen: np.ndarray) -> Rows:
        place, here = np.cumsum(chosen) - 1, chosen[self.row]
        return Rows(place[self.row[here]], self.index[here], self.value[here], int(chosen.sum()))


def _shares(row: np.ndarray, index: np.ndarray, features: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct features with the square root of their share of the row, which gives rows of length 1."""
    key, count = np.unique(row * features + index, return_counts=True)
    row = key // features
    return row, key % features, np.sqrt(count / np.bincount(row, count, n)[row])


def text_rows(texts: pa.Array) -> Rows:
    """The text view: words, bytes, and how far words repeat. Null and empty texts have no features."""
    n = len(texts)
    words, (data, at) = words_of(texts, ALPHANUMERIC), text_bytes_of(texts)
    size = np.diff(words.bounds)
    row, word, value = _shares(np.repeat(np.arange(n), size), (words.hashes >> np.uint64(48)).astype(np.int64), WORD_FEATURES, n)
    byte_row, byte, byte_value = _shares(np.repeat(np.arange(n), np.diff(at)), data.astype(np.int64), 256, n)
    filled = np.flatnonzero(size)
    distinct = np.minimum(9, 10 * np.bincount(row, minlength=n)[filled] // size[filled])
    return Rows(np.concatenate([row, byte_row, filled]), np.concatenate([word, byte + WORD_FEATURES, distinct + WORD_FEATURES + 256]),
                np.concatenate([value, byte_value, np.ones(len(filled))]), n)


def page_rows(page: pa.Array) -> Rows:
    """The page view: one feature for each entry of a page's list of hashed facts."""
    size = page.value_lengths().to_numpy(zero_copy_only=False)
    index = mix(page.flatten().to_numpy(zero_copy_only=False).view(np.uint64)) >> np.uint64(52)
    return Rows(np.repeat(np.arange(len(page)), size), index.astype(np.int64), np.full(len(index), 0.5), len(page))


def fit(rows: Rows, good: np.ndarray, features: int) -> np.ndarray:
    """Weights of a logistic regression, the constant last. Both classes weigh the same."""
    weights, speed = np.zeros(features + 1), np.full(features + 1, 1e-8)
    weigh = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    for _ in range(STEPS):
        error = (1 / (1 + np.exp(-np.clip(rows.logits(weights), -30, 30))) - good) * weigh
        slope = np.append(np.bincount(rows.index, error[rows.row] * rows.value, features), error.sum()) + PENALTY * weights
        speed = np.maximum(0.95 * speed, slope * slope)
        weights -= RATE * slope / np.sqrt(speed)
    return weights


def calibrate(logits: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights for columns of logits, and a constant, that turn them into the logit of a probability (Newton's method)."""
    x = np.column_stack([logits, np.ones(len(good))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip((x * weights).sum(axis=1), -30, 30)))
        curve = np.einsum("ni,nj,n->ij", x, x, p * (1 - p)) + np.diag([1e-2] * len(weights))
        slope = np.einsum("ni,n->i", x, good - p) - 1e-2 * weights
        step = np.zeros(len(weights))
        for _ in range(60):  # A few sweeps solve so small a system.
            for i in range(len(step)):
                step[i] += (slope[i] - (curve[i] * step).sum()) / curve[i, i]
        weights += np.clip(step, -2, 2)
    return weights


def probability(logits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip((logits * weights[:-1]).sum(axis=1) + weights[-1], -30, 30)))


class Model(NamedTuple):
    weights: list[np.ndarray]
    views: list[np.ndarray]
    both: np.ndarray

    def scores(self, rows: list[Rows]) -> list[np.ndarray]:
        """The probability of good quality by each view, and by both."""
        logits = np.column_stack([r.logits(w) for r, w in zip(rows, self.weights, strict=True)])
        return [probability(logits[:, i:i + 1], c) for i, c in enumerate(self.views)] + [probability(logits, self.both)]


def view_rows(batch: pa.RecordBatch) -> list[Rows]:
    """Both views of documents whose features are known."""
    index, value = batch.column("index"), batch.column("value")
    row = np.repeat(np.arange(batch.num_rows), index.value_lengths().to_numpy(zero_copy_only=False))
    text = Rows(row, index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy().astype(float), batch.num_rows)
    return [text, page_rows(batch.column("page"))]


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield batch.slice(at, ROWS_AT_A_TIME)


def lessons(rows: list[Rows], label: np.ndarray, held_out: np.ndarray, model: Model | None, least: float) -> list[np.ndarray]:
    """What each view learns of every document: 1 for good, 0 for poor, -1 for nothing. The other view labels what has no label."""
    own = np.where(held_out, -1, label)
    if model is None:
        return [own, own]
    text, page, _ = model.scores(rows)
    return [np.where((label < 0) & (np.maximum(p, 1 - p) >= least), p > 0.5, own) for p in (page, text)]


def feature_ratios(docs: DataFrame, model: Model | None, least: float) -> list[np.ndarray]:
    """For each view, the log ratio of a feature's share among good and among poor training documents, counted over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(model and tuple(model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value) if shared.value else None
        totals = [np.zeros((2, f), np.int64) for f in FEATURES]
        for piece in pieces(batches):
            rows = view_rows(piece)
            label, held_out = (piece.column(c).to_numpy(zero_copy_only=False) for c in ("label", "held_out"))
            for total, view, taught in zip(totals, rows, lessons(rows, label, held_out.astype(bool), model, least), strict=True):
                for known in (0, 1):
                    total[known] += np.bincount(view.index[taught[view.row] == known], minlength=total.shape[1])
        for i, total in enumerate(totals):
            feature = np.flatnonzero(total.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(feature), i)), pa.array(feature), *(pa.array(t[feature]) for t in total)],
                                             ["view", "feature", "poor", "good"])

    # One row for each feature of a view, however many documents there are.
    found = (docs.mapInArrow(count, "view long, feature long, poor long, good long").groupBy("view", "feature")
             .agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toPandas())
    out = []
    for i, features in enumerate(FEATURES):
        own, seen = found[found["view"] == i], np.ones((2, features))
        seen[:, own["feature"].to_numpy()] += own[["poor", "good"]].to_numpy().T
        poor, good = np.log(seen / seen.sum(axis=1, keepdims=True))
        out.append(good - poor)
    return out


def weigh(rows: Rows, good: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Weights of features scaled by their ratios, the constant last. A weight that all features share also serves those that `rows` lack."""
    value, n = rows.value * ratio[rows.index], len(ratio)
    total = np.bincount(rows.row, value, rows.n)
    joined = Rows(np.append(rows.row, np.arange(rows.n)), np.append(rows.index, np.full(rows.n, n)), np.append(value, total), rows.n)
    weights = fit(joined, good, n + 1)
    return np.append((weights[:n] + weights[n]) * ratio, weights[-1])


def co_train(docs: DataFrame, drawn: pa.RecordBatch) -> Model:
    """Fits both views to all documents (features, `label`, `held_out`) and to labelled ones drawn from them."""
    rows, model = view_rows(drawn), None
    good, held_out = drawn.column("label").to_numpy() == 1, drawn.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
    for least in (1.0, *CONFIDENT):
        weights = []
        for view, ratio in zip(rows, feature_ratios(docs, model, least), strict=True):
            weights.append(weigh(view.only(~held_out), good[~held_out], ratio))
        logits = np.column_stack([r.logits(w) for r, w in zip(rows, weights, strict=True)])[held_out]
        model = Model(weights, [calibrate(logits[:, i:i + 1], good[held_out]) for i in range(len(rows))], calibrate(logits, good[held_out]))
    return model


def viewed(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text`, and `page`: hashes of the document's source, language, both, and length in powers of two."""
    source, lang = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("source", "lang"))
    length = F.floor(F.log2(F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0)) + 1))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.array(F.xxhash64(F.lit(0), source), F.xxhash64(F.lit(1), lang), F.xxhash64(F.lit(2), source, lang), F.xxhash64(F.lit(3), length)).alias("page"))


def with_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents, written once as features of both views, with `label` (1 good, 0 poor, -1 unknown) and `held_out`."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", HASHED_BYTES):
                rows = text_rows(piece.column("text"))
                order = np.argsort(rows.row, kind="stable")
                bounds = np.concatenate([[0], np.cumsum(np.bincount(rows.row, minlength=rows.n))]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order].astype(t))) for x, t in ((rows.index, np.int32), (rows.value, np.float32))]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("page"), *lists], ["doc_id", "page", "index", "value"])

    known = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg((F.avg(F.col("good").cast("int")) >= 0.5).cast("int").alias("label"))
    rows = viewed(docs).mapInArrow(features, "doc_id long, page array<long>, index array<int>, value array<float>").join(known, "doc_id", "left")
    held_out = F.col("label").isNotNull() & (F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(HELD_OUT)) == 0)
    return saved(rows.withColumn("held_out", held_out).withColumn("label", F.coalesce("label", F.lit(-1))), "quality-features")


def learn(rows: DataFrame, most: int = MOST_FITTED) -> Model | None:
    """Fits the model; None unless both classes occur among the training and the held-out rows drawn."""
    ids = rows.where("label >= 0").select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(7))).limit(most)
    table = rows.join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]).toArrow().combine_chunks()
    label, held_out = (table.column(c).to_numpy() for c in ("label", "held_out"))
    if any(len(set(label[held_out == part].tolist())) < 2 for part in (True, False)):
        return None
    return co_train(rows, table.to_batches()[0])


def score_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_FITTED) -> DataFrame:
    """Scores all documents (`doc_id, text, lang, source, n_chars`) by what `labels` (`doc_id`, boolean `good`) teach.

    Returns `doc_id`, the probability of good quality by `text_score` and `page_score`, by both as `score`, and `accepted` from an even
    chance on. Null and empty texts are scored by their page and the constant of the text view. Repeated rows are each scored, and
    counted, like any other. Labels that contradict each other are averaged.
    When the labels do not hold enough of both classes to learn from, scores and `accepted` are null.
    """
    rows, schema = with_features(docs, labels), "doc_id long, text_score double, page_score double, score double, accepted boolean"
    model = learn(rows, most)
    if model is None:
        return rows.selectExpr("doc_id", *(f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in schema.split(", ")[1:]))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for piece in pieces(batches):
            found = model.scores(view_rows(piece))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, found), pa.array(found[-1] >= 0.5)],
                                             ["doc_id", "text_score", "page_score", "score", "accepted"])

    return rows.mapInArrow(score, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document. Good ones are labelled as such and not toxic."""
    labels = read_table(spark, folder, "labels").selectExpr("doc_id", "quality = 1 AND coalesce(toxic, 0) = 0 AS good")
    return score_quality(read_table(spark, folder, "documents"), labels)
