import os

from pyspark.sql import functions as F

from scorewise.llm.quality import document_quality, score_quality

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label string"


def test_separates_documents_it_was_not_fitted_on(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.selectExpr("doc_id", "quality = 1 AND coalesce(toxic, 0) = 0 AS good")
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(99)), F.lit(3)) == 0
    scored = score_quality(docs, labels.where(~unseen)).join(labels.where(unseen), "doc_id").select("score", "accepted", "good").toPandas()
    good, poor = scored[scored.good], scored[~scored.good]
    assert good.accepted.mean() > 0.95 and poor.accepted.mean() < 0.3
    ranks = scored.score.rank()
    assert (ranks[scored.good].sum() - len(good) * (len(good) + 1) / 2) / (len(good) * len(poor)) > 0.93


def test_words_of_unlabelled_documents_are_learned(spark):
    """Made-up rows: the source tells the quality, and two words of the same letters occur in no labelled document."""
    rows, labels = [], []
    for i in range(1500):
        good, labelled = i % 2 == 0, i < 300
        word = ("fine" if good else "junk") if labelled else ("stale" if good else "least")
        rows.append((i, f"{word} a{i % 7} b{i % 11}", "en", "good.org" if good else "poor.org", 20, None))
        if labelled:
            labels.append((i, good))
    rows += [(9000, "stale a1 b2", None, None, None, None), (9001, "least a1 b2", None, None, None, None)]
    scored = score_quality(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, good boolean"))
    got = {r.doc_id: r.text_score for r in scored.where("doc_id >= 9000").collect()}
    assert got[9000] > 0.6 > 0.4 > got[9001]


def test_scores_odd_rows(spark, odd_dir):
    assert document_quality(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()


def test_without_labels_nothing_is_scored(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None, "x"), (None, None, "en", "a", 3, "x")], DOCS)
    found = score_quality(docs, spark.createDataFrame([], "doc_id long, good boolean")).collect()
    assert len(found) == 2 and all(r.score is None and r.accepted is None for r in found)
    assert score_quality(docs.limit(0), spark.createDataFrame([(1, True)], "doc_id long, good boolean")).count() == 0
