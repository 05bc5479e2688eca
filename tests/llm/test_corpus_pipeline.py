import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_find(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs, sizes = raw, [raw.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, small_dir), "test")
        assert docs.columns == raw.columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2 and sizes[2] < sizes[1] and sizes[4] < sizes[3]


def test_removes_passages_of_51_short_words(spark, small_dir):
    words = [f"{a}{b}" for a in "abcdefgh" for b in "stuvwxyz"]
    passage, shorter = " ".join(words[:51]), " ".join(words[::-1][:50])
    rows = [(i, f"Opening {i} {passage}. {i} middle {i} {shorter}. {i} end", "en", "a.org", 0) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, small_dir).collect()}
    assert got == {i: f"Opening {i} . {i} middle {i} {shorter}. {i} end" for i in range(3)}


def test_whole_pipeline_with_odd_rows(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = {"found": "1", "rest": "'r'", "identified": "doc_id"}
    for name, sql in columns.items():
        docs = docs.withColumn(name, corpus_pipeline.F.expr(sql))
    odd = docs.limit(3).withColumn("text", corpus_pipeline.F.lit(None).cast("string"))
    docs.unionByName(odd).unionByName(docs.limit(5)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.identify_language(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert kept.where("identified = doc_id").count() == kept.count() > 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.groupBy("sequence_id").agg(corpus_pipeline.F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert packed.select("doc_id").distinct().count() > docs.count() / 2


def test_empty_documents(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
