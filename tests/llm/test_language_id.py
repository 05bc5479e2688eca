from pyspark.sql import functions as F

from scorewise.llm.language_id import identify_languages


def test_finds_languages_despite_wrong_declarations(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    wrong = F.when(F.col("doc_id") % 10 == 3, F.lit("en")).when(F.col("doc_id") % 10 == 4, F.lit(None)).otherwise(F.col("lang"))
    got = identify_languages(docs.withColumn("truth", F.col("lang")).withColumn("lang", wrong)).where("length(text) > 50").collect()
    assert sum(r.identified.language == r.truth for r in got) >= 0.95 * len(got)
    assert sum(r.identified.accepted for r in got) >= 0.99 * len(got)


def test_knows_rare_languages_of_large_collections(spark):
    rare = "(id % 1500 = 7)"
    docs = spark.range(45_000).selectExpr("id AS doc_id", f"IF({rare}, 'kaixo mundua egun on denoi', 'hello world good day to all') AS text",
                                          f"IF({rare}, 'eu', 'en') AS lang", "concat(id % 9, '.org') AS source")
    got = identify_languages(docs).groupBy("lang", "identified.language", "identified.accepted").count().collect()
    assert sorted(map(tuple, got)) == [("en", "en", True, 44_970), ("eu", "eu", True, 30)]


def test_short_texts_have_a_language(spark):
    rows = [(1, "the word", "en", "a"), (2, "A.", "en", "a"), (3, "b", "en", "a"), (4, "1.", "en", "a")]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id: r.identified.language for r in got} == {1: "en", 2: "en", 3: "en", 4: None}


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string, identified string"
    rows = [(1, None, "en", "a", "x"), (2, "", None, None, None), (None, "12 34", "en", "a.fr", ""), (4, "the word", "en", None, ""), (4, "the word", "en", None, "")]
    got = identify_languages(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 5 and sum(r.identified.accepted for r in got) == 2
    assert identify_languages(spark.createDataFrame([], schema)).count() == 0


def test_keeps_declarations_of_languages_too_rare_to_learn(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "IF(id % 2500 = 7, 'kaixo mundua', 'hello world') AS text",
                                          "IF(id % 2500 = 7, 'eu', 'en') AS lang", "'a.org' AS source")
    got = identify_languages(docs, into="found").groupBy("lang", "found.language", "found.accepted").count().collect()
    assert sorted(map(tuple, got)) == [("en", "en", True, 29_988), ("eu", "eu", True, 12)]


def test_reads_the_language_of_long_markup_tags(spark):
    tag = f"<html data-x='{'y' * 3000}' lang='fr'>"
    rows = [(i, tag + "bonjour" if i % 2 else "hello", None if i % 2 else "en", "a") for i in range(60)]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.identified.language == ("fr" if r.doc_id % 2 else "en") for r in got)
