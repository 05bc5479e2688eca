"""From raw documents to packed training sequences: the stages in order, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.common import read_table, saved
from scorewise.llm.decontamination import find_benchmark
from scorewise.llm.language_id import identify_languages
from scorewise.llm.near_duplicates import near_duplicates
from scorewise.llm.packing import pack_documents
from scorewise.llm.repeated_spans import remove_repeats
from scorewise.llm.tokens import tokenizer_file

#: A passage of so many words, or of the bytes that `remove_repeats` looks for, is removed where it repeats.
PASSAGE_WORDS = 51


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, with `lang` as identified; texts without letters go."""
    found = identify_languages(docs, into="_identified").where("_identified.accepted")
    return found.withColumn("lang", F.col("_identified.language")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id, null ids last. Texts without words all stay."""
    found = saved(near_duplicates(docs), "near-duplicates")
    chosen = found.where("n_shingles > 0").groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("c")).select("c.doc_id", "c.text_key")
    kept = saved(chosen.unionByName(found.where("n_shingles = 0").select("doc_id", "text_key")).distinct(), "kept")
    keyed = docs.withColumn("_key", F.xxhash64(F.col("text").cast("string"))).dropDuplicates(["doc_id", "_key"])
    return keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed["_key"] == kept["text_key"]), "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that they share; those that hold nothing else go."""
    left = remove_repeats(docs, words=PASSAGE_WORDS, into="_rest").where("_rest.n_removed = 0 OR length(trim(_rest.text)) > 0")
    text = F.when(F.col("_rest.n_removed") > 0, F.col("_rest.text")).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return find_benchmark(docs, read_table(spark, sf_dir, "benchmark"), into="_found").where("size(_found.spans) = 0").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, placed in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
