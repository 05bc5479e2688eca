import math
import random
import re
from collections import Counter

from scorewise.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def brute(docs, items, k):
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    counts = [(d, c) for d, c in counts if c]
    total, holding = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    queries = {}
    for item_id, text in items:
        queries.setdefault(item_id, set()).update(TERM.findall((text or "").translate(LOWER)))
    out = set()
    for item_id, terms in queries.items():
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])}
    return out


def rows_of(df):
    rows = [tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "é", "Abc", "aBC", "漢字", "x_y"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(25)))) for i in range(150)]
    docs += [(i + 1000, docs[i % 5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "-- !"), (2003, "w1 " * 20000)]
    items = [(i, "; ".join(rng.choices(vocabulary + ["nowhere"], k=rng.randrange(1, 15)))) for i in range(12)]
    items += [(50, None), (51, "."), (3, "w7 w8"), items[4], (52, "w1")]
    d = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, score string, n int").repartition(4)
    q = spark.createDataFrame(items, "item_id long, text string")
    want = brute(docs, items, 10)
    assert rows_of(rs.ranked_search(d, q, 10)) == want
    for name, size in (("TILE_QUERIES", 3), ("TILE_TERMS", 5), ("TILE_DOCS", 16)):
        monkeypatch.setattr(rs, name, size)
    assert rows_of(rs.ranked_search(d, q, 10, block_terms=20)) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.ranked_search(docs.limit(0), items).collect() == []
    assert rs.ranked_search(docs, items.limit(0)).collect() == []


def test_query(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert rows_of(rs.benchmark_neighbours(spark, small_dir)) == brute(docs, items, 50)
