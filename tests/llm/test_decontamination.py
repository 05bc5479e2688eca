import hashlib
import re

from scorewise.llm.decontamination import find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, window):
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(len(v), window)
            grams = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in grams:
                    hit |= set(range(i, i + n))
                    found.add(str(item_id))
        out[doc_id] = (len(w), len(hit), sorted(found))
    return out


def test_matches_brute_force(spark):
    import random
    rng = random.Random(5)
    vocabulary = ["a", "B", "é", "c3", "dd", "Ünd"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([0, 2, 4, 5, 9, 30, 6])] + [(99, None), (100, "...")]
    docs = [(i, (", ".join(rng.choices(vocabulary + ["zz"], k=rng.randrange(80))))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, items[5][1].upper()), (103, "x " * 3000 + items[5][1]), (104, "--"), (105, "B a" * 5)]
    want = brute(docs, items, 4)
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    for block_bytes in (1 << 20, 10):
        got = find_benchmark(d, spark.createDataFrame(items, "item_id long, text string"), 4, block_bytes).collect()
        assert len(got) == len(docs)
        for r in got:
            spans = r.found.spans
            assert (r.found.n_words, sum(spans[1::2]) - sum(spans[::2]), r.found["items"]) == want[r.doc_id], r.doc_id


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert find_benchmark(docs, none).first().found.n_words == 2
    assert find_benchmark(docs.limit(0), none).count() == 0


def test_query(spark, small_dir):
    from scorewise.llm.decontamination import contamination
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = brute(docs, items, 10)
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in contamination(spark, small_dir).collect()}
    assert got == {d: (n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest()) for d, (n, h, i) in want.items()}
