import random
import re

from scorewise.llm.near_duplicates import near_duplicates


def brute(docs):
    sets = []
    for _, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(docs)))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                component[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return {d: (len(s), least[root(i)]) for i, ((d, _), s) in enumerate(zip(docs, sets))}


def test_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)] + ["É", "B"]
    docs = [(1000, None), (1001, ""), (1002, " \t"), (1003, "one two"), (1004, "One\x0btwo"), (1005, "a b c d e"), (1006, "x " * 5000)]
    for family in range(12):
        base = rng.choices(words, k=rng.randrange(40, 300))
        for _ in range(rng.randrange(1, 14)):
            base = list(base)
            for _ in range(rng.randrange(0, 4)):
                base[rng.randrange(len(base))] = rng.choice(words)
            docs.append((len(docs), " ".join(base)))
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()}
    want = brute(docs)
    assert {d: (r.n_shingles, r.component_id) for d, r in got.items()} == want
    assert all(r.kept == (d == r.component_id) for d, r in got.items())


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "quite alone here"), (None, None)]
    got = sorted(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in got].count((3, 3)) == 2 and (None, 3) in [tuple(r) for r in got] and len(got) == 5
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
