import random
from collections import Counter

from scorewise.llm.repeated_spans import remove_repeats


def brute(docs, window):
    data = [(d, (t or "").encode()) for d, t in docs]
    seen = Counter(b[i:i + window] for _, b in data for i in range(len(b) - window + 1))
    out = []
    for d, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - window + 1):
            if seen[b[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, len(b), sum(gone), runs, bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdé fgh", k=n))
    passages = [text(n) for n in (30, 39, 40, 41, 60, 100, 300)]
    docs = [(i, "".join(rng.choice([text(rng.randrange(80)), rng.choice(passages), rng.choice(passages)[rng.randrange(20):]]) for _ in range(rng.randrange(9))))
            for i in range(80)]
    docs += [(100, None), (101, ""), (102, "a" * 500), (103, "ab" * 200), (104, docs[5][1]), (104, docs[5][1]), (105, "x" + text(3000)), (None, passages[-1])]
    for window in (40, 400):
        got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), window).collect()
        assert sorted(((r.doc_id, r.rest.n_bytes, r.rest.n_removed, r.rest.n_spans, bytes(r.rest.kept)) for r in got), key=str) == brute(docs, window)


def test_repeated_words_match_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: [rng.choice("abcdefgh") * rng.choice((1, 1, 2)) for _ in range(n)]
    passages = [text(n) for n in (5, 19, 20, 21, 30, 60)]
    docs = [sum((rng.choice([text(rng.randrange(20)), rng.choice(passages), rng.choice(passages)[rng.randrange(9):]]) for _ in range(rng.randrange(9))), []) for _ in range(80)]
    docs += [["a"] * 50, docs[5], []]
    seen = Counter(tuple(d[i:i + 20]) for d in docs for i in range(len(d) - 19))
    left = [[w for j, w in enumerate(d) if not any(seen[tuple(d[i:i + 20])] > 1 for i in range(max(0, j - 19), min(j, len(d) - 20) + 1))] for d in docs]
    rows = [(i, rng.choice((" ", "\n", ", ")).join(d)) for i, d in enumerate(docs)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), words=20).collect()
    assert {r.doc_id: r.rest.text.replace(",", " ").split() for r in got} == dict(enumerate(left))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
