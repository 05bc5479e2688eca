import random
import re
from collections import Counter, defaultdict

import pytest

from scorewise.llm.collocations import collocations, document_collocations

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def brute(docs, least, best, most=5, percent=100):
    f, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            for k in range(1, most + 1):
                for i in range(len(w) - k + 1):
                    f[lang or "und"][tuple(w[i:i + k])] += 1
    out = []
    for lang, count in f.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= percent * count[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:best])]
    return sorted(out)


@pytest.mark.parametrize("hot, enough", [(1 << 20, 1 << 20), (150, 1 << 20), (150, 50), (20, 7)])
def test_matches_brute_force(spark, hot, enough):
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "a", "é", "É", "x-y", "\"q\"", "漢字"] + [f"w{i}" for i in range(12)]
    weights = [40, 10, 30, 20] + [3] * 17
    docs = []
    for i in range(220):
        text = "".join(w + rng.choice([" "] * 9 + ["\t ", ", ", ".", "\n"]) for w in rng.choices(vocabulary, weights, k=rng.randrange(30)))
        docs.append((text, rng.choice(["en", "en", "fr", None, "und"])))
    docs += [("All rights reserved by the owner", "en")] * 30 + [(None, "en"), ("", None), (" ., ", "de"), ("long " * 9000, "fr")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, n int, word string").repartition(5)
    for percent in (100, 80):
        got = collocations(frame, least=6, best=60, percent=percent, hot=hot, enough=enough)
        assert sorted(map(tuple, got.collect())) == brute(docs, 6, 60, percent=percent)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_query(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, document_collocations(spark, small_dir).collect())) == brute(docs, 100, 2000)
