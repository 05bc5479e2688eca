import math
from collections import defaultdict

import numpy as np
import pytest

from scorewise.llm import vector_search
from scorewise.llm.vector_search import nearest_vectors, search

SCHEMA = "vec_id long, embedding array<float>, vec_id_2 string"


def brute_force(rows, every, k=20):
    """Per query row, in any order, its best (vec_id, score) pairs."""
    good = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in good]
    found = defaultdict(list)
    for at, (query, q) in enumerate(whole):
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), i) for n, (i, v) in enumerate(whole) if n != at and len(v) == len(q))
            found[query].append([(i, -s) for s, i in scores[:k]])
    return {q: sorted(lists) for q, lists in found.items()}


def answers(df):
    found = defaultdict(lambda: defaultdict(list))
    for r in df.collect():
        found[r.query_id][r.rank].append((r.vec_id, r.score))
    return found


@pytest.mark.parametrize("block", [4096, 60])
def test_finds_what_scoring_all_vectors_finds(spark, small_dir, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(vector_search, "TILE_VECTORS", 50)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    want = brute_force(rows, 20)
    assert {q: [[ranks[i][0] for i in sorted(ranks)]] for q, ranks in answers(nearest_vectors(spark, small_dir)).items()} == want


def test_odd_vectors(spark):
    generator = np.random.default_rng(5)
    rows = [(i, generator.normal(size=3).tolist()) for i in range(1, 60)]
    rows += [(100, [1.0, 0.0, -1.0])] * 30 + [(7, None), (None, [1.0, 2.0, 3.0]), (10, [math.nan, 1.0, 1.0]), (20, [math.inf, 1.0, 1.0]), (30, [None, 1.0, 1.0]), (40, [2.0]), (50, [])]
    found = answers(search(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA), "vec_id % 10 = 0", k=5))
    for query, lists in brute_force(rows, 10, 5).items():
        for rank in range(1, 6):
            assert sorted(found[query][rank]) == sorted(x[rank - 1] for x in lists if len(x) >= rank)


def test_no_vectors(spark):
    assert search(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").collect() == []
