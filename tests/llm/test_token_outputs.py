import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scorewise.llm.binary_tokens import token_files
from scorewise.llm.packing import CAPACITY, packed_pieces
from scorewise.llm.sharding import SHARDS, balanced_map, load_map, rebalance, save_map, sharded_documents, slot_bytes
from scorewise.llm.tokens import WordEncoder, tokenizer_file


@pytest.fixture(scope="module")
def ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in rows}


def test_encodes_as_the_library_does():
    path = tokenizer_file("word_bpe_49k.json")
    draw = random.Random(5)
    ranges = [(0x20, 0x7F), (0x20, 0x7F), (0xA0, 0x250), (0x300, 0x370), (0x370, 0x530), (0x2000, 0x2070), (0x4E00, 0x4E40), (0x1F600, 0x1F640)]
    specials = ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "<|endoftext|", " ", "İ", "Σ", "'s"]
    texts = ["İstanbul", "XİX.", "a<|endoftext|>b", "End.<|endoftext|>", "<|endoftext|>.", "<|ENDOFTEXT|>", "<|startoftext|><|endoftext|>", None, ""]
    for _ in range(3000):
        texts.append("".join(draw.choice(specials) if draw.random() < 0.1 else chr(draw.randrange(*draw.choice(ranges))) for _ in range(draw.randrange(30))))
    flat, bounds = WordEncoder(path).encode(pa.array(texts), 7)
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert flat[bounds[i]:bounds[i + 1]].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], text


def crc(values):
    return zlib.crc32(np.array(values, "<u4").tobytes())


def test_token_files_hold_every_id(spark, small_dir, ids):
    want, start = {}, 0
    for doc_id, own in ids.items():
        want[doc_id] = (start, len(own) + 1, crc([*own, 2]))
        start += len(own) + 1
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files(spark, small_dir).collect()} == want


def test_packing_places_every_id_once(spark, small_dir, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_pieces(spark, small_dir).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for doc_id, own in ids.items():
        at, whole = 0, [*own, 1]
        for start, length, check, total in sorted(pieces[doc_id]):
            assert (start, check, total) == (at, crc(whole[at:at + length]), len(whole))
            at += length
        assert at == len(whole)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= CAPACITY
    assert len(sequences) * CAPACITY <= 1.03 * sum(len(x) + 1 for x in ids.values()) + CAPACITY


def test_shards_hold_equal_bytes_without_gaps(spark, small_dir, ids):
    shards = defaultdict(list)
    for r in sharded_documents(spark, small_dir).collect():
        shards[r.shard].append((r.slot, r.size, r.doc_id))
    assert sorted(d for s in shards.values() for _, _, d in s) == list(ids)
    assert all(sorted(x[0] for x in s) == list(range(len(s))) for s in shards.values()) and set(shards) <= set(range(SHARDS))
    loads = [sum(size for _, size, _ in shards[s]) for s in range(SHARDS)]
    largest = max(size for s in shards.values() for _, size, _ in s)
    assert max(loads) <= sum(loads) / SHARDS + largest


def test_rebalancing_edits_the_stored_map(spark, tmp_path):
    rows = spark.range(4000).selectExpr("CAST(id % 256 AS INT) AS slot", "10 + id % 7 AS size")
    sizes, folder = slot_bytes(rows, 256), f"{tmp_path}/map"
    first = balanced_map(sizes, 8)
    save_map(spark, folder, 1, first)

    def stored(version=None):
        return [r.shard for r in load_map(spark, folder, version).orderBy("slot").collect()]

    def loads(placed, of):
        return [sum(size for size, shard in zip(of, placed, strict=True) if shard == s) for s in range(max(placed) + 1)]

    grown = [r.shard for r in rebalance(rows, folder, 10).orderBy("slot").collect()]
    assert stored(1) == first and stored() == stored(2) == grown
    moved = sum(size for size, a, b in zip(sizes, first, grown, strict=True) if a != b)
    assert len(loads(grown, sizes)) == 10 and max(loads(grown, sizes)) - min(loads(grown, sizes)) <= 2 * max(sizes)
    assert moved <= 0.3 * sum(sizes)

    heavier = rows.selectExpr("slot", "IF(slot < 20, 5 * size, size) AS size")
    after = [r.shard for r in rebalance(heavier, folder, 10).orderBy("slot").collect()]
    now = slot_bytes(heavier, 256)
    assert stored(2) == grown and stored(3) == after != grown
    assert max(loads(after, now)) <= sum(now) / 10 + max(now)


def test_shards_of_odd_and_empty_tables(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    placed = sharded_documents(spark, odd_dir).collect()
    assert len(placed) == docs.count() and len({(r.shard, r.slot) for r in placed}) == len(placed)
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert sharded_documents(spark, str(tmp_path)).count() == 0
    assert token_files(spark, str(tmp_path)).count() == 0 and packed_pieces(spark, str(tmp_path)).count() == 0
