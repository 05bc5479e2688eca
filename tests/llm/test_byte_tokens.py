import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scorewise.llm.byte_tokens import ByteTokenizer, Lexicon, compile_lexicon, decode_texts, encode_texts, encoded_documents
from scorewise.llm.tokens import tokenizer_file

ODD = ["", None, " ", "  ", "\n", " \n x", "a  b", "it's they'll 'stop we''re 'S x'", "'d'd 's", "a\t\tb \t", "İstanbul", "x" * 5000, "1²३ab_c-d",
       "<|endoftext|>", " <|endoftext|> a <|endoftext|><|endoftext|>b's", "\x00   é", "🙂 🙂‍👍'll", "l'été", "a'", "'", "'r", "'re", "tail  "]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


def random_texts(n):
    rng = random.Random(3)
    alphabet = [*"aest rvlmd''  \n\t.,1", "é", "ß", "Ж", "漢", "́", "　", "🙂", "٣", "​", "ǅ"]
    return ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(n)] + [
        "".join(chr(rng.choice([rng.randrange(1, 0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(30)) for _ in range(n)]


def test_lexicon_finds_its_words_only():
    words = sorted({w.encode() for w in ["a", "ab", "abc", "b", "bc", "running", "singing", "été", "sing"]})
    lexicon = Lexicon(compile_lexicon(words, [[i, i + 1] for i in range(len(words))]))
    asked = [*words, b"", b"x", b"abcd", b"sin", b"runnin", b"singings"]
    length = np.array([len(w) for w in asked])
    found = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(length) - length, length)
    assert found.tolist() == [*range(len(words)), *[-1] * 6]
    assert len(lexicon.keys) < sum(map(len, words))


def test_same_ids_and_texts_as_the_library(path):
    library = Tokenizer.from_file(path)
    texts = ODD + random_texts(3000)
    coder = ByteTokenizer(path)
    ids = coder.encode(pa.array(texts, pa.string()))
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert ids.to_pylist() == want
    assert coder.decode(ids).to_pylist() == library.decode_batch(want, skip_special_tokens=False)
    broken = [[i] for i in range(0, 50257, 7)] + [[], [447, 222]]
    assert coder.decode(pa.array(broken, pa.list_(pa.int32()))).to_pylist() == library.decode_batch(broken, skip_special_tokens=False)


@pytest.mark.parametrize("share", [1, 20, 100000])
def test_lexicon_size_changes_no_id(spark, path, share):
    library = Tokenizer.from_file(path)
    texts = dict(enumerate(ODD + random_texts(40) + ODD))
    docs = spark.createDataFrame([(*r, "x") for r in texts.items()], "doc_id long, text string, ids string").repartition(3)
    out = decode_texts(encode_texts(docs, path, share), path).collect()
    assert sorted(r.doc_id for r in out) == sorted(texts)
    for r in out:
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == (texts[r.doc_id] or "")


def test_empty_table(spark, path):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_query(spark, small_dir, path):
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    got = encoded_documents(spark, small_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
