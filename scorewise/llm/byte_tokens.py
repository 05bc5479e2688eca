"""Byte-level BPE: texts to token ids over a lexicon of frequent words, and back.

The frequent words of a collection are compiled into a minimal acyclic transducer: states that continue alike are one state, so
words share their endings as well as their beginnings, and the outputs met on a word's way add up to its place in the list of
token ids. The transducer is a flat array in a file that every worker memory-maps. A batch looks up all its distinct words at once,
one symbol a step; words that are not in the lexicon are merged exactly, so its size changes the speed and never an id.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.common import fresh_folder, read_table, saved
from scorewise.llm.tokens import slices, tokenizer_file
from scorewise.llm.words import text_bytes_of

#: A word gets into the lexicon if it is at least one in so many words of the collection, and has no more than so many bytes.
LEXICON_SHARE, LEXICON_BYTES = 1 << 18, 64
#: Symbols are bytes and the end of a word; a transition's key is its state and symbol.
WORD_END, SYMBOL_BITS = 256, 9
#: Bytes of text encoded and documents decoded at a time.
SPLIT_BYTES, DECODED_ROWS = 2 << 20, 512
LETTER, NUMBER, SPACE = 1, 2, 3


def gathered(pool: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The spans of `pool` one after another."""
    before = np.cumsum(length) - length
    return pool[np.repeat(start - before, length) + np.arange(int(length.sum()))]


def compile_lexicon(words: list[bytes], ids: list[list[int]]) -> np.ndarray:
    """The transducer of distinct words in ascending order, with the token ids of each, as one array."""
    known, sizes, edges = {(): 0}, [1], []

    def state_of(children: list[tuple[int, int]]) -> int:
        key = tuple(children)
        if key not in known:
            before = 0
            for symbol, target in key:
                edges.append((len(sizes) << SYMBOL_BITS | symbol, target, before))
                before += sizes[target]
            known[key] = len(sizes)
            sizes.append(before)
        return known[key]

    way: list[list[tuple[int, int]]] = [[]]
    last = b""
    for word in [*words, b""]:
        common = len(os.path.commonprefix([last, word]))
        while len(way) > common + 1:
            state = state_of(way.pop())
            way[-1].append((last[len(way) - 1], state))
        if word:
            way += [[] for _ in word[common:]]
            way[-1].append((WORD_END, 0))
            last = word
    root = state_of(way[0])
    keys, targets, outputs = np.array(sorted(edges), np.uint32).reshape(-1, 3).T
    bounds = np.cumsum([0, *map(len, ids)])
    head = [root, len(keys), len(words), max(map(len, words), default=0)]
    return np.concatenate([head, keys, targets, outputs, bounds, *ids]).astype(np.uint32)


class Lexicon:
    """A compiled lexicon; `ids[bounds[i]:bounds[i + 1]]` are the token ids of its word i."""

    def __init__(self, array: np.ndarray):
        self.root, edges, words, self.longest = map(int, array[:4])
        self.keys, self.targets, self.outputs, self.bounds, self.ids = np.split(
            array[4:], np.cumsum([edges, edges, edges, words + 1]))

    def find(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The place of each word of `data` in the lexicon, -1 for others."""
        place = np.full(len(start), -1, np.int64)
        on_way = np.flatnonzero(length <= self.longest) if len(self.keys) else np.zeros(0, np.int64)
        state, total = np.full(len(on_way), self.root, np.uint32), np.zeros(len(on_way), np.int64)
        for depth in range(self.longest + 1):
            ended = length[on_way] == depth
            symbol = np.where(ended, np.uint32(WORD_END), data[np.minimum(start[on_way] + depth, len(data) - 1)])
            key = state << np.uint32(SYMBOL_BITS) | symbol
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1) if len(on_way) else on_way
            taken = self.keys[edge] == key
            total = total + self.outputs[edge]
            place[on_way[taken & ended]] = total[taken & ended]
            further = taken & ~ended
            on_way, state, total = on_way[further], self.targets[edge[further]], total[further]
        return place


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other (0) for every code point, as the tokenizers library tells them apart."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    every = points.astype("<u4").tobytes().decode("utf-32-le")
    out = np.zeros(0x110000, np.uint8)
    for number, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for _, (start, end) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            out[points[start:end]] = number
    return out


def word_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a word starts at each code point; `first` marks where texts begin.

    Words are runs of letters, of numbers or of other marks, each with one space before it if there is one; other white space, which
    leaves the last character before a word apart; and an apostrophe with s, t, m, d, re, ve or ll.
    """
    kind = character_classes()[codes]
    starts = first.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero(starts[1:] & ~first[1:] & (kind[:-1] == SPACE)) + 1
    starts[after_space - 1] = True
    starts[after_space[codes[after_space - 1] == ord(" ")]] = False
    padded, new_text = np.append(codes, [0, 0, 0]), np.append(first, [True] * 3)
    mark = np.flatnonzero(starts & (codes == ord("'")))
    mark = mark[~new_text[mark + 1]]
    one, two = padded[mark + 1], np.where(new_text[mark + 2], 0, padded[mark + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
    for found, size in ((short, 2), (long, 3)):
        starts[mark[found] + 1] = False
        end = mark[found] + size
        starts[end[end < len(starts)]] = True
    return starts


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Encodes and decodes batches of texts as the tokenizers library does with a byte-level BPE file; special tokens count as such."""

    def __init__(self, path: str, lexicon: np.ndarray | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.merger = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.merger.get_added_tokens_decoder().items()}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.lexicon = Lexicon(compile_lexicon([], []) if lexicon is None else lexicon)

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words of the texts, which together are the texts, and the n+1 bounds of the texts. Null is empty."""
        texts = texts.fill_null("")
        per_text, whole = None, None
        if self.specials and any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            parts = [self.specials.split(t) for t in texts.to_pylist()]
            per_text = np.cumsum([0, *map(len, parts)])
            texts = pa.array([p for t in parts for p in t], pa.string())
            whole = pc.is_in(texts, pa.array(list(self.special))).to_numpy(zero_copy_only=False)
        data, bounds = text_bytes_of(texts)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        text_at = np.searchsorted(at, bounds)
        first = np.zeros(len(codes) + 1, bool)
        first[text_at] = True
        starts = word_starts(codes, first[:-1]) if len(codes) else first[:0]
        if whole is not None:
            for i in np.flatnonzero(whole).tolist():
                starts[text_at[i] + 1:text_at[i + 1]] = False
        cuts = np.append(np.flatnonzero(starts), len(codes))
        words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(at[cuts].astype(np.int32)), pa.py_buffer(data))
        out = np.searchsorted(cuts, text_at)
        return words, out if per_text is None else out[per_text]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where in it the ids of each distinct word begin and how many they are."""
        data, bounds = text_bytes_of(words)
        place = self.lexicon.find(data, bounds[:-1], np.diff(bounds))
        unseen = np.flatnonzero(place < 0)
        merged = [e.ids for e in self.merger.encode_batch_fast(words.take(pa.array(unseen)).to_pylist(), add_special_tokens=False)]
        sizes = np.array([len(m) for m in merged], np.int64)
        known = self.lexicon.bounds.astype(np.int64)
        start, length = known[place], known[np.minimum(place + 1, len(known) - 1)] - known[place]
        start[unseen], length[unseen] = len(self.lexicon.ids) + np.cumsum(sizes) - sizes, sizes
        return np.concatenate([self.lexicon.ids, *merged]).astype(np.int32), start, length

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, bounds = self.words(texts)
        coded = words.dictionary_encode()
        pool, start, length = self._word_ids(coded.dictionary)
        word = coded.indices.to_numpy(zero_copy_only=False)
        before = np.concatenate([[0], np.cumsum(length[word])])
        return pa.ListArray.from_arrays(before[bounds].astype(np.int32), pa.array(gathered(pool, start[word], length[word]), pa.int32()))

    @property
    def token_bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens, and where those of each id begin and how many they are; the last entry is for unknown ids."""
        if not hasattr(self, "_token_bytes"):
            letters = byte_letters()
            tokens = [self.merger.id_to_token(i) or "" for i in range(max(self.merger.get_vocab().values()) + 1)]
            pieces = [bytes(map(letters.__getitem__, t)) for t in tokens] + [b""]
            length = np.array(list(map(len, pieces)), np.int64)
            self._token_bytes = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(length) - length, length
        return self._token_bytes

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids. Bytes that are not UTF-8 become replacement characters; null is empty; unknown ids are nothing."""
        data, start, length = self.token_bytes
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        flat = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        flat = np.where((flat < 0) | (flat >= len(start)), len(start) - 1, flat)
        before = np.concatenate([[0], np.cumsum(length[flat])])
        bounds = before[np.concatenate([[0], np.cumsum(sizes)])]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(gathered(data, start[flat], length[flat]))])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def _tokenizer(path: str, lexicon: str | None) -> ByteTokenizer:
    """The worker's tokenizer, kept from task to task."""
    return ByteTokenizer(path, np.load(SparkFiles.get(lexicon), mmap_mode="r") if lexicon else None)


def frequent_words(docs: DataFrame, path: str, share: int = LEXICON_SHARE) -> list[str]:
    """The words of at most LEXICON_BYTES bytes that make up at least one in `share` of all words, so there are `share` at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", SPLIT_BYTES):
                words, n = _tokenizer(path, None).words(piece.column("text"))[0].value_counts().flatten()
                short = pc.less_equal(pc.binary_length(words), LEXICON_BYTES)
                yield pa.RecordBatch.from_arrays([words.filter(short), n.filter(short)], ["word", "n"])
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.string()), pa.array([pc.sum(n).as_py() or 0], pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = saved(counted.where("n > 1 OR word IS NULL"), "word-counts")
    total = counted.where("word IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return [r.word for r in counted.where(F.col("word").isNotNull() & (F.col("n") * share >= total)).select("word").collect()]


def publish_lexicon(spark: SparkSession, words: list[str], path: str) -> str:
    """Compiles the words and gives every executor the file; returns its name."""
    words = sorted(words, key=str.encode)
    ids = [e.ids for e in _tokenizer(path, None).merger.encode_batch_fast(words, add_special_tokens=False)]
    array = compile_lexicon([w.encode() for w in words], ids)
    folder, name, content = fresh_folder(spark, "lexicon"), f"lexicon-{uuid.uuid4().hex}.npy", io.BytesIO()
    np.save(content, array)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{name}") as out:
        out.write(content.getvalue())
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def encode_texts(docs: DataFrame, path: str, share: int = LEXICON_SHARE) -> DataFrame:
    """The token ids (`ids`) of each document (`doc_id`, `text`), over a lexicon of the words that are frequent in all of them.

    Null and empty texts have no ids. Repeated rows are encoded alike; other columns are not read.
    """
    lexicon = publish_lexicon(docs.sparkSession, frequent_words(docs, path, share), path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", SPLIT_BYTES):
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), _tokenizer(path, lexicon).encode(piece.column("text"))], ["doc_id", "ids"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """Adds to rows with `doc_id` and `ids` the `text` that the ids stand for; no ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                piece = batch.slice(at, DECODED_ROWS)
                yield pa.RecordBatch.from_arrays([*piece.columns, _tokenizer(path, None).decode(piece.column("ids"))], ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents to a table of token ids and decodes it again; returns counts and digests of both."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = saved(encode_texts(read_table(spark, folder, "documents"), path), "byte-tokens")
    return decode_texts(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
