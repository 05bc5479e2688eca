"""Token ids in Arrow stream files of equal-length sequences.

Each record batch holds `input_ids` and `mask` as fixed-size lists, so a memory-mapped file gives any sequence
and its mask as a view, without copying. `doc_id` and `doc_at` name the documents that begin in a sequence and
where. Documents follow each other without gaps; only a file's last sequence is padded (mask false).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.common import fresh_folder, read_table
from scorewise.llm.tokens import encoder, slices, tokenizer_file

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 128
END_ID = 2
MANIFEST = "part int, path string, n_tokens long, n_docs long"


def file_schema(id_type: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(id_type), length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("doc_id", pa.list_(pa.int64())), ("doc_at", pa.list_(pa.int32()))])


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes full record batches as they come."""

    def __init__(self, out, id_type: np.dtype, length: int):
        self.length, self.schema = length, file_schema(id_type, length)
        self.stream = pa.ipc.new_stream(out, self.schema)
        self.ids: np.ndarray = np.zeros(0, id_type)
        self.docs, self.starts = pa.array([], pa.int64()), np.zeros(0, np.int64)
        self.n_tokens = self.n_docs = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + bounds[:-1]])
        self.docs = pa.concat_arrays([self.docs, doc_ids])
        self.ids = np.concatenate([self.ids, ids])
        self.n_tokens += len(ids)
        self.n_docs += len(doc_ids)
        step = self.length * BATCH_SEQUENCES
        full = len(self.ids) // step * step
        for at in range(0, full, step):
            self._write(at, at + step)
        rest = int(np.searchsorted(self.starts, full))
        self.ids, self.starts, self.docs = self.ids[full:].copy(), self.starts[rest:] - full, self.docs[rest:]

    def _write(self, at: int, end: int) -> None:
        rows = -(-(end - at) // self.length)
        ids = np.zeros(rows * self.length, self.ids.dtype)
        ids[: end - at] = self.ids[at:end]
        lo, hi = np.searchsorted(self.starts, [at, end])
        here = self.starts[lo:hi] - at
        lists = pa.array(np.searchsorted(here, np.arange(rows + 1) * self.length), pa.int32())
        self.stream.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < end - at), self.length),
            pa.ListArray.from_arrays(lists, self.docs[int(lo):int(hi)]),
            pa.ListArray.from_arrays(lists, pa.array((here % self.length).astype(np.int32)))], schema=self.schema))

    def close(self) -> None:
        if len(self.ids):
            self._write(0, len(self.ids))
        self.stream.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      length: int = SEQUENCE_LENGTH) -> list:
    """Encodes `doc_id, text` and writes one file per range of doc_id into `folder`; returns the files in order.

    Ids ascend within and across files, null ids first; a null text is empty and still gets its end id. A task that
    runs again writes a new file, and only files of finished tasks are in the returned list.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer = encoder(tokenizer), None
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:8]}.arrows"
        for batch in batches:
            for piece in slices(batch, "text"):
                if writer is None:
                    out = store.open_output_stream(f"{root}/{name}")
                    writer = SequenceWriter(out, words.id_type, length)
                writer.add(piece.column("doc_id"), *words.encode(piece.column("text"), end_id))
        if writer:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"],
                                              "n_tokens": [writer.n_tokens], "n_docs": [writer.n_docs]})

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return sorted(ordered.mapInArrow(write, MANIFEST).collect(), key=lambda f: f.part)


def read_batches(path: str) -> Iterator[pa.RecordBatch]:
    """The record batches of a file; memory-mapped, without copies, where the file is local."""
    store, name = fs.FileSystem.from_uri(path)
    local = isinstance(store, fs.LocalFileSystem)
    with (pa.memory_map(name) if local else store.open_input_stream(name)) as source, pa.ipc.open_stream(source) as stream:
        yield from stream


def document_digests(spark: SparkSession, files: list) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it in all files), n_tokens, ids_crc32 (as unsigned 32-bit ids)."""
    def read(rows) -> Iterator[tuple]:
        for path, start in rows:
            doc, at, n, crc = None, None, 0, 0
            for batch in read_batches(path):
                size = batch.schema.field("input_ids").type.list_size
                ids = batch.column("input_ids").flatten().to_numpy()
                valid = batch.column("mask").flatten().true_count
                ids = ids[:valid].astype("<u4")
                begins = batch.column("doc_at")
                row = np.repeat(np.arange(batch.num_rows), np.diff(begins.offsets.to_numpy()))
                cuts = row * size + begins.flatten().to_numpy()
                first, *others = np.split(ids, cuts)
                n, crc = n + len(first), zlib.crc32(first, crc)
                for following, piece in zip(batch.column("doc_id").flatten().to_pylist(), others, strict=True):
                    if at is not None:
                        yield doc, at, n, crc
                    doc, at, n, crc = following, start if at is None else at + n, len(piece), zlib.crc32(piece)
            if at is not None:
                yield doc, at, n, crc

    before, rows = 0, []
    for f in files:
        rows.append((f.path, before))
        before += f.n_tokens
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))).mapPartitions(read),
                                 "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns each document's place and checksum, read back from them."""
    files = write_token_files(read_table(spark, folder, "documents"), fresh_folder(spark, "token-files"), tokenizer_file("word_bpe_49k.json"))
    return document_digests(spark, files)
