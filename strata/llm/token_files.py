"""Token ids on disk, each in the fewest bits that the vocabulary needs.

A token file holds, after an 8-byte mark, blocks of ``BLOCK_IDS`` ids packed into
64-bit words, then the documents' ids and starts, and last a footer with the counts, so
that a writer never needs more than one block in memory. All blocks but the last hold the same
number of ids and take the same number of words, so a reader finds the words of any
range of ids by arithmetic and unpacks them with a few numpy operations.

``write_token_files`` deals the documents into ranges of ascending ``doc_id``, one file
each, and lists the files that finished tasks wrote in an index table in the same
folder. A repeated task writes a file of its own; what no index row names is not read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.vocabulary import library_coder, shared_spec, tokenizer_spec
from strata.session import run_folder
from strata.sources.landed import read_landed

MARK = b"IDBLOCKS"
BLOCK_IDS = 1 << 16
FOOTER = struct.Struct("<QQQ8s")  # bits, documents, ids, mark
END_ID = 1

INDEX = "file_no long, path string, documents long, ids long"


def pack_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    """Unsigned ids below ``2 ** bits`` in consecutive groups of ``bits`` bits."""
    if not len(ids):
        return np.zeros(0, np.uint64)
    at = np.arange(len(ids), dtype=np.uint64) * np.uint64(bits)
    word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    values = ids.astype(np.uint64)
    words = np.zeros((len(ids) * bits + 63) // 64 + 1, np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words[word[first]] = np.bitwise_or.reduceat(values << shift, first)
    over = np.flatnonzero(shift + np.uint64(bits) > 64)  # at most one id runs on from a word
    words[word[over] + 1] |= values[over] >> (np.uint64(64) - shift[over])
    return words[:-1]


def unpack_bits(words: np.ndarray, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of what ``pack_bits`` returned."""
    at = np.arange(start, stop, dtype=np.uint64) * np.uint64(bits)
    word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    padded = np.append(words, np.uint64(0))
    high = np.where(shift > 0, padded[word + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
    return ((padded[word] >> shift | high) & np.uint64((1 << bits) - 1)).astype("<u4")


class TokenWriter:
    """Writes one token file, document by document."""

    def __init__(self, out: BinaryIO, bits: int):
        self.out, self.bits = out, bits
        self.waiting: list[bytes] = []
        self.held = self.total = 0
        self.docs: list[int] = []
        self.null_docs: list[bool] = []
        self.starts: list[int] = []
        out.write(MARK)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append(doc_id or 0)
        self.null_docs.append(doc_id is None)
        self.starts.append(self.total)
        self.waiting.append(ids)
        self.held += len(ids) // 4
        self.total += len(ids) // 4
        if self.held >= BLOCK_IDS:
            self._flush(self.held // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for at in range(0, count, BLOCK_IDS):
            self.out.write(pack_bits(ids[at:min(at + BLOCK_IDS, count)], self.bits).tobytes())
        self.waiting, self.held = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> None:
        self._flush(self.held)
        for column, kind in ((self.docs, "<i8"), (self.null_docs, "u1"), ([*self.starts, self.total], "<u8")):
            self.out.write(np.array(column, kind).tobytes())
        self.out.write(FOOTER.pack(self.bits, len(self.docs), self.total, MARK))


class TokenReader:
    """Reads documents or any range of ids from one token file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        end = source.size()
        self.bits, self.documents, self.ids, mark = FOOTER.unpack(self._bytes(end - FOOTER.size, FOOTER.size))
        if mark != MARK:
            raise ValueError("not a token file, or one that was not written to its end")
        at = end - FOOTER.size - 17 * self.documents - 8
        n = self.documents
        self.docs = np.frombuffer(self._bytes(at, 8 * n), "<i8")
        self.null_docs = np.frombuffer(self._bytes(at + 8 * n, n), "u1")
        self.starts = np.frombuffer(self._bytes(at + 9 * n, 8 * n + 8), "<u8").astype(np.int64)
        self.block_bytes = BLOCK_IDS * self.bits // 8

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, reading only their blocks."""
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        size = (min(self.ids, last * BLOCK_IDS) - first * BLOCK_IDS) * self.bits
        words = np.frombuffer(self._bytes(len(MARK) + first * self.block_bytes, (size + 63) // 64 * 8), "<u8")
        return unpack_bits(words, self.bits, start - first * BLOCK_IDS, stop - first * BLOCK_IDS)

    def each(self, at_once: int = 1 << 20) -> Iterator[tuple[int | None, int, bytes]]:
        """Every document's id, start and ids, reading about ``at_once`` ids at a time."""
        doc = 0
        while doc < self.documents:
            upto = max(doc + 1, int(np.searchsorted(self.starts, self.starts[doc] + at_once, "right")) - 1)
            begin = int(self.starts[doc])
            ids = self.read(begin, int(self.starts[upto])).tobytes()
            for i in range(doc, upto):
                a, b = int(self.starts[i]), int(self.starts[i + 1])
                yield None if self.null_docs[i] else int(self.docs[i]), a, ids[4 * (a - begin):4 * (b - begin)]
            doc = upto


def vocabulary_bits(tokenizer: str | None = None) -> int:
    """The fewest bits that hold every id of a tokenizer file."""
    from tokenizers import Tokenizer

    return max(1, (Tokenizer.from_str(tokenizer_spec(tokenizer)).get_vocab_size() - 1).bit_length())


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every ``text`` and store the ids in ``folder`` in ascending ``doc_id`` order.

    ``end_id`` closes each document. Null ids come first, a null text counts as empty,
    and rows with the same ``doc_id`` follow one another. ``folder`` is a path or URI in
    a store that all executors share.
    """
    spark = docs.sparkSession
    spec, bits = shared_spec(spark, tokenizer), vocabulary_bits(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, path = library_coder(spec.value).encode, None, f"{folder}/{uuid.uuid4().hex}.ids"
        store, place = fs.FileSystem.from_uri(path)
        for batch in batches:
            if not writer:
                store.create_dir(place.rpartition("/")[0])
                out = store.open_output_stream(place, compression=None)
                writer = TokenWriter(out, bits)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                writer.add(doc_id, encode(text.as_py() or "") + end)
        if writer:
            writer.close()
            out.close()
            row = {"file_no": TaskContext.get().partitionId(), "path": path,
                   "documents": len(writer.docs), "ids": writer.total}
            yield pa.RecordBatch.from_pylist([row])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in ``folder``: ``doc_id``, ``start`` over all files, and ``ids``."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, place = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(place) as source:
                    rows, held = [], 0
                    for doc_id, start, ids in TokenReader(source).each():
                        rows.append((doc_id, row["before"] + start, ids))
                        held += len(ids)
                        if held > 1 << 23:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    return placed.repartition(max(1, index.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())],
        names=["doc_id", "start", "ids"])


def run_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the whole ``documents`` table as token files and report what they hold."""
    folder = run_folder(spark, "token-files")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    write_token_files(read_landed(spark, source_dir, "documents"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
