"""Byte-pair encoding and decoding with the merges of a word-level tokenizer file.

A word's symbols form a doubly linked list. A priority queue holds the rank of every
adjacent pair that the file can merge; the lowest rank merges first, and entries whose
symbols have changed since are skipped. That takes n log n steps for a word of n
characters, however long it is.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.vocabulary import WordCoder, shared_spec
from strata.sources.landed import read_landed


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}


class BpeCodec(WordCoder):
    """Encodes and decodes by the vocabulary and merges of a tokenizer file."""

    def __init__(self, spec: str):
        super().__init__()
        content = json.loads(spec)
        model = content["model"]
        vocab: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.strings = {i: s for s, i in (vocab | self.special).items()}
        self.ids = vocab
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.bytes = byte_characters()
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols, lowest rank first and leftmost among equals."""
        last = len(symbols) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if pair in self.merges:
                rank, merged = self.merges[pair]
                heapq.heappush(queue, (rank, left, *pair, merged))

        for i in range(last):
            offer(i, i + 1)
        while queue:
            _, left, first, second, merged = heapq.heappop(queue)
            right = after[left]
            if right > last or symbols[left] != first or symbols[right] != second:
                continue
            symbols[left], symbols[right] = merged, -1
            after[left] = after[right]
            if after[left] <= last:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [s for s in symbols if s >= 0]

    def encode_piece(self, piece: str) -> bytes:
        characters = [self.bytes[b] for b in piece.encode()]
        characters[-1] += self.word_end
        return array("I", self.merge([self.ids[c] for c in characters])).tobytes()

    def encode_other(self, chunk: str) -> bytes:
        out, at = [], 0
        for found in self.specials.finditer(chunk):
            out += [self._ordinary(chunk[at:found.start()]), array("I", [self.special[found[0]]]).tobytes()]
            at = found.end()
        return b"".join([*out, self._ordinary(chunk[at:])])

    def _ordinary(self, text: str) -> bytes:
        # Each character is lower-cased alone, so a sigma at a word's end stays an ordinary one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary strings of the ids, a space between each two."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=1)
def bpe_codec(spec: str) -> BpeCodec:
    """The codec of this Python worker, which keeps its words from task to task."""
    return BpeCodec(spec)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each document's token ``ids`` and the ``decoded`` text that they stand for.

    One row per input row with ``doc_id`` as it stands; a null text is an empty one and
    has no ids. Other columns are not carried along.
    """
    spec = shared_spec(docs.sparkSession, tokenizer)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe_codec(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                coded = [codec.encode(text.as_py() or "") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, coded)]) // 4
                ids = np.frombuffer(b"".join(coded), "<i4")
                decoded = [codec.decode(np.frombuffer(c, "<i4").tolist()) for c in coded]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                     pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(code, "doc_id long, ids array<int>, decoded string")


def run_bpe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``; return counts and digests of both."""
    return encode_and_decode(read_landed(spark, source_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
