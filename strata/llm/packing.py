"""Packing of tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: a piece goes to the open sequence for which the squared counts
of open sequences per remaining gap sum to least afterwards. Keeping those counts even
keeps a gap of every size at hand, so that nearly all sequences end full. Pieces are
placed longest first, and a new sequence is opened only where a piece fits no open one.

Placement needs only lengths. The pieces are dealt by a hash into groups of a bounded
size, which Spark packs side by side; each group leaves about one sequence unfilled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.vocabulary import library_coder, shared_spec
from strata.sources.landed import read_landed

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 32_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def cut_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Encode every ``text`` and cut what is longer than ``capacity`` into pieces.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (unsigned 32-bit little-endian). ``end_id``
    closes each document. A null text is an empty one and gives one piece of one id.
    Rows with a null or repeated ``doc_id`` are documents of their own.
    """
    spec = shared_spec(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_coder(spec.value).encode
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, part))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def place_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of each length, by sums of squares."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    opened: dict[int, list[int]] = defaultdict(list)
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        before = counts[size:]
        after = counts[:capacity + 1 - size]
        # Moving one sequence from gap g to g - size changes the sum by 2 * (after - before) + 2;
        # a full sequence is no longer open and adds nothing.
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        if before[0] > 0:
            change[0] = 1 - 2 * before[0]
        left = int(change.argmin())
        if before[left] > 0:
            gap = left + size
            counts[gap] -= 1
            where = opened[gap].pop()
        else:
            gap, where, left = capacity, made, capacity - size
            made += 1
        sequence[i], offset[i] = where, capacity - gap
        if left:
            counts[left] += 1
            opened[left].append(where)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Other columns stay as they are; columns of these two names are replaced. Offsets
    within a sequence leave no gaps. Rows that are equal in all columns are packed as
    often as they occur. ``pieces`` is counted first and should be a stored table.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    groups = max(1, round(pieces.count() / group_pieces))
    order = [(c, "ascending") for c in ("doc_id", "piece")]

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.select(columns).sort_by(order)
        sequence, offset = place_lengths(rows.column("length").to_numpy(), capacity)
        sequence = sequence * groups + key[0].as_py()
        return rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kept = pieces.select(columns)
    schema = kept.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    group = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)).alias("packing_group")
    return kept.groupBy(group).applyInArrow(fill, schema)


def packing_plan(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    pieces = cut_documents(docs, tokenizer)
    measured = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(staged(measured, "pieces"))


def run_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4,096 tokens."""
    return packing_plan(read_landed(spark, source_dir, "documents"))
