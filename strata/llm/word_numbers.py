"""Words of many texts as arrays of small numbers, and sets of words of a fixed size.

Counting, searching and scoring work on numpy arrays. Each task numbers the words of a few
megabytes of text at a time, so its memory doesn't depend on the table or on its longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a word set, which takes 8 MB.
SLOTS = 2 ** 26

#: Bits of one binary value that ``bitmap_construct_agg`` builds.
BITMAP_BITS = 32_768

#: Bytes of text that are numbered at a time.
CHUNK = 4_000_000


class Numbers(dict):
    """A number for each word, in the order in which the words first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def checksums(self, start: int = 0) -> np.ndarray:
        """The CRC-32 of each numbered word, continued from ``start``."""
        return np.fromiter(map(crc32, self, repeat(start)), np.int64, len(self))

    def take(self, numbers: np.ndarray) -> pa.Array:
        """The words with these numbers."""
        used, place = np.unique(numbers, return_inverse=True)
        words = list(self)
        return pa.array([words[i] for i in used], pa.binary()).cast(pa.string()).take(pa.array(place))


def split_numbered(text: bytes, separator: bytes) -> tuple[Numbers, np.ndarray]:
    """The distinct words of a text, numbered in the order in which they first come, and the number of each of its words."""
    words = pc.split_pattern(pa.array([text], pa.large_binary()), separator).values.dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Numbers(zip(distinct, range(len(distinct)), strict=True)), words.indices.to_numpy().astype(np.int64)


def lower_table(separators: Iterable[int], into: bytes) -> bytes:
    """A table for ``bytes.translate`` that lowers A-Z and turns each separator into one byte."""
    table = bytearray(range(256))
    table[ord("A"):ord("Z") + 1] = bytes(range(ord("a"), ord("z") + 1))
    for byte in separators:
        table[byte] = into[0]
    return bytes(table)


def cut(text: bytes, separator: bytes, size: int) -> Iterator[bytes]:
    """Parts of a text of about ``size`` bytes, cut at separators only."""
    start = 0
    while start < len(text):
        end = text.find(separator, start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end + 1


def slot(*checksums: Column | np.ndarray) -> Column | np.ndarray:
    """The place of a word or phrase in a set, from the checksums of its words."""
    place = checksums[0] % SLOTS
    for checksum in checksums[1:]:
        place = (place * 1_000_003 + checksum) % SLOTS
    return place


def word_set(rows: DataFrame, place: Column) -> np.ndarray:
    """The set of all places in ``rows``, as bytes of eight bits each.

    The set has the same size for any number of rows. It holds every word that it was given, and
    by chance some others, so what it lets through still needs a join.
    """
    bits = (rows.select((place + 1).alias("place"))
            .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    held = np.zeros(SLOTS // 8, np.uint8)
    for bucket, part in bits.toLocalIterator():
        start = (bucket - 1) * BITMAP_BITS // 8
        held[start:start + BITMAP_BITS // 8] = np.frombuffer(part, np.uint8)
    return held


def holds(held: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each place is in the set."""
    return (held[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
