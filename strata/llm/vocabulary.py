"""Token ids of whole texts, computed once per distinct word.

A word-level BPE tokenizer never joins characters across white space, so a text's ids
are the ids of its space-separated chunks in order. Natural text repeats its words;
remembering the ids of each chunk makes encoding several times faster than passing
whole texts through the tokenizer, with the same result.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

WORD_TOKENIZER = "word_bpe_49k.json"

#: How the word-level tokenizer splits a normalised text.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Below this character all letters are precomposed and lower-case one by one.
LATIN_END = "ɐ"


def tokenizer_spec(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word tokenizer in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def shared_spec(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file for every task; executors need no copy of the file itself."""
    return spark.sparkContext.broadcast(tokenizer_spec(path))


class Remembered(dict):
    """A dictionary that computes the values it lacks, and forgets those not used for long.

    When ``limit`` bytes of keys and values have come, it starts afresh, but keeps what it held
    as ``older`` until the next time; words still in use come back from there. So it holds twice the limit at most.
    """

    #: What Python needs for an entry beside the characters and ids themselves.
    OVERHEAD = 200

    def __init__(self, compute: Callable[[str], bytes], limit: int = 16_000_000, longest: int = 40):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest
        self.older, self.size = {}, 0

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            self.size += self.OVERHEAD + len(key) + len(value)
            if self.size > self.limit:
                self.older, self.size = dict(self), 0
                self.clear()
            self[key] = value
        return value


class WordCoder:
    """Splits texts into chunks and pieces; subclasses say what the ids of those are.

    Ids are unsigned 32-bit little-endian integers in ``bytes``.
    """

    def __init__(self) -> None:
        self.pattern = regex.compile(WORD_PATTERN)
        self.pieces = Remembered(self.encode_piece)
        self.chunks = Remembered(self._encode_chunk, 2 * self.pieces.limit)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a chunk; a piece is a chunk as well, so most words are remembered once only."""
        if chunk.isascii() and chunk.isalpha():
            lower = chunk.lower()
            return self.encode_piece(chunk) if lower == chunk else self.chunks[lower]
        if not chunk:
            return b""
        if max(chunk) < LATIN_END and chunk.isprintable() and "<|" not in chunk:
            pieces = self.pattern.findall(chunk.lower())
            return self.encode_piece(chunk) if pieces == [chunk] else b"".join(map(self.chunks.__getitem__, pieces))
        return self.encode_other(chunk)

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece of a normalised text."""
        raise NotImplementedError

    def encode_other(self, chunk: str) -> bytes:
        """Ids of a chunk as it stands in the text, with any characters."""
        raise NotImplementedError


class ByteChars(dict):
    """For each character, those that stand for its UTF-8 bytes in a byte-level vocabulary."""

    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.level.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class LibraryCoder(WordCoder):
    """Ids by the tokenizers library.

    A tokenizer of another kind than the word-level one gets whole texts.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.model._resize_cache(0)  # each piece comes once; the library's own cache only costs time
        self.byte_chars = ByteChars()
        splitters = (json.loads(spec).get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        if (splitters[0].get("pattern") or {}).get("Regex") != WORD_PATTERN:
            self.encode = self.encode_other

    def encode_piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.translate(self.byte_chars)
        return array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()

    def encode_other(self, chunk: str) -> bytes:
        return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def library_coder(spec: str) -> LibraryCoder:
    """The coder of this Python worker, which keeps its words from task to task."""
    return LibraryCoder(spec)
