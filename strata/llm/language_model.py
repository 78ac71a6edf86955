"""How likely each text is under a language model learned from the same table.

The model predicts each word in two steps: its class from the words before it, and the word
within its class. The commonest words are classes of their own; all others are classed by
their last letters. Classes follow a maximum-entropy model with three kinds of features: the
word before, the word before that (skipping one), and the classes of both. Words are hashed to
a fixed number of feature rows, so the model has the same size for any corpus. Each task
improves the model on its own documents by gradient steps, and the averages of all tasks start
the next round. Within a class, a word has features of its own only; their best weights follow
from its count, so every word of the corpus is counted and none is cut off.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.word_numbers import CHUNK, Numbers, cut, lower_table, split_numbered
from strata.sources.landed import read_landed

CLASSES = 64
OWN_CLASSES = 40
ENDING = 3

#: Feature rows for words, once for the word before and once for the one before that.
HASHED = 8192
ROWS = 2 * HASHED + CLASSES * CLASSES

ROUNDS = 2
RATE = 0.5
STEP = 8192

#: Words that every task knows with their counts; counts of others are joined. None is longer than this many bytes.
KNOWN_WORDS = 100_000
KNOWN_BYTES = 64

SPACE = b" "
LOWER = lower_table(b"\t\n\x0b\x0c\r", SPACE)

#: Marks that no word can equal: the end of a text, and what comes before the first word.
END, START = b"\n", b"\r"


@dataclass
class Model:
    """What tasks need to know: common words with their counts, class sizes, and feature weights."""

    known: dict[bytes, int]
    own: dict[bytes, int]
    class_tokens: np.ndarray
    class_words: np.ndarray
    weights: np.ndarray

    def bias(self) -> np.ndarray:
        return np.log((self.class_tokens + 1) / (self.class_tokens.sum() + CLASSES)).astype(np.float32)


def classes_of(words: Collection[bytes], own: dict[bytes, int]) -> np.ndarray:
    """The class of each word: its own if it is in ``own``, else that of its ending."""
    ending = np.fromiter(map(crc32, [word[-ENDING:] for word in words]), np.int64, len(words))
    found = np.fromiter(map(own.get, words, repeat(-1)), np.int64, len(words))
    return np.where(found < 0, OWN_CLASSES + ending % (CLASSES - OWN_CLASSES), found)


def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Numbers, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, numbered tokens, the positions to predict, and the row of each of those.

    Before each text, and before each part of a very long one, stand the two tokens that precede it.
    """
    def number(rows: list, parts: list[bytes]) -> tuple[list, Numbers, np.ndarray, np.ndarray, np.ndarray]:
        numbers, words = split_numbered(SPACE.join([START, b"", *parts]), SPACE)
        words = words[2:][words[2:] != 1]
        starts = np.flatnonzero(words == 0)
        predicted = np.ones(len(words), bool)
        for k in range(3):
            predicted[starts + k] = False
        return rows, numbers, words, np.flatnonzero(predicted), (np.cumsum(words == 0) - 1)[predicted]

    rows, parts, size = [], [], 0
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            before = [END, END]
            pieces = list(cut(text.as_py().translate(LOWER), SPACE, CHUNK)) or [b""]
            for i, piece in enumerate(pieces):
                rows.append(row)
                parts += [START, *before, piece] + [END] * (i == len(pieces) - 1)
                before = [*before, *piece.rsplit(None, 2)[-2:]][-2:]
                size += len(piece)
                if size > CHUNK:
                    yield number(rows, parts)
                    rows, parts, size = [], [], 0
    if rows:
        yield number(rows, parts)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token of the texts occurs, as ``word`` (bytes) and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, numbers, words, at, _ in tokens(batches):
            n = np.bincount(words[at], minlength=len(numbers))
            seen = np.flatnonzero(n)
            listed = list(numbers)
            yield pa.RecordBatch.from_arrays([pa.array([listed[i] for i in seen], pa.binary()), pa.array(n[seen], pa.int64())],
                                             names=["word", "n"])

    return docs.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def size_classes(words: DataFrame, own: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens and the distinct words of each class."""
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = classes_of(batch.column(0).to_pylist(), own)
            n = np.zeros(CLASSES, np.int64)
            np.add.at(n, kind, batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), pa.array(n),
                                              pa.array(np.bincount(kind, minlength=CLASSES))], names=["class", "n", "words"])

    sizes = np.zeros((2, CLASSES), np.int64)
    for row in words.mapInArrow(classify, "class int, n long, words long").groupBy("class").agg(F.sum("n"), F.sum("words")).collect():
        sizes[:, row[0]] = row[1:]
    return sizes[0], sizes[1]


def features(numbers: Numbers, words: np.ndarray, at: np.ndarray, own: dict[bytes, int]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The class of each predicted token, and its feature rows."""
    kind = classes_of(numbers, own)
    row = numbers.checksums() % HASHED
    one, two = words[at - 1], words[at - 2]
    return kind[words[at]], [row[one], HASHED + row[two], 2 * HASHED + kind[one] * CLASSES + kind[two]]


def class_odds(weights: np.ndarray, bias: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Unscaled probabilities of all classes for each token, and their sums."""
    odds = weights.take(rows[0], axis=0)
    for more in rows[1:]:
        odds += weights.take(more, axis=0)
    odds += bias
    np.exp(np.clip(odds, -60, 60, out=odds), out=odds)
    return odds, odds.sum(axis=1)


def sum_by_row(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct feature rows, the sum of ``values`` (float32, an even number of columns) for each, and how many there were."""
    order = np.argsort(row)
    found, start, n = np.unique(row[order], return_index=True, return_counts=True)
    # Two columns are added at a time, as one complex number, since the time goes by the number of columns.
    pairs = values.take(order, axis=0).view(np.complex64)
    return found, np.add.reduceat(pairs, start, axis=0).view(np.float32), n


def learn(docs: DataFrame, model: Model) -> np.ndarray:
    """Feature weights after each task's gradient steps, averaged by how often a task saw the feature."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights, bias = model.weights.copy(), model.bias()
        seen, squares = np.zeros(ROWS, np.int64), np.ones(ROWS, np.float32)
        for _, numbers, words, at, _ in tokens(batches):
            kind, rows = features(numbers, words, at, model.own)
            for i in range(0, len(at), STEP):
                part = [r[i:i + STEP] for r in rows]
                miss, total = class_odds(weights, bias, part)
                miss /= -total[:, None]
                miss[np.arange(len(miss)), kind[i:i + STEP]] += 1
                for row in part:
                    found, slope, n = sum_by_row(miss, row)
                    squares[found] += (slope * slope).sum(axis=1)
                    weights[found] += RATE * slope / np.sqrt(squares[found])[:, None]
                    seen[found] += n
        found = np.flatnonzero(seen)
        if len(found):
            values = weights[found].ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array(seen[found]),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, CLASSES), pa.int32()), pa.array(values))],
                names=["row", "n", "weights"])

    sums = [F.sum(F.col("weights")[k] * F.col("n")) / F.sum("n") for k in range(CLASSES)]
    learned = docs.mapInArrow(train, "row int, n long, weights array<float>").groupBy("row").agg(F.array(*sums).alias("weights"))
    weights = model.weights.copy()
    for row, values in learned.collect():
        weights[row] = values
    return weights


def fit(docs: DataFrame, words: DataFrame) -> Model:
    """The model of the texts in ``docs``, whose tokens are counted in ``words``."""
    top = (words.filter(F.length("word") <= KNOWN_BYTES).orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect())
    known = {bytes(word): n for word, n in top}
    own = {word: i for i, word in enumerate(list(known)[:OWN_CLASSES])}
    model = Model(known, own, *size_classes(words, own), np.zeros((ROWS, CLASSES), np.float32))
    for k in range(ROUNDS):
        share = F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == k
        model.weights = learn(docs.filter(share), model)
    return model


def score_parts(docs: DataFrame, model: Model) -> DataFrame:
    """What is known of each text without the counts of rare words, and the list of those."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        bias, size = model.bias(), np.log10(model.class_tokens + model.class_words + 1.0)
        for docs, numbers, words, at, owner in tokens(batches):
            kind, rows = features(numbers, words, at, model.own)
            chance = np.empty(len(at))
            for i in range(0, len(at), STEP):
                odds, total = class_odds(model.weights, bias, [r[i:i + STEP] for r in rows])
                chance[i:i + STEP] = np.log10(odds[np.arange(len(odds)), kind[i:i + STEP]] / total)
            count = np.fromiter(map(model.known.get, numbers, repeat(0)), np.int64, len(numbers))[words[at]]
            context = np.bincount(owner, chance - size[kind], len(docs))
            common = np.bincount(owner, np.log10(count + 1.0), len(docs))
            n, known = np.bincount(owner, minlength=len(docs)), np.bincount(owner, count > 0, len(docs)).astype(np.int64)
            rare = np.flatnonzero(count == 0)
            offsets = np.append(0, np.cumsum(np.bincount(owner[rare], minlength=len(docs))))
            listed = list(numbers)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(n, pa.int64()), pa.array(known), pa.array(common), pa.array(context),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array([listed[i] for i in words[at[rare]]], pa.binary()))],
                names=["row", "n_tokens", "n_known", "common", "context", "rare"])

    return docs.mapInArrow(judge, "row long, n_tokens long, n_known long, common double, context double, rare array<binary>")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model of those that are not ``held_out``.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (with one end), ``n_known`` (tokens that the
    model's texts hold), ``train_tokens``, ``base_score`` (by word counts alone) and ``score``,
    both base-10 logarithms of the text's probability. A-Z count as a-z. A null text is empty, a null
    ``held_out`` is false, and each row is a text of its own, also where ids repeat.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    texts = staged(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), text,
                               F.monotonically_increasing_id().alias("row")), "texts")
    training = texts.filter(~F.col("held_out")).select("row", "text")
    words = staged(count_words(training), "words")
    model = fit(training, words)
    parts = staged(score_parts(texts.select("row", "text"), model), "text-scores")
    rare = (parts.select("row", F.explode("rare").alias("word")).join(words, "word")
            .select("row", F.lit(0).alias("n_tokens"), F.lit(1).alias("n_known"), F.log10(F.col("n") + 1).alias("common"),
                    F.lit(0.0).alias("context")))
    total, distinct = int(model.class_tokens.sum()), int(model.class_words.sum())
    each = float(np.log10(total + distinct + 1))
    sums = (parts.drop("rare").union(rare).groupBy("row")
            .agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "common", "context")]))
    return texts.select("row", "doc_id", "held_out").join(sums, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common") - F.col("n_tokens") * each).alias("base_score"), (F.col("common") + F.col("context")).alias("score"))


def run_text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all ``documents``, a seventh of which the model doesn't learn from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_landed(spark, source_dir, "documents"), held_out)

