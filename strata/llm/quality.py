"""Quality rules for documents: counts of known faults, and a comparison with trusted text.

Each word gives three n-grams: its last ``NGRAM`` characters, the word itself, and the word
with the one after it. They are hashed into a fixed number of buckets. Two multinomials over
the buckets are counted, one in documents that people labelled as good and one in the whole
corpus. A document's score is the log-likelihood ratio of the two per word. Text like the
trusted documents scores about zero. Marks, capitals or separators after every word, or words
in an order that only untrusted text has, push it below, and a fixed threshold then rejects
the document.

Everything is a Spark SQL expression; no text leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.names import free_name
from strata.sources.landed import read_landed

SPACE_CHARACTERS = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
NGRAM = 3
#: Buckets of word endings, and those that words and word pairs share.
ENDING_BUCKETS = 4096
WORD_BUCKETS = 12288
BUCKETS = ENDING_BUCKETS + WORD_BUCKETS
THRESHOLD = -0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]

#: Trusted documents that the target counts are taken from, at most.
MAX_TRUSTED = 20_000


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")
    return bound(lines, lambda a: F.size(a) - F.size(F.array_distinct(a)))


def repeated_words(words: Column) -> Column:
    """Words in those windows of three words that the text has twice or more."""
    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1), p + 3) - p))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    def repeats(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, k: F.coalesce(F.get(ordered, k - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False)))
        return bound(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    def among(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(bound(F.sort_array(pairs), repeats)))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return bound(windows, among)


def buckets(word: Column, following: Column) -> Column:
    """The buckets of a word's three n-grams; ``following`` is the next word, or null after the last."""
    def hashed(size: int, *parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(size)).cast("int")

    return F.array(hashed(ENDING_BUCKETS, F.right(word, F.lit(NGRAM))),
                   ENDING_BUCKETS + hashed(WORD_BUCKETS, word),
                   ENDING_BUCKETS + hashed(WORD_BUCKETS, word, F.coalesce(following, F.lit(""))))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED) -> list[float]:
    """For each bucket, the log of its share in trusted text over its share in all text.

    ``trusted`` has a ``doc_id`` per trusted document; with more than ``max_trusted`` of
    them, those with the smallest hashes count. All documents count towards the corpus.
    Trusted counts start from ``BUCKETS`` n-grams dealt as in the corpus, so that little
    trusted text gives ratios near zero, and none gives zeros.
    """
    chosen = (trusted.select(F.col("doc_id").alias("trusted_id")).dropna().distinct()
              .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counts = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("trusted_id"), "left")
              .select(F.col("trusted_id").isNotNull().cast("int").alias("good"), F.inline(bound(words_of(text), lambda w: F.arrays_zip(w, F.slice(w, F.lit(2), F.size(w)))))
                      .alias("word", "following"))
              .select("good", F.explode(buckets(F.col("word"), F.col("following"))).alias("bucket"))
              .groupBy("bucket")
              .agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("all")).collect())
    good, everything = sum(r["good"] for r in counts), sum(r["all"] for r in counts)
    ratios = [0.0] * BUCKETS
    for r in counts:
        share = r["all"] / everything
        ratios[r["bucket"]] = math.log((r["good"] / share + BUCKETS) / (good + BUCKETS))
    return ratios


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add the counts, ``base_failed``, ``score`` and ``kept`` to every document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are
    longs. ``base_failed`` says that the text has under ``MIN_WORDS`` words or that most of
    them stand in repeated windows. ``kept`` also asks for a score of at least ``THRESHOLD``.
    A null text has no words and fails. Other columns stay; columns with these names are
    replaced. Each input row gives one row.
    """
    # One text that Spark turns into an array once, in place of a literal for each bucket.
    ratios = F.split(F.lit(",".join(map(repr, likelihood_ratios(docs, trusted)))), ",").cast("array<double>")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def measure(words: Column) -> Column:
        total = F.aggregate(F.transform(words, lambda w, i: buckets(w, F.get(words, i + 1))), F.lit(0.0),
                            lambda a, b: a + F.get(ratios, b[0]) + F.get(ratios, b[1]) + F.get(ratios, b[2]))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(without(text, SPACE_CHARACTERS)).cast("long").alias("word_chars"),
            (F.octet_length(text) - F.octet_length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
            duplicate_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            (total / F.greatest(F.size(words), F.lit(1))).alias("score"))

    def judge(counts: Column) -> Column:
        repeated = 100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        failed = (counts["n_words"] < MIN_WORDS) | repeated
        return F.struct(*[counts[name].alias(name) for name in COUNTS], failed.alias("base_failed"),
                        (~failed & (counts["score"] >= THRESHOLD)).alias("kept"))

    # One expression, so that a later filter on a part of it doesn't repeat its steps.
    found = free_name(docs, "found")
    judged = docs.withColumn(found, bound(words_of(text), lambda words: bound(measure(words), judge)))
    return judged.withColumns({name: F.col(found)[name] for name in [*COUNTS, "base_failed", "kept"]}
                              ).drop(found)


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return read_landed(spark, source_dir, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table against its labelled documents."""
    docs = read_landed(spark, source_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, trusted_documents(spark, source_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
