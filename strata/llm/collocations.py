"""Phrases whose words stand together more often than their own counts suggest.

A phrase of two or three words is scored by its weakest cut: how often it occurs, squared,
over the counts of the two parts. Every word and every pair of frequent words is counted.
Triples are many times more, so they are grown from pairs, best first: the count of a pair
over that of its first word is a bound on the score of every triple that it begins. Each wave
lowers the bar for a language, and grows and counts only what can reach it. A language is
settled once enough of its phrases are above the bar, as nothing left uncounted can be better.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.word_numbers import CHUNK, Numbers, cut, holds, lower_table, slot, word_set
from strata.sources.landed import read_landed

TOP = 2000
LEAST = 10
SCALE = 1_000_000
SHARES = 64

#: A phrase goes if a longer one has at least this share of its occurrences.
ABSORBED_PERCENT = 50

BREAK = b"\n"
LOWER = lower_table(b".,;:!?\n\x0b\x0c\r", BREAK)
TAB_AS_SPACE = bytes.maketrans(b"\t", b" ")


def checksums(*words: str) -> tuple[Column, ...]:
    """The checksum of each word within its language, as tasks compute it."""
    return tuple(F.crc32(F.concat("lang", F.lit(" "), w)) for w in words)


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Numbers, np.ndarray]]:
    """Languages with numbered words in the order of the text; number 0 ends a piece."""
    def number(texts: dict[str, list[bytes]]) -> Iterator[tuple[str, Numbers, np.ndarray]]:
        for lang, parts in texts.items():
            for part in cut(BREAK.join(parts), BREAK, CHUNK):
                numbers = Numbers({BREAK: 0, b"": 1})
                words = numbers.of(part.replace(BREAK, b" \n ").split(b" "))
                yield lang, numbers, words[words != 1]

    texts, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py().translate(LOWER).translate(TAB_AS_SPACE)
            texts.setdefault(lang, []).append(text)
            size += len(text)
            if size > CHUNK:
                yield from number(texts)
                texts, size = {}, 0
    yield from number(texts)


def count_phrases(docs: DataFrame, words: int, held: list[np.ndarray]) -> DataFrame:
    """How often each phrase of ``words`` words occurs in each language, as ``n``.

    ``held`` are word sets that limit what is counted: for pairs, the set of words that may
    stand in one; for triples, the pairs that may begin one and those that may end one.
    """
    columns = ["first", "second", "third"][:words]
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, text in numbered(batches):
            start = np.arange(max(0, len(text) - words + 1))
            whole = text > 1
            for k in range(words):
                start = start[whole[start + k]]
            if words > 1:
                sums = numbers.checksums(crc32(f"{lang} ".encode()))
            if words == 2:
                frequent = holds(shared.value[0], slot(sums))
                start = start[frequent[text[start]] & frequent[text[start + 1]]]
            if words == 3:
                a, b, c = (sums[text[start + k]] for k in range(3))
                start = start[holds(shared.value[0], slot(a, b)) | holds(shared.value[1], slot(b, c))]
            phrase = text[start]
            for k in range(1, words):
                if k > 1:
                    phrase = np.unique(phrase, return_inverse=True)[1]
                phrase = phrase * len(numbers) + text[start + k]
            _, at, n = np.unique(phrase, return_index=True, return_counts=True)
            found = [numbers.take(text[start[at] + k]) for k in range(words)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), *found, pa.array(n, pa.int64())],
                                             names=["lang", *columns, "n"])

    schema = ", ".join(f"{c} string" for c in ["lang", *columns]) + ", n long"
    return docs.mapInArrow(count, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n"))


def score(a: str, left: str, right: str) -> Column:
    """The scaled share of a cut, exact for counts of up to 15 digits."""
    return F.expr(f"({SCALE}BD * (cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)))) div "
                  f"(cast({left} as decimal(18,0)) * cast({right} as decimal(18,0)))")


def frequent_pairs(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Pairs with ``least`` occurrences ``a``, the counts ``l`` and ``r`` of their words, and their ``score``."""
    common = words.filter(F.col("n") >= least)
    pairs = count_phrases(docs, 2, [word_set(common, slot(*checksums("first")))]).filter(F.col("n") >= least)
    left = common.select("lang", "first", F.col("n").alias("l"))
    right = common.select("lang", F.col("first").alias("second"), F.col("n").alias("r"))
    return (pairs.withColumnRenamed("n", "a").join(left, ["lang", "first"]).join(right, ["lang", "second"])
            .select("lang", "first", "second", "a", "l", "r", score("a", "l", "r").alias("score"),
                    F.expr(f"({SCALE}BD * a) div l").alias("bound")))


def score_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triples with their weakest cut."""
    begin = pairs.select("lang", "first", "second", F.col("a").alias("l2"), F.col("l").alias("l1"))
    end = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"),
                       F.col("a").alias("r1"), F.col("r").alias("r2"))
    cuts = (triples.withColumnRenamed("n", "a").join(begin, ["lang", "first", "second"]).join(end, ["lang", "second", "third"])
            .withColumn("s1", score("a", "l1", "r1")).withColumn("s2", score("a", "l2", "r2")))
    early = F.col("s1") <= F.col("s2")
    return cuts.select("lang", "first", "second", "third", "a", F.when(early, F.col("l1")).otherwise(F.col("l2")).alias("l"),
                       F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("s1", "s2").alias("score"))


def drop_absorbed(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """Pairs without those that mostly occur inside one triple."""
    within = (triples.select("lang", "first", "second", F.col("a").alias("longer"))
              .union(triples.select("lang", "second", "third", "a"))
              .groupBy("lang", "first", "second").agg(F.max("longer").alias("longer")))
    absorbed = 100 * F.coalesce("longer", F.lit(0)) >= ABSORBED_PERCENT * F.col("a")
    return pairs.join(within, ["lang", "first", "second"], "left").filter(~absorbed).drop("longer")


def best(rows: DataFrame, order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each language, with their ``rank``.

    Shares of a language are ranked first, so that no task sees more than the best of each.
    """
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(SHARES))
    for group in (["lang", share], ["lang"]):
        ranks = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        rows = rows.withColumn("rank", ranks).filter(F.col("rank") <= top)
    return rows


def mine_phrases(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A-Z count as a-z. Phrases don't cross ``. , ; : ! ?`` or line ends. ``a`` is the phrase's
    count, ``l`` and ``r`` those of its parts at the weakest cut, and ``n`` all words of the
    language. Phrases with fewer than ``least`` occurrences are left out, and so are those
    that are inside a longer phrase at least half of the time. A null text is empty, a null
    language is ``und``, and repeated rows count each time. Equal scores are ordered by count, then by phrase.
    """
    docs = docs.filter("text is not null").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                                                  F.col("text").cast("string").cast("binary").alias("text"))
    words = staged(count_phrases(docs, 1, []), "words")
    pairs = staged(frequent_pairs(docs, words, least), "pairs")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    open_pairs, settled, quota = pairs, None, 2 * top
    while True:
        # The bar is the score of the last of so many pairs; with fewer pairs, everything is above it.
        ranked = best(open_pairs.select("lang", "score"), [F.desc("score")], quota)
        bars = ranked.groupBy("lang").agg(F.when(F.count(F.lit(1)) < quota, 0).otherwise(F.min("score")).alias("bar"))
        barred = staged(open_pairs.join(bars, "lang"), "barred-pairs")
        begin, end = (word_set(barred.filter(F.col(c) >= F.col("bar")), slot(*checksums("first", "second")))
                      for c in ("bound", "score"))
        triples = staged(score_triples(count_phrases(docs, 3, [begin, end]).filter(F.col("n") >= least), barred), "triples")
        phrases = (drop_absorbed(barred.filter("score >= bar"), triples)
                   .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", "score")
                   .union(triples.join(bars, "lang").filter("score >= bar")
                          .select("lang", F.concat_ws(" ", "first", "second", "third"), "a", "l", "r", "score")))
        found = staged(best(phrases, order, top), "phrases")
        done = (bars.join(found.groupBy("lang").agg(F.count(F.lit(1)).alias("found")), "lang", "left")
                .filter((F.col("bar") == 0) | (F.col("found") >= top)).select("lang"))
        done = staged(done, "settled")
        found = found.join(done, "lang", "left_semi")
        settled = found if settled is None else settled.union(found)
        open_pairs = barred.drop("bar").join(done, "lang", "left_anti")
        if open_pairs.isEmpty():
            break
        quota *= 4
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return settled.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of the whole ``documents`` table."""
    return mine_phrases(read_landed(spark, source_dir, "documents"))


#: The same phrases by counting every pair and triple.
PHRASES_SQL = """
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[.,;:!?\\x0A-\\x0D]')) AS piece
    FROM documents
), lists AS (
    SELECT lang, list_filter(string_split_regex(piece, '[\\x20\\x09]+'), lambda w: w <> '') AS w FROM pieces
), spots AS (
    SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM lists
), counts AS (
    SELECT lang, w[i:i + k - 1] AS words, k, count(*) AS a
    FROM spots, (VALUES (1), (2), (3)) AS sizes(k) WHERE i + k - 1 <= len(w) GROUP BY ALL
), cuts AS (
    SELECT p.lang, p.words, p.k, p.a, x.a AS l, y.a AS r, x.k AS cut,
           (1000000::HUGEINT * p.a * p.a) // (x.a::HUGEINT * y.a) AS score
    FROM counts p
    JOIN counts x ON x.lang = p.lang AND x.k < p.k AND x.words = p.words[1:x.k]
    JOIN counts y ON y.lang = p.lang AND y.k = p.k - x.k AND y.words = p.words[x.k + 1:]
    WHERE p.k > 1 AND p.a >= 10
), scored AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, cut) = 1
), longer AS (
    SELECT lang, words[1:2] AS words, a FROM scored WHERE k = 3
    UNION ALL SELECT lang, words[2:3], a FROM scored WHERE k = 3
), kept AS (
    SELECT * FROM scored s WHERE NOT EXISTS (
        SELECT 1 FROM longer t WHERE t.lang = s.lang AND t.words = s.words AND 100 * t.a >= 50 * s.a)
), ranked AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, score,
           row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank
    FROM kept
)
SELECT lang, rank::INT AS rank, phrase, a, l, r, n, score::BIGINT AS score
FROM ranked JOIN (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE k = 1 GROUP BY lang) USING (lang)
WHERE rank <= 2000
"""
