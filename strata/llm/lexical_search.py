"""The documents that match each item best by their common words, ranked exactly.

Documents are split into blocks, and the words of all items among a few owners, each with an
equal share of the matches: the first owner has the rarest words, the last the commonest.
An item travels from owner to owner in bundles, one for each block. A bundle carries the
scores of the documents found so far; each owner adds what its words contribute. Between two
owners, the best scores so far tell which documents can still reach the top, and only those
travel on. The last owner picks the best of each block, from which the final ranks follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.word_numbers import Numbers, holds, lower_table, slot, word_set
from strata.sources.landed import read_landed

TOP = 10
OWNERS = 3

#: Documents of a block, and items whose bundles meet there in one call.
BLOCK = 8192
ITEMS = 256

#: The most that one occurrence of a word can contribute, before its weight.
FULL = 1_000_000

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = lower_table([b for b in range(128) if not chr(b).isalnum()], b" ")
UPPER_LETTERS, LOWER_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

INDEX = "block long, place int, doc_id long, n long, words array<string>, counts array<int>"
BUNDLE = "item long, block long, part int, places array<int>, scores array<long>"


def index_documents(docs: DataFrame, held: np.ndarray) -> DataFrame:
    """A row for each document: its number of words, and the counts of those in the set ``held``.

    ``block`` and ``place`` identify the row. Within a block, places follow the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            batch = batch.sort_by([("doc_id", "ascending")])
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = [index_row(text.as_py(), shared.value) for text in part.column(1)]
                n, words, counts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(rows), pa.int64()), pa.array(range(len(rows)), pa.int32()), part.column(0),
                     pa.array(n, pa.int64()), pa.array(words, pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int32()))],
                    names=["block", "place", "doc_id", "n", "words", "counts"])
                block += 1

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(index, INDEX)


def index_row(text: bytes, held: np.ndarray) -> tuple[int, list[bytes], np.ndarray]:
    numbers = Numbers()
    found = numbers.of(text.translate(LOWER).split())
    wanted = np.flatnonzero(holds(held, slot(numbers.checksums())))
    words = list(numbers)
    return len(found), [words[i] for i in wanted], np.bincount(found, minlength=len(words))[wanted]


def item_words(items: DataFrame) -> DataFrame:
    """Each item's distinct words, as ``item``, ``word`` and ``times``."""
    text = F.translate(F.col("text").cast("string"), UPPER_LETTERS, LOWER_LETTERS)
    return (items.select("item", F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
            .groupBy("item", "word").agg(F.count(F.lit(1)).alias("times")))


def weigh_words(index: DataFrame, wanted: DataFrame, documents: int, owners: int) -> DataFrame:
    """The weight and the owner of each word, rarest words first."""
    found = (index.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
             .join(wanted.select("word").distinct(), "word"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    found = staged(found.select("word", "df", weight.alias("weight"), F.monotonically_increasing_id().alias("word_no")), "words")
    shares = [k / owners for k in range(1, owners)]
    limits = found.agg(F.percentile("df", shares, F.col("df"))).first()[0] or []
    owner = sum((F.when(F.col("df") > limit, 1).otherwise(0) for limit in limits), F.lit(0))
    return found.withColumn("owner", owner)


def add_scores(top: int, last: bool):
    """The work of one owner in one block: add its words' contributions to all bundles."""
    def add(bundles: pa.Table, matches: pa.Table) -> pa.Table:
        matches = matches.sort_by([("word_no", "ascending")])
        word, place, share = (matches.column(c).to_numpy() for c in ("word_no", "place", "share"))
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1])[:len(word)])
        spans = dict(zip(word[starts].tolist(), zip(starts, np.append(starts[1:], len(word)), strict=True), strict=True))
        items = bundles.select(["item", "block", "part", "ahead", "bar"]).to_pylist()
        lists = [bundles.column(c) for c in ("places", "scores", "word_nos", "weights")]
        out = []
        for i, row in enumerate(items):
            places, before, numbers, weights = (column[i].values.to_numpy() for column in lists)
            scores = np.zeros(BLOCK, np.int64)
            scores[places] = before
            for number, weight in zip(numbers.tolist(), weights.tolist(), strict=True):
                if number in spans:
                    span = slice(*spans[number])
                    scores[place[span]] += weight * share[span]
            found = np.flatnonzero(scores)
            if last:
                found = found[np.lexsort((found, -scores[found]))[:top]]
            elif len(found) > top:
                bar = max(row["bar"], np.partition(scores[found], -top)[-top])
                found = found[scores[found] + row["ahead"] >= bar]
            out.append((row["item"], row["block"], row["part"], found.astype(np.int32), scores[found]))
        columns = zip(*out, strict=True) if out else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                        names=["item", "block", "part", "places", "scores"])

    return add


def search(items: DataFrame, docs: DataFrame, top: int = TOP, owners: int = OWNERS) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z. A word counts
    more the fewer documents hold it, and less in long documents. Equal scores are ordered by
    ``doc_id``. A null text has no words. Each row is an item or a document of its own, also
    where ids repeat; rows without an id come last among equals. Items without any match, and
    all items of an empty table, return no rows.
    """
    items = staged(items.select("item_id", "text", F.monotonically_increasing_id().alias("item")), "items")
    wanted = staged(item_words(items), "item-words")
    index = staged(index_documents(docs, word_set(wanted, slot(F.crc32("word")))), "index")
    documents, words = index.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    weighed = staged(weigh_words(index, wanted, documents, owners), "weights")
    length = F.expr(f"25 + (75BD * n * {documents}) div {words or 1}")
    share = F.expr("(1000000000 * count) div (1000 * count + 8 * length)")
    matches = staged(index.select("block", "place", length.alias("length"), F.explode(F.arrays_zip("words", "counts")).alias("hit"))
                     .select("block", "place", "length", F.col("hit.words").alias("word"), F.col("hit.counts").cast("long").alias("count"))
                     .join(weighed.select("word", "word_no", "owner"), "word")
                     .select("block", "place", "word_no", "owner", share.alias("share")), "matches")
    # For each owner: the item's words there with their weights, and the most that later owners can add.
    worth = (F.col("weight") * F.col("times")).alias("worth")
    owned = wanted.join(weighed, "word").select("item", "word_no", "owner", worth)
    routes = staged(owned.groupBy("item").agg(*[
        part for k in range(owners) for part in (
            F.collect_list(F.when(F.col("owner") == k, F.struct("word_no", "worth"))).alias(f"words{k}"),
            F.coalesce(F.sum(F.when(F.col("owner") > k, F.col("worth") * FULL)), F.lit(0)).alias(f"ahead{k}"))])
        .withColumn("part", F.floor(F.pmod(F.xxhash64("item"), F.lit(1 + items.count() // ITEMS))).cast("int")), "routes")
    blocks = index.select("block").distinct()
    parts = F.explode(F.sequence(F.lit(0), F.lit(items.count() // ITEMS)))
    bundles = (blocks.select("block", parts.alias("part")).join(routes.select("item", "part"), "part")
               .select("item", "block", "part", F.array().cast("array<int>").alias("places"), F.array().cast("array<long>").alias("scores")))
    bars = routes.select("item", F.lit(0).cast("long").alias("bar"))
    for k in range(owners):
        route = routes.select("item", F.col(f"words{k}.word_no").alias("word_nos"), F.col(f"words{k}.worth").alias("weights"),
                              F.col(f"ahead{k}").alias("ahead"))
        here = matches.filter(F.col("owner") == k).select("block", parts.alias("part"), "word_no", "place", "share")
        bundles = staged(bundles.join(route, "item").join(bars, "item").groupBy("block", "part")
                         .cogroup(here.groupBy("block", "part")).applyInArrow(add_scores(top, k == owners - 1), BUNDLE), "bundles")
        scores = bundles.select("item", "block", F.explode(F.arrays_zip("places", "scores")).alias("hit"))
        ranks = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("hit.scores")))
        lowest = scores.withColumn("rank", ranks).filter(F.col("rank") == top).select("item", F.col("hit.scores").alias("bar"))
        bars = routes.select("item").join(lowest, "item", "left").select("item", F.coalesce("bar", F.lit(0)).alias("bar"))
    best = (scores.select("item", "block", F.col("hit.places").alias("place"), F.col("hit.scores").alias("score"))
            .join(bars, "item").filter("score >= bar")
            .join(index.select("block", "place", "doc_id"), ["block", "place"]))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))


def run_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best of all ``documents`` for each ``benchmark`` item."""
    return search(read_landed(spark, source_dir, "benchmark"), read_landed(spark, source_dir, "documents"))


#: The same ranks by scoring every document that shares a word with an item.
SEARCH_SQL = r"""
WITH d AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS words FROM documents
), total AS (
    SELECT count(*) AS n_docs, sum(len(words)) AS n_words FROM d WHERE len(words) > 0
), tf AS (
    SELECT doc_id, n, word, count(*) AS tf
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word FROM d) GROUP BY ALL
), weights AS (
    SELECT word, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, total GROUP BY word, n_docs
), items AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM benchmark
), scores AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_docs) // n_words))))::BIGINT AS score
    FROM items JOIN tf USING (word) JOIN weights USING (word), total GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
