"""Documents with equal texts, found without moving a large group into one task.

Texts are equal when they are identical after each run of white space has become one
space. Every map task first combines its own copies. What is left of a digest's copies
meets in salted groups, and the winners of those are combined once more. All three steps
group by the full text beside its digest, so texts whose digests collide stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.names import free_name
from strata.llm.staging import staged
from strata.sources.landed import read_landed

SPACES = r"[\x20\x09-\x0D]+"
SALTS = 32


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def with_digest(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id``, the text with single spaces as ``content``, and its ``digest``."""
    content = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), SPACES, " ")
    return docs.select("doc_id", content.alias("content")).withColumn("digest", digest(F.col("content")))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """Say for every document which one of its equals stays.

    Columns: ``doc_id``, ``digest``, ``keep_id`` (the smallest id with this text),
    ``group_size`` (rows with this text), ``repeats`` (rows with this id and text) and
    ``kept``. A null text counts as empty. Rows that repeat both id and text are one
    document and give one row. Null ids rank last; rows without an id are one document
    for each text.
    """
    rows = with_digest(docs, digest)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts))
    salted = (rows.groupBy("digest", salt.alias("salt"), "content")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    combined = (salted.repartition("digest").groupBy("digest", "content")
                .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    # A digest with one text stands for it; only where texts collide is the text needed further on.
    texts = F.count(F.lit(1)).over(Window.partitionBy("digest"))
    winners = staged(combined.withColumn("texts", texts)
                     .withColumn("content", F.when(F.col("texts") > 1, F.col("content"))).drop("texts"), "texts")

    repeats = F.count(F.lit(1)).alias("repeats")
    alone = (rows.groupBy("doc_id", "digest").agg(repeats)
             .join(winners.filter(F.col("content").isNull()).drop("content"), "digest"))
    collided = (rows.join(F.broadcast(winners.filter(F.col("content").isNotNull()).select("digest").distinct()),
                          "digest", "left_semi")
                .groupBy("doc_id", "digest", "content").agg(repeats)
                .join(winners, ["digest", "content"]))
    columns = ["doc_id", "digest", "keep_id", "group_size", "repeats"]
    return (alone.select(columns).unionByName(collided.select(columns))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row for each text, all columns as they were.

    The row with the smallest ``doc_id`` stays; of rows that repeat its id and text, any one.
    """
    found = staged(find_copies(docs), "copies")
    digest = free_name(docs, "digest")
    marked = docs.withColumn(digest, sha256(F.regexp_replace(
        F.coalesce(F.col("text").cast("string"), F.lit("")), SPACES, " ")))

    def match(listed: DataFrame, how: str) -> DataFrame:
        same = marked["doc_id"].eqNullSafe(listed["doc_id"]) & (marked[digest] == listed["digest"])
        return marked.join(listed, same, how)

    single = match(found.filter(~F.col("kept") | (F.col("repeats") > 1)), "left_anti")
    repeated = match(found.filter(F.col("kept") & (F.col("repeats") > 1)), "left_semi").dropDuplicates(["doc_id", digest])
    return single.unionByName(repeated).select(docs.columns)


def run_exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the whole ``documents`` table by text."""
    return find_copies(read_landed(spark, source_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
