"""Near-duplicate documents: weighted minhash signatures from darts, joined by bands.

A document is the multiset of its runs of five words. Each distinct run owns an endless
row of darts, placed by hashes alone: how deep a dart lies in the run's weight, how late it comes, and
which coordinate of the signature it hits. A document throws the darts of its runs that
lie within their weights, and the earliest dart of each coordinate is its signature.
Two documents agree in a coordinate with a probability of their weighted similarity.
Long documents need few darts from each run, so the work is about one step per run.

Documents that agree in a band of coordinates meet in a bucket. There a search outwards
from one document after another compares signatures and keeps one link from each found
document to the one that it was found from, never all pairs. Where signatures leave it open
whether two texts are similar enough, their word runs are compared. A bucket that is too large for one
task is split into blocks that share some of its documents; what they leave apart is then
compared with the whole bucket. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.sources.landed import read_landed

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 8
COORDINATES = BANDS * ROWS

#: Estimates may be wrong by three standard errors; texts closer to the limit than that are compared themselves.
SLACK = 3 * (SIMILARITY * (1 - SIMILARITY) / COORDINATES) ** 0.5

#: Documents of a bucket that one task compares, and those that all its blocks share.
BLOCK = 4000
SHARED = 64

#: Rows that one call compares, bucket by bucket.
ROWS_AT_ONCE = 20_000

SKETCH = "doc_id long, content binary, bands array<long>, signature binary"
LINKS = "doc_id long, group_id long, estimate double"


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fraction(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from scattered integers."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def throw_darts(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int,
                coordinates: int = COORDINATES) -> np.ndarray:
    """Signatures of ``n`` weighted sets as 64-bit integers, one row each.

    Set ``owner[i]`` holds ``element[i]`` (a hash) with ``weight[i]`` above 0. Each
    element's weight is cut into bands that double in width, [0, 1), [1, 3), [3, 7) and so
    on, and each band has its own darts, as many in a span of time as the band is wide. An
    empty set gets the signature of an element that no set holds.
    """
    earliest = np.full((n, coordinates), np.inf)
    signature = np.zeros((n, coordinates), np.uint64)
    total = np.bincount(owner, weight, n)
    depth = np.floor(np.log2(weight + 1)).astype(np.int64)
    depth[2.0 ** depth - 1 >= weight] -= 1
    repeat = np.repeat(np.arange(len(owner)), depth + 1)
    level = np.arange(len(repeat)) - np.repeat(np.cumsum(depth + 1) - depth - 1, depth + 1)
    owner, weight, width = owner[repeat], weight[repeat], 2.0 ** level
    key = mix(element[repeat] + mix(level.astype(np.uint64) + np.uint64(1)))
    # So many darts leave a coordinate empty in about one set of fifty; those go on for twice as long.
    until = coordinates * (np.log(coordinates) + 4) / np.maximum(total, 1e-300)
    while len(key):
        alive, time, number = np.arange(len(key)), np.zeros(len(key)), 0
        while len(alive):
            number += 1
            dart = mix(key[alive] + np.uint64(number * 0x9E3779B97F4A7C15 % 2 ** 64))
            late = time[alive] - np.log(fraction(dart)) / width[alive]
            inside = late <= until[owner[alive]]
            alive, dart, late = alive[inside], mix(dart[inside]), late[inside]
            time[alive] = late
            hit = (width[alive] - 1) + fraction(dart) * width[alive] <= weight[alive]
            at, dart, late = owner[alive[hit]], mix(dart[hit]), late[hit]
            place = at * coordinates + (dart % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(earliest.ravel(), place, late)
            first = late == earliest.ravel()[place]
            signature.ravel()[place[first]] = mix(dart[first])
        short = np.isinf(earliest).any(axis=1)
        again = short[owner]
        if not again.any():
            break
        # Those sets start anew with more time, so that each element's darts come in the same order.
        key, owner, weight, width = key[again], owner[again], weight[again], width[again]
        until = until * 2
    return signature


def word_runs(texts: list[str], words: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Owner, hash and count of each text's distinct runs of words, and a digest of all its words.

    A text with fewer words is a single run; one without words has none.
    """
    owners, runs, digests = [], [], []
    for i, text in enumerate(texts):
        split = text.lower().split()
        hashes = np.fromiter(map(WORDS.__getitem__, split), np.uint64, len(split))
        size = max(1, len(split) - words + 1) if split else 0
        run = np.zeros(size, np.uint64)
        for k in range(min(words, len(split))):
            run = mix(run + hashes[k:k + size])
        owners.append(np.full(size, i))
        runs.append(run)
        place = mix(hashes + np.arange(len(split), dtype=np.uint64))
        digests.append(np.array([place.sum(), mix(place).sum(), len(split)], np.uint64).tobytes())
    owner, run = np.concatenate(owners), np.concatenate(runs)
    order = np.lexsort((run, owner))
    owner, run = owner[order], run[order]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (run[1:] != run[:-1]))[:len(run)])
    return owner[first], run[first], np.diff(np.append(first, len(run))).astype(float), digests


class WordHashes(dict):
    """Hashes of words that are the same in every process; starts afresh when full."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh3_64_intdigest

        value = xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) >= 100_000:
            self.clear()
        if len(word) <= 40:
            self[word] = value
        return value


WORDS = WordHashes()


def sketch(docs: DataFrame) -> DataFrame:
    """Each document's band hashes and signature, and a digest of its words as ``content``."""
    def throw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                owner, run, count, content = word_runs([t or "" for t in part.column(1).to_pylist()])
                signature = throw_darts(owner, run, count, part.num_rows)
                banded = signature.reshape(part.num_rows, BANDS, ROWS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), banded.shape[:2])
                for k in range(ROWS):
                    bands = mix(bands + banded[:, :, k])
                offsets = pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(content, pa.binary()),
                     pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
                     pa.array([row.tobytes() for row in signature.astype(np.uint16)], pa.binary())],
                    names=["doc_id", "content", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(throw, SKETCH)


def group_block(docs: np.ndarray, signatures: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between documents, larger id first, with their estimated similarity.

    All documents that can be reached from each other through similar ones are joined.
    """
    order = np.argsort(docs, kind="stable")
    docs, signatures = docs[order], signatures[order]
    source, estimate, unseen = np.full(len(docs), -1), np.zeros(len(docs)), np.arange(len(docs))
    while len(unseen):
        reached, unseen = [unseen[0]], unseen[1:]
        while reached and len(unseen):
            at = reached.pop()
            alike = (signatures[unseen] == signatures[at]).mean(axis=1)
            near = alike >= similarity - SLACK
            source[unseen[near]], estimate[unseen[near]] = at, alike[near]
            reached += unseen[near].tolist()
            unseen = unseen[~near]
    linked = source >= 0
    a, b = docs[linked], docs[source[linked]]
    return np.maximum(a, b), np.minimum(a, b), estimate[linked]


def compare_blocks(placed: DataFrame, rows: int, texts: DataFrame, similarity: float) -> DataFrame:
    """Links within each ``block`` of each ``band``; ``placed`` says which documents meet there, in about ``rows`` rows."""
    calls = 1 + rows // ROWS_AT_ONCE

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("band", "ascending"), ("block", "ascending")])
        docs, band, block_no = (rows.column(c).to_numpy() for c in ("doc_id", "band", "block"))
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(len(docs), -1)
        starts = np.flatnonzero((np.diff(band) != 0) | (np.diff(block_no) != 0)) + 1
        found = [group_block(docs[i:j], signatures[i:j], similarity)
                 for i, j in zip([0, *starts], [*starts, len(docs)], strict=True)]
        a, b, estimate = (np.concatenate(side) for side in zip(*found, strict=True))
        return pa.table({"doc_id": pa.array(a, pa.int64()), "group_id": pa.array(b, pa.int64()), "estimate": estimate})

    call = F.pmod(F.xxhash64("band", "block"), F.lit(calls))
    return (placed.join(texts.select("doc_id", "signature"), "doc_id")
            .groupBy(call.alias("call")).applyInArrow(compare, LINKS).distinct())


def run_similarity(left: list[str], right: list[str]) -> np.ndarray:
    """The weighted similarity of each pair of texts: common word runs over all runs."""
    n = len(left)
    owner, run, count, _ = word_runs(left + right)
    order = np.lexsort((run, owner % n))
    pair, run, count = owner[order] % n, run[order], count[order]
    shared = np.flatnonzero((pair[1:] == pair[:-1]) & (run[1:] == run[:-1]))
    common = np.bincount(pair[shared], np.minimum(count[shared], count[shared + 1]), n)
    return common / np.maximum(np.bincount(pair, count, n) - common, 1)


def confirm(links: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The links whose texts are similar enough.

    Certain links form groups first. Texts are looked up only where doubtful links lead from one
    such group to another, for the most similar pair between the two.
    """
    links = staged(links, "candidates")
    certain = links.filter(F.col("estimate") >= similarity + SLACK)
    groups = staged(connect(certain), "certain-groups")
    from_group = groups.select("doc_id", F.col("group_id").alias("a"))
    to_group = groups.select(F.col("doc_id").alias("group_id"), F.col("group_id").alias("b"))
    between = (links.filter(F.col("estimate") < similarity + SLACK)
               .join(from_group, "doc_id", "left").join(to_group, "group_id", "left")
               .withColumn("a", F.coalesce("a", "doc_id")).withColumn("b", F.coalesce("b", "group_id")).filter("a != b"))
    doubtful = staged(between.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                      .agg(F.max(F.struct("estimate", "doc_id", "group_id")).alias("link"))
                      .select("link.doc_id", "link.group_id", "link.estimate"), "doubtful")
    ends = doubtful.select(F.explode(F.array("doc_id", "group_id")).alias("doc_id")).distinct()
    texts = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(ends, "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "doubtful-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                left, right = ([t or "" for t in part.column(c).to_pylist()] for c in ("left_text", "right_text"))
                yield part.select(["doc_id", "group_id", "estimate"]).filter(pa.array(run_similarity(left, right) >= similarity))

    pairs = (doubtful.join(texts.withColumnRenamed("text", "left_text"), "doc_id")
             .join(texts.select(F.col("doc_id").alias("group_id"), F.col("text").alias("right_text")), "group_id")
             .select("doc_id", "group_id", "estimate", "left_text", "right_text"))
    return certain.union(pairs.mapInArrow(compare, LINKS))


def part_of(parts: Column, salt: int) -> Column:
    """One of ``parts`` numbers from 0, by the hash of a document in its band."""
    return F.pmod(F.xxhash64("band", "doc_id", F.lit(salt)), parts)


def all_of(parts: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), parts - 1)


def find_links(texts: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK, docs: DataFrame | None = None) -> DataFrame:
    """Links between similar texts that share a band; ``texts`` is a stored sketch.

    The links join all similar texts of a bucket, directly or through others. Without ``docs``,
    whose texts settle doubtful cases, the estimates decide.
    """
    hits = texts.select("doc_id", F.explode("bands").alias("band"))
    sizes = hits.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("least"),
                                     F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"))
    # Bands in which the same documents meet need only one look.
    buckets = staged(sizes.filter("size > 1").groupBy("least", "size", "members")
                     .agg(F.min("band").alias("band")).select("band", "size"), "buckets")
    rank = F.pmod(F.xxhash64("doc_id", "band"), F.col("size"))
    blocks = F.ceil(F.col("size") / block)
    shared = F.when(rank < SHARED, all_of(blocks)).otherwise(F.array(part_of(blocks, 1)))
    placed = hits.join(buckets, "band").select("doc_id", "band", F.explode(shared).alias("block"))
    links = compare_blocks(placed, buckets.agg(F.sum("size")).first()[0] or 0, texts, similarity)
    if docs is not None:
        links = confirm(links, docs, similarity)
    crowded = buckets.filter(F.col("size") > block)
    if crowded.isEmpty():
        return links
    links = staged(links, "block-links")
    strays = link_strays(hits.join(crowded, "band"), connect(links), texts, similarity, block)
    return links.union(strays if docs is None else confirm(strays, docs, similarity))


def link_strays(crowd: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float, block: int) -> DataFrame:
    """Links that blocks of a crowded bucket missed.

    Most documents of such a bucket are in one group by now. Each of the others, the
    strays, is compared with the whole bucket: a share of the strays meets a share of the
    bucket in each block.
    """
    grouped = staged(crowd.join(groups, "doc_id", "left")
                     .select("doc_id", "band", "size", F.coalesce("group_id", "doc_id").alias("group_id")), "crowd")
    counts = grouped.groupBy("band", "group_id").agg(F.count(F.lit(1)).alias("n"))
    main = (counts.groupBy("band").agg(F.max_by("group_id", F.struct("n", "group_id")).alias("main"),
                                       (F.sum("n") - F.max("n")).alias("strays")).filter("strays > 0"))
    share = max(1, block // 2)
    rows, columns = F.ceil(F.col("strays") / share), F.ceil(F.col("size") / share)
    as_member = F.transform(all_of(rows), lambda row: row * columns + part_of(columns, 1))
    as_stray = F.transform(all_of(columns), lambda column: part_of(rows, 2) * columns + column)
    where = F.when(F.col("group_id") == F.col("main"), as_member).otherwise(F.array_union(as_member, as_stray))
    placed = grouped.join(main, "band").select("doc_id", "band", F.explode(where).alias("block"))
    return compare_blocks(placed, placed.count(), texts, similarity)


def connect(links: DataFrame) -> DataFrame:
    """The smallest id of each linked document's component as ``group_id``.

    Every round ties each document's larger neighbours, then its smaller ones, to the
    smallest neighbour, until no link changes. All links then point at the smallest id.
    """
    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        # a > b in each edge.
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        tied = both.join(least, "a")
        if larger:
            return tied.filter("b > a and b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return (tied.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(least.select("a", "m")).distinct())

    edges = staged(links.select(F.col("doc_id").alias("a"), F.col("group_id").alias("b")), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("group_id"))
        before, edges = state, staged(tie(tie(edges, True), False), "links")


def near_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each document's group: ``doc_id``, ``group_id`` (its smallest id) and ``kept``.

    Documents with the same words in lower case are one text. Texts are linked from a
    weighted similarity of ``similarity`` on. A null text is an
    empty one, and all texts without words are one group. Rows with equal ids are one document;
    rows without an id are left alone: their group is null and they are kept.
    """
    sketches = staged(sketch(docs), "sketches")
    known = sketches.filter(F.col("doc_id").isNotNull())
    first = known.groupBy("content").agg(F.min("doc_id").alias("text_id"))
    # One row for each text, and the smallest text for each document, should an id have several.
    members = staged(known.select("doc_id", "content").join(first, "content")
                     .groupBy("doc_id").agg(F.min("text_id").alias("text_id")), "members")
    texts = staged(known.join(first, (known.content == first.content) & (F.col("doc_id") == F.col("text_id")), "left_semi")
                   .dropDuplicates(["doc_id"]).select("doc_id", "bands", "signature"), "texts")
    groups = connect(find_links(texts, similarity, docs=docs)).withColumnRenamed("doc_id", "text_id")
    grouped = members.join(groups, "text_id", "left").select("doc_id", F.coalesce("group_id", "text_id").alias("group_id"))
    nameless = sketches.filter(F.col("doc_id").isNull()).select("doc_id", F.lit(None).cast("long").alias("group_id"))
    return grouped.unionByName(nameless).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents that are the first of their group, all columns as they were."""
    dropped = staged(near_groups(docs).filter(~F.col("kept")).select("doc_id"), "dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")


def run_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the whole ``documents`` table by similarity."""
    return near_groups(read_landed(spark, source_dir, "documents"))
