"""Deduplication, quality, personal data, sharding, URL rules and archives against brute force."""

import gzip
import io
import itertools
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.exact_dedup import drop_copies, find_copies
from strata.llm import near_dedup
from strata.llm.near_dedup import connect, drop_near_copies, find_links, near_groups, throw_darts
from strata.llm.personal_data import KINDS, find_personal_data, mask
from strata.llm.quality import judge_quality
from strata.llm.sharding import choose_cuts, shard_by_bytes
from strata.llm.url_rules import RULES, judge_urls, rule_table
from strata.llm.web_archive import convert_archives, find_revisits, read_arc, read_archives, read_warc, warc_record

# Column names that the operators use themselves.
SCHEMA = "doc_id long, text string, digest string, kept string, spans string, size string"
LONG = " ".join(f"word{i}" for i in range(300))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [(1, "same  text"), (2, "same\ntext"), (2, "same\ntext"), (3, None), (4, ""), (5, " "),
                         (None, "same text"), (None, "no id"), (6, LONG), (7, LONG + " end"), (8, LONG * 40), (9, "x" * 50_000)])


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(text, 1, 1).cast("binary")])
def test_equal_texts_even_with_colliding_digests(odd, digest):
    found = find_copies(odd, digest, salts=3) if digest else find_copies(odd)
    rows = {(r.doc_id, r.keep_id): (r.group_size, r.kept) for r in found.collect()}
    assert rows[1, 1] == (4, True) and rows[2, 1] == (4, False) and rows[None, 1] == (4, False)
    assert rows[3, 3] == (2, True) and rows[4, 3] == (2, False) and rows[5, 5] == (1, True)
    assert rows[None, None] == (1, True) and len(rows) == 11


def test_one_row_stays_for_each_text(odd):
    kept = drop_copies(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 5, 6, 7, 8, 9]
    assert drop_copies(odd.filter("doc_id = 2")).count() == 1


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    element = rng.integers(0, 2 ** 63, 400).astype(np.uint64)
    a, b = rng.uniform(0.1, 9, 400), rng.uniform(0.1, 9, 400)
    signature = throw_darts(np.repeat([0, 1], 400), np.tile(element, 2), np.concatenate([a, b]), 2, 4096)
    assert abs((signature[0] == signature[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_similar_texts_are_one_group(spark, odd):
    groups = {r.doc_id: r.group_id for r in near_groups(odd).filter("doc_id is not null").collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 6, 8: 8, 9: 9}
    assert drop_near_copies(odd).columns == odd.columns
    # Each text is close to the next one only, so the links form a chain.
    words = [f"w{i}" for i in range(400)]
    chain = table(spark, [(i, " ".join(words[20 * i:20 * i + 200])) for i in range(8)])
    assert {r.group_id for r in near_groups(chain, 0.75).collect()} == {0}


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHARED", 1)
    draw = np.random.default_rng(5)
    signatures = draw.integers(0, 60_000, (90, 256)).astype(np.uint16)
    for i in range(1, 90):  # chains: each text resembles one earlier text, or none
        if i % 9:
            like = draw.integers(max(0, i - 30), i)
            signatures[i] = np.where(draw.random(256) < 0.12, signatures[i], signatures[like])
    same = (signatures[:, None] == signatures[None]).sum(axis=2) >= (0.8 - near_dedup.SLACK) * 256
    group = np.arange(90)
    for _ in range(90):
        group = np.where(same, group, 90).min(axis=1)
    texts = spark.createDataFrame([(i, [7], s.tobytes()) for i, s in enumerate(signatures)],
                                  "doc_id long, bands array<long>, signature binary")
    found = dict(connect(find_links(texts, 0.8, 8)).collect())
    assert len(set(group)) > 5
    assert [found.get(i, i) for i in range(90)] == group.tolist()


def test_quality_counts(spark, odd):
    texts = [LONG + "\nline # one\nline # one\n\n", "a b c a b c a b", "b a b a b a", "é$ ü|", "one\x0btwo\x1cthree \t"]
    docs = table(spark, enumerate(texts))
    for r in judge_quality(docs, docs.select("doc_id")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == sum(texts[r.doc_id].count(c) for c in "#*$%&|<>")
    judged = judge_quality(odd, odd.select("doc_id").limit(0))
    assert judged.count() == odd.count() and judged.filter("doc_id = 3 and base_failed and not kept").count() == 1


def test_marks_after_every_word_are_rejected(spark):
    good = [(i, " ".join(f"word{i * k % 97} and" for k in range(60))) for i in range(1, 40)]
    bad = [(100 + i, t.replace(" ", "&&& ")) for i, t in good[:5]]
    docs = table(spark, good + bad)
    kept = {r.doc_id for r in judge_quality(docs, docs.filter("doc_id < 30").select("doc_id")).filter("kept").collect()}
    assert kept == {i for i, _ in good}


def test_words_out_of_order_lower_the_score(spark):
    # Made-up texts: the good ones follow one order of words, the others use the same words shuffled.
    order = [f"word{i}and" for i in range(80)]
    good = [" ".join(order[i:] + order[:i]) for i in range(0, 80, 2)]
    rng = np.random.default_rng(5)
    docs = table(spark, enumerate(good + [" ".join(rng.permutation(order)) for _ in good]))
    scores = {r.doc_id: r.score for r in judge_quality(docs, docs.filter("doc_id < 20").select("doc_id")).collect()}
    held_out = [scores[i] for i in range(20, 40)]
    assert max(scores[i] for i in range(40, 80)) < min(held_out) - 0.1
    nothing_trusted = judge_quality(docs, docs.select("doc_id").limit(0))
    assert nothing_trusted.filter("abs(score) > 1e-9").count() == 0


def test_personal_data(spark, odd):
    # Made-up identifiers for the test.
    text = "é a@b.cc%x@d.ee 1.2.3.4 999.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (212) 555-0100."
    found = find_personal_data(table(spark, [(1, text), (2, None), (2, "b@c.dd")]))
    rows = found.withColumn("masked", mask(F.col("text"), F.col("seeds"))).collect()
    first = next(r for r in rows if r.doc_id == 1)
    assert [(KINDS[s.kind], text[s.start:s.end]) for s in first.seeds] == [
        ("email", "a@b.cc"), ("email", "%x@d.ee"), ("ip", "1.2.3.4"), ("phone", "+1 (212) 555-0100")]
    assert first.masked.startswith("é [EMAIL][EMAIL] [IP] 999.1.1.1 4111") and first.masked.endswith("[PHONE].")
    assert len(rows) == 3 and find_personal_data(odd).count() == odd.count()


def test_contexts_reveal_numbers_without_a_country_code(spark):
    # Made-up phone numbers for the test.
    known = [(i, f"please call +1{2125550100 + i} now") for i in range(40)]
    docs = table(spark, [*known, (50, "please call +1 now"), (51, "room 12 is free")])
    assert find_personal_data(docs).filter("size(seeds) = 1").count() == 40
    assert find_personal_data(docs).filter("doc_id = 51 and size(spans) > 0").count() == 0


def test_contexts_reveal_unknown_forms(spark):
    # Made-up identifiers for the test.
    known = [f"please call +1 (212) 555-{1000 + i} now" for i in range(60)] + [f"write to x{i}@mail.example today" for i in range(60)] + [
        f"login from 10.0.{i}.7 failed" for i in range(60)]
    other = ["212 555 0177", "(646) 555-0178", "9175550179", "718-555-0180", "347.555.0181", "6465550182"]
    forms = [("call", x, "now") for x in other] + [("to", "root@localhost", "today"), ("from", "2001:db8::7f", "failed")]
    # The same numbers stand in another context, which no well-formed number shares.
    forms += [("dial", x, "tonight") for x in [*other, "9295550183"]]
    clean = [f"order {70000000 + i} shipped on 2024-01-{10 + i} for 1,250,{100 + i} dollars" for i in range(20)]
    clean += ["please call 12 people now", "login from 4111111111111112 failed", "login from 999.1.1.1 failed"]
    texts = known + [f"please {a} {x} {b}" for a, x, b in forms] + clean
    rows = find_personal_data(table(spark, enumerate(texts))).filter("size(spans) > size(seeds)").collect()
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in rows}
    assert found == {len(known) + i: [x] for i, (_, x, _) in enumerate(forms)}


def test_long_runs_take_linear_time(spark):
    docs = table(spark, [(1, "a" * 300_000), (2, "1" * 300_000), (3, "a@b" + ".c" * 100_000)])
    assert [r.n for r in find_personal_data(docs).orderBy("doc_id").select(F.size("seeds").alias("n")).collect()] == [0, 0, 1]


def test_shards_are_as_even_as_the_order_allows(spark):
    sizes = np.random.default_rng(2).integers(1, 1000, 60)
    ends = np.cumsum(sizes).tolist()
    best = min(max(np.diff([0, *cut, ends[-1]])) for cut in itertools.combinations(ends[:-1], 2))
    rows = spark.createDataFrame([(e,) for e in ends], "end long")
    for steps in (40, 1000):
        assert max(np.diff([0, *choose_cuts(rows, ends[-1], 3, steps)])) == best


def test_shards_keep_equal_texts_together(spark, odd):
    rows = shard_by_bytes(odd, 4).toPandas()
    assert len(rows) == odd.count() and rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert shard_by_bytes(odd.limit(0)).count() == 0


def test_url_rules(spark):
    urls = ["http://EXAMPLE.org/es/1", "http://a.example.org/en/17", "http://example.org/en/2", "https://x.com/fr/?q=/de/",
            "http://notexample.org", "//example.org/es/", None, "x://com/de/#f", "http://example.org:80/es/", "http:///de/"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = [(r.rule, r.verdict) for r in judge_urls(pages, rule_table(spark, RULES)).orderBy("page_id").collect()]
    assert got == [("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/fr/", "allow"),
                   (None, "allow"), (None, "allow"), (None, "allow"), ("com/de/", "block"), (None, "allow"), (None, "allow")]
    assert judge_urls(pages, rule_table(spark, [])).filter("verdict = 'allow'").count() == len(urls)


@pytest.mark.parametrize("version, fields", [("1", "{url} 1.2.3.4 20010203040506 text/html {n}"),
                                             ("2", "{url} 1.2.3.4 20010203040506 text/html 200 - - 0 f.arc {n}")])
def test_arc_records_become_warc_records(version, fields):
    blocks = [b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n<p>one</p>\n\nhttp://x 1 2 3 4\n", b"plain"]
    about = f"{version} 0 crawl\nnames of the fields\n".encode()
    arc = b"filedesc://f.arc 0.0.0.0 20010203 text/plain %d\n%s\n" % (len(about), about)
    for i, block in enumerate(blocks):
        arc += fields.format(url=f"http://h/{i}", n=len(block)).encode() + b"\n" + block + b"\n"
    records = list(read_arc(io.BytesIO(arc)))
    assert [r.headers + r.payload for r in records] == blocks
    warc = warc_record(records[0], "urn:uuid:1", None) + warc_record(records[1], "urn:uuid:2", None) + warc_record(
        records[0], "urn:uuid:3", "urn:uuid:1")
    back = list(read_warc(gzip.GzipFile(fileobj=io.BytesIO(warc))))
    assert [f["warc-type"] for f, _ in back] == ["response", "resource", "revisit"]
    assert [b for _, b in back] == [*blocks, records[0].headers]
    assert back[0][0]["warc-date"] == "2001-02-03T04:05:06Z"


def test_repeated_payloads_refer_to_the_first(spark):
    rows = [("c", 200, "d1"), ("a", 200, "d1"), ("b", 99, "d2"), ("d", 99, "d2")]
    entries = spark.createDataFrame(rows, "record_id string, payload_bytes long, payload_digest string")
    marked = {r.record_id: r.refers_to for r in find_revisits(entries, F.col("record_id")).collect()}
    assert marked == {"a": None, "b": None, "c": "a", "d": None}


def test_columns_of_the_caller_keep_their_values(spark):
    names = ["digest", "text_hash", "added_id", "added_hash", "added", "dropped_id", "trusted_id", "listed_doc_id", "found", "archive"]
    docs = spark.range(4).selectExpr("id as doc_id", "concat('text ', id % 3, ' a@b.org') as text",
                                     *[f"concat('{c}', id) as {c}" for c in names])
    labelled = docs.select("doc_id").limit(1)
    jobs = [drop_copies, drop_near_copies, find_personal_data, lambda d: judge_quality(d, labelled)]
    for job, ids in zip(jobs, [[0, 1, 2], [0, 1, 2], [0, 1, 2, 3], [0, 1, 2, 3]], strict=True):
        rows = sorted(map(tuple, job(docs).select("doc_id", *names).collect()))
        assert rows == [(i, *[f"{c}{i}" for c in names]) for i in ids]


def test_each_archive_is_converted_in_its_own_task(spark, scratch):
    Path(f"{scratch}/arc").mkdir()
    payload = "<p>" + "same page " * 20
    for n in range(5):  # Made-up archives; the second URL of each holds a space.
        about = "1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
        records = [(f"http://x.org/{n}", payload), (f"http://x.org/a page {n}", f"page {n}"), (f"http://x.org/{n}/empty", "")]
        text = f"filedesc://{n}.arc 0.0.0.0 20250401000000 text/plain {len(about)}\n{about}\n" + "".join(
            f"{url} 1.2.3.4 20250401000000 text/html {len(body)}\n{body}\n" for url, body in records)
        Path(f"{scratch}/arc/{n}.arc").write_text(text)
    convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    rows = read_archives(spark, f"{scratch}/warc").collect()
    assert Counter(r.record_type for r in rows) == {"resource": 11, "revisit": 4}
    first = next(r for r in rows if r.record_type == "resource" and r.payload_bytes == len(payload))
    assert {r.refers_to for r in rows if r.record_type == "revisit"} == {first.record_id}
    assert sum("/a page " in r.url for r in rows) == 5
    assert len(list(Path(f"{scratch}/warc/index").glob("part-*"))) == 5
