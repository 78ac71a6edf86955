"""Phrases, language-model scores and ranked search against SQL and brute force."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import collocations, language_model
from strata.llm.collocations import PHRASES_SQL, mine_phrases, run_phrases
from strata.llm.language_model import score_texts
from strata.llm.lexical_search import SEARCH_SQL, run_search, search
from strata.llm.word_numbers import split_numbered
from tests.conftest import DATA_ROOT, sf_dir

SCHEMA = "doc_id long, lang string, text string, score string, row string, item string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_sql(source_dir, query):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return sorted(con.execute(query).fetchall())


def collected(rows):
    return sorted(map(tuple, rows.collect()))


def table(spark, texts):
    rows = [(i, lang, text, "x", "y", "z") for i, lang, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("source_dir", [sf_dir("0.01"), f"{DATA_ROOT}/odd"])
def test_phrases_and_ranks_equal_sql(spark, source_dir):
    assert collected(run_phrases(spark, source_dir)) == by_sql(source_dir, PHRASES_SQL)
    assert collected(run_search(spark, source_dir)) == by_sql(source_dir, SEARCH_SQL)


def all_phrases(texts, top, least):
    counts, totals = Counter(), Counter()
    for _, lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = tuple(w for w in re.split("[ \t]+", piece) if w)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(10 ** 6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            longer = [n for (other, more), n in counts.items() if other == lang and len(more) == 3 > len(words)
                      and words in (more[:2], more[1:]) and n >= least]
            if not any(100 * n >= 50 * a for n in longer):
                found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, totals[lang], -s)
                  for lang, rows in found.items() for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top]))


def test_phrases_are_settled_in_several_waves(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(12)] + ["É", "Of", "a"]
    texts = [(i, rng.choice(["en", "de", None]), " ".join(rng.choices(words, range(1, 16), k=60)) + rng.choice(["", ". É of a", "\t\n"]))
             for i in range(120)] + [(1, "en", None), (1, "xx", ""), (None, "en", "a " * 500)]
    for top in (3, 40):
        assert collected(mine_phrases(table(spark, texts), top, 4)) == all_phrases(texts, top, 4)
    assert mine_phrases(table(spark, [])).collect() == []


def test_search_breaks_ties_by_id_and_takes_odd_rows(spark):
    docs = [(i, "en", "same words here") for i in range(30, 0, -1)]
    docs += [(None, "en", "same words here"), (5, "en", "same"), (40, "en", None), (41, "en", "…"), (42, "en", "x" * 100_000)]
    items = spark.createDataFrame([(1, "Same, WORDS"), (2, None), (3, ""), (4, "absent"), (1, "x" * 100_000)], "item_id long, text string")
    found = collected(search(items, table(spark, docs), owners=2))
    assert [r[2] for r in found if r[3] < 5000000] == sorted(r[2] for r in found if r[3] < 5000000)
    assert sum(r[2] == 42 for r in found) == 1 and {r[0] for r in found} == {1}
    assert search(items, table(spark, [])).collect() == []


def test_bundles_drop_only_documents_that_cannot_win(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    docs = [(i, "en", " ".join(rng.choices(words, range(1, 41), k=rng.randint(1, 40)))) for i in range(400)]
    items = [(i, " ".join(rng.choices(words, range(1, 41), k=12))) for i in range(20)]
    found = collected(search(spark.createDataFrame(items, "item_id long, text string"), table(spark, docs)))
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, lang VARCHAR, text VARCHAR); CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", docs)
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", items)
    assert found == sorted(con.execute(SEARCH_SQL).fetchall())


def test_scores_of_odd_texts_and_held_out_gain(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 50)
    rng = random.Random(5)
    # Two made-up languages with words of their own, so that the word before tells much about the next.
    texts = [(i, "en", " ".join(rng.choices([f"{'ab'[i % 2]}{k}" for k in range(90)], range(1, 91), k=200))) for i in range(300)]
    texts += [(300, "en", None), (300, "en", ""), (None, "en", "A0 a0 a0"), (301, "en", "new " * 5000), (302, "en", "y" * 9000)]
    rows = score_texts(table(spark, texts), F.col("doc_id") % 3 == 0).collect()
    split = {i: [*re.findall("[^ \t-\r]+", (text or "").translate(LOWER)), ""] for i, (_, _, text) in enumerate(texts)}
    held = [i is not None and i % 3 == 0 for i, _, _ in texts]
    counts = Counter(w for i, words in split.items() if not held[i] for w in words)
    total, size = counts.total(), counts.total() + len(counts) + 1
    want = sorted((held[i], len(words), sum(w in counts for w in words), total,
                   round(sum(math.log10((counts[w] + 1) / size) for w in words), 4)) for i, words in split.items())
    assert sorted((r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == want
    gains = [r.score - r.base_score for r in rows if r.held_out and r.n_tokens == 201]
    assert sum(gain > 0 for gain in gains) > 0.95 * len(gains)
    assert all(r.score < 0 for r in rows)
    assert score_texts(table(spark, []), F.lit(False)).collect() == []


def test_long_texts_are_read_in_parts(monkeypatch):
    texts = ["one two, three\tfour. five six", "", "seven " * 30, "e" * 50]
    phrases, predictions = [], []
    for size in (10 ** 6, 12):
        monkeypatch.setattr(collocations, "CHUNK", size)
        monkeypatch.setattr(language_model, "CHUNK", size)
        batch = pa.record_batch({"lang": ["en"] * 4, "text": pa.array([t.encode() for t in texts])})
        parts = [[list(numbers)[i] for i in words] for _, numbers, words in collocations.numbered([batch])]
        phrases.append(b" ".join(w for part in parts for w in [*part, b"\n"]).replace(b"\n \n", b"\n").split())
        batch = pa.record_batch({"row": range(4), "text": pa.array([t.encode() for t in texts])})
        predictions.append([(rows[i], *[list(numbers)[words[at - k]] for k in range(3)])
                            for rows, numbers, words, places, owner in language_model.tokens([batch])
                            for at, i in zip(places, owner, strict=True)])
    assert phrases[0] == phrases[1] and predictions[0] == predictions[1]
    assert predictions[0][0] == (0, b"one", b"\n", b"\n") and len(predictions[0]) == 6 + 30 + 1 + 4


def test_words_are_numbered_as_they_come():
    for text in (b"b a  b c a ", b"", b"one"):
        numbers, words = split_numbered(text, b" ")
        assert [list(numbers)[i] for i in words] == text.split(b" ")
        assert list(numbers) == list(dict.fromkeys(text.split(b" "))) and list(numbers.values()) == list(range(len(numbers)))


def test_sums_by_feature_row():
    values = np.arange(24, dtype=np.float32).reshape(6, 4)
    found, sums, n = language_model.sum_by_row(values, np.array([7, 2, 7, 9, 2, 7]))
    assert found.tolist() == [2, 7, 9] and n.tolist() == [2, 3, 1]
    assert sums.tolist() == [(values[1] + values[4]).tolist(), (values[0] + values[2] + values[5]).tolist(), values[3].tolist()]
