"""Personal data in texts: well-formed identifiers, and those that their contexts reveal.

Patterns for e-mail addresses, IP addresses, card numbers and phone numbers find the
seeds. Every other token with an ``@`` or a digit that is long enough to identify somebody
is a candidate, whatever its form. The words before and after a seed or candidate are its
lexical patterns; patterns and tokens form a graph. Some rounds of scoring pass trust in
each kind along it: a pattern is worth the mean of its tokens, a token that is no seed the
mean of its patterns that have any worth yet. So tokens from the patterns of seeds raise
patterns without seeds. Candidates in trusted patterns are reported as well, as what those
patterns usually hold.

Everything is a Spark SQL expression; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.names import free_name
from strata.llm.staging import staged
from strata.sources.landed import read_landed

KINDS = ["email", "ip", "card", "phone"]

#: What each kind looks like: local part, ``@`` and dotted labels; four dotted numbers; digits with
#: single separators; a plus and digits with separators. Repeated groups are written as runs of
#: single characters with conditions around them, since Java matches groups by recursion.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
             r"[A-Za-z0-9.-]*?(?=\.\.|\.?(?![A-Za-z0-9.-]))",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=[\x20-]?[0-9])[0-9\x20-]+?(?<=[0-9])(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: One sign for each kind; a seed is written as a run of its sign while candidates are looked for.
SIGNS = "\x0E\x0F\x10\x11"
NUMBER = r"\(?[0-9][0-9().-]*+"
#: A seed, up to four numbers with single spaces between them, or a token with a digit or ``@``.
MENTION = (rf"[{SIGNS}]++|(?<![^\x20\x09-\x0D])(?:{NUMBER}(?=\x20)" + rf"(?:\x20{NUMBER}(?![^\x20\x09-\x0D,;:!?]))?+" * 3
           + rf"|[^\x20\x09-\x0D0-9@{SIGNS}]*+[0-9@][^\x20\x09-\x0D{SIGNS}]*+)")

ROUNDS = 3
MIN_SCORE = 0.9
#: Fewer different tokens don't show what a pattern holds.
MIN_TOKENS = 5
#: No address or number of the four kinds is shorter, but for e-mail addresses.
MIN_LENGTH = 7

FOUND = "array<struct<start:int,kind:int,end:int>>"


def matches(text: Column, pattern: str) -> Column:
    """Each match with its ``start``, ``end``, ``value`` and the text ``before`` and ``after`` it.

    Marks around the matches split the text into what is outside and inside by turns.
    """
    clean = F.translate(text, "\x01\x02", "\x03\x03")
    parts = F.split(F.regexp_replace(clean, pattern, "\x01$0\x02"), "[\x01\x02]")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.lit(None).cast("string").alias("value"),
                     F.lit(False).alias("inside"), F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string,after:string>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        # A match is added with the part after it.
        match = F.struct((state["at"] - F.char_length(state["value"])).alias("start"), state["at"].alias("end"),
                         state["value"].alias("value"), state["last"].alias("before"), F.left(part, F.lit(40)).alias("after"))
        return F.struct((state["at"] + F.char_length(part)).alias("at"),
                        F.when(state["inside"], state["last"]).otherwise(F.right(part, F.lit(40))).alias("last"),
                        F.when(state["inside"], part).alias("value"), (~state["inside"]).alias("inside"),
                        F.when(state["value"].isNotNull(), F.concat(state["found"], F.array(match)))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(parts, start, step, lambda state: state["found"])


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def spans_of(text: Column, number: int) -> Column:
    """The valid matches of one kind."""
    kind = KINDS[number]
    good = F.filter(matches(text, PATTERNS[kind]), lambda m: valid(kind, m["value"]))
    spans = F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end")))
    return F.when(text.rlike(PATTERNS[kind]), spans).otherwise(F.array().cast(FOUND))


def seed_spans(text: Column) -> Column:
    """Well-formed identifiers by start, then kind; ``kind`` is a place in ``KINDS``."""
    return F.sort_array(F.concat(*[spans_of(text, number) for number in range(len(KINDS))]))


def signed(text: Column, seeds: Column) -> Column:
    """The text with each character of a seed replaced by the sign of its kind."""
    def clean(part: Column) -> Column:
        return F.translate(part, SIGNS, "\x03" * len(SIGNS))

    signs = F.array(*map(F.lit, SIGNS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, seed: Column) -> Column:
        begin = F.greatest(state["at"], seed["start"])
        kept = clean(F.substring(text, state["at"] + 1, begin - state["at"]))
        return F.struct(F.greatest(begin, seed["end"]).alias("at"), F.concat(state["parts"], F.array(
            kept, F.repeat(F.get(signs, seed["kind"]), seed["end"] - begin))).alias("parts"))

    rest = F.aggregate(seeds, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), clean(F.substring(text, state["at"] + 1, F.char_length(text)))))
    return F.when(F.size(seeds) > 0, rest).otherwise(clean(text))


def candidates(docs: DataFrame) -> DataFrame:
    """A row per seed or candidate: place, ``token``, the kind if it is a ``seed``, and its ``patterns``.

    A pattern is a word beside the token, its side, and whether the token has an ``@``.
    """
    has = docs.filter(F.col("text").rlike("[0-9@]")).withColumn("signed", signed(F.col("text"), F.col("seeds")))
    mentions = has.select("doc_id", "text_hash", "text", F.explode(matches(F.col("signed"), MENTION)).alias("m"))
    seed = F.when(F.col("m.value").rlike(f"^[{SIGNS}]"), F.ascii("m.value") - ord(SIGNS[0]))
    token = F.when(seed.isNotNull(), F.substring("text", F.col("m.start") + 1, F.col("m.end") - F.col("m.start"))).otherwise(
        F.regexp_replace("m.value", r"[^\p{L}0-9]+$", ""))
    rows = mentions.select("doc_id", "text_hash", F.col("m.start").alias("start"), token.alias("token"), seed.alias("seed"),
                           F.regexp_extract("m.before", r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1).alias("before"),
                           F.regexp_extract("m.after", r"[\x20\x09-\x0D]([^\x20\x09-\x0D]+)", 1).alias("after"))
    at = F.col("token").contains("@")
    able = F.when(at, F.col("token").rlike("[^@]@[^@]")).otherwise(F.char_length("token") >= MIN_LENGTH)
    beside = [F.struct(F.lit(side).alias("side"), F.lower(F.regexp_replace(side, r"[^\p{L}]+", "")).alias("word"), at.alias("at"))
              for side in ("before", "after")]
    return (rows.filter(F.col("seed").isNotNull() | able)
            .select("doc_id", "text_hash", "start", (F.col("start") + F.char_length("token")).cast("int").alias("end"),
                    "token", "seed", F.filter(F.array(*beside), lambda p: p["word"] != "").alias("patterns")))


def trusted_patterns(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns whose tokens are nearly all known or trusted as one ``kind``."""
    edges = (found.select(F.explode("patterns").alias("pattern"), "token", "seed")
             .groupBy("pattern", "token").agg(F.max("seed").alias("seed")))
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("tokens")).filter(F.col("tokens") >= MIN_TOKENS)
    edges = staged(edges.join(sizes, "pattern"), "pattern-tokens")

    def score(rows: DataFrame, trust: list[Column]) -> DataFrame:
        known = [F.when(F.col("seed").isNull(), t).otherwise((F.col("seed") == n).cast("double")) for n, t in enumerate(trust)]
        worth = [(F.sum(k) / F.first("tokens")).alias(kind) for k, kind in zip(known, KINDS, strict=True)]
        return staged(rows.groupBy("pattern").agg(*worth).filter(F.greatest(*KINDS) > 0), "pattern-scores")

    scores = score(edges, [F.lit(0.0)] * len(KINDS))
    for _ in range(rounds):
        tokens = (edges.filter(F.col("seed").isNull()).join(scores, "pattern")
                  .groupBy("token").agg(*[F.avg(kind).alias(kind) for kind in KINDS]))
        scores = score(edges.join(tokens, "token", "left"), [F.coalesce(kind, F.lit(0.0)) for kind in KINDS])
    best = F.array_max(F.array(*[F.struct(F.col(kind).alias("score"), F.lit(n).alias("kind")) for n, kind in enumerate(KINDS)]))
    return scores.select("pattern", best.alias("best")).filter(F.col("best.score") >= MIN_SCORE).select("pattern", "best.*")


def disproved(token: Column) -> Column:
    """True for what has the whole form of an identifier but fails its check, as a wrong card number does."""
    out = F.lit(False)
    for kind in ("ip", "card", "phone"):
        whole = token.rlike(f"^{PATTERNS[kind]}$")
        if kind == "card":  # Shorter numbers are no cards, but may be something else.
            whole = whole & (F.char_length(F.regexp_replace(token, "[^0-9]", "")) >= 14)
        out = out | (whole & ~valid(kind, token))
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document with ``seeds`` and ``spans``, arrays of start, kind and end.

    Offsets count characters from 0 and ends are exclusive; ``spans`` holds the seeds and
    what their contexts add, by start, then kind. A null text has none. All columns of
    ``docs`` stay; columns with these names are replaced. Each input row gives one row,
    and rows that repeat an id and text have the same spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    text_hash = free_name(docs, "text_hash")
    seeded = docs.withColumns({"seeds": seed_spans(text), text_hash: F.xxhash64("text")})
    hits = staged(candidates(seeded.select("doc_id", "text", F.col(text_hash).alias("text_hash"), "seeds")), "candidates")
    added = (hits.filter(F.col("seed").isNull() & ~disproved(F.col("token")))
             .withColumn("pattern", F.explode("patterns")).join(trusted_patterns(hits), "pattern")
             .groupBy(F.col("doc_id").alias("added_id"), F.col("text_hash").alias("added_hash"), "start", "end")
             .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")).groupBy("added_id", "added_hash")
             .agg(F.collect_set(F.struct("start", "kind", "end")).alias("added")))
    same = seeded["doc_id"].eqNullSafe(added["added_id"]) & (seeded[text_hash] == added["added_hash"])
    spans = F.sort_array(F.concat(seeded["seeds"], F.coalesce(added["added"], F.array().cast(FOUND))))
    return (seeded.join(added, same, "left").withColumn("spans", spans)
            .drop(seeded[text_hash], added["added_id"], added["added_hash"], added["added"]))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans share one."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.concat(state["parts"], F.array(kept, F.get(names, span["kind"]))).alias("parts"))
        ).otherwise(F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts")))

    rest = F.aggregate(spans, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find personal data in every text of ``documents``."""
    found = find_personal_data(read_landed(spark, source_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("seeds", lambda s: s["kind"])
    counts = [(F.size("seeds") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("seeds")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
