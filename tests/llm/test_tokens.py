"""Encoding, token files and packing, against the tokenizers library and exact round trips."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm.bpe import BpeCodec, encode_and_decode
from strata.llm.packing import cut_documents, pack, packing_plan, place_lengths
from strata.llm.token_files import (
    BLOCK_IDS, TokenReader, TokenWriter, pack_bits, read_token_files, unpack_bits, write_token_files,
)
from strata.llm.vocabulary import LibraryCoder, tokenizer_spec

# Made-up texts with characters and spaces that tokenizers treat in special ways.
TEXTS = [
    "", " ", "It's the CAFÉ's 1,234th visit.\n\n\tTabs", "ΟΔΥΣΣΕΥΣ Σ", "J\u030c İstanbul ǅ ẞ", "a\u00a0b\u2003c\x1cd\x85e",
    "x<|endoftext|>y <|startoftext|>", "漢字 かな 😀👍🏽", "e\u0301 \u0301 soft\u00adhyphen", "a" * 3000, "½ ² ٣ Ⅷ __init__ #$%&|",
]
SCHEMA = "doc_id long, text string, ids string, sequence_id string"


@pytest.fixture(scope="module")
def spec():
    return tokenizer_spec()


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "x", "y"), (50, None, "x", "y"), (2, TEXTS[2], "x", "y")], SCHEMA)


@pytest.mark.parametrize("coder", [LibraryCoder, BpeCodec])
def test_ids_equal_those_of_the_library(spec, coder):
    library, own = Tokenizer.from_str(spec), coder(spec)
    for text in TEXTS:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want, text[:40]
        if coder is BpeCodec:
            assert own.decode(want) == library.decode(want, skip_special_tokens=False)


def test_other_tokenizers_get_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    text = "Two  words\n and more"
    want = Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(LibraryCoder(spec).encode(text), "<u4").tolist() == want


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1001, dtype=np.uint64)
    words = pack_bits(ids, bits)
    assert len(words) == -(-1001 * bits // 64)
    assert (unpack_bits(words, bits, 0, 1001) == ids).all()
    assert (unpack_bits(words, bits, 333, 777) == ids[333:777]).all()


def test_random_access_to_a_token_file():
    docs = [np.random.default_rng(i).integers(0, 49408, n, dtype=np.uint32) for i, n in enumerate([5, 0, BLOCK_IDS * 2, 9, 70_000])]
    out = io.BytesIO()
    writer = TokenWriter(out, 16)
    for i, ids in enumerate(docs):
        writer.add(None if i == 3 else i, ids.astype("<u4").tobytes())
    writer.close()
    reader, everything = TokenReader(pa.BufferReader(out.getvalue())), np.concatenate(docs)
    assert (reader.read(BLOCK_IDS - 3, BLOCK_IDS + 4) == everything[BLOCK_IDS - 3:BLOCK_IDS + 4]).all()
    got = list(reader.each(1000))
    assert [g[0] for g in got] == [0, 1, 2, None, 4]
    assert all((np.frombuffer(g[2], "<u4") == d).all() for g, d in zip(got, docs, strict=True))


def test_token_files_hold_every_document_in_order(spark, odd, spec, scratch):
    write_token_files(odd, f"file://{scratch}/ids")
    rows = read_token_files(spark, f"file://{scratch}/ids").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([r.doc_id for r in odd.collect()], key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0, *[len(r.ids) // 4 for r in rows]])[:-1].tolist()
    library = Tokenizer.from_str(spec)
    by_id = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows}
    assert by_id[50] == [1]
    assert all(by_id[i] == [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS))


def test_packing_fills_sequences_without_gaps(spark, odd):
    placed = pack(cut_documents(odd, capacity=64).withColumn("offset", pa_null()), 64).toPandas()
    assert placed.groupby("doc_id", dropna=False)["length"].sum().gt(0).all()
    placed = placed.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 64


def pa_null():
    from pyspark.sql import functions as F

    return F.lit("replaced")


def test_packing_wastes_next_to_nothing():
    lengths = np.random.default_rng(3).integers(1, 1500, 6000)
    sequence, _ = place_lengths(lengths, 4096)
    assert sequence.max() + 1 <= -(-lengths.sum() // 4096) + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing_plan(none).count() == 0
    assert encode_and_decode(none).count() == 0


def test_encode_and_decode_keeps_every_row(odd):
    assert encode_and_decode(odd).count() == odd.count()


def test_words_are_remembered_once():
    coder = LibraryCoder(tokenizer_spec())
    ids = coder.encode("made up, Made 's")
    assert sorted(coder.chunks) == ["'s", ",", "Made", "made", "up", "up,"] and not coder.pieces
    assert ids == b"".join(map(coder.encode_piece, ["made", "up", ",", "made", "'s"]))
