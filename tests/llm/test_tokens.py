"""Encoders, token files and packing against the tokenizers library and exact round trips."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import bpe, packing, token_files, tokens
from contrail.session import work_path
from tests.llm.helpers import SCHEMA, documents, odd_texts

# Characters that break words, change case or form under normalisation, and added tokens.
PARTS = ["a", "B", "The", "é", " ", " ", "\n", "\t", "\r\n", "\x1c", "\xa0", chr(0x2003), chr(0x3000), "\x85", ";", "'s", "'LL", "1",
         "23", "漢", "😀", "e" + chr(0x301), "<|endoftext|>", "<|startoftext|>", "\x00", "Σ", "İ", "ß", chr(0x200B), chr(0xFEFF), "²"]


def made_up_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(14))) for _ in range(n)] + [t or "" for t in odd_texts()]


@pytest.mark.parametrize("make,name", [(tokens.library_encoder, "byte_bpe_50k.json"), (tokens.library_encoder, "word_bpe_49k.json"),
                                       (bpe.merging_encoder, "word_bpe_49k.json")])
def test_encoders_match_the_library_on_whole_texts(make, name):
    with open(tokens.tokenizer_file(name)) as f:
        definition = f.read()
    library, encoder = Tokenizer.from_str(definition), make(definition)
    for text in made_up_texts(4000):
        assert memoryview(encoder.encode(text)).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_remembered_pieces_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 50)
    pieces = tokens.Pieces(lambda piece: [ord(c) for c in piece])
    for piece in ["漢" * 5_000, *(f"w{i}" for i in range(200))]:
        assert memoryview(pieces[piece]).cast("I").tolist() == [ord(c) for c in piece]
    assert "漢" * 5_000 not in pieces and len(pieces) == 50


def test_ids_and_decoded_texts_match_the_library(spark):
    path = tokens.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = documents(spark, made_up_texts(50) + [None], extra=("ids",))
    rows = bpe.encode_documents(docs, path)
    got = {r.doc_id: (r.ids, r.t) for r in rows.select("doc_id", "ids", bpe.decoded(spark, rows.ids, path).alias("t")).collect()}
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert got[r.doc_id] == (ids, library.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for n in (1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert (token_files.from_planes(token_files.to_planes(ids, bits), n) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip_in_id_order(spark, bits):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    docs = documents(spark, odd_texts(), extra=("part", "ids")).repartition(5)
    out = work_path(spark, "files")
    token_files.write_token_files(docs, out, path, bits=bits, block_ids=100)
    library, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, out).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens, np.frombuffer(got[r.doc_id].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_token_files_of_no_documents_and_of_null_ids(spark):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    for rows, expected in (([], []), ([(None, None), (None, None), (3, "a")], [(None, 0, 1), (None, 1, 1), (3, 2, 2)])):
        out = work_path(spark, "files")
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), out, path)
        got = token_files.read_token_files(spark, out).orderBy("start").collect()
        assert [(r.doc_id, r.start, r.n_tokens) for r in got] == expected


def test_least_squares_finds_planted_counts():
    ways = packing.combinations()
    assert all(sum(w) == packing.UNITS and len(w) <= packing.MOST_PIECES for w in ways) and len(set(ways)) == len(ways)
    counts = np.zeros(packing.UNITS)
    for way, times in (((40, 24), 30), ((20, 20, 20, 4), 11), ((64,), 5)):
        np.add.at(counts, np.array(way) - 1, times)
    assert sum(times * sum(way) for way, times in packing.plan_windows(counts)) >= 0.9 * 46 * packing.UNITS


def test_packing_keeps_every_token_once_without_padding(spark):
    path = tokens.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = documents(spark, odd_texts() * 4, extra=("length",)).repartition(3)
    pieces = packing.pack_documents(docs, path, window=256).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for r in docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        own = sorted(parts[r.doc_id], key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == ids and own[0].doc_tokens == len(ids) // 4
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert (total := sum(n for _, n in held)) <= 256 and total & (total - 1) == 0


def test_packing_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokens.tokenizer_file("word_bpe_49k.json")).count() == 0
