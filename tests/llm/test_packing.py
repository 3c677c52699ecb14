"""Packed pieces read back into the documents they came from."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from moodtick.llm import packing


def test_pieces_round_trip_and_fill_sequences(frame):
    rng = random.Random(2)
    texts = [None, "", "x", "x", "<|endoftext|> é"] + [" ".join(
        f"word{rng.randrange(999)}" for _ in range(rng.randrange(1200))) for _ in range(150)]
    rows = frame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces = packing.pack_documents(rows).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for piece in sorted(by_doc[i], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:at].tobytes())
        assert at == len(ids)
    for places in by_sequence.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW
    assert sum(p.length for p in pieces) / (len(by_sequence) * packing.WINDOW) > 0.97


def test_common_lengths_and_empty_table(frame, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_ROWS", 7)
    rows = frame([(None, "same text")] * 50, "doc_id long, text string")
    pieces = packing.pack_documents(rows).collect()
    assert len({(p.sequence_id, p.offset) for p in pieces}) == 50
    assert packing.pack_documents(rows.limit(0)).collect() == []


def test_least_squares_reproduces_an_exact_mix():
    histogram = np.zeros(101, np.int64)
    histogram[[30, 70]], histogram[[20, 40]] = 500, (300, 600)
    assert sum(count for _, count in packing.plan_sequences(histogram)) == 800


def test_fast_tokenizer_gives_the_same_ids():
    rng = random.Random(8)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    slow, fast = Tokenizer.from_file(path), packing.load_tokenizer(open(path, encoding="utf-8").read())
    pieces = ["a", "The", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "é", "日本", "😀", "12", "'s", "'ll", "!?", "<|endoftext|>", "\x00", "ß"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        assert fast.encode(text, allowed_special="all") == slow.encode(text, add_special_tokens=False).ids, repr(text)


def test_two_million_spaces(frame):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 2_000_000 + "b"
    ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0]
    pieces = packing.pack_documents(frame([(1, text)], "doc_id long, text string")).collect()
    assert sum(p.length for p in pieces) == len(ids) == pieces[0].doc_tokens
    for p in pieces:
        assert zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes()) == p.ids_crc32
