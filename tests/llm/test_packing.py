"""Packing: every token lies in exactly one place, and little is padded."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyfare.llm import packing

with open(packing.default_vocabulary(), encoding="utf-8") as f:
    ENCODER = packing.Encoder(f.read())


@settings(deadline=None, max_examples=30)
@given(st.dictionaries(st.integers(1, 64), st.integers(0, 30), max_size=64))
def test_plan_holds_exactly_the_demand(demand):
    held = Counter()
    for times, pattern in packing.cutting_plan(demand, 64):
        assert sum(size * copies for size, copies in pattern.items()) <= 64
        held.update({size: times * copies for size, copies in pattern.items()})
    assert held == Counter({size: n for size, n in demand.items() if n})


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "\u00a0", "word", "it's", "'", "12", "é", "漢字", "...", "<|endoftext|>", "\x1c", "a" * 70])))
def test_remembered_pieces_give_the_tokenizers_ids(parts):
    text = "".join(parts)
    assert ENCODER.ids(text) == ENCODER.whole(text)


def test_pieces_cover_each_document_once(odd_docs):
    encode = Tokenizer.from_file(packing.default_vocabulary()).encode
    rows = packing.pack(odd_docs).collect()
    texts = Counter((r["doc_id"], r["text"]) for r in odd_docs.collect())
    want = Counter()
    for (doc, text), n in texts.items():
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for at in range(0, len(ids), 1024):
            part = ids[at:at + 1024]
            want[doc, at, len(part), zlib.crc32(part.tobytes()), len(ids)] += n
    assert Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack(odd_docs.limit(0)).count() == 0


def test_new_pieces_are_not_split_again(monkeypatch):
    """Encoding a piece in one go takes several times as long as its merges do."""
    texts = ["Plain words, 12 of them;\n\tand it's\x1cfine \x7f ", "déjà vu: 漢字 😀 ­ ÿ"]
    want = [ENCODER.whole(t) for t in texts]
    with open(packing.default_vocabulary(), encoding="utf-8") as f:
        encoder = packing.Encoder(f.read())
    monkeypatch.setattr(encoder, "whole", None)
    assert [encoder.ids(t) for t in texts] == want
