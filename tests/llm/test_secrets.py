"""Secrets of known shapes against plain patterns, and random strings against entropies of every window.

All credentials here are made up for the tests.
"""

import math
import re
from collections import Counter

import numpy as np

from skyfare.llm.secrets import WINDOW, SecretFinder, find_secrets, mask_secrets, random_stretches

RANDOM = "q7Rk2ZpX9vLm4TsB8nWy3HcD6fJg"


def plain_shapes(text):
    """The patterns as they are stated, each match filtered afterwards."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if re.fullmatch(r"[A-Za-z0-9+/_.=-]{12,}", m[2])]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]


def test_known_shapes_equal_plain_patterns():
    rng = np.random.default_rng(4)
    parts = ["token", "Secret", "API_KEY", "apikey", "=", ":", " ", "'", '"', "AKIA", "AKIAAKIA", "0123456789abcdef", "deadbeef", "Q7", "é",
             "hunter2", "\n", ".", "tokenſecret", "ABCDEFGH1234", "a/b+c="]
    finder = SecretFinder()
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(1, 14)))
        got = [s for s in finder.spans(text) if s[0] in ("assign", "access", "hex")]
        assert sorted(got) == sorted(plain_shapes(text)), text


def test_incremental_entropy_equals_that_of_every_window():
    rng = np.random.default_rng(5)
    for _ in range(200):
        text = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz0123456789")[:rng.integers(2, 37)], rng.integers(1, 90)))
        covered = set()
        for at in range(len(text) - WINDOW + 1):
            counts = Counter(text[at:at + WINDOW]).values()
            if -sum(c / WINDOW * math.log2(c / WINDOW) for c in counts) >= 3.5 - 1e-12:
                covered.update(range(at, at + WINDOW))
        assert {i for start, end in random_stretches(text, 3.5) for i in range(start, end)} == covered


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    upper = "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B"
    texts = [f"use {RANDOM} here", f"digest {upper}", f"sha256:{upper}", f"https://example.org/{RANDOM}", f"https://example.org/?key={RANDOM}",
             "internationalization-of-2023-documents-and-pages", f"EXAMPLE{RANDOM}", "z" * 60, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(docs).collect()}
    assert found[0] == [("random_text", 4, 4 + len(RANDOM))]
    assert found[1] == [("random_hex", 7, 47)]
    assert [s[0] for s in found[4]] == ["random_text"]
    assert [k for k, spans in found.items() if spans] == [0, 1, 4]
    assert mask_secrets(docs).orderBy("doc_id").first()["text"] == "use [random_text] here"


def test_odd_rows(odd_docs):
    assert find_secrets(odd_docs).where("size(spans) = 0").count() == odd_docs.count()
    masked = mask_secrets(odd_docs)
    assert masked.exceptAll(odd_docs).count() == 0 and masked.columns == odd_docs.columns
    assert find_secrets(odd_docs.limit(0)).count() == 0
