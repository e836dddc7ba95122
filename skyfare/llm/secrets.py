"""Secrets in texts: known shapes, and strings that are too random to be words.

Known shapes are passwords and tokens assigned to a name, access key ids and
long hexadecimal strings. Other secrets are found by their randomness: a
window slides over every long unbroken string, once per character class, and
its Shannon entropy follows from character counts that change by one character
in and one out. Where the entropy stays above the class's limit, the windows
together are a secret, unless the allow-list knows such strings as harmless.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Finds all texts with anything to look at; the others are passed over.
WORTH_A_LOOK = r"(?i)password|passwd|secret|token|api_?key|akia|[0-9a-f]{16}|[a-z0-9+/_=-]{20}"

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Character classes that random strings are written in, and the entropy in bits that a window of such a string exceeds.
CLASSES = {
    "random_hex": (re.compile(rf"[0-9A-Fa-f]{{{WINDOW},}}"), 3.0),
    "random_text": (re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), 3.8),
}
#: Harmless strings that look random, matched in full: placeholders, and words and numbers joined by signs.
ALLOWED = [r"(?i:.*(example|sample|dummy|placeholder|xxxx|0123456789|abcdefgh).*)",
           r"[-_/+=]*((([A-Za-z]+)|([0-9]+))[-_/+=]+)*(([A-Za-z]+)|([0-9]+))?"]
#: What stands before harmless strings: the start of an address, up to its path's end, or the name of a checksum.
ALLOWED_BEFORE = r"(://[^\s?#]*|(?i:sha(1|256|384|512)|md5)[-:=]\s?)$"

KINDS = ["assign", "access", "hex", *CLASSES]
# How much a window's sum of c * log2(c) grows when a character's count goes from c - 1 to c.
GROWTH = [0.0, 0.0] + [c * math.log2(c) - (c - 1) * math.log2(c - 1) for c in range(2, WINDOW + 1)]


def random_stretches(text: str, least: float) -> list[tuple[int, int]]:
    """Where windows of ``text`` have an entropy of ``least`` bits or more; overlapping windows are joined."""
    most = WINDOW * (math.log2(WINDOW) - least) + 1e-9
    counts, total, found = Counter(), 0.0, []
    for at, char in enumerate(text):
        if at >= WINDOW:
            gone = text[at - WINDOW]
            total -= GROWTH[counts[gone]]
            counts[gone] -= 1
        counts[char] += 1
        total += GROWTH[counts[char]]
        if at >= WINDOW - 1 and total <= most:
            start = at - WINDOW + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], at + 1)
            else:
                found.append((start, at + 1))
    return found


class SecretFinder:
    """Finds the secrets of one text after the other."""

    def __init__(self, allowed: list[str] = ALLOWED, allowed_before: str = ALLOWED_BEFORE):
        self.allowed = re.compile("|".join(f"(?:{a})" for a in allowed))
        self.before = re.compile(allowed_before)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in characters, by start, then kind as in ``KINDS``."""
        found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 12]
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        for candidate in CANDIDATE.finditer(text):
            for kind, (shape, least) in CLASSES.items():
                for part in shape.finditer(candidate[0]):
                    offset = candidate.start() + part.start()
                    for start, end in random_stretches(part[0], least):
                        start, end = start + offset, end + offset
                        known = any(s < end and start < e for _, s, e in found)
                        if not known and not self.harmless(text, start, end):
                            found.append((kind, start, end))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))

    def harmless(self, text: str, start: int, end: int) -> bool:
        """Whether the allow-list covers the string, or what stands just before it."""
        return bool(self.allowed.fullmatch(text, start, end) or self.before.search(text[max(0, start - 200):start]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: list[str] = ALLOWED,
                 allowed_before: str = ALLOWED_BEFORE) -> DataFrame:
    """``(id, spans)`` per row of ``docs``: kind, start and end (in characters, end exclusive) of every secret.

    Spans of the three known shapes may overlap those of another kind; random
    strings are only reported where none of them is. Null and empty texts have
    no spans. Rows are taken one by one, whatever their ids.
    """
    def each(batches):
        finder = SecretFinder(allowed, allowed_before)
        for b in batches:
            look = pc.fill_null(pc.match_substring_regex(b.column(1), WORTH_A_LOOK), False).to_pylist()
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in finder.spans(b.column(1)[i].as_py())] if worth else []
                     for i, worth in enumerate(look)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(each, "id long, spans array<struct<kind:string,start:bigint,end:bigint>>")


def mask_secrets(docs: DataFrame, text_col: str = "text", allowed: list[str] = ALLOWED,
                 allowed_before: str = ALLOWED_BEFORE) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by its kind, such as ``[hex]``; null texts stay null."""
    @F.pandas_udf("string")
    def masked(texts):
        finder = SecretFinder(allowed, allowed_before)

        def mask(text):
            out, at = [], 0
            for kind, start, end in finder.spans(text or ""):
                if start >= at:
                    out += [text[at:start], f"[{kind}]"]
                at = max(at, end)
            return None if text is None else "".join(out) + text[at:]

        return texts.map(mask)

    return docs.withColumn(text_col, masked(F.col(text_col).cast("string")))
