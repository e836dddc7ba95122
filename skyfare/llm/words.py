"""Words of many texts at once, as numbers over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What a byte is: part of a word, white space between words, or a break that no phrase crosses.
WORD, SPACE, BREAK = 0, 1, 2
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def byte_kinds(space: bytes, breaks: bytes = b"") -> np.ndarray:
    """The kind of every byte value; what is neither in ``space`` nor in ``breaks`` belongs to words."""
    kinds = np.full(256, WORD, dtype=np.uint8)
    kinds[list(space)] = SPACE
    kinds[list(breaks)] = BREAK
    return kinds


def row_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts hold about ``size`` bytes; a longer text is a part of its own.

    ``column`` has the texts or their lengths.
    """
    lengths = batch.column(column)
    lengths = lengths if pa.types.is_integer(lengths.type) else pc.binary_length(lengths)
    lengths = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        before = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(at, end - at)
        at = end


def small_batches(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of about ``size`` bytes of text, and what was freed since the last one given back."""
    for b in batches:
        for part in row_slices(b, column, size):
            yield part
            pa.default_memory_pool().release_unused()


class Words:
    """The words of a column of texts (null: none), one after the other.

    ``codes`` numbers the different words from 0 (``dictionary`` has them),
    ``row`` says in which text a word lies and ``piece`` between which breaks;
    texts never share a piece.
    """

    def __init__(self, texts: pa.Array, kinds: np.ndarray):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
        data = pc.binary_join(whole, pa.scalar("\n", pa.large_string())).buffers()[2] if len(texts) else None
        data = data if data is not None else pa.py_buffer(b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1) - 1
        kind = kinds[np.frombuffer(data, dtype=np.uint8)[:max(int(ends[-1]), 0) if len(ends) else 0]]
        inner = kind == WORD
        inner[ends[:-1]] = False
        turns = np.flatnonzero(np.diff(inner.view(np.int8), prepend=0, append=0))
        self.row = np.searchsorted(ends, turns[::2], side="left")
        crossed = np.cumsum(kind == BREAK, dtype=np.int32)
        self.piece = (crossed[turns[::2]] if len(turns) else crossed[:0]) + self.row
        if not len(turns):
            self.codes, self.dictionary = np.empty(0, np.int64), pa.array([], pa.large_string())
            return
        # Words and the gaps between them are neighbouring strings over the same bytes; gaps are passed over.
        strings = pa.LargeStringArray.from_buffers(len(turns) - 1, pa.py_buffer(turns.astype(np.int64)), data)
        coded = strings.dictionary_encode()
        found, codes = np.unique(coded.indices.to_numpy()[::2], return_inverse=True)
        self.codes, self.dictionary = codes, coded.dictionary.take(pa.array(found))
