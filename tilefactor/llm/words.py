"""Words of many texts at once, as 64-bit hashes computed on Arrow string buffers.

A text is folded byte by byte: letters A-Z become a-z and separators become 0. As the
folding only looks at ASCII bytes, characters outside ASCII are always parts of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
PRIME = 0x9E3779B97F4A7C15
PRIME_INVERSE = pow(PRIME, -1, 1 << 64)


def folding(separators: bytes, lower: bool = True) -> np.ndarray:
    """Byte table: separators to 0, A-Z to a-z if `lower`, every other byte to itself.

    A NUL that isn't a separator becomes 255, which no UTF-8 text holds.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: white space separates words; control characters and punctuation belong to them
BY_SPACE = folding(b"\x20\x09\x0a\x0b\x0c\x0d")
#: every ASCII character but digits and letters separates words
BY_PUNCTUATION = folding(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                                *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of the splitmix generator)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(count: int, base: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(count, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about `most` bytes in the column and at most 16,384 rows.

    One text is never cut.
    """
    if not batch.num_rows:
        return
    lengths = np.array(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
    part = (np.cumsum(lengths) - lengths) // most
    rows = np.arange(batch.num_rows) >> 14
    cuts = np.flatnonzero(np.diff(part) | np.diff(rows)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(folded: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (and the end)."""
    inside = np.zeros(len(folded) + 2, bool)
    np.not_equal(folded, 0, out=inside[1:-1])
    edge = np.zeros(len(folded) + 1, bool)
    edge[offsets] = True  # a word never runs from one text into the next
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of the values, from one polynomial over all of them."""
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(len(values), PRIME), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(values), PRIME_INVERSE)[starts])


def word_hashes(texts: pa.Array, table: np.ndarray,
                endings: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and the number of each text's first word (and the end).

    Null counts as empty. With `endings`, the low six bits of a hash depend on the word's
    last two bytes only, which groups words by their ending.
    """
    raw, offsets = buffers(texts)
    folded = table[raw]
    starts, ends, first = word_spans(folded, offsets)
    if not len(starts):
        return np.zeros(0, U64), first
    hashes = span_hashes(folded, starts, ends)
    if endings:
        last = folded[ends - 1].astype(U64)
        before = np.where(ends - starts > 1, folded[np.maximum(ends - 2, 0)], 0).astype(U64)
        hashes = (hashes & ~U64(63)) | (mix(last * U64(256) + before) & U64(63))
    return hashes, first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of `size` words in each text, and the number of each text's first run.

    A text of fewer words, but not none, has one run: all of its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    end = np.repeat(first[1:], runs)
    total = np.zeros(len(at), U64)
    for k in range(size):
        here = at + k
        total = total * U64(PRIME)
        ok = here < end
        total[ok] += words[here[ok]]
    return mix(total), begin
