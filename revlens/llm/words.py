"""Vectorised word hashing over Arrow batches of text.

A word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. All words of a batch are hashed together
with a handful of numpy passes over the UTF-8 bytes, in blocks of bounded size, so very
long texts need no more scratch memory than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20  # bytes hashed at a time
_SEPARATORS = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_FOLDED, _EXACT = _byte_codes(True), _byte_codes(False)
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SEPARATORS] = False
_IS_LINE = np.ones(256, bool)
_IS_LINE[10] = False
_powers: dict[int, np.ndarray] = {}


def _power_rows(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next block."""
    row = _powers.get(base)
    if row is None or len(row) < n:
        row = np.full(max(n, BLOCK + 1), base, np.uint64)
        row[0] = 1
        _powers[base] = row = np.multiply.accumulate(row)
    return row[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, starts): the UTF-8 of all texts one after another (null: empty) and where each begins."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def _pieces(data: np.ndarray, starts: np.ndarray, inside: np.ndarray,
            codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(begins, ends, hashes) of the maximal runs of ``inside`` bytes, block by block."""
    at, total = 0, len(data)
    while at < total:
        end = min(at + BLOCK, total)
        while end < total:  # move the cut to a boundary, so that no piece is split
            cut = np.flatnonzero(~inside[data[at:end]])
            if len(cut):
                end = at + int(cut[-1]) + 1
                break
            nxt = starts[np.searchsorted(starts, at, "right")]
            end = int(nxt) if nxt <= end else min(end + BLOCK, total)
            if nxt <= end:
                end = int(nxt)
                break
        within = inside[data[at:end]]
        edges = starts[np.searchsorted(starts, at, "right"):np.searchsorted(starts, end)] - at
        before, after = np.zeros_like(within), np.zeros_like(within)
        before[1:], after[:-1] = within[:-1], within[1:]
        before[edges] = False
        after[edges - 1] = False
        begins, ends = np.flatnonzero(within & ~before), np.flatnonzero(within & ~after) + 1
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(codes[data[at:end]] * _power_rows(end - at, _BASE), out=sums[1:])
        hashes = (sums[ends] - sums[begins]) * _power_rows(end - at, _INVERSE)[begins]
        yield begins + at, ends + at, mix(hashes + (ends - begins).astype(np.uint64))
        at = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): a 64-bit hash per word, and the index of each text's first word.

    ``first`` has one more entry than there are texts. Null and empty texts have no words.
    """
    data, starts = text_bytes(texts)
    parts = [(b, h) for b, _, h in _pieces(data, starts, _IS_WORD, _FOLDED)]
    if not parts:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    begins = np.concatenate([b for b, _ in parts])
    return np.concatenate([h for _, h in parts]), np.searchsorted(begins, starts)


def line_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, words, first, last) of the non-empty lines of every text.

    ``words`` counts the words of a line. Lines are numbered over all texts; those of text
    i are ``first[i]`` to ``first[i + 1]``. ``last`` is the number of a line among all
    lines of its text, empty ones included, as ``text.split("\\n")`` counts them.
    """
    data, starts = text_bytes(texts)
    parts = list(_pieces(data, starts, _IS_LINE, _EXACT))
    if not parts:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint64), none, np.zeros(len(starts), np.int64), none
    begins = np.concatenate([p[0] for p in parts])
    ends = np.concatenate([p[1] for p in parts])
    word_begins = [b for b, _, _ in _pieces(data, starts, _IS_WORD, _FOLDED)]
    word_begins = np.concatenate(word_begins) if word_begins else np.empty(0, np.int64)
    words = np.searchsorted(word_begins, ends) - np.searchsorted(word_begins, begins)
    first = np.searchsorted(begins, starts)
    breaks = np.flatnonzero(data == 10)
    text_of = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(breaks, begins) - np.searchsorted(breaks, starts[text_of])
    return np.concatenate([p[2] for p in parts]), words, first, last


def run_hashes(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each sequence ``hashes[begins[i]:ends[i]]``, alike wherever it stands."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _power_rows(len(hashes), _BASE))])
    return mix((sums[ends] - sums[begins]) * _power_rows(len(hashes), _INVERSE)[begins] + (ends - begins).astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, first): hashes of every ``size`` consecutive words of each text.

    A text with fewer words, but at least one, has one shingle: its whole word sequence.
    """
    counts = np.diff(first)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(windows)])
    text = np.repeat(np.arange(len(counts)), windows)
    at = np.arange(out_first[-1]) - out_first[text] + first[text]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    short = counts[text] < size
    for k in range(size):
        word = padded[at + k]
        word[short & (k >= counts[text])] = 0
        out = (out + word) * np.uint64(0xD6E8FEB86659FD93)
    return mix(out), out_first


def distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of every text, in the same layout."""
    values = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[first[:-1][first[:-1] < len(values)]] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], before[first]


def blocks(first: np.ndarray, size: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``size`` entries each (one text at least)."""
    at, n = 0, len(first) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(first, first[at] + size, "right")) - 1)
        yield at, min(end, n)
        at = min(end, n)


def text_parts(batches: Iterator[pa.RecordBatch], *columns: int, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts whose texts in ``columns`` hold about ``size`` bytes (one row at least).

    Hashes of all words and shingles take many times the memory of their texts.
    """
    for batch in batches:
        for begin, end in blocks(sum(text_bytes(batch.column(c))[1] for c in columns), size):
            yield batch.slice(begin, end - begin)
