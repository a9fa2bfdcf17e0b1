"""Word hashes of whole Arrow text columns, computed with numpy over the UTF-8 bytes.

A word is a maximal run of bytes outside the separator class.  Its hash is a
polynomial over its (folded) bytes, so every word of a batch comes out of a few
array passes instead of a Python loop.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII bytes that are neither letters nor digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
#: Text bytes taken at a time: arrays of 8 bytes per text byte stay in the tens of MB.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x + _BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, as long as the longest chunk so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, CHUNK_BYTES + 1)
            inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
            for name, base in (("up", _STEP), ("down", inverse)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up, self.down


_POWERS = _Powers()


class WordHasher:
    """Hashes of the words between separators.

    A-Z are read as a-z when `fold` is set; `stem` limits a word to its first characters.
    """

    def __init__(self, separators: bytes = WHITE_SPACE, fold: bool = True, stem: int | None = None):
        self.stem = stem
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        code = np.arange(256, dtype=np.uint64)
        if fold:
            code[65:91] += np.uint64(32)
        self.value = mix(code)

    def chunks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, word hashes, word offsets per row) for consecutive rows of about CHUNK_BYTES text."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not len(texts):
            return
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
            hashes, rows = self._hash(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            yield row, hashes, rows
            row = end

    def _hash(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if not n:
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        inside = self.is_word[data]
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < n)]
        before[edges], after[edges - 1] = False, False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        if self.stem:
            ends = self._stem_ends(data, starts, ends)
        return self.spans(data, starts, ends), np.searchsorted(starts, offsets)

    def _stem_ends(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each word's stem ends; continuation bytes of UTF-8 begin no character."""
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(self.stem, len(data)))
        return np.minimum(ends, characters[np.searchsorted(characters, starts) + self.stem])

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges from `starts` to `ends`."""
        n = len(data)
        up, down = _POWERS.of(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.value[data] * up[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` consecutive words per row, and their offsets.

    A row with fewer words gives one shingle of all its words; a row without
    words gives none.
    """
    counts = np.diff(rows)
    if not len(words):
        return words, np.zeros(len(rows), np.int64)
    long = counts >= size
    n = len(words) - size + 1
    if n > 0:
        joined = words[:n].copy()
        for k in range(1, size):
            joined = mix(joined * _STEP + words[k : k + n])
    else:
        joined = np.zeros(0, np.uint64)
    out_counts = np.where(long, counts - size + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(out_counts)])
    out = np.empty(offsets[-1], np.uint64)
    # Position of each output shingle's first word; short rows are filled in below.
    first = np.arange(offsets[-1]) + np.repeat(rows[:-1] - offsets[:-1], out_counts)
    whole = np.repeat(long, out_counts)
    out[whole] = joined[first[whole]]
    for row in np.flatnonzero(~long & (counts > 0)):
        value = words[rows[row] : rows[row] + 1]
        for k in range(rows[row] + 1, rows[row + 1]):
            value = mix(value * _STEP + words[k])
        out[offsets[row]] = mix(value + np.uint64(counts[row]))[0]
    return out, offsets


def distinct(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each row, and their offsets."""
    parts = [np.unique(values[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return (np.concatenate(parts) if parts else values), offsets
