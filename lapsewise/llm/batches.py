"""Arrow batches of texts as NumPy arrays: words, their hashes and n-grams.

Texts are processed as UTF-8 bytes.  Every word class used here splits only at
ASCII characters, so byte positions and character positions cut the same words.
All functions run inside Spark tasks, on one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # bytes hashed at once; longer texts are hashed block by block
SLICE_BYTES = 4 << 20  # texts that one call of a batch function sees together
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
NOT_ALPHANUMERIC = bytes(i for i in range(128) if not chr(i).isalnum())


class Words(NamedTuple):
    """Words of a batch in text order; ``text`` is the index of the text they are in."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes, fold_case: bool) -> np.ndarray:
    """A random code per byte; 0 for separators; A-Z as a-z if ``fold_case``."""
    codes = mix(np.arange(256, dtype=np.uint64), seed=7) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


_powers_kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the next block of this task."""
    if size not in _powers_kept:
        up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        up[0] = down[0] = 1
        _powers_kept.clear()
        _powers_kept[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers_kept[size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> Words:
    """Maximal runs of bytes that are no separators, within each text, with a hash each."""
    parts, low = [], 0
    while low < len(data):
        high = min(low + BLOCK_BYTES, len(data))
        while high < len(data) and codes[data[high]]:  # never cut a word
            gap = np.flatnonzero(codes[data[high : high + 4096]] == 0)
            high += int(gap[0]) if len(gap) else min(4096, len(data) - high)
        code = codes[data[low:high]]
        inside = code != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        first[begins] = inside[begins]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = powers(1 << max(20, int(high - low).bit_length()))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(code * up[: high - low], out=total[1:])
        parts.append((start + low, end + low, mix((total[end] - total[start]) * down[start])))
        low = high
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    start, end, hashes = (np.concatenate(x) for x in zip(*parts))
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, hashes)


def ngrams(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring hashes (also across texts)."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i : i + count]
    return mix(total, seed)


def bounds(words: Words, texts: int) -> np.ndarray:
    """Where the words of each text begin in ``words``; one entry more than texts."""
    return np.searchsorted(words.text, np.arange(texts + 1))


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch cut so that texts over SLICE_BYTES together don't meet (a longer text is alone)."""
    sizes = np.diff(text_bytes(batch.column(text))[1])
    begin = held = 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def each_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch], text: str = "text"):
    """A ``mapInArrow`` function that applies ``work`` to bounded slices of the batches."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                yield work(part)

    return run
