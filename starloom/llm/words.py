"""Word hashes of whole texts, computed with numpy on Arrow buffers.

A batch of texts is handled as one byte array: words are runs of bytes outside a
separator set, and each word gets a 64-bit hash of its bytes.  No Python code
runs per word, and slices keep the working arrays small.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def free_memory() -> None:
    """Give back what earlier tasks of a reused Python worker have left behind."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """The words of consecutive texts, in reading order."""

    data: np.ndarray      # all bytes of the texts, one after another
    text_at: np.ndarray   # where each text begins in data, and the end
    start: np.ndarray     # where each word begins in data
    end: np.ndarray
    hash: np.ndarray      # 64-bit hash of each word's bytes
    first: np.ndarray     # index of each text's first word, and the number of words


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields the first row's number, the bytes and the texts' borders in them.
    A null counts as an empty text; a single longer text is never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield row, raw[at[row]:at[last]], at[row:last + 1] - at[row]
        row = last


def find_words(data: np.ndarray, text_at: np.ndarray, separators: bytes = SPACES,
               fold_case: bool = False, kinds: np.ndarray | None = None, single: int = -1) -> Words:
    """Find and hash every word; ``fold_case`` makes A-Z hash like a-z.

    ``kinds`` gives a kind for each byte: words are then parted where it changes, and around
    each byte of the kind ``single``.  Words with a byte of kind 0 stay whole.
    """
    n = len(data)
    is_word = np.ones(257, dtype=bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[text_at] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if kinds is not None and len(start):
        kind = kinds[data]
        whole = np.concatenate(([0], np.cumsum(kind == 0)))
        cut = np.flatnonzero(((kind[1:] != kind[:-1]) | (kind[1:] == single)) & inside[1:] & inside[:-1] & ~edge[1:-1]) + 1
        word = np.searchsorted(start, cut, side="right") - 1
        cut = cut[whole[end[word]] == whole[start[word]]]
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    up, down = _power_tables(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[fold_case][data] * up[:n], dtype=np.uint64, out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(data, text_at, start, end, hashes, np.searchsorted(start, text_at))


def join_words(parts: list[Words]) -> Words:
    """The words of several slices as those of one."""
    empty = np.zeros(0, dtype=np.int64)
    bytes_before = np.cumsum([0, *(len(p.data) for p in parts)])
    words_before = np.cumsum([0, *(len(p.hash) for p in parts)])
    shifted = lambda name, before, end: np.concatenate([empty, *(getattr(p, name)[:end] + n for p, n in zip(parts, before))])
    return Words(np.concatenate([np.zeros(0, np.uint8), *(p.data for p in parts)]),
                 np.append(shifted("text_at", bytes_before, -1), bytes_before[-1]),
                 shifted("start", bytes_before, None), shifted("end", bytes_before, None),
                 np.concatenate([np.zeros(0, np.uint64), *(p.hash for p in parts)]),
                 np.append(shifted("first", words_before, -1), words_before[-1]))


def shingle_hashes(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text the distinct hashes, sorted, of all runs of ``size`` words.

    A text with fewer words has its whole word sequence as the only run; a text
    without words has none.
    """
    h = words.hash
    with np.errstate(over="ignore"):
        if len(h) >= size:
            runs = np.zeros(len(h) - size + 1, dtype=np.uint64)
            for k in range(size):
                runs = runs * np.uint64(_BASE) + h[k:len(h) - size + 1 + k]
            runs = mix(runs)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                short = 0
                for x in h[a:b].tolist():
                    short = (short * _BASE + x) % (1 << 64)
                yield mix(np.array([short ^ int(b - a)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
