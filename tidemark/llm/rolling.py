"""Vectorised hashes of words and of passages, for use inside Python workers.

A polynomial hash over prefix sums gives the hash of any run of items in a few
array operations, however long the run.  All arithmetic is modulo 2**64, where
such sums can cancel over runs of about a thousand items, so words, whose length
has no bound, are hashed by letter and place instead.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, and 5 modulo 8: powers repeat as late as they can
_INVERSE = pow(_BASE, -1, 1 << 64)

_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype="u8") | np.uint64(1)
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers = [np.ones(1, "u8"), np.ones(1, "u8")]


def _up_to(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the base and of its inverse."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n + n // 4 + 1, base, "u8")
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def joint(*columns: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row of several integer columns."""
    key = np.zeros(len(columns[0]), "u8")
    for column in columns:
        key = mix(key * np.uint64(_BASE) + column.astype("i8", copy=False).view("u8"))
    return key


class Runs:
    """Hashes of the runs ``[lo, hi)`` of a sequence of 64-bit items."""

    def __init__(self, items: np.ndarray):
        powers, self._inverse = _up_to(len(items))
        self._sums = np.zeros(len(items) + 1, "u8")
        np.cumsum(items * powers[: len(items)], out=self._sums[1:])

    def __call__(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return mix((self._sums[hi] - self._sums[lo]) * self._inverse[lo])

    def every(self, size: int) -> np.ndarray:
        """The hash of each run of ``size`` items, by start."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size : size + n] - self._sums[:n]) * self._inverse[:n])


def text_bytes(texts) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array, and where each text begins;
    the last entry is the end.  Null texts are empty."""
    import pyarrow as pa
    import pyarrow.compute as pc

    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, "u1"), np.zeros(1, "i8")
    ends = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, "u1") if data else np.empty(0, "u1")
    return data[ends[0] : ends[-1]], ends - ends[0]


def letters(data: np.ndarray) -> np.ndarray:
    """A 64-bit item for every byte."""
    return _LETTERS[data]


def words(texts, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: their hashes, first bytes and ends, and
    where each text's words begin.  ``fold`` lower-cases A-Z."""
    data, begins = text_bytes(texts)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    first = solid[1:-1] & ~solid[:-2]
    last = solid[1:-1] & ~solid[2:]
    inner = begins[(begins > 0) & (begins < len(data))]
    first[inner] = solid[1:-1][inner]
    last[inner - 1] = solid[1:-1][inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return _word_hashes(data, start, end, fold), start, end, np.searchsorted(start, begins)


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool) -> np.ndarray:
    """The sum of a random number for every letter at its place in the word."""
    if not len(start):
        return np.empty(0, "u8")
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
    items = (_FOLDED if fold else _LETTERS)[data[~_SPACE[data]]]
    items += place.view("u8") * np.uint64(_BASE)
    return mix(np.add.reduceat(mix(mix(items)), first))


def _slide(x: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbours."""
    span = 1
    while 2 * span <= size:
        x = pick(x[:-span], x[span:])
        span *= 2
    rest = size - span
    return pick(x[: len(x) - rest], x[rest:]) if rest else x


def anchors(grams: np.ndarray, allowed: np.ndarray, per_window: int) -> np.ndarray:
    """Positions whose hash is least in some window of ``per_window`` grams.

    ``allowed`` says which windows count, by start.  Two equal windows have
    their anchors at the same places, and every allowed window has one.
    """
    if not allowed.any():
        return np.empty(0, "i8")
    least = np.where(allowed, _slide(grams, per_window, np.minimum), np.uint64(0))
    edge = np.zeros(per_window - 1, "u8")
    most = _slide(np.concatenate([edge, least, edge]), per_window, np.maximum)
    return np.flatnonzero((most == grams) & (most > 0))
