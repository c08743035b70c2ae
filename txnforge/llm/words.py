"""Hashes of the words of many texts at once, computed on their bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# A word is a run of letters and digits in lower case. Every character beyond ASCII counts as a letter,
# so that accented words stay whole.
_WORD_BYTES = np.zeros(256, dtype=bool)
_WORD_BYTES[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True
_WORD_BYTES[128:] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = 1 << 21


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_window(data: np.ndarray, letters: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words that lie in ``data``."""
    inside = _WORD_BYTES[data]
    at = np.flatnonzero(inside)
    if not len(at):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    lengths = np.diff(first, append=len(at))
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    values = (data[at].astype(np.uint64) + np.uint64(1)) * powers[place]
    if letters is not None:
        values[place >= letters] = 0
    return mix(np.add.reduceat(values, first)), at[first]


def _windows(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Cut ``data`` between words into pieces of about ``_WINDOW`` bytes, so that memory stays bounded."""
    start = 0
    while start < len(data):
        end = min(start + _WINDOW, len(data))
        while end < len(data) and _WORD_BYTES[data[end - 1]]:
            ahead = np.flatnonzero(~_WORD_BYTES[data[end : end + _WINDOW]])
            end = min(end + (int(ahead[0]) + 1 if len(ahead) else _WINDOW), len(data))
        yield start, data[start:end]
        start = end


def word_hashes(texts: Sequence[str | None], letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and bounds: text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``.

    A null text has no words. Equal words have equal hashes in every process. With ``letters``, only that many
    bytes at the start of each word count.
    """
    encoded = [(text or "").lower().encode("utf-8", "replace") for text in texts]
    ends = np.cumsum([len(x) + 1 for x in encoded], dtype=np.int64)
    data = np.frombuffer(b" ".join([*encoded, b""]), dtype=np.uint8)
    parts = [(hashes, at + start) for start, piece in _windows(data) for hashes, at in [_hash_window(piece, letters)]]
    if not parts:
        return np.empty(0, np.uint64), np.zeros(len(encoded) + 1, np.int64)
    starts = np.concatenate([at for _, at in parts])
    return np.concatenate([h for h, _ in parts]), np.concatenate([[0], np.searchsorted(starts, ends)])


def text_batches(texts: pd.Series, characters: int = _WINDOW) -> Iterator[slice]:
    """Ranges of rows whose texts have about ``characters`` characters each, so that memory stays bounded."""
    chunk = texts.str.len().fillna(0).cumsum() // characters
    bounds = [*np.flatnonzero(np.diff(chunk, prepend=-1)), len(texts)]
    return (slice(int(a), int(b)) for a, b in zip(bounds, bounds[1:]))
