"""Words of Arrow string columns as 64-bit hashes, computed for whole batches at once.

A word's hash depends only on its bytes. Two different words share one with a chance of about
1 in 2**64 per pair, so a vocabulary of ten million words has a collision once in 400,000 runs;
code that needs certainty compares the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = frozenset(b"\x20\x09\x0a\x0b\x0c\x0d")
TOKEN_BYTES = np.array([b not in SPACES for b in range(256)])
TERM_BYTES = np.array([b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])

# Bytes hashed at once: bounds the working memory (about 40 bytes per byte of text).
PIECE = 2_000_000
# Longer words repeat the position weights.
WEIGHTS = 4096

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_POSITION = _random.integers(1, 2**63, WEIGHTS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes, A-Z lower-cased if asked, and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = memoryview(column.buffers()[2])[offsets[0] : offsets[-1]]
    return np.frombuffer(bytes(data).lower() if lower else data, np.uint8), offsets - offsets[0]


def _pieces(inside: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE bytes that cut no word."""
    at, end = 0, len(inside)
    while at < end:
        to = min(at + PIECE, end)
        if to < end:
            row = breaks[np.searchsorted(breaks, to, "right") - 1]
            gaps = np.flatnonzero(~inside[at:to])
            cut = max(int(row), at + int(gaps[-1]) + 1 if len(gaps) else 0)
            if cut <= at:  # one word longer than a piece
                after = np.flatnonzero(~inside[to:])
                cut = min(to + int(after[0]) if len(after) else end, int(breaks[np.searchsorted(breaks, at, "right")]))
            to = cut
        yield at, to
        at = to


def word_hashes(column: pa.Array, word_bytes: np.ndarray = TOKEN_BYTES, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and where each row's words begin (rows + 1 offsets).

    Words are runs of ``word_bytes``; ``lower`` ignores the case of A-Z.
    """
    hashes, offsets, _ = word_hashes_and_endings(column, word_bytes, lower)
    return hashes, offsets


def word_hashes_and_endings(column: pa.Array, word_bytes: np.ndarray = TOKEN_BYTES, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes``, with each word's last two bytes as a number (the last byte twice if it has one)."""
    data, offsets = text_bytes(column, lower)
    inside = word_bytes[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True  # a word never runs from one row into the next
    hashes, begins, endings = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, to in _pieces(inside, offsets):
        here = inside[at:to]
        first = here.copy()
        first[1:] &= ~here[:-1] | fresh[at + 1 : to]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        word = np.flatnonzero(here)
        opens = np.flatnonzero(first[word])
        place = np.arange(len(word)) - np.repeat(opens, np.diff(np.append(opens, len(word))))
        codes = _BYTE_CODE[data[at:to][word]] * _POSITION[place % WEIGHTS]
        hashes.append(mix(np.add.reduceat(codes ^ (codes >> np.uint64(29)), opens)))
        begins.append(starts + at)
        last = np.append(opens[1:], len(word)) - 1
        letters = data[at:to][word].astype(np.int64)
        endings.append(letters[last] * 256 + letters[np.maximum(last - 1, opens)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets), np.concatenate(endings)
