"""Word splitting and 64-bit word hashes shared by the operators that compare word runs."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

MAX_CACHED_WORDS = 300_000
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# Texts are hashed in blocks that end with a word; longer words are replaced by their digests first.
_BLOCK = 2**16
_BLOCKS = re.compile(rb"(?s).{1,%d}\S*" % _BLOCK)
_LONG_WORD = re.compile(rb"(?<!\S)\S{%d,}" % _BLOCK)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
# A random number for each byte, 0 for white space; powers of an odd number and their inverses modulo 2^64.
_BYTES = np.where(_SPACE, 0, np.random.default_rng(31).integers(0, 2**64 - 1, 256, np.uint64, endpoint=True)).astype(np.uint64)
_POWERS, _INVERSES = (np.cumprod(np.full(2 * _BLOCK, x, np.uint64)) for x in (int(_FIRST) - 2, pow(int(_FIRST) - 2, -1, 2**64)))


class _WordHashes(dict):
    """Hashes of the words seen by this worker; emptied when full, so its memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word, the same in every process."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def text_hashes(text: bytes) -> np.ndarray:
    """One unsigned 64-bit hash per word of a text, the same in every process.

    Each is a sum over the word's bytes, taken from running totals over the text, so no word is cut
    out of it. These are other hashes than those of `word_hashes`.
    """
    if len(text) > _BLOCK:
        text = _LONG_WORD.sub(lambda word: xxhash.xxh3_128_hexdigest(word[0]).encode(), text)
        return np.concatenate([_block_hashes(block) for block in _BLOCKS.findall(text)])
    return _block_hashes(text)


def _block_hashes(text: bytes) -> np.ndarray:
    places = np.frombuffer(text, np.uint8)
    totals = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTES[places] * _POWERS[: len(text)], out=totals[1:])
    outside = np.ones(len(text) + 2, bool)
    outside[1:-1] = _SPACE[places]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = (totals[ends] - totals[starts]) * _INVERSES[starts]
    return (hashes ^ (hashes >> np.uint64(32))) * _SECOND


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for numbers that are random, sorting is the fastest way."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def texts_of(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a column as UTF-8, of which few are copied at a time.

    Memory that earlier columns took and Arrow still holds goes back to the system at the end.
    """
    for start in range(0, len(column), 256):
        yield from column.slice(start, 256).cast(pa.binary()).to_pylist()
    pa.default_memory_pool().release_unused()


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of `width` consecutive words; empty if there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n].copy()
    for k in range(1, width):
        out = (out ^ (out >> np.uint64(29))) * _FIRST + hashes[k : n + k] * _SECOND
    return out


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text, with A-Z in lower case.

    Words are what ASCII white space separates. A text of fewer than `width` words is one
    shingle; a text without words has none.
    """
    hashes = text_hashes((text or b"").lower())
    return distinct(run_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes
