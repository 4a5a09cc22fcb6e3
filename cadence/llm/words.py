"""Words of Arrow text batches as 64-bit hashes, found with a few numpy passes over the bytes.

Splitting and hashing run over the UTF-8 bytes of many texts at once, so no Python object is made
for a word. Every byte class used here is ASCII or "any byte from 0x80", which keeps characters of
several bytes whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes (one longer text makes a slice of its own).
SLICE_BYTES = 2 << 20

#: Bytes that are not ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII digits, lower-case letters and every byte of a non-ASCII character.
WORD_CHARACTERS = np.zeros(256, bool)
WORD_CHARACTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: ASCII lower-case letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BYTE_CODES = np.random.default_rng(20_240_304).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash's base and of its inverse, grown to the longest slice seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, length: int) -> None:
        if len(cls.up) < length:
            size = max(length, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


class Words(NamedTuple):
    """The words of a slice of texts, in order."""

    data: np.ndarray  #: the texts' bytes, one text after the other
    offsets: np.ndarray  #: first byte of each text; one more entry closes the last text
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word; one more entry closes the last text
    hashes: np.ndarray  #: 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets that part them; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole is not None and whole.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's texts hold about `size` bytes."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(low, high - low)


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums over all prefixes of the bytes, from which the hash of any span follows."""
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _Powers.up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, given the running sums of the bytes they lie in."""
    return mix((sums[end] - sums[start]) * _Powers.down[start])


def find_words(texts: pa.Array, kept: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of the kept bytes in each text; `lower` maps A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = kept[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    starts[offsets[filled]] = inside[offsets[filled]]
    ends[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), span_hashes(running_sums(data), start, end))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every `length` consecutive hashes, built by doubling; shorter inputs give none."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    whole, done, level, width = None, 0, hashes, 1
    while True:
        if length & width:
            part = level[done : done + len(hashes) - length + 1]
            whole = part if whole is None else mix(whole * np.uint64(_BASE) + part)
            done += width
        width *= 2
        if width > length:
            return whole
        level = mix(level[: len(level) - width // 2] * np.uint64(_BASE) + level[width // 2 :])
