"""Word and shingle hashes of whole Arrow batches of texts, computed with numpy.

Words are runs of bytes other than the ASCII white space characters.  Shingles
take A-Z for a-z; tokenizers need words as they are written, so they ask for
exact hashes.  A word's hash is a polynomial over its bytes, taken as the
difference of two running sums, so no text is split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 14
HASH_BITS = 50

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.ones(256, dtype=np.uint8)
_WORD[[32, 9, 10, 11, 12, 13]] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_powers: dict[int, np.ndarray] = {}


def lower_case(data: np.ndarray) -> np.ndarray:
    """Bytes of a text with a-z for A-Z."""
    return _LOWER[data]


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=_U)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:n]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of bounded size: first row, end row, bytes, offsets.

    NULL counts as empty.  A text larger than a slice is a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = int(np.searchsorted(offsets, offsets[i] + slice_bytes, side="right")) - 1
        j = min(max(j, i + 1), i + SLICE_TEXTS, len(texts))
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def run_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, exact: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every run of bytes of one kind, and the first run's position per text (plus the end).

    ``kinds`` gives every byte's kind; kind 0 separates runs.  No run crosses
    from one text into the next.  Unless ``exact``, A-Z hash like a-z.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return np.zeros(0, _U), none, none, np.zeros(len(offsets), np.int64)
    kind = kinds[data]
    change = np.empty(n + 1, bool)
    change[0] = change[n] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    cuts = np.flatnonzero(change)
    full = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][full], cuts[1:][full]
    weighed = _BYTE[data if exact else _LOWER[data]]
    weighed *= _power(_BASE, n)
    total = np.zeros(n + 1, _U)
    np.cumsum(weighed, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power(_INVERSE, n)[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray, exact: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """:func:`run_hashes` of the words."""
    return run_hashes(data, offsets, _WORD, exact)


@dataclass
class ShingleSets:
    """Distinct shingles of some texts: sorted hashes text after text."""

    owner: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> ShingleSets:
    """Distinct ``width``-word shingles per text; a shorter text is one shingle, one without words has none."""
    words, _, _, first = word_spans(data, offsets)
    n_texts = len(offsets) - 1
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(width, _U)])
    owner = np.repeat(np.arange(n_texts), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    total = np.zeros(len(words), _U)
    for k in range(width):
        part = padded[k:k + len(words)] * _U(pow(_BASE, 2 * k + 3, 1 << 64))
        part[left <= k] = 0
        total += part
    position = np.arange(len(words)) - first[owner] if len(words) else left
    keep = (left >= width) | (position == 0)
    hashes = mix(total[keep]) >> _U(64 - HASH_BITS)
    packed = (owner[keep].astype(_U) << _U(HASH_BITS)) | hashes
    packed.sort()
    if len(packed):
        packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])]
    owner = (packed >> _U(HASH_BITS)).astype(np.int64)
    return ShingleSets(owner, packed & _U((1 << HASH_BITS) - 1), np.bincount(owner, minlength=n_texts))


def spanning_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least linked row of each row, over any number of links."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low
