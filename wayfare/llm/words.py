"""Words of a batch of texts as flat numpy arrays.

Steps that compare texts by their words all need the same thing from an Arrow batch:
where each word starts and ends, and a 64-bit hash of it. A word is a longest run of
bytes other than the ASCII space and the control characters tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32

_C1 = np.uint64(0x9E3779B97F4A7C15)
_C2 = np.uint64(0xBF58476D1CE4E5B9)
_C3 = np.uint64(0x94D049BB133111EB)
_LONG_WORD = 256
_SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _C2
    x = (x ^ (x >> np.uint64(27))) * _C3
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive rows: byte positions in ``data``, hashes, and for row ``i``
    the words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    out = lengths.astype(np.uint64) * _C1
    todo = np.arange(len(starts))
    if len(lengths) and lengths.max() > _LONG_WORD:
        for i in np.flatnonzero(lengths > _LONG_WORD):
            digest = blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
            out[i] = np.frombuffer(digest, dtype="<u8")[0]
        todo = np.flatnonzero(lengths <= _LONG_WORD)
    done = 0
    while len(todo):
        left = lengths[todo] - done
        piece = eights[starts[todo] + done]
        short = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        keep = np.where(left >= 8, ~np.uint64(0), (np.uint64(1) << (short % np.uint64(64))) - np.uint64(1))
        out[todo] = mix((out[todo] ^ (piece & keep)) * _C1 + _C2)
        done += 8
        todo = todo[left > 8]
    return out


def find_words(texts: pa.Array, lower: bool = True, letters_only: bool = False) -> Words:
    """All words of an Arrow string array; a null counts as an empty text.

    With ``letters_only`` every ASCII character but letters and digits separates words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    data = np.frombuffer(raw, dtype=np.uint8)[first:last] if raw is not None else np.zeros(0, np.uint8)
    data = (_LOWER if lower else _SAME)[data]
    offsets = offsets - first if len(texts) else np.zeros(1, np.int64)
    inside = ~(_BREAK if letters_only else _SPACE)[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, starts, ends, _hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def small_slices(batch: pa.RecordBatch, *columns: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of whole rows with about 4 MB of text in ``columns`` each, to bound memory."""
    if not len(batch):
        return
    sizes = sum(np.asarray(pc.fill_null(pc.binary_length(batch.column(c)), 0)).astype(np.int64) for c in columns)
    group = np.cumsum(sizes) // _SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, in one array."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


class WordMemo:
    """Slots for words seen by this worker, so that repeated words are worked out once.

    ``slots`` returns one slot number per hash and the positions of the hashes that are
    new; the caller stores what it works out for those at their slots. Past ``limit``
    words the memo starts afresh (``generation`` changes), which bounds its memory.
    """

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self.generation = 0
        self._clear()

    def _clear(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int64)
        self.size = 0

    def slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``hashes``: sorted and distinct."""
        if self.size and self.size + len(hashes) > self.limit:
            self._clear()
            self.generation += 1
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        out = np.empty(len(hashes), np.int64)
        out[known] = self._slots[at[known]]
        out[new] = np.arange(self.size, self.size + len(new))
        self._hashes = np.insert(self._hashes, at[new], hashes[new])
        self._slots = np.insert(self._slots, at[new], out[new])
        self.size += len(new)
        return out, new
