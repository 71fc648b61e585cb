"""Word hashes of whole batches of texts at once, by array operations on their bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at a time; only a single longer word takes more.
CHUNK = 1 << 18

BLANKS = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8))
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ values >> np.uint64(32)) * MIX
    return (values ^ values >> np.uint64(29)) * MIX


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text starts and the last ends; null is empty."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(edges[-1] - edges[0])
    return np.frombuffer(data, dtype=np.uint8)[edges[0] : edges[-1]] if size else np.empty(0, np.uint8), edges - edges[0]


def word_hashes(texts: pa.Array, blanks: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z lower-cased, and the number of words before each text.

    ``blanks`` tells for each byte whether it separates words.
    """
    data, edges = text_bytes(texts)
    inside = ~blanks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = edges[:-1][edges[:-1] < edges[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    counts = np.searchsorted(starts, edges)
    ends = np.append(starts[1:], len(data))
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK, side="right")))
        low, high = starts[at], ends[upto - 1]
        up, down = _powers(max(CHUNK, 1 << int(high - low).bit_length()))
        letters = np.where(inside[low:high], LOWER[data[low:high]].astype(np.uint64) + np.uint64(1), np.uint64(0))
        places = starts[at:upto] - low
        out[at:upto] = np.add.reduceat(letters * up[: high - low], places) * down[places]
        at = upto
    return mix(out), counts
