"""Words of whole texts as 64-bit hashes, for many texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Hashing works on UTF-8 bytes,
where those characters stand for themselves.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Characters of text to hash at once. The arrays for it take some fifty bytes a
#: character, and a worker process keeps much of what it once took.
HASHED_CHARS = 1 << 18

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_USUAL_BITS = 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, for 2**bits bytes of text. Only the
    last table is kept; all but very long texts need the same."""
    size = 1 << bits
    out = []
    for factor in (_FACTOR, _INVERSE):
        p = np.full(size, factor, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and how many words there
    are up to the end of each text."""
    data = [(t or "").encode().lower() for t in texts]
    raw = np.frombuffer(b"\n".join([*data, b""]), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(_USUAL_BITS, int(len(raw)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * up[: len(raw)], dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    text_ends = np.cumsum([len(x) + 1 for x in data])
    return hashes, np.searchsorted(starts, text_ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, whatever texts they lie in."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * _FACTOR + words[k : k + n]
    return mixed(out)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of code points."""
    up, down = _powers(max(_USUAL_BITS, int(len(codes)).bit_length()))
    spread = mixed(codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)]
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64))
    return mixed((sums[ends] - sums[starts]) * down[starts])
