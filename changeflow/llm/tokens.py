"""Token ids of whole texts, by a vocabulary file of the tokenizers library.

Texts are cut into pieces where that doesn't change their ids, and each distinct
piece is encoded once. A worker remembers pieces by hash, as plain arrays of a
bounded size.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np

from changeflow.llm.words import span_hashes

#: Bytes of remembered pieces in a worker process. When they are full, the half
#: that wasn't needed for longest is forgotten.
MEMORY_BYTES = 32 << 20

#: A text can be cut between a character that isn't white space and a space or
#: line feed, and after a run of Latin letters at the beginning of a word that no
#: further letter or accent follows. Texts with other white space aren't cut.
_SPACE, _LATIN, _LETTER, _OTHER_SPACE = 1, 2, 4, 8
_KINDS = {
    _SPACE: "[ \n]+",
    _LATIN: "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af]+",
    _LETTER: r"(?:[^\W\d_]|[\u0300-\u036f])+",
    _OTHER_SPACE: r"[^\S \n]+",
}


@cache
def _kinds() -> np.ndarray:
    """What each code point is, as a sum of the above."""
    every, kinds = "".join(map(chr, range(0x110000))), np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in _KINDS.items():
        for run in re.finditer(pattern, every):
            kinds[run.start() : run.end()] |= kind
    return kinds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(codes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of several texts, which begin at ``heads``."""
    kinds = _kinds()[codes]
    head = np.zeros(len(codes) + 1, dtype=bool)
    head[heads] = True
    head = head[:-1]
    space, latin = kinds & _SPACE > 0, kinds & _LATIN > 0
    fresh = head | np.append(True, space[:-1])  # no word goes on here
    starts = head | (space & ~fresh)

    begins = np.flatnonzero(latin & (head | ~np.append(False, latin[:-1])))
    ends = np.flatnonzero(latin & np.append(head[1:] | ~latin[1:], True)) + 1
    ends = ends[fresh[begins] & (ends < len(codes))]
    starts[ends[~head[ends] & (kinds[ends] & (_SPACE | _LETTER) == 0)]] = True

    uncut = np.unique(np.searchsorted(heads, np.flatnonzero(kinds & _OTHER_SPACE), side="right") - 1)
    for i in uncut.tolist():
        starts[heads[i] + 1 : heads[i + 1] if i + 1 < len(heads) else len(codes)] = False
    return np.flatnonzero(starts)


class Encoder:
    """Encodes texts and remembers the ids of the pieces it has seen."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Pieces by ascending hash: a second hash, their place in a pool of ids,
        # and in which call they were last needed.
        self.known = np.zeros(0, dtype=[("hash", "<u8"), ("check", "<u8"), ("start", "<i8"), ("size", "<i4"), ("used", "<i4")])
        self.pool = np.zeros(0, dtype="<u4")
        self.calls = 0

    def memory(self) -> int:
        """Bytes of what is remembered."""
        return self.known.nbytes + self.pool.nbytes

    def _forget(self) -> None:
        """Keep the half of all pieces that was needed last."""
        order = np.argsort(-self.known["used"], kind="stable")
        kept = self.known[np.sort(order[: len(order) // 2])]
        upto = np.append(0, np.cumsum(kept["size"], dtype=np.int64))
        self.pool = self.pool[np.repeat(kept["start"] - upto[:-1], kept["size"]) + np.arange(upto[-1])]
        kept["start"] = upto[:-1]
        self.known = kept

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = "".join(texts)
        if not whole:
            return [b""] * len(texts)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        bounds = np.cumsum([0, *map(len, texts)])
        begins = piece_starts(codes, np.unique(bounds[:-1][bounds[:-1] < len(codes)]))
        ends = np.append(begins[1:], len(codes))
        hashes, checks = span_hashes(codes, begins, ends), span_hashes(codes ^ 0x155555, begins, ends)

        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        starts, sizes = self._places(distinct, checks[first], whole, begins[first], ends[first])
        counts = sizes[which]
        upto = np.append(0, np.cumsum(counts, dtype=np.int64))
        at = np.repeat(starts[which] - upto[:-1], counts) + np.arange(upto[-1])
        out = self.pool[at]
        cuts = upto[np.searchsorted(begins, bounds)]
        found = [out[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

        # Two pieces of one hash in these texts: encode theirs as they are.
        for i in np.unique(np.searchsorted(bounds, begins[checks != checks[first][which]], side="right") - 1).tolist():
            found[i] = np.array(self._encode([texts[i]])[0], dtype="<u4").tobytes()
        while self.memory() > MEMORY_BYTES:
            self._forget()
        return found

    def _places(
        self, hashes: np.ndarray, checks: np.ndarray, whole: str, begins: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of distinct pieces stand in the pool, and how many each
        has. Pieces not known yet are encoded and added."""
        self.calls += 1
        at = np.searchsorted(self.known["hash"], hashes)
        near = np.minimum(at, max(len(self.known) - 1, 0))
        old = self.known[near] if len(self.known) else np.zeros(len(hashes), dtype=self.known.dtype)
        is_known = (old["hash"] == hashes) & (old["check"] == checks) & (len(self.known) > 0)
        self.known["used"][near[is_known]] = self.calls

        new = np.flatnonzero(~is_known)
        encoded = self._encode([whole[a:b] for a, b in zip(begins[new].tolist(), ends[new].tolist(), strict=True)])
        added = np.empty(len(new), dtype=self.known.dtype)
        added["hash"], added["check"], added["used"] = hashes[new], checks[new], self.calls
        added["size"] = np.fromiter(map(len, encoded), dtype="<i4", count=len(new))
        added["start"] = len(self.pool) + np.cumsum(added["size"], dtype=np.int64) - added["size"]
        flat = np.fromiter(chain.from_iterable(encoded), dtype="<u4", count=int(added["size"].sum()))
        self.pool = np.append(self.pool, flat)
        old[new] = added
        self.known = np.insert(self.known, at[new], added)
        return old["start"], old["size"]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)


def slices(sizes: list[int], most: int = 1 << 20) -> list[slice]:
    """Cut rows of these sizes into runs of about ``most`` each, to bound memory."""
    cuts, total = [0], 0
    for i, n in enumerate(sizes):
        if total and total + n > most:
            cuts.append(i)
            total = 0
        total += n
    return [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(sizes)], strict=True) if b > a]
