"""Hashes of words and word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes that are hashed at a time.
_SEGMENT = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: int) -> np.ndarray:
    out = np.full(_SEGMENT + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of texts: runs of bytes other than space and 0x09 to 0x0D.

    A to Z count as a to z.
    """

    def __init__(self):
        self.up, self.down = _powers(_BASE), _powers(_INVERSE)

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all texts' words in order, and where each text's words begin and end."""
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
        space = _SPACE[data]
        edges = np.flatnonzero(np.diff(np.r_[True, space]))
        starts, ends = edges[::2], edges[1::2]
        hashes = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + _SEGMENT, "right")))
            low, high = int(starts[first]), int(ends[last - 1])
            if high - low > _SEGMENT:
                hashes[first] = self._long(data[low:high])
            else:
                sums = np.r_[np.uint64(0), np.cumsum(_VALUES[data[low:high]] * self.up[: high - low])]
                a, b = starts[first:last] - low, ends[first:last] - low
                hashes[first:last] = (sums[b] - sums[a]) * self.down[a]
            first = last
        bounds = np.cumsum([0, *(len(r) + 1 for r in raw)])
        return mix(hashes), np.searchsorted(starts, bounds)

    def _long(self, word: np.ndarray) -> np.uint64:
        """The hash of a word longer than a segment, piece by piece."""
        total, factor = 0, 1
        for at in range(0, len(word), _SEGMENT):
            piece = word[at : at + _SEGMENT]
            total += int((_VALUES[piece] * self.up[: len(piece)]).sum(dtype=np.uint64)) * factor
            factor = factor * int(self.up[-1]) % (1 << 64)
        return np.uint64(total % (1 << 64))

    def shingles(self, texts: list[str | None], size: int) -> list[np.ndarray]:
        """Each text's distinct runs of ``size`` words, as sorted hashes.

        A text of fewer words has one shingle, all its words; one without words has none.
        """
        words, bounds = self.words(texts)
        joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            joined = mix(joined * np.uint64(3) + words[i : i + len(joined)])
        out = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size or a == b:
                out.append(np.unique(joined[a : max(a, b - size + 1)]))
            else:
                whole = np.full(1, b - a, np.uint64)
                for i in range(a, b):
                    whole = mix(whole * np.uint64(5) + words[i : i + 1])
                out.append(whole)
        return out
