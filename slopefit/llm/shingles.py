"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


class ShingleHasher:
    """Hashes every run of ``words`` words of a text in a few passes over its bytes.

    Words are separated by ASCII white space and A-Z are lower-cased. With ``P`` the running sum of
    ``byte_code * base^position``, a shingle from ``s`` to ``e`` has the hash
    ``(P[e] - P[s]) * base^-s``, the same wherever it stands.
    """

    def __init__(self, words: int = 5):
        self.words = words
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n <= len(self._powers):
            return
        n = 1 << int(n).bit_length()
        for name, factor in (("_powers", _BASE), ("_inverses", _INVERSE)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def hashes(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct shingle hashes; a text of fewer words is one shingle, one without words has none."""
        clean = b" ".join((text or b"").lower().split())
        if not clean:
            return np.zeros(0, np.uint64)
        codes = np.frombuffer(clean, np.uint8)
        self._grow(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTES[codes] * self._powers[: len(codes)], out=sums[1:])
        gaps = np.flatnonzero(codes == 32)
        starts = np.concatenate([[0], gaps + 1])
        ends = np.concatenate([gaps, [len(codes)]])
        if len(starts) > self.words:
            starts, ends = starts[: len(starts) - self.words + 1], ends[self.words - 1 :]
        else:
            starts, ends = starts[:1], ends[-1:]
        found = (sums[ends] - sums[starts]) * self._inverses[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        return np.unique(found)
