"""Vectorised 64-bit hashes of words and word runs, for use inside tasks.

A batch of texts becomes one byte buffer with word offsets; all hashes are then
numpy expressions over whole buffers, with no Python loop over words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 20


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, *more_ends: np.ndarray) -> list[np.ndarray]:
    """Hash ``buf[starts[i]:ends[i]]`` for every i, and the same starts with each of ``more_ends``.

    Spans must be in ascending order and ``ends`` must be the largest end of each.
    The buffer is taken in chunks, so memory stays a few times the chunk.
    """
    all_ends = (ends, *more_ends)
    out = [np.empty(len(starts), np.uint64) for _ in all_ends]
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _CHUNK, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        up, down = _powers(1 << max(20, (hi - lo + 1).bit_length()))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((buf[lo:hi] + np.uint64(1)) * up[: hi - lo], out=sums[1:])
        at = starts[i:j] - lo
        for k, e in enumerate(all_ends):
            out[k][i:j] = mix((sums[e[i:j] - lo] - sums[at]) * down[at])
        i = j
    return out


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` word hashes; entry i covers words i to i+k-1."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factors = mix(np.arange(1, k + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total += words[j : j + n] * factors[j]
    return mix(total)


def sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[: len(x) - step], x[step:]) if len(x) > step else x[:0]
        done += step
    return x
