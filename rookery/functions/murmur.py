"""MurmurHash3 (x86, 32-bit) of UTF-8 token bytes, vectorized with NumPy.

Spark's built-in ``hash`` is Murmur3 with seed 42 and a non-standard tail, so
the buckets of the comment jobs (seed 0, standard tail) need their own
helper. Tokens of one Arrow batch are hashed together: unique tokens are
sorted by byte length and hashed in blocks, one 4-byte word column at a time.
"""

from __future__ import annotations

import numpy as np

C1 = 0xCC9E2D51
C2 = 0x1B873593
MASK = 0xFFFFFFFF
# Number of hash buckets of the comment jobs.
NUM_BUCKETS = 262_144
_CHUNK = 8192


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return ((x << np.uint64(r)) | (x >> np.uint64(32 - r))) & np.uint64(MASK)


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = (k * np.uint64(C1)) & np.uint64(MASK)
    k = _rotl(k, 15)
    return (k * np.uint64(C2)) & np.uint64(MASK)


def murmur3_32(tokens, seed: int = 0) -> np.ndarray:
    """Unsigned 32-bit Murmur3 of each string's UTF-8 bytes, as ``uint32``."""
    data = [t.encode("utf-8") for t in tokens]
    n = len(data)
    out = np.empty(n, dtype=np.uint32)
    if n == 0:
        return out
    lens = np.fromiter((len(b) for b in data), dtype=np.int64, count=n)
    order = np.argsort(lens, kind="stable")
    m = np.uint64(MASK)
    for start in range(0, n, _CHUNK):
        idx = order[start:start + _CHUNK]
        ln = lens[idx]
        width = max(4, int((ln.max() + 3) // 4 * 4))
        flat = np.frombuffer(b"".join(data[i] for i in idx), dtype=np.uint8)
        buf = np.zeros((len(idx), width), dtype=np.uint8)
        if flat.size:
            rows = np.repeat(np.arange(len(idx)), ln)
            cols = np.arange(flat.size) - np.repeat(np.cumsum(ln) - ln, ln)
            buf[rows, cols] = flat
        words = buf.view("<u4").astype(np.uint64)
        nblocks = ln // 4
        h = np.full(len(idx), seed, dtype=np.uint64)
        for b in range(int(nblocks.max()) if len(idx) else 0):
            hn = h ^ _mix_k(words[:, b])
            hn = _rotl(hn, 13)
            hn = (hn * np.uint64(5) + np.uint64(0xE6546B64)) & m
            h = np.where(nblocks > b, hn, h)
        rem = ln & 3
        tail = words[np.arange(len(idx)), np.minimum(nblocks, width // 4 - 1)]
        h = np.where(rem > 0, h ^ _mix_k(tail), h)
        h ^= ln.astype(np.uint64)
        h ^= h >> np.uint64(16)
        h = (h * np.uint64(0x85EBCA6B)) & m
        h ^= h >> np.uint64(13)
        h = (h * np.uint64(0xC2B2AE35)) & m
        h ^= h >> np.uint64(16)
        out[idx] = h.astype(np.uint32)
    return out


def buckets(tokens, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Bucket of each token: unsigned Murmur3 (seed 0) modulo ``num_buckets``."""
    return (murmur3_32(tokens) % np.uint32(num_buckets)).astype(np.int32)
