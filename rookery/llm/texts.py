"""Words of many texts at once: splitting and 64-bit hashing in numpy.

Texts arrive as UTF-8 bytes. Two alphabets of word bytes are used: everything
but ASCII white space, and letters and digits (ASCII ones and every byte of a
non-ASCII character). Only A-Z are ever lower-cased.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTES = np.arange(256)
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
                | (_BYTES >= 0x80))
#: Lower-cases A-Z and turns every byte outside ``ALPHANUMERIC`` into a space.
PLAIN = bytes(b if ALPHANUMERIC[b] else 0x20 for b in bytes(range(256)).lower())

#: Bytes hashed at once, few enough for a processor's cache; texts are cut between words.
PIECE = 1 << 16
#: A random number for each byte at each of the first places of a word; later places scale them anew.
_PLACES = 64
_CODES = np.random.default_rng(7).integers(1, 2**63, _PLACES * 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits."""
    return text.translate(PLAIN).split()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_piece(data: np.ndarray, letters: np.ndarray,
                most: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte after the last, and hash of each word.

    A word's hash adds up a random number for each byte at its place in the
    word, so words built from the same parts in another order have nothing in common.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters.take(data)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if most:
        ends = np.minimum(ends, starts + most)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.take(_CODES, (place & (_PLACES - 1)) << 8 | data, out=sums[1:], mode="wrap")
    if len(starts) and (ends - starts).max() > _PLACES:
        sums[1:] *= mix((place // _PLACES).astype(np.uint64)) | np.uint64(1)
    np.cumsum(sums, out=sums)
    return starts, ends, mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


def place_words(whole: bytes, letters: np.ndarray = SPACED,
                most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte after the last, and hash of each word."""
    data = np.frombuffer(whole, np.uint8)
    starts, ends, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data):
            gaps = np.flatnonzero(~letters[data[max(at, end - PIECE):end]])
            if len(gaps):
                end = max(at, end - PIECE) + int(gaps[-1]) + 1
                break
            end = min(end + PIECE, len(data))
        first, last, found = _hash_piece(data[at:end], letters, most)
        starts.append(first + at)
        ends.append(last + at)
        hashes.append(found)
        at = end
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def first_words(texts: list[bytes], starts: np.ndarray) -> np.ndarray:
    """Each text's first word among those placed in the texts joined by line feeds."""
    return np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))


def hash_words(texts: list[bytes], letters: np.ndarray = SPACED,
               most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and each text's first word in them.

    ``texts`` must be lower-cased beforehand where case does not count. The
    second array has one more entry than there are texts. With ``most``, only
    a word's first bytes are hashed.
    """
    starts, _, hashes = place_words(b"\n".join(texts), letters, most)
    return hashes, first_words(texts, starts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes, joined from runs of powers of two."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, run, width = np.zeros(count, np.uint64), 0, words, 1
    while done < size:
        if size & width:
            total = total * np.uint64(pow(_BASE, width, 2**64)) + run[done:done + count]
            done += width
        if done < size:
            run = run[:-width] * np.uint64(pow(_BASE, width, 2**64)) + run[width:]
            width *= 2
    return mix(total)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts Arrow batches into runs of rows with about ``most_bytes`` of text.

    Missing texts come as empty ones. A longer single text is a run of its own.
    """
    for batch in batches:
        texts = batch.column(column)
        sizes = np.cumsum([0] + [len(t) if t else 0 for t in map(_as_buffer, texts)])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most_bytes, "right")) - 1)
            part = batch.slice(at, end - at)
            yield part, [t or b"" for t in part.column(column).to_pylist()]
            at = end


def _as_buffer(value: pa.Scalar):
    return value.as_buffer()


def in_fold(key: Column, folds: int) -> Column:
    """True for rows held out of learning: the key's CRC-32 is divisible by ``folds``.

    A missing key counts as the empty string.
    """
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds == 0


class Shared:
    """A broadcast object whose class travels with it.

    A plain broadcast of one fails on executors without this package. Each
    task unpacks it once.
    """

    def __init__(self, context: SparkContext, value: Any):
        self._sent = context.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        return pickle.loads(self._sent.value)

    def unpersist(self) -> None:
        self._sent.unpersist()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def runs(texts: list[bytes], most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``most_bytes`` each; a longer text is one range."""
    at = 0
    while at < len(texts):
        end, size = at + 1, len(texts[at])
        while end < len(texts) and size + len(texts[end]) <= most_bytes:
            size += len(texts[end])
            end += 1
        yield at, end
        at = end


def keep_columns(df: DataFrame, *replaced: str) -> list[str]:
    """Quoted names of the columns of ``df`` that an operator's own columns leave in place."""
    return [f"`{c}`" for c in df.columns if c.lower() not in replaced]


class HashIndex:
    """Places of distinct 64-bit hashes, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0))
        self.mask = (1 << max(4, int(2 * len(keys)).bit_length())) - 1
        self.slots = np.full(self.mask + 1, -1, np.int32)
        left = np.arange(len(keys))
        at = (keys & np.uint64(self.mask)).astype(np.int64)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & self.mask

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the keys, or -1."""
        at = (hashes & np.uint64(self.mask)).astype(np.int64)
        found = self.slots[at]
        left = np.flatnonzero((found >= 0) & (self.keys[found] != hashes))
        at = at[left]
        while len(left):
            at = (at + 1) & self.mask
            found[left] = self.slots[at]
            wrong = (found[left] >= 0) & (self.keys[found[left]] != hashes[left])
            left, at = left[wrong], at[wrong]
        return found
