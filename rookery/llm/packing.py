"""Packing texts into training sequences next to lexically similar ones.

Each task works on shards: runs of texts of bounded size. A shard has its own
BM25 inverted index. A seed text asks it for unused neighbours, which fill the
seed's sequence; what does not fit begins the next one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.texts import HashIndex, keep_columns, place_words, read_table, runs, slices

#: Tokens of a sequence.
LENGTH = 2048
#: Id that ends every text.
END_ID = 1
#: Bytes of text in a shard.
SHARD_BYTES = 8 << 20
#: Bytes encoded at once.
CACHED_BYTES = 4 << 20
#: Terms in a larger share of a shard's texts have a score for every text instead of a list.
COMMON = 0.25
#: BM25's saturation of repeated terms and correction for length.
K1, B = 1.2, 0.75


def byte_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a byte-level vocabulary file as bytes, with their ids.

    Such files write visible Latin-1 bytes as themselves and the others, in
    order, as the letters from U+0100.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    letters = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
    special = {t["content"] for t in vocabulary["added_tokens"]}
    return {bytes(map(letters.__getitem__, token)): i
            for token, i in vocabulary["model"]["vocab"].items() if token not in special}


class Tokenizer:
    """Token ids of texts, with a cache of the ids of the parts between spaces.

    The vocabulary's pattern always cuts before a space that a visible
    character follows, so these parts are encoded once each. A text's first
    part, which no space precedes, has an entry of its own.
    """

    _UNSAFE = re.compile(r"^ | (?:\s|$)")
    _PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    _LETTERS = np.arange(256) != 0x20
    _FIRST = np.uint64(0x5851F42D4C957F2D)

    def __init__(self, path: str, most_cached: int = 500_000):
        import tiktoken

        ranks = byte_ranks(path)
        self.loaded = tiktoken.Encoding("words", pat_str=self._PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.after_space = np.zeros(max(ranks.values()) + 1, bool)
        self.after_space[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.most_cached = most_cached
        self._clear()

    def _clear(self) -> None:
        # The first entry is the end of a text.
        self.keys, self.ids = np.zeros(1, np.uint64), np.array([END_ID], "<u4")
        self.begins, self.index = np.array([0, 1]), HashIndex(np.zeros(1, np.uint64))

    def _add(self, keys: np.ndarray, ids: list[np.ndarray], sizes: np.ndarray) -> None:
        self.keys = np.concatenate([self.keys, keys])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, *ids])

    def _learn(self, keys: np.ndarray, parts: list[bytes], together: int = 1_000) -> None:
        """Caches the ids of parts that follow a space, encoding many at a time."""
        ids, sizes = [], []
        for at in range(0, len(parts), together):
            found = np.array(self.loaded.encode_ordinary(" " + b" ".join(parts[at:at + together]).decode()), "<u4")
            ids.append(found)
            sizes.append(np.diff(np.append(np.flatnonzero(self.after_space[found]), len(found))))
        if ids:
            self._add(keys, ids, np.concatenate(sizes))

    def _encode(self, keys: np.ndarray, texts: list[str]) -> None:
        ids = [np.array(self.loaded.encode_ordinary(t), "<u4") for t in texts]
        if ids:
            self._add(keys, ids, np.array([len(x) for x in ids]))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Each text's ids, followed by ``END_ID``."""
        if len(self.keys) > self.most_cached:
            self._clear()
        texts = [t.decode("utf-8", "replace") for t in texts]
        odd = [k for k, t in enumerate(texts) if self._UNSAFE.search(t)]
        parts = [t.encode() for t in texts]
        for k in odd:
            parts[k] = b""
        whole = b" ".join(parts)
        starts, ends, keys = place_words(whole, self._LETTERS)
        first = np.searchsorted(starts, np.cumsum([0] + [len(p) + 1 for p in parts]))
        opening = np.zeros(len(keys), bool)
        opening[first[:-1][np.diff(first) > 0]] = True
        keys[opening] ^= self._FIRST
        lost = np.flatnonzero(self.index.find(keys) < 0)
        new, at = np.unique(keys[lost], return_index=True)
        at = lost[at]
        for head in (False, True):
            mine = opening[at] == head
            some = [whole[a:b] for a, b in zip(starts[at[mine]].tolist(), ends[at[mine]].tolist())]
            if head:
                self._encode(new[mine], [p.decode() for p in some])
            else:
                self._learn(new[mine], some)
        if len(new):
            self.index = HashIndex(self.keys)
        entries = self.index.find(keys).astype(np.int64)
        # Texts with unusual spacing are encoded as a whole, under keys that nothing looks up.
        known = len(self.keys)
        self._encode(np.zeros(len(odd), np.uint64), [texts[k] for k in odd])
        entries = np.insert(entries, first[odd], known + np.arange(len(odd)))
        first += np.searchsorted(odd, np.arange(len(first)))
        entries = np.insert(entries, first[1:], 0)
        sizes = np.diff(self.begins)[entries]
        each = np.cumsum(sizes)
        ids = self.ids[np.arange(each[-1]) - np.repeat(each - sizes - self.begins[entries], sizes)]
        if odd:
            self.keys, self.begins = self.keys[:known], self.begins[:known + 1]
            self.ids = self.ids[:self.begins[-1]]
        return np.split(ids, each[np.flatnonzero(entries == 0)[:-1]])


class Index:
    """BM25 inverted index over all of a shard's token ids but ``END_ID``."""

    def __init__(self, texts: list[np.ndarray]):
        self.count = len(texts)
        sizes = np.array([len(t) for t in texts])
        terms = np.concatenate(texts).astype(np.int64)
        real = terms != END_ID
        terms *= len(texts)
        terms += np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        pairs, times = np.unique(terms[real], return_counts=True)
        del terms, real
        term, self.texts = (pairs // len(texts)).astype(np.int32), (pairs % len(texts)).astype(np.int32)
        del pairs
        _, self.first, self.found_in = np.unique(term, return_index=True, return_counts=True)
        idf = np.log(1 + (len(texts) - self.found_in + 0.5) / (self.found_in + 0.5))
        length = K1 * (1 - B + B * sizes / max(1.0, sizes.mean()))
        self.scores = np.repeat(idf, self.found_in) * times * (K1 + 1) / (times + length[self.texts])
        del term, times
        place = np.repeat(np.arange(len(self.found_in), dtype=np.int32), self.found_in)
        common = self.found_in > COMMON * len(texts)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((int(common.sum()), len(texts)))
        mine = common[place]
        self.rows[self.row[place[mine]], self.texts[mine]] = self.scores[mine]
        # A text's own terms.
        self.own = place[np.argsort(self.texts, kind="stable")]
        self.own_first = np.append(0, np.cumsum(np.bincount(self.texts, minlength=len(texts))))

    def score(self, text: int) -> np.ndarray:
        """Every text's BM25 score for all terms of the seed."""
        own = self.own[self.own_first[text]:self.own_first[text + 1]]
        row = self.row[own]
        listed = own[row < 0]
        sizes = self.found_in[listed]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.first[listed] - ends + sizes, sizes)
        total = np.bincount(self.texts[at], self.scores[at], self.count).astype(np.float64)
        for k in row[row >= 0].tolist():
            total += self.rows[k]
        return total

    def neighbours(self, text: int, free: np.ndarray, most: int) -> list[int]:
        """The best ``most`` of the free texts that share a term with the seed, the best first."""
        score = self.score(text)
        found = np.flatnonzero(free & (score > 0))
        if len(found) > most:
            score_of = score[found]
            least = np.partition(score_of, len(found) - most)[len(found) - most]
            above = found[score_of > least]
            found = np.concatenate([above, found[score_of == least][:most - len(above)]])
        return found[np.argsort(-score[found], kind="stable")].tolist()


def pack_shard(texts: list[np.ndarray], length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Pieces as (text, start, tokens, sequence, offset). Only the last sequence may stay short."""
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    start, left = [], []
    for k, t in enumerate(texts):
        for at in range(0, len(t) - length + 1, length):
            pieces.append((k, at, length, sequence, 0))
            sequence += 1
        start.append(len(t) - len(t) % length)
        left.append(len(t) % length)
    index = Index([t[s:] for t, s in zip(texts, start)])
    free = np.array(left) > 0
    used = 0

    def place(k: int) -> None:
        """Puts as much of a text as fits into the open sequence."""
        nonlocal used, sequence
        taken = min(left[k], length - used)
        if taken:
            pieces.append((k, start[k], taken, sequence, used))
            start[k] += taken
            left[k] -= taken
            free[k] = left[k] > 0
            used += taken
        if used == length:
            sequence, used = sequence + 1, 0

    for seed in range(len(texts)):
        while left[seed]:
            place(seed)
        # Each neighbour takes one place at least.
        for k in index.neighbours(seed, free, length - used) if used else ():
            place(k)
            if not used:
                break
    return pieces


def pack_texts(docs: DataFrame, tokenizer: str, text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row for each piece of a text, with its place in a sequence.

    ``tokenizer`` is the path of a vocabulary file on every machine. A text's
    ids are followed by ``END_ID``; a missing text has only that. Added to the
    row's columns are ``start`` (ids of the text before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's place in it) and
    ``token_ids`` (little-endian unsigned 32-bit numbers). Every id lies in one
    piece. A sequence holds ``length`` ids, but for the last one of a shard.
    Existing columns of these names are replaced.
    """
    added = ("start", "length", "doc_tokens", "sequence_id", "offset", "token_ids")
    rows = docs.select(F.struct(*keep_columns(docs, *added)).alias("row"), F.encode(text, "utf-8").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Tokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        for part, raw in slices(batches, "text", SHARD_BYTES):
            ids = [x for a, b in runs(raw, CACHED_BYTES) for x in encoder.encode(raw[a:b])]
            pieces = pack_shard(ids, length)
            of, start, size, where, offset = np.array(pieces, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(pa.array(of)), pa.array(start), pa.array(size),
                 pa.array(np.array([len(x) for x in ids])[of]), pa.array(where + sequence), pa.array(offset),
                 pa.array([ids[k][a:a + n].tobytes() for k, a, n, _, _ in pieces], pa.binary())],
                ["row", *added])
            sequence += int(where.max()) + 1

    schema = (f"row {rows.schema['row'].dataType.simpleString()}, start long, length long, doc_tokens long, "
              "sequence_id long, offset long, token_ids binary")
    return rows.mapInArrow(pack, schema).select("row.*", *added)


def packing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies among sequences of 2048 tokens."""
    pieces = pack_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
