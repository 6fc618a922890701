"""Benchmark passages in training texts, found through an FM-index of each shard.

A shard is a run of texts within one task. Its words are suffix-sorted and
stored as a Burrows-Wheeler transform in a wavelet matrix. Every window of
benchmark words is searched backwards through the matrix' ranks, occurrences
are located from sampled suffix positions, and overlapping ones are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.texts import Shared, keep_columns, plain_words, read_table, runs

#: Words of a window; a shorter benchmark item is one window.
WINDOW = 13
#: Benchmark words that are searched for at once. More are searched in further blocks.
BLOCK_WORDS = 500_000
#: Every so many text positions, the suffix array keeps one.
SAMPLING = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank, step = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = fresh
        step *= 2
        if fresh[-1] == len(rank) - 1 or step >= len(rank):
            return order


class FmIndex:
    """Counts and places of word sequences in one sequence of symbols (0 ends a text)."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        # The transform needs an end that is unique and sorts first.
        symbols, kinds = np.append(symbols + 1, 0), kinds + 1
        suffixes = suffix_array(symbols)
        last = symbols[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=kinds))])
        self.levels = []
        for bit in range(max(1, (kinds - 1).bit_length()) - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append((bit, len(ones) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        #: Where each symbol begins on the last level.
        self.first = self._descend(np.arange(kinds), np.zeros(kinds, np.int64))
        sampled = suffixes % SAMPLING == 0
        self.sampled = sampled
        self.samples = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = suffixes[sampled]

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, ones in self.levels:
            up = ones[at]
            at = np.where((symbol >> bit) & 1, zeros + up, at - up)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transform."""
        return self._descend(symbol, at) - self.first[symbol]

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges that begin with each window (its words stand at the row's end)."""
        low = np.zeros(len(windows), np.int64)
        high = np.full(len(windows), len(self.sampled), np.int64)
        for k in range(windows.shape[1]):
            live = np.flatnonzero((k < lengths) & (low < high))
            symbol = windows[live, windows.shape[1] - 1 - k] + 1
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the nearest sampled one."""
        at, steps, found = at.copy(), np.zeros(len(at), np.int64), np.full(len(at), -1, np.int64)
        open_ = np.arange(len(at))
        while len(open_):
            done = self.sampled[at[open_]]
            ready = open_[done]
            found[ready] = self.positions[self.samples[at[ready]]] + steps[ready]
            open_ = open_[~done]
            place, symbol = at[open_], np.zeros(len(open_), np.int64)
            for bit, zeros, ones in self.levels:
                one = ones[place + 1] - ones[place]
                symbol |= one << bit
                place = np.where(one, zeros + ones[place], place - ones[place])
            at[open_] = self.before[symbol] + place - self.first[symbol]
            steps[open_] += 1
        return found


@dataclass
class Passages:
    """A block of benchmark items: their distinct windows, and the items of each."""

    vocabulary: dict[bytes, int]  # from 1
    windows: np.ndarray           # words at the end of each row
    lengths: np.ndarray
    items: list[list[str]]


def passages(items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> Passages:
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for name, words in items:
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
        for k in range(max(1, len(ids) - window + 1)):
            found.setdefault(tuple(ids[k:k + window]), set()).add(name)
    table = np.zeros((len(found), window), np.int64)
    for row, ids in zip(table, found):
        row[window - len(ids):] = ids
    return Passages(vocabulary, table, np.array([len(x) for x in found], np.int64),
                    [sorted(x) for x in found.values()])


def benchmark_blocks(benchmark: DataFrame, text: str, key: str, window: int) -> Iterator[Passages]:
    """The items in blocks of bounded size; items without words fall away."""
    rows = benchmark.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"),
                            F.encode(text, "utf-8").alias("text")).filter("text is not null")
    block, size = [], 0
    for row in rows.toLocalIterator():
        words = plain_words(bytes(row["text"]))
        if not words:
            continue
        if block and size + len(words) > BLOCK_WORDS:
            yield passages(block, window)
            block, size = [], 0
        block.append((row["key"], words))
        size += len(words)
    if block:
        yield passages(block, window)


def find_windows(texts: list[list[bytes]], block: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences as text, first word, number of words, and window."""
    get = block.vocabulary.get
    ids = np.concatenate([np.fromiter(map(get, [*words, b""], repeat(0)), np.int64, len(words) + 1)
                          for words in texts])
    # A word outside the benchmark ends every occurrence, so runs of benchmark
    # words that are shorter than the shortest window need no index.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= block.lengths.min()
    starts, ends = starts[long], ends[long]
    none = np.zeros(0, np.int64)
    if not len(starts):
        return none, none, none, none
    sizes = ends - starts + 1  # with the 0 after each run
    begins = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) - np.repeat(begins - starts, sizes)
    index = FmIndex(ids[places], len(block.vocabulary) + 1)
    low, high = index.search(block.windows, block.lengths)
    counts = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)
    at = places[index.locate(rows)]
    firsts = np.cumsum([0] + [len(words) + 1 for words in texts])
    text = np.searchsorted(firsts, at, "right") - 1
    return text, at - firsts[text], block.lengths[window], window


def merge_spans(starts: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """Joins spans that overlap or touch."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(set(zip(starts.tolist(), (starts + lengths).tolist()))):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def search_texts(texts: list[bytes], blocks: Iterator[Passages]) -> pd.DataFrame:
    words = [plain_words(t) for t in texts]
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    for block in blocks if words else ():
        text, start, length, window = find_windows(words, block)
        order = np.argsort(text, kind="stable")
        cuts = np.flatnonzero(np.diff(text[order])) + 1
        for mine in np.split(order, cuts) if len(order) else ():
            k = text[mine[0]]
            spans[k] += merge_spans(start[mine], length[mine])
            for w in np.unique(window[mine]):
                items[k].update(block.items[w])
    merged = [merge_spans(*np.array([(a, b - a) for a, b in s], np.int64).reshape(-1, 2).T) for s in spans]
    return pd.DataFrame({
        "n_words": [len(w) for w in words],
        "spans": [[{"start": a, "end": b} for a, b in s] for s in merged],
        "items": [sorted(s) for s in items]})


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        item_text: str = "text", item_key: str = "item_id",
                        window: int = WINDOW) -> DataFrame:
    """Adds to every row the passages it shares with the benchmark.

    Words are lower-cased runs of letters and digits. ``n_words`` counts them,
    ``spans`` are merged ranges (first word, word after the last) covered by
    windows of benchmark items, and ``items`` their sorted keys as text. A
    missing or empty text has no words and no spans, an empty benchmark no
    windows; items with equal keys count once. Existing columns of these names
    are replaced. No row leaves its task.
    """
    context = docs.sparkSession.sparkContext
    shared = [Shared(context, block) for block in benchmark_blocks(benchmark, item_text, item_key, window)]

    def blocks() -> Iterator[Passages]:
        for block in shared:
            yield block.value

    @F.pandas_udf("n_words long, spans array<struct<start:long,end:long>>, items array<string>")
    def search(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t or b"" for t in part]
            yield pd.concat([search_texts(texts[a:b], blocks()) for a, b in runs(texts)] or
                            [search_texts([], blocks())], ignore_index=True)

    columns = keep_columns(docs, "n_words", "spans", "items")
    return (docs.select(*columns, search(F.encode(text, "utf-8")).alias("found"))
            .select(*columns, "found.*"))


def hit_words() -> Column:
    """Words inside the spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated() -> Column:
    """A twentieth of the words or more lies inside benchmark passages."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    found = find_benchmark_text(docs.select(F.struct(*keep_columns(docs)).alias("row"), "text"), benchmark)
    return found.filter(~is_contaminated()).select("row.*")


def benchmark_overlap_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    found = find_benchmark_text(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
