"""Passages that occur more than once, removed from all texts.

Every window of consecutive words has a minimiser: the smallest of the short
word runs in it, under an order that puts frequent runs last. Neighbouring
windows mostly share theirs and travel as one packed string to the minimiser's
bucket. There, sorting the windows counts them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.frequency import bitmap, counted, within
from rookery.llm.texts import (
    first_words, hash_words, keep_columns, mix, place_words, read_table, slices, window_hashes)

#: Words of a window, and of the runs among which its minimiser is chosen.
WINDOW, RUN = 35, 8
#: Occurrences from which a run counts as frequent.
FREQUENT = 64


@dataclass
class Packed:
    """Neighbouring windows with one minimiser, for many texts at once."""

    text: np.ndarray       # index of the text
    word: np.ndarray       # first word in it
    minimiser: np.ndarray
    start: np.ndarray      # first byte in the joined texts
    end: np.ndarray


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of each run of ``size``."""
    width, least = 1, values
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = size - width
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def pack_windows(texts: list[bytes], frequent: np.ndarray, window: int) -> Packed:
    return _pack(texts, frequent, window)[0]


def minimisers(texts: list[bytes], frequent: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of each packed string, as often as it stands in it.

    In text that repeats itself, one string can hold a window twice.
    """
    packed, order, first, size = _pack(texts, frequent, window)
    if not len(first):
        return np.zeros(0, np.uint64)
    own = packed.minimiser.view(np.uint64)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
    each = np.repeat(own, size)
    return each[order[at] == each]


def _pack(texts: list[bytes], frequent: np.ndarray, window: int) -> tuple[Packed, np.ndarray, np.ndarray, np.ndarray]:
    """The packed strings; all runs' order; and each string's first run and number of runs."""
    starts, ends, words = place_words(b"\n".join(texts))
    first = first_words(texts, starts)
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return Packed(none, none, none, none, none), none, none, none
    grams = window_hashes(words, RUN)
    order = (grams >> np.uint64(1)) | (within(frequent, grams).astype(np.uint64) << np.uint64(63))
    least = sliding_min(order, window - RUN + 1)
    of = np.repeat(np.arange(len(texts)), np.diff(first))
    text = of[:len(least)]
    real = text == of[window - 1:]
    begins = np.ones(len(least), bool)
    begins[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (real[1:] != real[:-1])
    at = np.flatnonzero(begins)
    last = np.append(at[1:], len(least)) - 1
    at, last = at[real[at]], last[real[at]]
    packed = Packed(text[at], at - first[text[at]], least[at].view(np.int64), starts[at], ends[last + window - 1])
    return packed, order, at, last - at + window - RUN + 1


def repeated_spans(strings: list[bytes], copies: np.ndarray, window: int) -> list[list[dict[str, int]]]:
    """For each packed string, the words covered by windows that occur again in any of them."""
    words, first = hash_words(strings)
    found = window_hashes(words, window)
    of = np.repeat(np.arange(len(strings)), np.diff(first))
    real = np.flatnonzero(of[:len(found)] == of[window - 1:]) if len(found) else np.zeros(0, np.int64)
    _, kind = np.unique(found[real], return_inverse=True)
    total = np.bincount(kind, copies[of[real]])
    at = real[total[kind] > 1]
    spans: list[list[dict[str, int]]] = [[] for _ in strings]
    if len(at):
        cut = np.flatnonzero((np.diff(at) > window) | (np.diff(of[at]) > 0))
        begin, end = at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)]
        for k, a, b in zip(of[begin].tolist(), begin.tolist(), end.tolist()):
            spans[k].append({"start": a - int(first[k]), "end": b - int(first[k]) + window})
    return spans


def find_repeats(texts: DataFrame, window: int) -> DataFrame:
    """(key, spans) for texts with repeated windows; ``texts`` has ``key`` and binary ``text``.

    Rows with equal keys must hold equal texts.
    """
    context = texts.sparkSession.sparkContext
    plain = texts.select("text")
    frequent = context.broadcast(bitmap(
        counted(plain, lambda part: window_hashes(hash_words(part)[0], RUN), 3).filter(F.col("n") >= FREQUENT)))
    # A window whose minimiser occurs once in the corpus cannot occur twice.
    again = context.broadcast(bitmap(
        counted(plain, lambda part: minimisers(part, frequent.value, window))
        .filter(F.col("n") > 1)))

    def packed(with_string: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, raw in slices(batches, "text"):
                found = pack_windows(raw, frequent.value, window)
                mine = np.flatnonzero(within(again.value, found.minimiser.view(np.uint64)))
                whole = b"\n".join(raw)
                # White space inside a string plays no part in what it holds.
                strings = [b" ".join(whole[a:b].split()) for a, b in
                           zip(found.start[mine].tolist(), found.end[mine].tolist())]
                columns = [pa.array(found.minimiser[mine])]
                if with_string:
                    columns += [pa.array(strings, pa.binary())]
                else:
                    names = hash_strings(strings)
                    columns += [pa.array(names), part.column("key").take(pa.array(found.text[mine])),
                                pa.array(found.word[mine])]
                yield pa.RecordBatch.from_arrays(
                    columns, ["minimiser", "string"] if with_string else ["minimiser", "name", "key", "word"])
        return pack

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_buckets(batches, "minimiser"):
            strings = group.column("string").to_pylist()
            spans = repeated_spans(strings, group.column("n").to_numpy(), window)
            mine = [k for k, s in enumerate(spans) if s]
            yield pa.RecordBatch.from_arrays(
                [group.column("minimiser").take(pa.array(mine, pa.int64())).combine_chunks(),
                 pa.array(hash_strings([strings[k] for k in mine])),
                 pa.array([spans[k] for k in mine], SPANS)], ["minimiser", "name", "spans"])

    # Equal strings of many copies meet as one row with their number.
    strings = (texts.select("text").mapInArrow(packed(True), "minimiser long, string binary")
               .groupBy("minimiser", "string").agg(F.count("*").alias("n")))
    repeats = (strings.repartition("minimiser").sortWithinPartitions("minimiser")
               .mapInArrow(count, "minimiser long, name long, spans array<struct<start:long,end:long>>"))
    key_type = texts.schema["key"].dataType.simpleString()
    return (texts.mapInArrow(packed(False), f"minimiser long, name long, key {key_type}, word long")
            .join(repeats, ["minimiser", "name"])
            .select("key", "word", F.explode("spans").alias("span"))
            .distinct().groupBy("key")
            .agg(F.collect_list(F.struct((F.col("word") + F.col("span.start")).alias("start"),
                                         (F.col("word") + F.col("span.end")).alias("end"))).alias("spans")))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def hash_strings(strings: list[bytes]) -> np.ndarray:
    """A hash of each string's words."""
    words, first = hash_words(strings)
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    odd = 2 * place.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words * odd))])
    return (total[first[1:]] - total[first[:-1]]).view(np.int64)


def whole_buckets(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Joins sorted batches into tables that hold all rows of each of their keys."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if size + cut >= rows and (cut or held[-1].column(key)[-1].as_py() != values[0]):
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held, size = [], 0
            batch = batch.slice(cut)
        held.append(batch)
        size += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Adds ``n_words``, ``n_removed`` and ``kept_text`` to every row.

    Words are runs without ASCII white space. Each word inside a window of
    ``window`` words that also starts anywhere else, in this or another row,
    is removed; all windows are judged on the input. The kept words are joined
    by one space. A missing text has no words; one shorter than a window stays
    whole. Existing columns of these names are replaced.
    """
    columns = keep_columns(docs, "n_words", "n_removed", "kept_text")
    rows = docs.select(F.struct(*columns).alias("row"), F.encode(text, "utf-8").alias("text"),
                       F.struct(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("id"),
                                F.xxhash64(text).alias("hash")).alias("key"))
    # Rows with equal keys and texts lose the same words, so one key serves them all.
    flat = F.concat_ws(":", "key.id", "key.hash").alias("key")
    spans = find_repeats(rows.select(flat, "text"), window)

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def remove(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in parts:
            made = []
            for t, s in zip(texts, found):
                words = (t or b"").split()
                n = len(words)
                if s is not None and len(s):
                    gone = np.zeros(n + 1, np.int64)
                    for span in s:
                        gone[span["start"]] += 1
                        gone[span["end"]] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
                made.append((n, n - len(words), b" ".join(words).decode("utf-8", "replace")))
            yield pd.DataFrame(made, columns=["n_words", "n_removed", "kept_text"])

    return (rows.select("row", "text", flat).join(spans, "key", "left")
            .select("row", remove("text", "spans").alias("found"))
            .select("row.*", "found.*"))


def repeated_passages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur again."""
    kept = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
