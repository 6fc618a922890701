"""Licence notices in texts by an exact set-similarity join with templates.

A text is cut into overlapping blocks of words. A block matches a template if
it holds a given share of the template's distinct words. Ordering words from
the corpus' rarest to its most frequent makes few blocks candidates: one must
hold a word from the template's short prefix, hold enough template words at
all, and enough of them from the first shared one on.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.texts import keep_columns, plain_words, read_table, runs, slices

#: Words of a block. The next one begins half a block later, so any run of up to
#: half a block lies wholly in one.
BLOCK = 64
#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8

#: Names of licences, which count wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common notices, which also count with some words changed.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with "
    "the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}


@dataclass
class Template:
    words: list[bytes]
    label: str
    exact: bool       # its words must stand in a row
    needed: int       # distinct words that a block must hold
    ordered: list[int]  # distinct words, the corpus' rarest first


def count_words(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each word of a small vocabulary stands in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for _, texts in slices(batches, "text"):
            for t in texts:
                seen.update(filter(vocabulary.__contains__, plain_words(t)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(seen.values(), pa.int64())],
                                         ["word", "n"])

    rows = (docs.select(F.encode(text, "utf-8").alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {bytes(r["word"]): r["n"] for r in rows}


def templates(counts: dict[bytes, int], phrases: dict[str, str], notices: dict[str, str],
              containment: float) -> tuple[dict[bytes, int], list[Template]]:
    """The words' places in the global order, from 1, and the templates under it."""
    texts = [(plain_words(t.encode()), label, exact) for group, exact in ((phrases, True), (notices, False))
             for t, label in group.items()]
    words = sorted({w for t, _, _ in texts for w in t}, key=lambda w: (counts.get(w, 0), w))
    order = {w: k for k, w in enumerate(words, 1)}
    return order, [Template(t, label, exact,
                            len(set(t)) if exact else math.ceil(containment * len(set(t)) - 1e-9),
                            sorted({order[w] for w in t}))
                   for t, label, exact in texts]


def scan(words: list[bytes], order: dict[bytes, int], known: list[Template]) -> dict:
    """The matches of one text."""
    ids = np.fromiter(map(order.get, words, repeat(0)), np.int64, len(words))
    prefixes: dict[int, list[int]] = {}
    for k, t in enumerate(known):
        for word in t.ordered[:len(t.ordered) - t.needed + 1]:
            prefixes.setdefault(word, []).append(k)
    starts: dict[int, str] = {}
    labels, score, half = set(), 0.0, BLOCK // 2
    rare = np.flatnonzero(np.isin(ids, list(prefixes)))
    last = max(0, -(-(len(words) - BLOCK) // half))
    blocks = sorted({min(b, last) for p in rare.tolist() for b in (p // half - 1, p // half) if b >= 0})
    for block in blocks:
        at = block * half
        inside = ids[at:at + BLOCK]
        mine = np.unique(inside[inside > 0]).tolist()
        held = set(mine)
        for k in sorted({k for word in mine if word in prefixes for k in prefixes[word]}):
            t = known[k]
            if len(mine) < t.needed:
                continue
            first = next(i for i, word in enumerate(t.ordered) if word in held)
            if min(len(t.ordered) - first, len(mine) - mine.index(t.ordered[first])) < t.needed:
                continue
            shared = sum(word in held for word in t.ordered)
            if shared < t.needed:
                continue
            if t.exact:
                for p in np.flatnonzero(inside == order[t.words[0]]).tolist():
                    if words[at + p:at + p + len(t.words)] == t.words:
                        starts[at + p] = t.label
                        score = 1.0
            else:
                labels.add(t.label)
                score = max(score, shared / len(t.ordered))
    named = set(starts.values())
    return {"n_words": len(words), "places": sorted(starts), "named": sorted(named),
            "licenses": sorted(named | labels), "license_score": score}


def find_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Adds to every row the licences it names or whose notices it holds.

    Words are lower-cased runs of letters and digits; ``n_words`` counts them.
    ``places`` are the words at which licence names begin, ``named`` their
    distinct labels, ``licenses`` those and the labels of notices found, and
    ``license_score`` the largest share of a template's words found (0 without
    a match). Phrases and notices hold up to half a block of words. A missing
    text has no words. Existing columns of these names are replaced.
    """
    if any(len(plain_words(t.encode())) > BLOCK // 2 for t in [*phrases, *notices]):
        raise ValueError(f"a template holds more than {BLOCK // 2} words")
    vocabulary = {w for t in [*phrases, *notices] for w in plain_words(t.encode())}
    order, known = templates(count_words(docs, vocabulary, text), phrases, notices, containment)

    @F.pandas_udf("n_words long, places array<long>, named array<string>, licenses array<string>, "
                  "license_score double")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([scan(plain_words(t or b""), order, known) for t in part],
                               columns=["n_words", "places", "named", "licenses", "license_score"])

    columns = keep_columns(docs, "n_words", "places", "named", "licenses", "license_score")
    return (docs.select(*columns, find(F.encode(text, "utf-8")).alias("found"))
            .select(*columns, "found.*"))


def license_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's licence names, where they stand, and all licences found."""
    found = find_licenses(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"), F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"))
