"""Toxic texts by a factorization machine over hashed terms.

Besides a weight for each term, every term has a short vector; the products of
two terms' vectors score their meeting in one text. So a pair such as an insult
and the group it is aimed at counts for more than both terms on their own.
Terms are words and the beginnings of words, which inflected forms share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.texts import ALPHANUMERIC, Shared, hash_words, in_fold, read_table, slices

#: Hashed terms. A power of two.
BUCKETS = 1 << 20
#: Bytes of a word's beginnings that are terms, besides the whole word.
BEGINNINGS = (4, 5, 6)
#: Labelled texts that a model is fitted on at most; the choice is by hash of the key.
TRAIN_ROWS = 20_000


@dataclass
class FactorizationMachine:
    """Parameters of the words that have any; the others count for nothing."""

    bias: float
    slot: np.ndarray      # of each bucket: its row in the two below, or -1
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: np.ndarray, buckets: np.ndarray, count: int) -> np.ndarray:
        """Probabilities for ``count`` texts, given (text, bucket) pairs in any order."""
        rows = self.slot[buckets]
        known = rows >= 0
        pairs = np.unique(texts[known] * np.int64(BUCKETS) + rows[known])
        text, row = pairs // BUCKETS, pairs % BUCKETS
        linear = np.bincount(text, self.weights[row], count)
        cross = np.zeros(count)
        for f in range(self.vectors.shape[1]):
            v = self.vectors[row, f]
            cross += np.bincount(text, v, count) ** 2 - np.bincount(text, v * v, count)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + cross / 2, -30, 30)))


def hashed_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) for every term of every text."""
    lowered = [t.lower() for t in texts]
    words, first = hash_words(lowered, ALPHANUMERIC)
    terms = [words] + [hash_words(lowered, ALPHANUMERIC, most)[0] for most in BEGINNINGS]
    of = np.repeat(np.arange(len(texts)), np.diff(first))
    return np.tile(of, len(terms)), (np.concatenate(terms) % np.uint64(BUCKETS)).astype(np.int64)


def telling_terms(features: list[np.ndarray], labels: np.ndarray, least: float = 20.0) -> np.ndarray:
    """Buckets whose share of toxic texts is no chance: chi-square of ``least`` or more."""
    every = np.concatenate([*features, np.zeros(0, np.int64)])
    label = np.repeat(labels, [len(f) for f in features])
    seen = np.bincount(every, minlength=BUCKETS)
    toxic = np.bincount(every, label, BUCKETS)
    share = labels.mean() if len(labels) else 0.0
    spread = seen * share * (1 - share) * (1 - seen / max(1, len(labels)))
    return np.flatnonzero((seen >= 3) & ((toxic - seen * share) ** 2 >= least * np.maximum(spread, 1e-9)))


def fit(features: list[np.ndarray], labels: np.ndarray, factors: int = 4, rounds: int = 30,
        rate: float = 0.02, decay: float = 1e-4, seed: int = 5) -> FactorizationMachine:
    """Learns from each text's distinct buckets by Adam on the logistic loss.

    Only telling terms get parameters.
    """
    rng = np.random.default_rng(seed)
    used = telling_terms(features, labels)
    slot = np.full(BUCKETS, -1, np.int64)
    slot[used] = np.arange(len(used))
    rows = [slot[f][slot[f] >= 0] for f in features]
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-4, 1 - 1e-4)
    theta = [np.array([np.log(share / (1 - share))]), np.zeros(len(used)),
             rng.normal(0, 0.01, (len(used), factors))]
    first = [np.zeros_like(t) for t in theta]
    second = [np.zeros_like(t) for t in theta]
    step = 0
    for _ in range(rounds if len(used) else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 256):
            batch = order[at:at + 256]
            text = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            row = np.concatenate([rows[i] for i in batch])
            bias, w, v = theta
            sums = np.stack([np.bincount(text, v[row, f], len(batch)) for f in range(factors)], 1)
            squares = np.bincount(text, (v[row] ** 2).sum(1), len(batch))
            z = bias[0] + np.bincount(text, w[row], len(batch)) + ((sums**2).sum(1) - squares) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]) / len(batch)
            each = error[text]
            pull = each[:, None] * (sums[text] - v[row])
            slopes = [np.array([error.sum()]), np.bincount(row, each, len(used)) + decay * w,
                      np.stack([np.bincount(row, pull[:, f], len(used)) for f in range(factors)], 1)
                      + decay * v]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope**2 - second[k])
                theta[k] = theta[k] - rate * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.999**step)) + 1e-6)
    return FactorizationMachine(float(theta[0][0]), slot, theta[1], theta[2])


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
          label: str = "toxic", most_rows: int = TRAIN_ROWS) -> FactorizationMachine:
    """Fits a model on labelled texts outside the held-out fold.

    At most ``most_rows`` labels are used, those whose keys have the smallest
    hashes. Rows without a label or key are left out; if a key has several
    labels, the largest counts. Spark hashes the terms, and only the distinct
    buckets of these texts reach the driver.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull() & ~in_fold(F.col(key), 5))
              .groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(most_rows))
    rows = (docs.select(F.col(key).alias("key"), F.encode(text, "utf-8").alias("text"))
            .join(F.broadcast(chosen), "key").select("text", F.col("label").cast("int").alias("label")))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            of, buckets = hashed_terms(texts)
            pairs = np.unique(of * np.int64(BUCKETS) + buckets)
            ends = np.searchsorted(pairs, np.arange(1, len(texts)) * np.int64(BUCKETS))
            found = [x.astype(np.int32).tobytes() for x in np.split(pairs % BUCKETS, ends)]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(found, pa.binary())],
                                             ["label", "words"])

    got = rows.mapInArrow(words, "label int, words binary").toPandas()
    # Rows arrive in no fixed order; sorting makes the fit repeatable.
    got = got.sort_values(["words", "label"])
    return fit([np.frombuffer(w, np.int32).astype(np.int64) for w in got["words"]],
               got["label"].to_numpy(np.float64))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> DataFrame:
    """Adds ``toxicity``, the probability that a text is toxic, to every row.

    A missing or empty text gets the share of toxic texts that the model
    assumes. An existing column of that name is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "toxicity"]
    shared = Shared(docs.sparkSession.sparkContext, model)
    rows = docs.select(F.struct(*[f"`{c}`" for c in columns]).alias("row"))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            values, at = np.zeros(len(part)), 0
            raw = [t or b"" for t in part]
            while at < len(raw):
                end, size = at, 0
                while end < len(raw) and (end == at or size + len(raw[end]) < 4 << 20):
                    size += len(raw[end])
                    end += 1
                of, buckets = hashed_terms(raw[at:end])
                values[at:end] = shared.value.scores(of, buckets, end - at)
                at = end
            yield pd.Series(values)

    return rows.select("row.*", score(F.encode(F.col(f"row.`{text}`"), "utf-8")).alias("toxicity"))


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being toxic, and the decision at one half."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, sf_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", in_fold(F.col("doc_id"), 5).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
