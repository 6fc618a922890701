"""Language of a text by a bidirectional gated recurrent network over bytes.

The network reads a text in segments of bytes, forwards and backwards, labels
every position, and the positions' log-probabilities are pooled for the text.
It is written in numpy and trained by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.texts import Shared, in_fold, read_table

#: Bytes that the network reads from one start. The state is new for each segment.
SEGMENT = 64
#: Labelled texts that a network is trained on at most; the choice is by hash.
TRAIN_ROWS = 4_000
#: Bytes of each of them; scoring always reads whole texts.
TRAIN_BYTES = 4_096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, under one softmax."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        draw = lambda *shape: (rng.normal(0, 0.3, shape)).astype(np.float32)
        # For each direction: a row for each byte, recurrent weights of both
        # gates, and those of the candidate state.
        self.parts = [x for _ in range(2) for x in
                      (draw(256, 3 * hidden), draw(hidden, 2 * hidden), draw(hidden, hidden))]
        self.parts += [draw(2 * hidden, len(languages)), np.zeros(len(languages), np.float32)]

    def _read(self, data: np.ndarray, side: int, trace: list | None = None) -> np.ndarray:
        """States (time, segment, hidden) of one direction; ``trace`` keeps what training needs."""
        table, gates, candidate = self.parts[3 * side:3 * side + 3]
        h, steps = self.hidden, range(len(data)) if side == 0 else range(len(data) - 1, -1, -1)
        # Separate pieces keep every array below contiguous.
        for_keep, for_reset, for_fresh = (np.ascontiguousarray(table[:, k * h:(k + 1) * h]) for k in range(3))
        to_keep, to_reset = (np.ascontiguousarray(gates[:, k * h:(k + 1) * h]) for k in range(2))
        states = np.empty((*data.shape, h), np.float32)
        state = np.zeros((data.shape[1], h), np.float32)
        for t in steps:
            keep = state @ to_keep
            keep += for_keep.take(data[t], 0)
            _sigmoid(keep)
            reset = state @ to_reset
            reset += for_reset.take(data[t], 0)
            _sigmoid(reset)
            fresh = (reset * state) @ candidate
            fresh += for_fresh.take(data[t], 0)
            np.tanh(fresh, out=fresh)
            if trace is not None:
                trace.append((t, state, keep, reset, fresh))
            state = np.subtract(state, fresh, out=states[t])
            state *= keep
            state += fresh
        return states

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Log-probabilities (language, time, segment) of every position."""
        h = self.hidden
        scores = self.parts[6][:h].T @ self._read(data, 0).reshape(-1, h).T
        scores += self.parts[6][h:].T @ self._read(data, 1).reshape(-1, h).T
        scores += self.parts[7][:, None]
        scores -= scores.max(0)
        scores -= np.log(np.exp(scores).sum(0))
        return scores.reshape(-1, *data.shape)

    def gradients(self, data: np.ndarray, real: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean cross-entropy over the real positions."""
        h, traces = self.hidden, ([], [])
        both = np.concatenate([self._read(data, 0, traces[0]), self._read(data, 1, traces[1])], 2)
        scores = both @ self.parts[6] + self.parts[7]
        error = np.exp(scores - scores.max(2, keepdims=True))
        error /= error.sum(2, keepdims=True)
        error[:, np.arange(len(target)), target] -= 1
        error *= (real / real.sum())[..., None]
        flat = error.reshape(-1, error.shape[2])
        slopes = [np.zeros_like(p) for p in self.parts]
        slopes[6], slopes[7] = both.reshape(-1, 2 * h).T @ flat, flat.sum(0)
        above = error @ self.parts[6].T
        for side in (0, 1):
            _, gates, candidate = self.parts[3 * side:3 * side + 3]
            carried = np.zeros((data.shape[1], h), np.float32)
            for t, state, keep, reset, fresh in reversed(traces[side]):
                carried = carried + above[t, :, side * h:(side + 1) * h]
                to_fresh = carried * (1 - keep) * (1 - fresh**2)
                to_reset = to_fresh @ candidate.T
                to_gates = np.concatenate([carried * (state - fresh) * keep * (1 - keep),
                                           to_reset * state * reset * (1 - reset)], 1)
                slopes[3 * side + 1] += state.T @ to_gates
                slopes[3 * side + 2] += (reset * state).T @ to_fresh
                np.add.at(slopes[3 * side], data[t], np.concatenate([to_gates, to_fresh], 1))
                carried = carried * keep + to_reset * reset + to_gates @ gates.T
        return slopes


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes (time, segment), which of them are real, and the text of each segment."""
    counts = np.array([-(-len(t) // SEGMENT) for t in texts], np.int64)
    padded = b"".join(t.ljust(int(n) * SEGMENT, b" ") for t, n in zip(texts, counts))
    data = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT)
    of = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    length = np.array([len(t) for t in texts], np.int64)[of] - place * SEGMENT
    return np.ascontiguousarray(data.T), np.arange(SEGMENT)[:, None] < length, of


def fit(texts: list[bytes], labels: list[str], steps: int = 600, batch: int = 256,
        rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Trains a network on the texts' segments by Adam."""
    languages = sorted(set(labels))
    network = ByteNetwork(languages, seed=seed)
    data, real, of = segments(texts)
    if len(languages) < 2 or not len(of):
        return network
    target = np.array([languages.index(x) for x in labels])[of]
    # Every language is drawn equally often.
    weight = 1 / np.bincount(target, minlength=len(languages))[target]
    rng = np.random.default_rng(seed)
    first = [np.zeros_like(p) for p in network.parts]
    second = [np.zeros_like(p) for p in network.parts]
    for step in range(1, steps + 1):
        mine = rng.choice(len(of), min(batch, len(of)), p=weight / weight.sum())
        slopes = network.gradients(data[:, mine], real[:, mine].astype(np.float32), target[mine])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in enumerate(slopes):
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope**2 - second[k])
            network.parts[k] -= (pace * (first[k] / (1 - 0.9**step))
                                 / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return network


def train(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
          most_rows: int = TRAIN_ROWS) -> ByteNetwork | None:
    """A network for the labels of rows outside the held-out fold, or None without any.

    It learns from the first ``TRAIN_BYTES`` of ``most_rows`` texts at most,
    those with the smallest hashes. Rows without a text or label are left out.
    """
    rows = (docs.filter(F.col(text).isNotNull() & F.col(label).isNotNull() & ~in_fold(F.col(key), 5))
            .select(F.xxhash64(F.col(key), F.col(text)).alias("draw"), F.col(label).alias("label"),
                    F.substring(text, 1, TRAIN_BYTES).alias("text"))
            .orderBy("draw", "label").limit(most_rows).toPandas())
    rows = rows.sort_values(["draw", "label"])
    if rows.empty:
        return None
    return fit([t.encode()[:TRAIN_BYTES] for t in rows["text"]], list(rows["label"]))


def identify_language(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Adds ``language`` and ``language_score`` (its probability) to every row.

    The score is the mean over the text's positions of the probability that the
    network gives to the winning language. A text that is missing or has no
    letter gets ``und`` and 0, as does every text where there is no network.
    Existing columns of both names are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("language", "language_score")]
    shared = Shared(docs.sparkSession.sparkContext, network)

    @F.pandas_udf("language string, language_score double")
    def identify(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield label_texts(shared.value, [t or b"" for t in part])

    has_letter = F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))
    found = identify(F.when(has_letter, F.encode(text, "utf-8")))
    return (docs.select(*[f"`{c}`" for c in columns], found.alias("found"))
            .select(*[f"`{c}`" for c in columns], "found.*"))


def label_texts(network: ByteNetwork | None, texts: list[bytes], most_segments: int = 4_096) -> pd.DataFrame:
    """Language and score of each text; empty texts are undetermined."""
    if network is None:
        return pd.DataFrame({"language": ["und"] * len(texts), "language_score": 0.0})
    kinds = len(network.languages)
    logs, shares = np.zeros((len(texts), kinds)), np.zeros((len(texts), kinds))
    sizes = np.cumsum([0] + [-(-len(t) // SEGMENT) for t in texts])
    most = most_segments * SEGMENT
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most_segments, "right")) - 1)
        for start in range(0, max(1, len(texts[at])) if end == at + 1 else 1, most):
            pieces = texts[at:end] if end > at + 1 else [texts[at][start:start + most]]
            data, real, of = segments(pieces)
            if len(of):
                for k, found in enumerate(network.positions(data)):
                    logs[at:end, k] += np.bincount(of, (found * real).sum(0), end - at)
                    shares[at:end, k] += np.bincount(of, (np.exp(found) * real).sum(0), end - at)
        at = end
    best = logs.argmax(1)
    length = np.array([len(t) for t in texts])
    score = shares[np.arange(len(texts)), best] / np.maximum(length, 1)
    names = np.where(length > 0, np.array(network.languages, object)[best], "und")
    return pd.DataFrame({"language": names, "language_score": np.clip(score, 0, 1)})


def language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of four fifths of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    network = train(documents.select("doc_id", "text", "lang"))
    return identify_language(documents.select("doc_id", "text"), network).select(
        "doc_id", in_fold(F.col("doc_id"), 5).alias("held_out"),
        F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))
