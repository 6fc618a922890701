"""Model jobs over comments: WordPiece tokens, sentiment and sentence embeddings.

No pretrained files ship with the library, so each job takes its model as a
parameter and falls back to a stand-in that is named as such:

- tokenize: a case-keeping WordPiece vocabulary, by default counted from the
  corpus itself with Spark (frequent words plus every character);
- sentiment: a logistic score over a small polarity word list;
- embed: mean of per-token pseudo-random unit vectors, L2-normalised.

A model is given by a function that loads it. Each Python worker calls that
function once and applies the model to batches of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructType

from rookery.functions.murmur import murmur3_32

SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"]
EMBEDDING_DIM = 384

# Stand-in polarity word lists (lower case) for the sentiment fallback.
POSITIVE_WORDS = [
    "good", "great", "excellent", "nice", "love", "like", "best", "better", "awesome",
    "amazing", "useful", "helpful", "interesting", "thanks", "thank", "happy", "cool",
    "fantastic", "wonderful", "agree", "right", "correct", "fast", "easy", "clean",
    "beautiful", "fun", "impressive", "well", "works", "perfect", "glad", "enjoy",
]
NEGATIVE_WORDS = [
    "bad", "worse", "worst", "terrible", "awful", "hate", "wrong", "broken", "bug",
    "slow", "hard", "ugly", "poor", "fail", "fails", "failed", "problem", "problems",
    "annoying", "useless", "stupid", "sad", "disagree", "never", "crash", "issue",
    "issues", "horrible", "difficult", "confusing", "expensive", "boring", "sucks",
]


# ---------------------------------------------------------------- WordPiece

#: Characters that are words of their own: punctuation and Chinese characters.
ALONE = (r"!-/:-@\[-`{-~\p{P}\x{4E00}-\x{9FFF}\x{3400}-\x{4DBF}\x{20000}-\x{2A6DF}\x{F900}-\x{FAFF}\x{2F800}-\x{2FA1F}")


def basic_words(text: Column) -> Column:
    """Case-keeping basic split: white space, then each punctuation mark and
    Chinese character as its own word; control characters dropped."""
    plain = F.regexp_replace(text, r"(?U)[\p{Cc}\p{Cf}\x{FFFD}&&\S]", "")
    return F.regexp_extract_all(plain, F.lit(rf"(?U)[{ALONE}]|[^\s{ALONE}]+"), F.lit(0))


def wordpiece(word: str, vocab: frozenset, longest: int, unk: str = "[UNK]") -> list[str]:
    """Greedy longest-match-first pieces of one word; ``##`` marks a continuation.

    No entry of the vocabulary has more than ``longest`` characters.
    """
    pieces, start = [], 0
    while start < len(word):
        mark = "##" if start else ""
        for end in range(min(len(word), start + longest), start, -1):
            if mark + word[start:end] in vocab:
                break
        else:
            return [unk]
        pieces.append(mark + word[start:end])
        start = end
    return pieces


def corpus_vocabulary(docs: DataFrame, size: int = 30_000) -> list[str]:
    """A WordPiece vocabulary counted from the corpus with Spark: special
    tokens, every character (alone and as ``##`` continuation) and then the most
    frequent words, ties broken by text, up to ``size`` entries.

    All characters are kept even beyond ``size``, so no text of the corpus has an unknown word.
    """
    words = docs.select(F.explode(basic_words(F.col("text"))).alias("w")).groupBy("w").agg(F.count("*").alias("n"))
    words = words.checkpoint()
    characters = sorted(r["c"] for r in words.select(F.explode(F.split("w", "")).alias("c")).filter("c <> ''").distinct().collect())
    entries = [*SPECIAL_TOKENS, *characters, *("##" + c for c in characters)]
    frequent = words.filter(F.length("w") > 1).orderBy(F.desc("n"), "w").limit(max(0, size - len(entries)))
    return list(dict.fromkeys([*entries, *(r["w"] for r in frequent.collect())]))


def tokenize(docs: DataFrame, vocab: list[str]) -> DataFrame:
    """Adds ``tokens``: WordPiece pieces of each text, no special tokens added.

    The vocabulary is broadcast once; each task builds its lookup set once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(list(vocab))

    @F.pandas_udf(ArrayType(StringType()))
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        entries, longest = frozenset(sent.value), max(map(len, sent.value), default=0)
        for texts in batches:
            cache: dict[str, list[str]] = {w: wordpiece(w, entries, longest) for words in texts for w in words}
            yield pd.Series([[p for w in words for p in cache[w]] for words in texts])

    return docs.withColumn("tokens", pieces(basic_words(F.coalesce("text", F.lit("")))))


# ---------------------------------------------------------------- sentiment

def lexicon_sentiment(tokens: Column) -> Column:
    """Stand-in sentiment: ``struct<polarity, score>`` from a logistic score
    of positive minus negative words; score is the label's probability."""
    low = F.transform(tokens, lambda t: F.lower(F.regexp_replace(t, r"[^\w']+", "")))
    pos = F.size(F.filter(low, lambda t: F.array_contains(F.array(*[F.lit(w) for w in POSITIVE_WORDS]), t)))
    neg = F.size(F.filter(low, lambda t: F.array_contains(F.array(*[F.lit(w) for w in NEGATIVE_WORDS]), t)))
    p = 1.0 / (1.0 + F.exp(-(F.lit(1.2) * (pos - neg) + F.lit(0.1))))
    return F.struct(F.when(p >= 0.5, "positive").otherwise("negative").alias("polarity"),
                    F.greatest(p, 1 - p).cast("double").alias("score"))


_LABEL = StructType().add("polarity", StringType()).add("score", DoubleType())


def sentiment(docs: DataFrame, load: Callable | None = None, batch_size: int = 256) -> DataFrame:
    """Adds ``sentiment`` (polarity, score) for each text.

    ``load()`` returns the model: a function from an array of texts to a dict
    with the arrays ``polarity`` and ``score``. Without it the lexicon stand-in runs as
    built-in expressions.
    """
    if load is None:
        words = F.filter(F.split(F.col("text"), r"(?U)\s+"), lambda t: t != "")
        return docs.withColumn("sentiment", lexicon_sentiment(words))
    predict = predict_batch_udf(load, return_type=_LABEL, batch_size=batch_size)
    return docs.withColumn("sentiment", predict(F.coalesce("text", F.lit(""))))


# ---------------------------------------------------------------- embeddings

def hashed_embeddings(texts: list[str], dim: int = EMBEDDING_DIM) -> np.ndarray:
    """Stand-in sentence vectors: each lower-cased word maps to a fixed
    pseudo-random unit vector (seeded by its Murmur3 hash); a text is the
    L2-normalised mean of its words' vectors (zeros for an empty text)."""
    words = [[w.lower() for w in (t or "").split()] for t in texts]
    flat = [w for ws in words for w in ws]
    out = np.zeros((len(texts), dim), dtype=np.float32)
    if not flat:
        return out
    codes, uniq = pd.factorize(pd.Series(flat, dtype=object))
    seeds = murmur3_32(list(uniq))
    table = np.stack([np.random.default_rng(int(s)).standard_normal(dim) for s in seeds]).astype(np.float32)
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    row = np.repeat(np.arange(len(texts)), [len(ws) for ws in words])
    np.add.at(out, row, table[codes])
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    np.divide(out, norms, out=out, where=norms > 0)
    return out


def load_hashed() -> Callable:
    """Loads the stand-in encoder."""
    return lambda texts: hashed_embeddings(texts)


def embed(docs: DataFrame, load: Callable = load_hashed, batch_size: int = 256) -> DataFrame:
    """Adds ``embeddings`` (``array<float>``) for each text.

    ``load()`` returns the sentence encoder, a function from an array of ``n``
    texts to an ``n``-row matrix; the default is the hashed stand-in.
    """
    encode = predict_batch_udf(load, return_type=ArrayType(FloatType()), batch_size=batch_size)
    return docs.withColumn("embeddings", encode(F.coalesce("text", F.lit(""))))
