"""Comment corpus statistics: tokens, hashes, word counts, TF, DF, TF-IDF, lemmas.

A document is one comment row (repeats included); a null text counts as
empty. Per-document work stays inside the row (array functions, or one Arrow
batch for hashing); corpus-wide work is a partial-then-final aggregate. The
document-frequency table has at most 262,144 rows, one per hash bucket, so it
is the one side that is broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from rookery.functions.murmur import NUM_BUCKETS, buckets
from rookery.session import materialize


def documents(comments: DataFrame) -> DataFrame:
    """``id, text`` of every comment row, null text as empty string."""
    return comments.select("id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def whitespace_tokens(text: Column) -> Column:
    """Text split on runs of Unicode white space, empty pieces dropped."""
    return F.filter(F.split(text, r"(?U)\s+"), lambda t: t != "")


def with_tokens(docs: DataFrame) -> DataFrame:
    return docs.withColumn("tokens", whitespace_tokens(F.col("text")))


@F.pandas_udf(ArrayType(IntegerType()))
def hash_buckets(tokens: pd.Series) -> pd.Series:
    """Bucket of each token of each row, in order (Murmur3 seed 0, mod 262,144).

    The batch's distinct tokens are hashed once and mapped back.
    """
    lengths = tokens.map(len).to_numpy()
    flat = [t for row in tokens for t in row]
    if not flat:
        return pd.Series([[] for _ in range(len(tokens))])
    inverse, uniq = pd.factorize(pd.Series(flat, dtype=object))
    b = buckets(list(uniq), NUM_BUCKETS)[inverse]
    splits = lengths.cumsum()[:-1]
    return pd.Series(list(np.split(b, splits)))


def with_hashes(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.withColumn("hashes", hash_buckets(F.col("tokens")))


def term_frequency_array(hashes: Column) -> Column:
    """``array<struct<bucket, tf>>`` of one document, from its bucket list.

    The list is sorted and zipped with itself shifted by one, so run starts
    are where a value differs from its predecessor; each run's length divided
    by the token count is its share. Every lambda reads only its own element,
    so the work per document is one sort and a few linear passes.
    """
    n = F.size(hashes)
    s = F.array_sort(hashes)
    prev = F.concat(F.array(F.lit(-1)), F.slice(s, 1, F.greatest(n - 1, F.lit(0))))
    pos = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    runs = F.filter(F.arrays_zip(s.alias("v"), prev.alias("p"), pos.alias("i")),
                    lambda x: x["v"] != x["p"])
    starts = F.transform(runs, lambda x: x["i"])
    nexts = F.concat(F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), F.array(n + 1))
    z = F.arrays_zip(runs.alias("r"), nexts.alias("nx"))
    return F.when(n == 0, F.array().cast("array<struct<bucket:int,tf:double>>")).otherwise(
        F.transform(z, lambda x: F.struct(
            x["r"]["v"].alias("bucket"),
            ((x["nx"] - x["r"]["i"]) / n).cast("double").alias("tf"))))


def term_frequency(hashed: DataFrame) -> DataFrame:
    """``id, bucket, tf`` per document and distinct bucket."""
    return hashed.select("id", F.inline(term_frequency_array(F.col("hashes"))))


def doc_frequency(hashed: DataFrame) -> DataFrame:
    """``bucket, df``: documents containing each bucket at least once."""
    return (hashed.select(F.explode(F.array_distinct("hashes")).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("df")))


def corpus_size(docs: DataFrame) -> DataFrame:
    """Number of documents, empty ones included."""
    return docs.agg(F.count(F.lit(1)).alias("documents"))


def score_tfidf(tf: DataFrame, df: DataFrame, n_docs: int) -> DataFrame:
    """``tf * ln(N / df)`` per (document, bucket); unknown buckets give null.

    ``df`` has at most one row per hash bucket (262,144), so it is broadcast
    and the document side is never shuffled.
    """
    j = tf.join(F.broadcast(df.select("bucket", "df")), "bucket", "left")
    score = F.col("tf") * F.log(F.try_divide(F.lit(float(n_docs)), F.col("df").cast("double")))
    return j.select("id", "bucket", score.cast("double").alias("tfidf"))


def tfidf(hashed: DataFrame) -> DataFrame:
    """TF-IDF over one corpus: N and df from the corpus itself, in double."""
    hashed = hashed.select("id", "hashes")
    n_docs = hashed.count()
    return score_tfidf(term_frequency(hashed), doc_frequency(hashed), n_docs)


def lower_tokens(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.select(F.explode("tokens").alias("t")).select(F.lower("t").alias("word"))


def bag_of_words(tokens_df: DataFrame) -> DataFrame:
    """``word, count`` of lower-cased tokens over the corpus, nothing filtered."""
    return lower_tokens(tokens_df).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code point order.

    ``orderBy(...).limit(k)`` keeps a top-k per partition and merges them, so
    only ``k`` rows per partition move; the rank is numbered on those k rows.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def resolved_lexicon(lexicon: DataFrame) -> DataFrame:
    """One lemma per form: the shortest, then the first in code point order."""
    best = F.min(F.struct(F.length("lemma").alias("n"), F.col("lemma").alias("lemma")))
    return lexicon.groupBy("form").agg(best["lemma"].alias("lemma"))


def lemmatize(tokens_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``lemmas``: each token replaced by its lexicon lemma, in order.

    The resolved lexicon is written first, so the join sees its true size.
    """
    return replace_forms(tokens_df, materialize(resolved_lexicon(lexicon), "lemmatize_lexicon"))


def replace_forms(tokens_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``lemmas`` by a lexicon with one lemma per form, whatever its size.

    Adaptive execution broadcasts a small lexicon and splits very frequent
    tokens in the join with a large one. Documents are written once before,
    so both sides of the join back read the same row numbers.
    """
    docs = materialize(tokens_df.withColumn("_doc", F.monotonically_increasing_id()), "lemmatize_docs")
    placed = docs.select("_doc", F.posexplode("tokens").alias("pos", "form"))
    lemmas = (placed.join(lexicon, "form", "left")
              .groupBy("_doc").agg(F.array_sort(F.collect_list(
                  F.struct("pos", F.coalesce("lemma", "form").alias("lemma")))).alias("placed")))
    return (docs.join(lemmas, "_doc", "left")
            .withColumn("lemmas", F.coalesce("placed.lemma", F.array().cast("array<string>")))
            .drop("_doc", "placed"))
