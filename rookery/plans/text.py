"""Comment corpus queries over ``hn_comments``: ``(spark, tables_dir)``.

Documents are the comment rows with null text read as empty; the stand-in
tokens are the text split on white space (a WordPiece tokenizer is in
:mod:`rookery.operators.models`).

Constants ending in ``_SQL`` state what the query beside them returns, as
DuckDB SQL over the same tables registered as views; the tests compare
each query with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import text as X
from rookery.operators.threads import comment_threads, thread_activity
from rookery.schemas import read_table


def docs(spark: SparkSession, d: str) -> DataFrame:
    return X.documents(read_table(spark, d, "hn_comments"))


def tokens(spark: SparkSession, d: str) -> DataFrame:
    return X.with_tokens(docs(spark, d))


def hashed(spark: SparkSession, d: str) -> DataFrame:
    return X.with_hashes(tokens(spark, d))


def hash_tokens_query(spark: SparkSession, d: str) -> DataFrame:
    return hashed(spark, d).select("id", "tokens", "hashes")


def bag_of_words_query(spark: SparkSession, d: str) -> DataFrame:
    return X.bag_of_words(tokens(spark, d))


def top_words_query(spark: SparkSession, d: str, k: int = 100) -> DataFrame:
    return X.top_words(X.bag_of_words(tokens(spark, d)), k)


CORPUS_SIZE_SQL = "SELECT count(*) AS documents FROM hn_comments"


def corpus_size_query(spark: SparkSession, d: str) -> DataFrame:
    return X.corpus_size(docs(spark, d))


def doc_frequency_query(spark: SparkSession, d: str) -> DataFrame:
    return X.doc_frequency(hashed(spark, d))


def term_frequency_query(spark: SparkSession, d: str) -> DataFrame:
    return X.term_frequency(hashed(spark, d))


def tfidf_query(spark: SparkSession, d: str) -> DataFrame:
    return X.tfidf(hashed(spark, d))


def lemmatize_query(spark: SparkSession, d: str) -> DataFrame:
    lex = read_table(spark, d, "noun_lexicon")
    return X.lemmatize(tokens(spark, d), lex).select("id", "tokens", "lemmas")


# ------------------------------------------------------------- model jobs

def tokenize_query(spark: SparkSession, d: str, vocab_size: int = 30_000) -> DataFrame:
    """WordPiece tokens of every comment, with a vocabulary counted from the corpus."""
    from rookery.operators import models
    dd = docs(spark, d)
    return models.tokenize(dd, models.corpus_vocabulary(dd, vocab_size)).select("id", "tokens")


def sentiment_query(spark: SparkSession, d: str) -> DataFrame:
    from rookery.operators import models
    return models.sentiment(docs(spark, d)).select("id", "sentiment")


def embed_query(spark: SparkSession, d: str) -> DataFrame:
    from rookery.operators import models
    return models.embed(docs(spark, d)).select("id", "embeddings")


def comment_tfidf_job(spark: SparkSession, comments: DataFrame, lexicon: DataFrame, out_dir: str) -> DataFrame:
    """The whole text job: tokens, lemmas, hashes, word counts, document
    statistics (df per bucket plus N under bucket -1) and TF-IDF scores,
    each written below ``out_dir``. Returns ``name, rows`` per output.

    The hashed documents are checkpointed once and feed every later stage.
    """
    dd = X.documents(comments)
    hashed = X.lemmatize(X.with_hashes(X.with_tokens(dd)), lexicon).checkpoint()
    n_docs = hashed.count()
    hashed.select("id", "tokens", "lemmas", "hashes").write.parquet(f"{out_dir}/documents")
    X.bag_of_words(hashed).write.parquet(f"{out_dir}/word_counts")
    dfreq = X.doc_frequency(hashed)
    stats = dfreq.unionByName(spark.createDataFrame([(-1, n_docs)], "bucket int, df bigint"))
    stats.write.parquet(f"{out_dir}/stats")
    stored = spark.read.parquet(f"{out_dir}/stats")
    X.score_tfidf(X.term_frequency(hashed), stored.filter("bucket >= 0"), n_docs).write.parquet(f"{out_dir}/tfidf")
    from pyspark.sql import functions as F
    out = None
    for name in ("documents", "word_counts", "stats", "tfidf"):
        part = spark.read.parquet(f"{out_dir}/{name}").agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def comment_tfidf_job_query(spark: SparkSession, d: str) -> DataFrame:
    from rookery.session import run_dir
    return comment_tfidf_job(spark, read_table(spark, d, "hn_comments"),
                             read_table(spark, d, "noun_lexicon"), run_dir(spark, "comment_tfidf"))


JSONL_SINK_SQL = """
SELECT id, text, embeddings FROM comment_vectors
UNION ALL
SELECT id, text, embeddings FROM comment_vectors
"""


def jsonl_sink_query(spark: SparkSession, d: str) -> DataFrame:
    """Appends the embedding records twice to a new JSON-lines folder and reads it back."""
    from rookery.session import run_dir
    from rookery.sources.jsonl import append_jsonl, read_jsonl
    path = f"{run_dir(spark, 'jsonl_sink')}/embeddings"
    vectors = read_table(spark, d, "comment_vectors")
    append_jsonl(vectors, path)
    append_jsonl(vectors, path)
    return read_jsonl(spark, path)


def kmeans_clusters_query(spark: SparkSession, d: str) -> DataFrame:
    from rookery.operators.clustering import kmeans_clusters
    return kmeans_clusters(read_table(spark, d, "comment_vectors")).select("id", "cluster")


def cluster_report_query(spark: SparkSession, d: str) -> DataFrame:
    from rookery.operators.clustering import cluster_report, kmeans_clusters
    return cluster_report(kmeans_clusters(read_table(spark, d, "comment_vectors")))


def cluster_keywords_query(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """The most characteristic words of each comment cluster."""
    from rookery.operators.clustering import cluster_keywords, kmeans_clusters
    return cluster_keywords(kmeans_clusters(read_table(spark, d, "comment_vectors")), k)


def related_comments_query(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """The comments closest in meaning to each embedded comment."""
    from rookery.operators.related import related
    return related(read_table(spark, d, "comment_vectors"), k)


def comment_threads_query(spark: SparkSession, d: str) -> DataFrame:
    """Each comment's discussion, its depth there and the comments below it."""
    return comment_threads(read_table(spark, d, "hn_comments"))


COMMENT_THREAD_ACTIVITY_SQL = """
SELECT parent, count(DISTINCT id) AS replies, count(DISTINCT id) FILTER (WHERE dead) AS dead_replies,
       count(DISTINCT author) AS authors, min(posted_at) AS first_reply_at, max(posted_at) AS last_reply_at
FROM hn_comments GROUP BY parent
"""


def comment_thread_activity_query(spark: SparkSession, d: str) -> DataFrame:
    """Direct replies to each post: how many, by how many authors, and when."""
    return thread_activity(read_table(spark, d, "hn_comments"))


def comment_clusters_job(spark: SparkSession, jsonl_path: str, report_path: str) -> DataFrame:
    """Reads saved embedding lines, clusters them, writes the report and
    returns ``cluster, docs`` from the written report."""
    from rookery.operators.clustering import cluster_report, cluster_sizes, kmeans_clusters
    from rookery.sources.jsonl import read_jsonl
    cluster_report(kmeans_clusters(read_jsonl(spark, jsonl_path))).write.mode("overwrite").parquet(report_path)
    return cluster_sizes(spark.read.parquet(report_path))


TOPIC_RECORDS_SQL = """
SELECT encode(id) AS key, id, coalesce(text, '') AS text FROM hn_comments
"""


def topic_records_query(spark: SparkSession, d: str) -> DataFrame:
    """Publishes comments as keyed JSON records and reads them back decoded."""
    from rookery.session import run_dir
    from rookery.sources.topic import Topic, comment_records, decode_comments, publish, read_topic
    topic = Topic("hn-comments", folder=run_dir(spark, "topic"))
    publish(comment_records(read_table(spark, d, "hn_comments")), topic)
    return decode_comments(read_topic(spark, topic))
