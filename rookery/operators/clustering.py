"""k-means over comment embeddings with Spark ML, and the cluster report."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREVIEW_CHARS = 250


def kmeans_clusters(vectors: DataFrame, k: int = 16, max_iter: int = 100, seed: int = 1) -> DataFrame:
    """``id, cluster`` for each distinct id, by Lloyd's k-means (Euclidean).

    Points are the distinct ids (copies count once) as double vectors. Spark
    ML starts from k-means|| and iterates until no centre moves (tolerance
    0) or ``max_iter`` rounds pass; each round is one distributed pass that
    sums points per centre. Cluster numbers are arbitrary.
    """
    pts = (vectors.dropDuplicates(["id"])
           .select("id", "text", array_to_vector(F.col("embeddings")).alias("features"))
           .checkpoint())
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=0.0, distanceMeasure="euclidean",
                   featuresCol="features", predictionCol="cluster").fit(pts)
    return model.transform(pts).select("id", "text", F.col("cluster").cast("int").alias("cluster"))


def cluster_report(assigned: DataFrame) -> DataFrame:
    """``id, cluster, preview``: the first 250 characters of each text."""
    return assigned.select("id", "cluster", F.substring("text", 1, PREVIEW_CHARS).alias("preview"))


def cluster_sizes(report: DataFrame) -> DataFrame:
    """Distinct ids per non-empty cluster."""
    return report.groupBy("cluster").agg(F.countDistinct("id").alias("docs"))


def cluster_keywords(assigned: DataFrame, k: int = 10) -> DataFrame:
    """The words that mark each cluster out: ``cluster, rank, word, docs, score``.

    ``assigned`` has ``id, text, cluster``. Words are lower-cased runs of letters. A word's
    score is the share of the cluster's texts that have it, times the logarithm of how much higher
    that share is than in all texts; only words with a score above 0 are listed, ties by word.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), F.lit(0)))
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("size"))
    total = F.sum("size").over(Window.partitionBy())
    counts = (assigned.select("cluster", F.explode(words).alias("word")).groupBy("cluster", "word").agg(F.count("*").alias("docs")))
    overall = counts.groupBy("word").agg(F.sum("docs").alias("all_docs"))
    share = F.col("docs") / F.col("size")
    scored = (counts.join(overall, "word").join(F.broadcast(sizes.withColumn("total", total)), "cluster")
              .withColumn("score", share * F.log(share * F.col("total") / F.col("all_docs"))).filter("score > 0"))
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("cluster", "rank", "word", "docs", "score")
