"""Exact duplicates by sorting content.

Rows are range-partitioned on their normalised text by sampled splitters and
sorted, so equal texts lie next to each other; the window over them compares
neighbours in full. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.texts import read_table

#: Groups below this many copies never need more than one task.
LARGE_GROUP = 256


def normalised(text: Column) -> Column:
    """Each run of ASCII white space becomes one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def mark_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Adds ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Rows whose normalised texts are identical form a group. Its row with the
    smallest key stays; a missing key counts as larger than any other, and of
    rows with equal keys exactly one stays. A missing text equals an empty
    one. Existing columns with the four names are replaced. An empty table
    gives an empty result.

    Ranges are cut on the normalised text's first characters and its SHA-256, which keeps
    the sampled splitters small. The largest groups, at most four for each
    shuffle partition, are counted beforehand and spread over all partitions
    by their keys; every other group is small enough for one task.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in added]).alias("row"),
                     F.col(key).alias("id"), F.col(text).alias("text"))
    rows = rows.withColumns({"sha": F.sha2(normalised(F.col("text")), 256),
                             "head": F.substring(normalised(F.col("text")), 1, 16)})
    large = (rows.groupBy("sha").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
             .filter(F.col("copies") >= LARGE_GROUP)
             .orderBy(F.desc("copies"), "sha").limit(4 * parts))
    spread = (rows.join(F.broadcast(large), "sha", "left")
              .withColumn("salt", F.when(F.col("copies").isNotNull(),
                                         F.pmod(F.xxhash64("id"), F.lit(parts))).otherwise(F.lit(-1)))
              .repartitionByRange(parts, "head", "sha", "salt")
              .withColumn("content", normalised(F.col("text"))))
    alike = Window.partitionBy("head", "sha", "salt", "content").orderBy(F.col("id").asc_nulls_last())
    whole = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = spread.select(
        "row", "id", "sha", "copies", "first_id",
        F.row_number().over(alike).alias("place"),
        F.first("id").over(whole).alias("smallest"),
        F.count("*").over(whole).alias("alike"))
    is_large = F.col("copies").isNotNull()
    return marked.select(
        "row.*",
        F.when(is_large, F.col("first_id")).otherwise(F.col("smallest")).alias("keep_id"),
        F.coalesce("copies", "alike").alias("group_size"),
        ((F.col("place") == 1) & (~is_large | F.col("id").eqNullSafe(F.col("first_id")))).alias("kept"),
        F.col("sha").alias("text_sha256"))


def drop_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows that stay, with the columns of ``df``."""
    return mark_copies(df, text, key).filter("kept").select(*[f"`{c}`" for c in df.columns])


def exact_dedup_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document: the copy that stays and the size of its group."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
