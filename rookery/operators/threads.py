"""Discussions rebuilt from single comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.session import materialize


def comment_threads(comments: DataFrame) -> DataFrame:
    """Per distinct comment: ``root``, the first ancestor that is no comment, ``depth``
    below it, and ``replies``, the comments anywhere below.

    If the way up runs in a circle, all three are null. Of several parents the smallest counts.

    Each comment points to an ancestor, at first its parent. In every round it
    takes over the pointer of the comment it points to, so the distance
    doubles and the longest chain takes a logarithmic number of rounds. A
    comment also adds its own size, all comments closer below it than that
    distance, to the one it points to. Every round is written.
    """
    posts = comments.groupBy("id").agg(F.min("parent").alias("parent"))
    parents = posts.select(F.col("id").alias("up"))
    state = posts.join(parents, F.col("parent").cast("string") == F.col("up"), "left").select(
        "id", "up", F.when(F.col("up").isNull(), F.col("parent")).alias("root"), F.col("up").isNotNull().cast("int").alias("steps"),
        F.lit(1).cast("long").alias("size"))
    climbing = None
    while True:
        state = materialize(state, "threads")
        before, climbing = climbing, state.filter("up IS NOT NULL").count()
        # As long as a way up ends somewhere, at least one more comment gets there in each round.
        if climbing in (0, before):
            break
        below = state.filter("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("below"))
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("root").alias("next_root"), F.col("steps").alias("more"))
        moved = state.filter("up IS NOT NULL").join(above, "up").select(
            "id", F.col("next").alias("up"), F.col("next_root").alias("root"), (F.col("steps") + F.col("more")).alias("steps"), "size")
        state = state.filter("up IS NULL").unionByName(moved).join(below, "id", "left").select(
            "id", "up", "root", "steps", (F.col("size") + F.coalesce("below", F.lit(0))).alias("size"))
    ends = F.col("up").isNull()
    return state.select("id", F.when(ends, F.col("root")).alias("root"), F.when(ends, F.col("steps") + 1).alias("depth"),
                        F.when(ends, F.col("size") - 1).alias("replies"))


def thread_activity(comments: DataFrame) -> DataFrame:
    """Per parent: distinct direct replies, dead ones, their authors, and the first and last reply time."""
    return comments.groupBy("parent").agg(
        F.countDistinct("id").alias("replies"), F.countDistinct(F.when(F.col("dead"), F.col("id"))).alias("dead_replies"),
        F.countDistinct("author").alias("authors"), F.min("posted_at").alias("first_reply_at"), F.max("posted_at").alias("last_reply_at"))
