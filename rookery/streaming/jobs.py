"""Streaming jobs: chess ingest, fan-out, dead letters, archive announcements
and the running text statistics.

Every query has its own checkpoint, so a stopped query resumes where it left
off. Writes are idempotent: file sinks commit through their own log, and
``foreachBatch`` writes either overwrite a folder named by the batch id or
insert only keys not stored yet, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookery import schemas
from rookery.operators import games as G
from rookery.operators import pgn
from rookery.operators import text as X
from rookery.session import materialize
from rookery.sources import tables as T
from rookery.sources import topic


def _start(df_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def distinct_raw_games(raw_stream: DataFrame) -> DataFrame:
    """Keyed raw games with repeats removed across the whole stream (one state
    entry per game id, kept in the checkpointed state store)."""
    return pgn.with_game_key(raw_stream).select("id", "metadata", "moves").dropDuplicates(["id"])


def ingest_stream(raw_stream: DataFrame, out_dir: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Parses arriving games and writes games, moves, evals and rejected games.

    Each micro-batch is parsed once and written to ``<output>/batch=<id>``
    folders with overwrite, so replaying a batch after a failure rewrites
    the same files instead of adding rows.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = pgn.parse_games(batch).persist()
        ok = pgn.accepted(parsed)
        T.write_games_by_day(G.games_table(ok), f"{out_dir}/games/batch={batch_id}", "overwrite")
        G.moves_table(ok).write.mode("overwrite").parquet(f"{out_dir}/moves/batch={batch_id}")
        G.evals_table(ok).write.mode("overwrite").parquet(f"{out_dir}/evals/batch={batch_id}")
        G.dead_letter(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejected/batch={batch_id}")
        parsed.unpersist()

    return _start(distinct_raw_games(raw_stream).writeStream.foreachBatch(write_batch), checkpoint, trigger)


def game_topics_stream(raw: topic.Topic, games: topic.Topic, errors: topic.Topic, spark: SparkSession,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Reads raw games from one topic and publishes accepted games to a second
    and each error of a rejected game to a third, all keyed by game id.

    Raw records hold ``metadata`` and ``moves``; a game's record holds its
    header values and ordered entries, an error's its text. Redelivered games
    are dropped by their ids, which stay in the checkpointed state.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = pgn.parse_games(batch).select("id", "tag_values", "entries", "errors").persist()
        topic.publish(topic.json_records(G.nested_games(pgn.accepted(parsed)), "id"), games, batch_id)
        topic.publish(topic.json_records(G.dead_letter_errors(parsed), "id"), errors, batch_id)
        parsed.unpersist()

    raw_games = topic.decode_json(topic.stream_topic(spark, raw), "metadata string, moves string")
    return _start(distinct_raw_games(raw_games).writeStream.foreachBatch(write_batch), checkpoint, trigger)


def game_topic_rows(spark: SparkSession, games: topic.Topic, errors: topic.Topic) -> DataFrame:
    """Each game on either topic: ``id, topic``, and for accepted games ``opening, result`` and their number of entries."""
    parsed = topic.decode_json(topic.read_topic(spark, games),
                               "id string, opening string, result tinyint, game_entries array<struct<nag:int>>")
    rejected = topic.decode_json(topic.read_topic(spark, errors), "id string").select("id", F.lit("errors").alias("topic"))
    return (parsed.select("id", F.lit("games").alias("topic"), "opening", "result", F.size("game_entries").cast("long").alias("entries"))
            .unionByName(rejected, allowMissingColumns=True).dropDuplicates(["id"]))


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows of all batch folders of one streaming output."""
    cols = [c.strip().split(" ")[0] for c in ddl.split(",")]
    if not T.path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path).select(*cols)


def ingest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = [("games", schemas.GAMES), ("moves", schemas.MOVES), ("evals", schemas.EVALS),
             ("rejected", "id string, metadata string, moves string, errors array<string>")]
    out = None
    for name, ddl in parts:
        c = read_batches(spark, f"{out_dir}/{name}", ddl).agg(
            F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows"))
        out = c if out is None else out.unionByName(c)
    return out


def fan_out_streams(raw_stream: DataFrame, out_dir: str, checkpoint_root: str,
                    trigger: dict | None = None) -> list[StreamingQuery]:
    """One query and checkpoint per output: games (by day), moves, evals and
    the serving games and moves tables (``serving_games_b<n>``,
    ``serving_moves_b<n>``), which insert only new ids.

    A query before them parses each game once into ``parsed_games``, which all
    outputs read as a stream. When only what is there now is read, the outputs
    start after it has ended."""
    spark = raw_stream.sparkSession
    parsed = pgn.parse_games(distinct_raw_games(raw_stream)).drop("metadata", "moves")
    parsing = _start(parsed.writeStream.format("parquet").option("path", f"{out_dir}/parsed_games"),
                     f"{checkpoint_root}/parsed_games", trigger)
    if not trigger or "availableNow" in trigger or "once" in trigger:
        parsing.awaitTermination()
    ok = pgn.accepted(spark.readStream.schema(parsed.schema).parquet(f"{out_dir}/parsed_games"))
    games = G.games_table(ok)
    moves = G.moves_table(ok)
    queries = [
        parsing,
        _start(games.writeStream.format("parquet").partitionBy("day").option("path", f"{out_dir}/games"),
               f"{checkpoint_root}/games", trigger),
        _start(moves.writeStream.format("parquet").option("path", f"{out_dir}/moves"),
               f"{checkpoint_root}/moves", trigger),
        _start(G.evals_table(ok).writeStream.format("parquet").option("path", f"{out_dir}/evals"),
               f"{checkpoint_root}/evals", trigger),
    ]

    def serving(name: str, ddl: str, shape):
        # Keyed tables bucketed on id: a batch shuffles only its own rows
        # to find the ids not stored yet (see ``merge_new_keys``).
        table = T.keyed_table(spark, out_dir, name, ddl, ["id"])

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            T.merge_new_keys(spark, shape(batch), table, ["id"])
        return write_batch

    queries.append(_start(games.writeStream.foreachBatch(
        serving("serving_games", schemas.SERVING_GAMES, G.serving_games)),
        f"{checkpoint_root}/serving_games", trigger))
    queries.append(_start(moves.writeStream.foreachBatch(
        serving("serving_moves", schemas.SERVING_MOVES, G.serving_moves)),
        f"{checkpoint_root}/serving_moves", trigger))
    return queries


def dead_letter_stream(raw_stream: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Appends one ``(id, error)`` record per error of each rejected game; good
    games pass through without stopping the stream."""
    errors = G.dead_letter_errors(pgn.parse_games(distinct_raw_games(raw_stream)))
    return _start(errors.writeStream.format("parquet").option("path", out_path), checkpoint, trigger)


def distinct_archives_stream(feed_stream: DataFrame, out_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keeps the first announcement of each archive path.

    A streaming aggregate holds one state entry per path (its smallest
    ``(seq, url)``); each batch inserts only paths not stored yet, so every
    archive is emitted once whatever the batching.
    """
    from rookery.functions.paths import url_path
    keyed = feed_stream.select(url_path(F.col("url")).alias("path"), "seq", "url").filter("path IS NOT NULL")
    first = keyed.groupBy("path").agg(F.min(F.struct("seq", "url")).alias("f")).select(
        "path", F.col("f.seq").alias("first_seq"), F.col("f.url").alias("url"))
    spark = feed_stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        T.insert_new_keys(spark, batch, out_path, ["path"])

    return _start(first.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, trigger)


def text_stages_stream(comments_stream: DataFrame, lexicon: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Tokens, lemmas, hashes, sentiment and embeddings of arriving comments.

    Each micro-batch is joined to the lexicon and written to its own
    ``batch=<id>`` folder with overwrite, so a replayed batch adds nothing.
    """
    from rookery.operators import models
    resolved = materialize(X.resolved_lexicon(lexicon), "lemmatize_lexicon")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        d = X.replace_forms(X.with_hashes(X.with_tokens(X.documents(batch))), resolved)
        (models.embed(models.sentiment(d))
         .select("id", "tokens", "lemmas", "hashes", "sentiment", "embeddings")
         .write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}"))

    return _start(comments_stream.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def _changelog(counts: DataFrame, out_path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Update-mode counts appended as ``batch=<id>`` folders (overwritten on replay)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
    return _start(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, trigger)


def latest_counts(spark: SparkSession, out_path: str, key: str, value: str, ddl: str) -> DataFrame:
    """Current value per key of a count changelog: counts only grow, so the
    largest value written for a key is its latest."""
    return read_batches(spark, out_path, ddl).groupBy(key).agg(F.max(value).alias(value))


def word_counts_stream(comments_stream: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running counts of lower-cased tokens; the counts live in the state
    store and survive restarts, and each batch appends the changed words."""
    counts = X.bag_of_words(X.with_tokens(X.documents(comments_stream)))
    return _changelog(counts, out_path, checkpoint, trigger)


def word_count_snapshot_stream(comments_stream: DataFrame, snapshot_path: str, checkpoint: str,
                               interval: str = "10 seconds") -> StreamingQuery:
    """Running word counts whose full table replaces a JSON-lines snapshot
    (one ``{word, count}`` line per word) after each trigger, at most once
    per ``interval``."""
    counts = X.bag_of_words(X.with_tokens(X.documents(comments_stream)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").json(snapshot_path)

    w = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(processingTime=interval))
    return w.start()


def doc_frequency_stream(comments_stream: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running document frequency per hash bucket, with the corpus size
    under bucket -1: each document adds -1 to its distinct buckets, so one
    aggregate of at most 262,145 keys holds both."""
    h = X.with_hashes(X.with_tokens(X.documents(comments_stream)))
    b = h.select(F.explode(F.array_union(F.array_distinct("hashes"), F.array(F.lit(-1)))).alias("bucket"))
    counts = b.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return _changelog(counts, out_path, checkpoint, trigger)


def tfidf_stream(comments_stream: DataFrame, stats: DataFrame, out_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Scores arriving comments against fixed statistics (``bucket, df`` with
    N under bucket -1). N is read once when the query starts; the df table
    (at most 262,144 rows) is cached and broadcast to every batch."""
    n_docs = stats.filter("bucket = -1").first()["df"]
    df = stats.filter("bucket >= 0").cache()
    h = X.with_hashes(X.with_tokens(X.documents(comments_stream)))
    scored = X.score_tfidf(X.term_frequency(h), df, n_docs)
    return _start(scored.writeStream.format("parquet").option("path", out_path), checkpoint, trigger)
