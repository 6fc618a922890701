"""Chess jobs: from raw games to warehouse tables, and the queries on them.

Each ``*_query`` function takes ``(spark, tables_dir)``, where ``tables_dir``
holds the Parquet tables ``pgn_games``, ``game_rows``, ``move_rows`` and
``eval_rows``, and returns a DataFrame. Outputs that must be written go to a
new folder below the shared folder of the session (``spark.checkpoint.dir``).

Constants ending in ``_SQL`` state what the query beside them returns, as
DuckDB SQL over the same tables registered as views; the tests compare
each query with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import games as G
from rookery.operators import pgn
from rookery.operators.openings import opening_tree
from rookery.operators.players import player_move_quality, player_sessions
from rookery.schemas import read_table
from rookery.session import materialize, run_dir, spread
from rookery.sources import tables as T


def raw_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw games, spread over all cores when the table has fewer splits."""
    return spread(read_table(spark, tables_dir, "pgn_games"))


def parsed_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct games (by content key) with tags, entries and errors."""
    return pgn.parse_games(pgn.distinct_games(raw_games(spark, tables_dir)))


def parsed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed distinct games, written once and read back.

    Queries that keep only accepted (or rejected) games filter the written
    ``errors`` column. Filtering the lazy parse instead would let the
    optimizer push the filter below the parsing projections and parse every
    game twice.
    """
    return materialize(parsed_distinct(spark, tables_dir), "parsed_games")


# ------------------------------------------------------------- the ingest job

def ingest(spark: SparkSession, raw: DataFrame, out_dir: str, files_per_bucket: int = 1) -> DataFrame:
    """Raw games -> games by day, bucketed moves and evals, and dead letters.

    Ids already ingested are kept in a ledger table bucketed on ``id``
    (``keyed_table``); only games whose id is not in it are parsed and
    written, so a rerun on the same input adds no rows. The ledger has as
    many buckets as the deduplication has partitions, so the anti-join
    shuffles neither side again and the cost of a run follows its input,
    not the history. The parsed games are written once
    (a reliable copy in the shared folder) and feed all four outputs.

    The ledger is appended last: a run that fails before that point is
    redone in full, and the copies this may leave in the outputs are rows
    equal in their key, which every warehouse query removes.
    Returns ``name, rows`` per output, counted from what was written.
    """
    games_path, rejected_path = f"{out_dir}/games", f"{out_dir}/rejected"
    moves_table = T.bucketed_table(spark, f"{out_dir}/moves", schemas.MOVES)
    evals_table = T.bucketed_table(spark, f"{out_dir}/evals", schemas.EVALS)
    ledger = T.keyed_table(spark, out_dir, "ingested_ids", "id string", ["id"])
    new = pgn.distinct_games(raw)
    if spark.table(ledger).inputFiles():
        new = new.join(spark.table(ledger), "id", "left_anti")
    # Only rejected games are written with their text.
    parsed = materialize(pgn.parse_games(new).select(
        "id", *(F.when(F.size("errors") > 0, F.col(text)).alias(text) for text in ("metadata", "moves")),
        "tag_values", "entries", "errors"), "ingest_parsed")
    ok = pgn.accepted(parsed)
    T.write_games_by_day(G.games_table(ok), games_path)
    T.append_bucketed(G.moves_table(ok), moves_table, files_per_bucket=files_per_bucket)
    T.append_bucketed(G.evals_table(ok), evals_table, files_per_bucket=files_per_bucket)
    G.dead_letter(parsed).write.mode("append").parquet(rejected_path)
    T.append_bucketed(parsed.select("id"), ledger, key="id", buckets=None)
    return ingest_counts(spark, out_dir)


def ingest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row counts of the four ingest outputs, read back."""
    moves = spark.table(T.bucketed_table(spark, f"{out_dir}/moves", schemas.MOVES))
    evals = spark.table(T.bucketed_table(spark, f"{out_dir}/evals", schemas.EVALS))
    parts = [
        T.read_games_by_day(spark, f"{out_dir}/games").agg(F.lit("games").alias("name"), F.count(F.lit(1)).alias("rows")),
        moves.agg(F.lit("moves").alias("name"), F.count(F.lit(1)).alias("rows")),
        evals.agg(F.lit("evals").alias("name"), F.count(F.lit(1)).alias("rows")),
        spark.read.parquet(f"{out_dir}/rejected").agg(F.lit("rejected").alias("name"), F.count(F.lit(1)).alias("rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chess_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch ingest over ``pgn_games``, run twice into one folder:
    the second run finds every id written and adds nothing."""
    out = run_dir(spark, "chess_ingest")
    raw = raw_games(spark, tables_dir)
    ingest(spark, raw, out)
    return ingest(spark, raw, out)


# ------------------------------------------------------------- raw-game queries

GAME_KEYS_SQL = """
SELECT archive, game_no,
       to_base64(unhex(substr(sha256(metadata || chr(10) || chr(10) || moves), 1, 24))) AS id
FROM pgn_games
"""


def game_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content key of every raw game row: ``archive, game_no, id``."""
    return pgn.with_game_key(raw_games(spark, tables_dir)).select("archive", "game_no", "id")


def game_headers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.game_headers(parsed_distinct(spark, tables_dir))


def validate_games_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_distinct(spark, tables_dir).select("id", (F.size("errors") == 0).alias("accepted"))


def game_dead_letter_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected games with every error, written to a dead-letter folder and read back."""
    path = f"{run_dir(spark, 'dead_letter')}/rejected"
    G.dead_letter(parsed_table(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def game_clock_usage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time spent on moves per accepted game and side, from its clock comments."""
    return G.clock_usage(pgn.accepted(parsed_table(spark, tables_dir)))


def game_entries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.game_entries(pgn.accepted(parsed_table(spark, tables_dir)))


def move_details_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.move_details(pgn.accepted(parsed_table(spark, tables_dir)))


def nested_games_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.nested_games(pgn.accepted(parsed_table(spark, tables_dir)))


def games_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted games flattened, written partitioned by day and read back."""
    path = f"{run_dir(spark, 'games_table')}/games"
    parsed = pgn.accepted(parsed_table(spark, tables_dir))
    T.write_games_by_day(G.games_table(parsed), path)
    return T.read_games_by_day(spark, path)


def moves_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move rows written in 24 buckets on game_id and read back."""
    table = T.bucketed_table(spark, f"{run_dir(spark, 'moves_table')}/moves", schemas.MOVES)
    T.append_bucketed(G.moves_table(pgn.accepted(parsed_table(spark, tables_dir))), table)
    return spark.table(table)


def evals_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine-score rows written in 24 buckets on game_id and read back."""
    table = T.bucketed_table(spark, f"{run_dir(spark, 'evals_table')}/evals", schemas.EVALS)
    T.append_bucketed(G.evals_table(pgn.accepted(parsed_table(spark, tables_dir))), table)
    return spark.table(table)


def unexpected_header_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.unexpected_header_counts(parsed_distinct(spark, tables_dir))


def archive_game_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive: records, distinct games, accepted and rejected games.

    Validation is a pure function of the text, so each raw row is validated
    where it is read (no shuffle of the text); only ``(archive, id,
    accepted)`` moves, pre-aggregated per map task.
    """
    raw = pgn.with_game_key(raw_games(spark, tables_dir))
    v = pgn.parse_games(raw.select("archive", "id", "metadata", "moves"))
    per_game = v.groupBy("archive", "id").agg(
        F.count(F.lit(1)).alias("records"), F.min(F.size("errors") == 0).alias("ok"))
    return per_game.groupBy("archive").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("games"),
        F.count_if("ok").alias("accepted"),
        F.count_if(~F.col("ok")).alias("rejected"),
    )


def opening_tree_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening explorer: shared lines of first moves, their games and results."""
    return opening_tree(pgn.accepted(parsed_table(spark, tables_dir)))


def player_sessions_query(spark: SparkSession, tables_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Playing sessions of each player, with results and rating change."""
    return player_sessions(G.games_table(pgn.accepted(parsed_distinct(spark, tables_dir))), gap_seconds)


def player_move_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean loss of score per move and marked blunders of each player."""
    return player_move_quality(pgn.accepted(parsed_table(spark, tables_dir)))
