"""Queries over the warehouse tables ``game_rows``, ``move_rows`` and ``eval_rows``.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.

Constants ending in ``_SQL`` state what the query beside them returns, as
DuckDB SQL over the same tables registered as views; the tests compare
each query with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import games as G
from rookery.operators import warehouse as W
from rookery.schemas import read_table
from rookery.session import run_dir
from rookery.sources import tables as T
from rookery.sources.csvio import read_warehouse_csv, write_warehouse_csv

# Default day range of games_for_days: the month of July 2023.
FIRST_DAY = "2023-07-01"
LAST_DAY = "2023-07-31"


def _games(spark, d):
    return read_table(spark, d, "game_rows")


def _moves(spark, d):
    return read_table(spark, d, "move_rows")


def _evals(spark, d):
    return read_table(spark, d, "eval_rows")


GAMES_COUNT_SQL = "SELECT count(*) AS games FROM game_rows"


def games_count_query(spark: SparkSession, d: str) -> DataFrame:
    return W.games_count(_games(spark, d))


OPENING_AVG_ELO_SQL = """
SELECT id, opening, white_player_elo,
       avg(white_player_elo) OVER (PARTITION BY opening) AS avg_white_elo
FROM game_rows
"""


def opening_avg_elo_query(spark: SparkSession, d: str) -> DataFrame:
    return W.opening_avg_elo(_games(spark, d))


OPENING_AVG_ELO_COUNT_SQL = "SELECT count(*) AS rows FROM game_rows"


def opening_avg_elo_count_query(spark: SparkSession, d: str) -> DataFrame:
    return W.opening_avg_elo_count(_games(spark, d))


MOVES_JOIN_GAMES_SQL = """
SELECT count(*) AS pairs FROM move_rows m JOIN game_rows g ON m.game_id = g.id
"""


def moves_join_games_query(spark: SparkSession, d: str) -> DataFrame:
    return W.moves_join_games(_moves(spark, d), _games(spark, d))


GAME_MOVE_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM move_rows),
     g AS (SELECT DISTINCT id FROM game_rows),
     c AS (SELECT game_id, count(*) AS moves,
                  count(*) FILTER (WHERE capture) AS captures,
                  count(*) FILTER (WHERE is_check) AS checks,
                  count(*) FILTER (WHERE is_checkmate) AS mates
           FROM m GROUP BY game_id)
SELECT g.id, coalesce(c.moves, 0) AS moves, coalesce(c.captures, 0) AS captures,
       coalesce(c.checks, 0) AS checks, coalesce(c.mates, 0) AS mates
FROM g LEFT JOIN c ON g.id = c.game_id
"""


def game_move_counts_query(spark: SparkSession, d: str) -> DataFrame:
    return W.game_move_counts(_games(spark, d), _moves(spark, d))


ORPHAN_MOVES_SQL = """
SELECT game_id, count(DISTINCT move_id) AS moves
FROM move_rows
WHERE game_id IS NOT NULL
  AND game_id NOT IN (SELECT id FROM game_rows WHERE id IS NOT NULL)
GROUP BY game_id
"""


def orphan_moves_query(spark: SparkSession, d: str) -> DataFrame:
    return W.orphan_moves(_games(spark, d), _moves(spark, d))


OPENING_STATS_SQL = """
SELECT opening, count(*) AS games,
       count(*) FILTER (WHERE result = 1) AS white_wins,
       count(*) FILTER (WHERE result = 0) AS black_wins,
       count(*) FILTER (WHERE result = 2) AS draws,
       avg(white_player_elo) AS avg_white_elo, avg(black_player_elo) AS avg_black_elo
FROM (SELECT DISTINCT * FROM game_rows) g
GROUP BY opening
"""


def opening_stats_query(spark: SparkSession, d: str) -> DataFrame:
    return W.opening_stats(_games(spark, d))


PLAYER_ACTIVITY_SQL = """
WITH g AS (SELECT DISTINCT * FROM game_rows),
     s AS (SELECT white_player_name AS player, true AS white, result = 1 AS won,
                  white_player_elo AS elo FROM g
           UNION ALL
           SELECT black_player_name, false, result = 0, black_player_elo FROM g)
SELECT player, count(*) AS games, count(*) FILTER (WHERE white) AS white_games,
       count(*) FILTER (WHERE won) AS wins, avg(elo) AS avg_elo
FROM s GROUP BY player
"""


OPENING_RESULT_TRENDS_SQL = """
SELECT opening, substr(day, 1, 7) AS month, count(*) AS games,
       CAST(count(*) FILTER (WHERE result = 1) AS DOUBLE) / count(*) AS white_share,
       CAST(count(*) FILTER (WHERE result = 0) AS DOUBLE) / count(*) AS black_share,
       CAST(count(*) FILTER (WHERE result = 2) AS DOUBLE) / count(*) AS draw_share
FROM (SELECT DISTINCT * FROM game_rows) g
GROUP BY opening, substr(day, 1, 7)
"""


def opening_result_trends_query(spark: SparkSession, d: str) -> DataFrame:
    return W.opening_result_trends(_games(spark, d))


def player_activity_query(spark: SparkSession, d: str) -> DataFrame:
    return W.player_activity(_games(spark, d))


EVAL_SWINGS_SQL = """
WITH e AS (SELECT DISTINCT game_id, move_id, eval FROM eval_rows),
     d AS (SELECT game_id, move_id,
                  abs(eval - lag(eval) OVER (PARTITION BY game_id ORDER BY move_id))::FLOAT AS swing
           FROM e),
     x AS (SELECT *, max(swing) OVER (PARTITION BY game_id) AS mx FROM d)
SELECT game_id, count(*) AS evals, max(swing) AS max_swing,
       min(CASE WHEN swing = mx THEN move_id END) AS swing_move_id
FROM x GROUP BY game_id
"""


def eval_swings_query(spark: SparkSession, d: str) -> DataFrame:
    return W.eval_swings(_evals(spark, d))


EVAL_MOVE_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT * FROM move_rows),
     e AS (SELECT DISTINCT game_id, move_id, eval FROM eval_rows)
SELECT e.game_id, e.move_id AS eval_move_id, e.eval, m.move_id, m.to_file, m.to_rank,
       m.capture, m.is_check, m.is_checkmate
FROM e ASOF LEFT JOIN m ON e.game_id = m.game_id AND e.move_id > m.move_id
"""


def eval_move_pairs_query(spark: SparkSession, d: str) -> DataFrame:
    return W.eval_move_pairs(_moves(spark, d), _evals(spark, d))


SERVING_GAMES_SQL = "SELECT DISTINCT id, opening, white_player_elo FROM game_rows"


def serving_games_query(spark: SparkSession, d: str) -> DataFrame:
    return G.serving_games(_games(spark, d))


SERVING_MOVES_SQL = """
SELECT DISTINCT game_id || ':' || CAST(move_id AS VARCHAR) AS id, game_id,
       CAST(from_file AS INTEGER) AS from_file, CAST(from_rank AS INTEGER) AS from_rank,
       CAST(to_file AS INTEGER) AS to_file, CAST(to_rank AS INTEGER) AS to_rank
FROM move_rows
"""


def serving_moves_query(spark: SparkSession, d: str) -> DataFrame:
    return G.serving_moves(_moves(spark, d))


GAMES_BY_DAY_TABLE_SQL = "SELECT day, count(*) AS games FROM game_rows GROUP BY day"


def games_by_day_table_query(spark: SparkSession, d: str) -> DataFrame:
    """Writes all game rows partitioned by day; rows per day, read back."""
    path = f"{run_dir(spark, 'games_by_day')}/games"
    T.write_games_by_day(_games(spark, d), path)
    return T.read_games_by_day(spark, path).groupBy("day").agg(F.count(F.lit(1)).alias("games"))


GAMES_FOR_DAYS_SQL = "SELECT * FROM game_rows WHERE day >= '2023-07-01' AND day <= '2023-07-31'"


def games_for_days_query(spark: SparkSession, d: str, first_day: str = FIRST_DAY,
                         last_day: str = LAST_DAY) -> DataFrame:
    """Writes the day-partitioned table, then reads only the chosen days."""
    path = f"{run_dir(spark, 'games_for_days')}/games"
    T.write_games_by_day(_games(spark, d), path)
    return W.games_for_days(T.read_games_by_day(spark, path), first_day, last_day)


BUCKETED_TABLES_SQL = """
SELECT 'moves' AS name, count(*) AS rows FROM move_rows
UNION ALL SELECT 'evals', count(*) FROM eval_rows
"""


def bucketed_tables_query(spark: SparkSession, d: str) -> DataFrame:
    """Moves and evals written in 24 buckets on game_id; row counts read back."""
    out = run_dir(spark, "bucketed")
    mt = T.bucketed_table(spark, f"{out}/moves", schemas.MOVES)
    et = T.bucketed_table(spark, f"{out}/evals", schemas.EVALS)
    T.append_bucketed(_moves(spark, d).select(*schemas.MOVES_COLUMNS), mt)
    T.append_bucketed(_evals(spark, d).select(*schemas.EVALS_COLUMNS), et)
    return (spark.table(mt).agg(F.lit("moves").alias("name"), F.count(F.lit(1)).alias("rows"))
            .unionByName(spark.table(et).agg(F.lit("evals").alias("name"), F.count(F.lit(1)).alias("rows"))))


GAMES_MERGE_SQL = "SELECT DISTINCT * FROM game_rows"


def games_merge_query(spark: SparkSession, d: str) -> DataFrame:
    """Merges the game rows twice into a table keyed by id and bucketed on it;
    its final content."""
    table = T.keyed_table(spark, run_dir(spark, "games_merge"), "games", schemas.GAMES, ["id"])
    for _ in range(2):
        T.merge_new_keys(spark, _games(spark, d).select(*schemas.GAMES_COLUMNS), table, ["id"])
    return spark.table(table)


MOVES_MERGE_SQL = """
SELECT 'moves' AS name, count(*) AS rows FROM (SELECT DISTINCT game_id, move_id FROM move_rows)
UNION ALL
SELECT 'evals', count(*) FROM (SELECT DISTINCT game_id, move_id FROM eval_rows)
"""


def moves_merge_query(spark: SparkSession, d: str) -> DataFrame:
    """Merges moves and evals twice into tables keyed and bucketed by
    (game_id, move_id)."""
    out = run_dir(spark, "moves_merge")
    keys = ["game_id", "move_id"]
    mt = T.keyed_table(spark, out, "moves", schemas.MOVES, keys)
    et = T.keyed_table(spark, out, "evals", schemas.EVALS, keys)
    for _ in range(2):
        T.merge_new_keys(spark, _moves(spark, d).select(*schemas.MOVES_COLUMNS), mt, keys)
        T.merge_new_keys(spark, _evals(spark, d).select(*schemas.EVALS_COLUMNS), et, keys)
    return (spark.table(mt).agg(F.lit("moves").alias("name"), F.count(F.lit(1)).alias("rows"))
            .unionByName(spark.table(et).agg(F.lit("evals").alias("name"), F.count(F.lit(1)).alias("rows"))))


def csv_export_query(spark: SparkSession, d: str) -> DataFrame:
    """Exports games, moves and evals as headerless CSV with a row cap per
    file; rows read back and file count per kind."""
    out = run_dir(spark, "csv_export")
    frames = {"games": _games(spark, d), "moves": _moves(spark, d), "evals": _evals(spark, d)}
    rows = []
    for kind, df in frames.items():
        path = f"{out}/{kind}"
        write_warehouse_csv(df, kind, path)
        n_files = len(T.list_files(spark, path, "part-*"))
        rows.append(read_warehouse_csv(spark, kind, path).agg(
            F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"), F.lit(n_files).alias("files")))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result
