"""The tree of openings: every line of first moves that several games share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators import pgn
from rookery.session import materialize


def opening_tree(accepted: DataFrame, first_plies: int = 8) -> DataFrame:
    """One row for each sequence of first moves with which at least two games begin.

    Moves in parentheses do not count, and moves are compared as written.

    The first ``first_plies`` plies of all games are counted, then twice as many
    of those games that still share their line with another, and so on. Long
    lines are therefore only built for games that need them, and the number
    of rounds grows with the logarithm of the longest shared line.
    """
    line = F.filter(pgn.main_line_entries(F.col("moves"), F.col("entries")), lambda e: pgn.is_ply(pgn.entry_kind(e)))
    games = materialize(pgn.with_headers(accepted).select(line.alias("line"), "result", "white_player_elo"), "game_lines")

    def beginning(plies) -> Column:
        return F.array_join(F.slice("line", 1, plies), " ")

    found, done, last = [], 0, first_plies
    while True:
        plies = F.sequence(F.lit(done + 1), F.least(F.size("line"), F.lit(last)))
        counted = (games.filter(F.size("line") > done).select("line", "result", "white_player_elo", F.explode(plies).alias("ply"))
                   .groupBy(beginning(F.col("ply")).alias("moves"), "ply")
                   .agg(F.count("*").alias("games"), *(F.count_if(F.col("result") == code).alias(name) for name, code in
                                                       (("white_wins", 1), ("black_wins", 0), ("draws", 2))),
                        F.avg("white_player_elo").alias("avg_white_elo")).filter("games > 1"))
        found.append(materialize(counted, "shared_lines"))
        shared = found[-1].filter(F.col("ply") == last).select(F.col("moves").alias("shared"))
        if shared.isEmpty():
            return reduce(DataFrame.unionByName, found)
        games = games.join(shared, beginning(last) == F.col("shared"), "left_semi")
        done, last = last, 2 * last
