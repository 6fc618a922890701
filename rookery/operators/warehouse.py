"""Queries over the warehouse games, moves and evals tables.

Aggregations pre-aggregate on their keys before any join, so a key that holds
a large share of the rows (a hot opening, a bot player, a game loaded many
times) is collapsed inside each map task instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def games_count(games: DataFrame) -> DataFrame:
    """Number of rows of the games table, repeats and nulls included."""
    return games.agg(F.count(F.lit(1)).alias("games"))


def opening_avg_elo(games: DataFrame) -> DataFrame:
    """Every games row with the mean white Elo of all rows of its opening.

    The means are a partial-then-final aggregate by opening joined back on a
    null-safe key (null openings form their own group), instead of a window
    that would sort a hot opening inside one task. The aggregate has one row
    per opening, so adaptive execution turns the join into a broadcast when
    its measured size is small.
    """
    means = games.groupBy("opening").agg(F.avg("white_player_elo").alias("avg_white_elo"))
    g = games.select("id", "opening", "white_player_elo")
    return (g.join(means.withColumnRenamed("opening", "_opening"),
                   g["opening"].eqNullSafe(F.col("_opening")), "left")
            .select("id", "opening", "white_player_elo", "avg_white_elo"))


def opening_avg_elo_window(games: DataFrame) -> DataFrame:
    """The same rows as :func:`opening_avg_elo`, written as the window query."""
    w = Window.partitionBy("opening")
    return games.select("id", "opening", "white_player_elo",
                        F.avg("white_player_elo").over(w).alias("avg_white_elo"))


def opening_avg_elo_count(games: DataFrame) -> DataFrame:
    """Row count of the per-opening mean query: the window adds a column and
    keeps every row, so the count is the table's row count (Catalyst removes
    the unused window from the plan as well)."""
    return opening_avg_elo_window(games).agg(F.count(F.lit(1)).alias("rows"))


def moves_join_games(moves: DataFrame, games: DataFrame) -> DataFrame:
    """Number of (move, game) pairs of the inner join on ``game_id = id``.

    Both sides are first counted per key; the pair count is the sum over
    matching keys of the two counts' product, so no row is paired twice and
    a game id repeated many times costs one row per map task.
    """
    m = moves.groupBy("game_id").agg(F.count(F.lit(1)).alias("m"))
    g = games.groupBy("id").agg(F.count(F.lit(1)).alias("g"))
    return (m.join(g, m["game_id"] == g["id"], "inner")
            .agg(F.coalesce(F.sum(F.col("m") * F.col("g")), F.lit(0)).cast("bigint").alias("pairs")))


def moves_join_games_rows(moves: DataFrame, games: DataFrame) -> DataFrame:
    """The join written as in the original SQL, then counted."""
    return moves.join(games, moves["game_id"] == games["id"], "inner").agg(
        F.count(F.lit(1)).alias("pairs"))


def distinct_moves(moves: DataFrame) -> DataFrame:
    """One row per (game_id, move_id); copies share all columns."""
    return moves.dropDuplicates(["game_id", "move_id"])


def game_move_counts(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Per distinct game id: moves, captures, checks and mates (zeros if none)."""
    per_game = (distinct_moves(moves).groupBy("game_id").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if("capture").alias("captures"),
        F.count_if("is_check").alias("checks"),
        F.count_if("is_checkmate").alias("mates")))
    ids = games.select("id").dropDuplicates(["id"])
    j = ids.join(per_game, ids["id"] == per_game["game_id"], "left")
    return j.select("id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                            for c in ("moves", "captures", "checks", "mates")])


def orphan_moves(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Game ids of the moves table missing from the games table, with their
    number of distinct move ids."""
    per_game = (moves.filter(F.col("game_id").isNotNull())
                .select("game_id", "move_id").distinct()
                .groupBy("game_id").agg(F.count(F.lit(1)).alias("moves")))
    ids = games.select("id").filter(F.col("id").isNotNull()).dropDuplicates(["id"])
    return per_game.join(ids, per_game["game_id"] == ids["id"], "left_anti")


def distinct_games(games: DataFrame) -> DataFrame:
    """One row per game id; rows with equal id are copies."""
    return games.dropDuplicates(["id"])


def opening_stats(games: DataFrame) -> DataFrame:
    """Per opening over distinct games: counts of games and results, mean Elo."""
    return distinct_games(games).groupBy("opening").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result") == 1).alias("white_wins"),
        F.count_if(F.col("result") == 0).alias("black_wins"),
        F.count_if(F.col("result") == 2).alias("draws"),
        F.avg("white_player_elo").alias("avg_white_elo"),
        F.avg("black_player_elo").alias("avg_black_elo"),
    )


def opening_result_trends(games: DataFrame) -> DataFrame:
    """Per opening and month (``yyyy-MM`` of ``day``) over distinct games: the
    number of games and the shares won by white, won by black and drawn.

    Games are deduplicated on id first; the grouping aggregates partially in
    every map task, so a popular opening or a busy month is no hotspot.
    """
    g = distinct_games(games).select("opening", F.substring("day", 1, 7).alias("month"), "result")
    n = F.count(F.lit(1))
    return g.groupBy("opening", "month").agg(
        n.alias("games"),
        (F.count_if(F.col("result") == 1) / n).alias("white_share"),
        (F.count_if(F.col("result") == 0) / n).alias("black_share"),
        (F.count_if(F.col("result") == 2) / n).alias("draw_share"),
    )


def player_activity(games: DataFrame) -> DataFrame:
    """Per player name over distinct games: games, games as white, wins, mean own Elo.

    Each game yields one row per side; the grouping by name aggregates
    partially first, so a player in a large share of the games is no hotspot.
    """
    sides = F.array(
        F.struct(F.col("white_player_name").alias("player"), F.lit(True).alias("white"),
                 (F.col("result") == 1).alias("won"), F.col("white_player_elo").alias("elo")),
        F.struct(F.col("black_player_name").alias("player"), F.lit(False).alias("white"),
                 (F.col("result") == 0).alias("won"), F.col("black_player_elo").alias("elo")),
    )
    s = distinct_games(games).select(F.inline(sides))
    return s.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("white").alias("white_games"),
        F.count_if("won").alias("wins"),
        F.avg("elo").alias("avg_elo"),
    )


# Width of the move_id ranges that windows run over. After copies are removed
# a range holds at most this many rows of one game, so a game with a very
# large share of the rows is spread over many tasks.
MOVE_CHUNK = 1024


def eval_swings(evals: DataFrame) -> DataFrame:
    """Per game: number of scores, largest change between consecutive scores
    (by move_id) and the later score's move_id (smallest on ties).

    Consecutive pairs are found inside fixed move_id ranges of each game
    (``MOVE_CHUNK``); each range is then summarized by its count, its best
    swing and its first and last score, and the pairs that cross from one
    range to the next come from those one-row summaries. No window ever
    holds more than ``MOVE_CHUNK`` rows of a game, and the per-game results
    are partial-then-final aggregates.
    """
    e = (evals.dropDuplicates(["game_id", "move_id"]).select("game_id", "move_id", "eval")
         .withColumn("chunk", F.floor(F.col("move_id") / MOVE_CHUNK)))
    w = Window.partitionBy("game_id", "chunk").orderBy("move_id")
    d = e.withColumn("swing", F.abs(F.col("eval") - F.lag("eval").over(w)).cast("float"))
    per_chunk = d.groupBy("game_id", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("swing").isNotNull(),
                     F.struct(F.col("swing"), (-F.col("move_id")).alias("neg_move_id")))).alias("inner"),
        F.min(F.struct("move_id", "eval")).alias("first"),
        F.max(F.struct("move_id", "eval")).alias("last"),
    )
    prev_last = F.lag("last").over(Window.partitionBy("game_id").orderBy("chunk"))
    edge = F.when(prev_last.isNotNull(), F.struct(
        F.abs(F.col("first.eval") - prev_last["eval"]).cast("float").alias("swing"),
        (-F.col("first.move_id")).alias("neg_move_id")))
    chunks = per_chunk.select("game_id", "n", F.greatest("inner", edge).alias("best"))
    return chunks.groupBy("game_id").agg(
        F.sum("n").cast("bigint").alias("evals"), F.max("best").alias("b")).select(
        "game_id", "evals", F.col("b.swing").alias("max_swing"),
        (-F.col("b.neg_move_id")).cast("int").alias("swing_move_id"))


def eval_move_pairs(moves: DataFrame, evals: DataFrame) -> DataFrame:
    """Each distinct score with the move row just before it in the same game.

    An as-of join: scores and moves are merged into one ordered stream per
    move_id range of a game (``MOVE_CHUNK``), and each score takes the last
    move seen before it in its range. A score with no earlier move in its
    range takes the carry-in of the range: the last move of the nearest
    earlier range. Carry-ins come from one summary row per range, built from
    the tables with map-side partial aggregates (copies do not change a
    maximum), so the summary costs a column scan and a small shuffle. No
    score is compared with every move, and no window holds more than one
    range of a game.
    """
    chunk = F.floor(F.col("move_id") / MOVE_CHUNK).alias("chunk")
    mv = F.struct("move_id", "to_file", "to_rank", "capture", "is_check", "is_checkmate").alias("mv")
    m = distinct_moves(moves).select("game_id", "move_id", F.lit(None).cast("float").alias("eval"), mv)
    e = evals.dropDuplicates(["game_id", "move_id"]).select(
        "game_id", "move_id", "eval", F.lit(None).cast(m.schema["mv"].dataType).alias("mv"))
    u = m.unionByName(e).withColumn("is_eval", F.col("mv").isNull()).withColumn("chunk", chunk)
    # A score sorts before a move with the same move_id: only strictly earlier moves count.
    w = (Window.partitionBy("game_id", "chunk").orderBy("move_id", F.desc("is_eval"))
         .rowsBetween(Window.unboundedPreceding, -1))
    p = u.withColumn("prev", F.last("mv", ignorenulls=True).over(w)).filter("is_eval")

    move_ranges = moves.groupBy("game_id", chunk).agg(F.max(mv).alias("last_mv"))
    score_ranges = evals.select("game_id", chunk).distinct().select(
        "game_id", "chunk", F.lit(None).cast(m.schema["mv"].dataType).alias("last_mv"))
    ranges = move_ranges.unionByName(score_ranges).groupBy("game_id", "chunk").agg(
        F.max("last_mv").alias("last_mv"))
    earlier = Window.partitionBy("game_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = ranges.select("game_id", "chunk", F.last("last_mv", ignorenulls=True).over(earlier).alias("carry"))
    j = p.join(carry, ["game_id", "chunk"], "left").withColumn("prev", F.coalesce("prev", "carry"))
    return j.select(
        "game_id", F.col("move_id").alias("eval_move_id"), "eval",
        F.col("prev.move_id").alias("move_id"), F.col("prev.to_file").alias("to_file"),
        F.col("prev.to_rank").alias("to_rank"), F.col("prev.capture").alias("capture"),
        F.col("prev.is_check").alias("is_check"), F.col("prev.is_checkmate").alias("is_checkmate"),
    )


def games_for_days(games_by_day: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Rows whose ``day`` text lies in ``[first_day, last_day]``.

    On a table partitioned by ``day`` the filter prunes partitions, so only
    the chosen days are read.
    """
    return games_by_day.filter((F.col("day") >= first_day) & (F.col("day") <= last_day))
