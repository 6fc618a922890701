"""Warehouse rows from parsed games: games, moves, evals, nested records,
dead letters and serving rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.codes import KNOWN_TAGS
from rookery.operators import pgn
from rookery.operators.entries import decode_entries
from rookery.schemas import GAMES_COLUMNS, MOVES_COLUMNS


def games_table(parsed_accepted: DataFrame) -> DataFrame:
    """The 19-column warehouse games row of each accepted game.

    Black columns come before white ones; ``game_date`` is epoch seconds and
    ``day`` the UTC date, or ``0000-00-00`` when the time is unknown.
    """
    h = pgn.with_headers(parsed_accepted)
    return h.select(
        "id", "event_name", "link",
        F.unix_seconds("game_time").alias("game_date"),
        "black_player_name", "black_player_elo", "black_player_title",
        "white_player_name", "white_player_elo", "white_player_title",
        "result", "rating_outcome_for_white", "rating_outcome_for_black",
        "eco", "opening", "timecontrol_duration", "timecontrol_increment", "termination",
        F.coalesce(F.col("utc_day"), F.lit("0000-00-00")).alias("day"),
    ).select(*GAMES_COLUMNS)


def game_headers(parsed: DataFrame) -> DataFrame:
    """Typed header columns of every parsed game, valid or not."""
    return pgn.with_headers(parsed).select(
        "id", "event_name", "link", "game_time",
        "white_player_name", "white_player_elo", "white_player_title",
        "black_player_name", "black_player_elo", "black_player_title",
        "result", "rating_outcome_for_white", "rating_outcome_for_black",
        "eco", "opening", "timecontrol_duration", "timecontrol_increment", "termination",
    )


def game_entries(parsed_accepted: DataFrame) -> DataFrame:
    """One row per movetext entry: ``id, move_id, kind, san, nag, clock, eval, mate``."""
    return pgn.decode_entries(pgn.explode_entries(parsed_accepted)).select(
        "id", "move_id", "kind", "san", "nag", "clock", "eval", "mate")


def move_details(parsed_accepted: DataFrame) -> DataFrame:
    """Decoded move, castle, drop and null-move entries."""
    e = game_entries(parsed_accepted).filter(F.col("kind").isin("move", "castle", "drop", "null"))
    return e.select("id", "move_id", *pgn.move_fields(F.col("san"), F.col("kind")))


def moves_table(parsed_accepted: DataFrame) -> DataFrame:
    """One warehouse row per piece or pawn move, numbered by entry.

    Entries are numbered before filtering, so ``move_id`` has gaps where
    glyphs, clocks, scores, castles, drops and null moves stand.
    """
    e = pgn.explode_entries(parsed_accepted)
    kind = pgn.entry_kind(F.col("entry"))
    m = e.filter(kind == "move").select("id", "move_id", *pgn.move_fields(F.col("entry"), F.lit("move")))
    return m.select(
        F.col("id").alias("game_id"), "move_id", "from_file", "from_rank", "to_file", "to_rank",
        "capture", "promotion",
        F.coalesce("is_check", F.lit(False)).alias("is_check"),
        F.coalesce("is_checkmate", F.lit(False)).alias("is_checkmate"),
    ).select(*MOVES_COLUMNS)


def evals_table(parsed_accepted: DataFrame) -> DataFrame:
    """One warehouse row per numeric engine score; mates and clocks give none."""
    e = pgn.explode_entries(parsed_accepted)
    ev = e.filter(pgn.entry_kind(F.col("entry")) == "eval")
    return ev.select(
        F.col("id").alias("game_id"), "move_id",
        pgn.eval_score(F.col("entry")).cast("float").alias("eval"))


def nested_games(parsed_accepted: DataFrame) -> DataFrame:
    """Each accepted game as one nested record: header fields plus its ordered
    list of entries, each with its decoded move, glyph and comment command.

    Entries are decoded inside their own rows, so no shuffle regroups them.
    """
    h = pgn.with_headers(parsed_accepted)

    def player(side: str):
        return F.struct(F.col(f"{side}_player_name").alias("name"), F.col(f"{side}_player_elo").alias("elo"),
                        F.col(f"{side}_player_title").alias("title"))

    return h.select(
        "id", "event_name", "link", F.col("game_time").alias("date"),
        player("black").alias("black_player"), player("white").alias("white_player"),
        "result", "rating_outcome_for_white", "rating_outcome_for_black", "eco", "opening",
        F.when(F.col("timecontrol_duration").isNotNull(), F.struct(
            F.col("timecontrol_duration").alias("duration"),
            F.col("timecontrol_increment").alias("increment"))).alias("timecontrol"),
        "termination",
        decode_entries("entries").alias("game_entries"),
    )


def clocks_by_ply(entries: Column) -> Column:
    """The clocks of a game with the number of the half-move each follows:
    ``array<struct<ply, clock>>``, in order.

    Each half-move is written as ``|`` and each clock as its seconds, joined
    into one text; splitting that text at ``|`` puts in segment k the clocks
    that follow half-move k. One pass over the entries, however long the game.
    """
    def mark(e: Column) -> Column:
        kind = pgn.entry_kind(e)
        return F.when(pgn.is_ply(kind), F.lit("|")).when(kind == "clock", pgn.clock_seconds(e).cast("string"))

    segments = F.split(F.concat_ws(" ", F.transform(entries, mark)), r"\|")
    return F.flatten(F.transform(segments, lambda seg, k: F.transform(
        F.filter(F.split(F.trim(seg), " "), lambda x: x != ""),
        lambda x: F.struct(k.alias("ply"), x.cast("int").alias("clock")))))


def clock_usage(parsed_accepted: DataFrame) -> DataFrame:
    """Per accepted game and side, the time spent on moves, from the clocks.

    Each ``[%clk]`` entry belongs to the half-move before it: odd half-moves
    are white's, even ones black's. Between two consecutive clocks of a side,
    the time spent on the later move is the earlier clock minus the later one
    plus the increment of the time control (0 when it has none). A side's
    first clock has no earlier one, so it times no move.

    The game's entries are walked inside its own row (array functions), so
    nothing is shuffled and a long game never meets another game's rows.

    Columns: ``id, side, clocks, timed_moves, total_spent, max_spent,
    avg_spent, final_clock``; one row per game and side with at least one
    clock.
    """
    h = pgn.with_headers(parsed_accepted).select(
        "id", "entries", F.coalesce("timecontrol_increment", F.lit(0)).alias("inc"))
    timed = h.select("id", "inc", clocks_by_ply(F.col("entries")).alias("clocks"))

    def own(parity: int) -> Column:
        return F.transform(F.filter("clocks", lambda c: (c["ply"] > 0) & (c["ply"] % 2 == parity)),
                           lambda c: c["clock"])

    sides = timed.select("id", "inc", F.inline(F.array(
        F.struct(F.lit("white").alias("side"), own(1).alias("own")),
        F.struct(F.lit("black").alias("side"), own(0).alias("own")),
    ))).filter(F.size("own") > 0)
    # Each array is computed once per row; later steps only read it.
    spent = sides.select("id", "side", "own", F.filter(F.transform("own", lambda x, i: F.when(
        i > 0, F.try_element_at("own", i) - x + F.col("inc"))), lambda x: x.isNotNull()).alias("spent"))
    totals = spent.select("id", "side", "own", "spent",
                          F.aggregate("spent", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("total"))
    n = F.size("spent")
    return totals.select(
        "id", "side",
        F.size("own").alias("clocks"),
        n.alias("timed_moves"),
        F.col("total").alias("total_spent"),
        F.array_max("spent").alias("max_spent"),
        F.when(n > 0, F.col("total") / n).alias("avg_spent"),
        F.try_element_at("own", F.lit(-1)).alias("final_clock"),
    )


def dead_letter(parsed: DataFrame) -> DataFrame:
    """Rejected games with their raw text and every error found."""
    return pgn.rejected(parsed).select("id", "metadata", "moves", "errors")


def dead_letter_errors(parsed: DataFrame) -> DataFrame:
    """One row per error of each rejected game: ``id, error``.

    Games without errors are left out last. A filter on ``errors`` would be
    moved below the parsing, which then runs again for every game.
    """
    return parsed.select("id", F.explode_outer("errors").alias("error")).filter("error IS NOT NULL")


def unexpected_header_counts(parsed: DataFrame) -> DataFrame:
    """Per unknown tag name, the number of distinct games that carry it."""
    names = F.array_distinct(F.transform(F.filter("tags", lambda t: t["ok"]), lambda t: t["name"]))
    unknown = F.filter(names, lambda n: ~F.array_contains(F.array(*[F.lit(k) for k in KNOWN_TAGS]), n))
    return (parsed.select("id", F.explode(unknown).alias("tag"))
            .groupBy("tag").agg(F.count("*").alias("games")))


def serving_games(games: DataFrame) -> DataFrame:
    """The three columns the serving database keeps, one row per id."""
    return games.select("id", "opening", "white_player_elo").dropDuplicates(["id"])


def serving_moves(moves: DataFrame) -> DataFrame:
    """Serving move rows keyed ``game_id:move_id``, one per key."""
    return moves.select(
        F.concat_ws(":", F.col("game_id"), F.col("move_id").cast("string")).alias("id"),
        "game_id",
        *[F.col(c).cast("int").alias(c) for c in ("from_file", "from_rank", "to_file", "to_rank")],
    ).dropDuplicates(["id"])
