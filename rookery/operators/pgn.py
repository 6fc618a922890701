"""Parsing and validation of raw PGN games with built-in Spark expressions.

A raw game is ``(metadata, moves)``: its tag lines and its movetext. Parsing
is a per-row projection (no shuffle, no Python): tags become an array of
``(name, value)`` structs, movetext becomes an ordered array of entry strings
(moves, glyphs and ``[%...]`` commands), and every rule that a game breaks
adds a message to ``errors``. A game is accepted when ``errors`` is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.codes import (
    KNOWN_TAGS, NAG_CODES, REQUIRED_TAGS, RESULT_CODES, ROLE_CODES,
    TERMINATION_CODES, TITLES, file_code, lookup, rank_code,
)
from rookery.functions.keys import game_key

# Movetext tokens: a {comment} (possibly unterminated), a parenthesis, a stray
# closing brace, or a run of other non-space characters.
TOKEN_PATTERN = r"\{[^}]*\}?|[()]|\}|[^\s{}()]+"
# Body of a SAN move: piece move or pawn move, castling, drop, null move; then check or mate.
MOVE_BODY = r"(?:[KQRBN]?[a-h]?[1-8]?x?[a-h][1-8](?:=[QRBN])?|O-O-O|O-O|[KQRBNP]@[a-h][1-8]|--)[+#]?"
# Suffix annotation glyphs, longest first.
GLYPH = r"!!|\?\?|!\?|\?!|!|\?"
MOVE_TOKEN = rf"^({MOVE_BODY})((?:{GLYPH})?)$"
MOVE_NUMBER = r"^[0-9]+\.+$"
RESULTS = ["1-0", "0-1", "1/2-1/2", "*"]
COMMAND = r"\[%[^\]]*\]"
CLOCK = r"^\[%clk ([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\]$"
EVAL = r"^\[%eval ([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\]$"
MATE = r"^\[%eval #([+-]?[0-9]+)\]$"
TAG_LINE = r'(?s)^\[\S+ ".*"\]\z'
# Any valid token outside comments: move number, result, parenthesis, move
# (with optional glyph suffix), numeric glyph $1..$6 or a glyph alone.
VALID_TOKEN = (rf"^(?:[0-9]+\.+|1-0|0-1|1/2-1/2|\*|[()]|{MOVE_BODY}(?:{GLYPH})?"
               rf"|\$[1-6]|{GLYPH})$")
# A clock under 24 hours, and a decimal or mate score.
_CLOCK_COMMAND = r"clk (?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_SCORE_COMMAND = r"eval (?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)|#[+-]?[0-9]+)"
CLOCK_UNDER_24 = rf"^\[%{_CLOCK_COMMAND}\]$"
SCORE = rf"^\[%{_SCORE_COMMAND}\]$"

# The next entry of a movetext without errors, as its only group, or an empty
# group at the end. Each match begins where the last one ended, so it stops at
# the first error. Outside comments no valid text holds "]": right after one, a
# comment goes on. Possessive loops need no stack, however long the text.
_END = r"(?:(?= )|(?![^\s{}()]))"
_COMMENT_TEXT = r"[^}\[]*+(?:\[(?!%)[^}\[]*+)*+"
_NUMBER = rf"[0-9]++\.++{_END}"
# Text without entries outside comments, then the start of a comment up to its first command, if it has one.
_BETWEEN = (rf"\s*+(?:{_NUMBER}\s*+)?+(?:\s++|{_NUMBER}|\{{{_COMMENT_TEXT}\}}|[()]|(?:1-0|0-1|1/2-1/2|\*){_END})*+"
            rf"(?:\{{{_COMMENT_TEXT}(?=\[)|(?!\[))")
# What mostly stands between two entries. Other text, and entries not found after this, take the longer way.
_MOSTLY = r"(?<=\]) (?:(?=\[)|\} (?:[0-9]++\.++ )?+(?=[a-hKQRBNO]))|(?<!\]) \{ (?=\[)"
NEXT_ENTRY = (
    rf"\G(?:{_MOSTLY}|(?<=\]){_COMMENT_TEXT}(?:(?=\[)|\}}{_BETWEEN})|(?<!\]){_BETWEEN})"
    rf"(?:(\[%(?:{_CLOCK_COMMAND}|{_SCORE_COMMAND})\]|{MOVE_BODY}(?=(?:{GLYPH})?{_END})|(?:\$[1-6]|{GLYPH}){_END})|\z)")
# A comment, as its only group, or a pair of parentheses with none inside but in comments.
VARIATION = r"(\{[^}]*+\}?+)|\((?:[^(){}]++|\{[^}]*+\}?+)*+\)"


def _re(pattern: str) -> Column:
    return F.lit(pattern)


# ---------------------------------------------------------------- tags

def tag_array(metadata: Column) -> Column:
    """Tag lines as ``array<struct<name, value, ok>>``, in order.

    ``name`` runs from after ``[`` to the first space; ``value`` lies between
    the first and the last double quote; ``ok`` says the line has the
    ``[Name "Value"]`` shape.
    """
    lines = F.filter(F.split(metadata, "\n"), lambda l: l != "")
    return F.transform(lines, lambda l: F.struct(
        F.regexp_extract(l, r"^\[([^ ]*)", 1).alias("name"),
        F.regexp_extract(l, r'(?s)^[^"]*"(.*)"', 1).alias("value"),
        l.rlike(TAG_LINE).alias("ok"),
    ))


def tag(tags: Column, name: str) -> Column:
    """Value of tag ``name``; a repeated tag gives its last value; absent gives null. Malformed lines are no tags."""
    tags = F.reverse(F.when(F.array_contains(tags["ok"], False), F.filter(tags, lambda t: t["ok"])).otherwise(tags))
    return F.get(tags["value"], F.array_position(tags["name"], name).cast("int") - 1)


def tag_values(tags: Column) -> Column:
    """Struct of the values of every known tag (null when absent), so later
    projections read each value once instead of searching the tags again."""
    return F.struct(*[tag(tags, name).alias(name) for name in KNOWN_TAGS])


def _values(tags: Column, values: Column | None) -> dict[str, Column]:
    if values is None:
        return {name: tag(tags, name) for name in KNOWN_TAGS}
    return {name: values[name] for name in KNOWN_TAGS}


# Patterns of whole values end in \z, as $ also matches before a last line break.
def _digits_int(v: Column) -> Column:
    return F.when(v.rlike(r"^[0-9]+\z"), v.try_cast("int"))


def _signed_int(v: Column) -> Column:
    return F.when(v.rlike(r"^[+-]?[0-9]+\z"), v.try_cast("int"))


def _pgn_date_ok(v: Column) -> Column:
    return v.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z") & F.translate(v, ".", "-").try_cast("date").isNotNull()


def _pgn_time_ok(v: Column) -> Column:
    return v.rlike(r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")


def game_time(utc_date: Column, utc_time: Column) -> Column:
    """UTCDate ``yyyy.MM.dd`` and UTCTime ``HH:mm:ss`` as a UTC timestamp, or null."""
    ok = _pgn_date_ok(utc_date) & _pgn_time_ok(utc_time)
    return F.when(ok, F.concat(F.translate(utc_date, ".", "-"), F.lit(" "), utc_time, F.lit("+00:00")).try_cast("timestamp"))


def header_columns(tags: Column, values: Column | None = None) -> list[Column]:
    """Typed header columns of a game; anything missing or invalid is null.
    ``values`` is the game's :func:`tag_values` when already computed."""
    t = _values(tags, values)
    tc = t["TimeControl"]
    tc_ok = tc.rlike(r"^[0-9]+\+[0-9]+\z")
    return [
        t["Event"].alias("event_name"),
        t["Site"].alias("link"),
        game_time(t["UTCDate"], t["UTCTime"]).alias("game_time"),
        t["White"].alias("white_player_name"),
        _digits_int(t["WhiteElo"]).alias("white_player_elo"),
        F.when(t["WhiteTitle"].isin(TITLES), t["WhiteTitle"]).alias("white_player_title"),
        t["Black"].alias("black_player_name"),
        _digits_int(t["BlackElo"]).alias("black_player_elo"),
        F.when(t["BlackTitle"].isin(TITLES), t["BlackTitle"]).alias("black_player_title"),
        lookup(RESULT_CODES, t["Result"]).cast("tinyint").alias("result"),
        _signed_int(t["WhiteRatingDiff"]).alias("rating_outcome_for_white"),
        _signed_int(t["BlackRatingDiff"]).alias("rating_outcome_for_black"),
        t["ECO"].alias("eco"),
        t["Opening"].alias("opening"),
        F.when(tc_ok, F.split_part(tc, F.lit("+"), F.lit(1)).try_cast("int")).alias("timecontrol_duration"),
        F.when(tc_ok, F.split_part(tc, F.lit("+"), F.lit(2)).try_cast("int")).alias("timecontrol_increment"),
        lookup(TERMINATION_CODES, t["Termination"]).cast("int").alias("termination"),
        # The UTC day is the UTCDate itself whenever the timestamp is valid.
        F.when(game_time(t["UTCDate"], t["UTCTime"]).isNotNull(),
               F.regexp_replace(t["UTCDate"], r"\.", "-")).alias("utc_day"),
    ]


def tag_errors(tags: Column, values: Column | None = None) -> Column:
    """Messages for unknown tags, malformed lines, missing and invalid values.
    ``values`` is the game's :func:`tag_values` when already computed."""
    t = _values(tags, values)
    unknown = F.transform(
        F.filter(tags, lambda x: x["ok"] & ~F.array_contains(F.array(*[F.lit(n) for n in KNOWN_TAGS]), x["name"])),
        lambda x: F.concat(F.lit("Unexpected header: "), x["name"], F.lit(" = "), x["value"]))
    malformed = F.transform(F.filter(tags, lambda x: ~x["ok"]),
                            lambda x: F.concat(F.lit("Malformed tag line for "), x["name"]))
    missing = [F.when(t[n].isNull(), F.lit(f"Missing tag: {n}")) for n in REQUIRED_TAGS]

    def bad(name: str, valid: Column, message: str | None = None) -> Column:
        v = t[name]
        msg = F.concat(F.lit(message or f"Invalid {name}: "), v)
        return F.when(v.isNotNull() & ~F.coalesce(valid, F.lit(False)), msg)

    tc = t["TimeControl"]
    invalid = [
        bad("WhiteElo", _digits_int(t["WhiteElo"]).isNotNull()),
        bad("BlackElo", _digits_int(t["BlackElo"]).isNotNull()),
        bad("WhiteTitle", t["WhiteTitle"].isin(TITLES), "Unexpected player title: "),
        bad("BlackTitle", t["BlackTitle"].isin(TITLES), "Unexpected player title: "),
        bad("Result", t["Result"].isin(RESULTS)),
        bad("UTCDate", _pgn_date_ok(t["UTCDate"])),
        bad("UTCTime", _pgn_time_ok(t["UTCTime"])),
        bad("Date", _pgn_date_ok(t["Date"])),
        bad("Round", t["Round"] == "-"),
        bad("WhiteRatingDiff", _signed_int(t["WhiteRatingDiff"]).isNotNull()),
        bad("BlackRatingDiff", _signed_int(t["BlackRatingDiff"]).isNotNull()),
        bad("TimeControl", (tc == "-") | (
            tc.rlike(r"^[0-9]+\+[0-9]+\z")
            & F.split_part(tc, F.lit("+"), F.lit(1)).try_cast("int").isNotNull()
            & F.split_part(tc, F.lit("+"), F.lit(2)).try_cast("int").isNotNull())),
        bad("Termination", t["Termination"].isin(list(TERMINATION_CODES)), "Unexpected termination: "),
    ]
    return F.concat(unknown, malformed, F.array_compact(F.array(*missing, *invalid)))


# ---------------------------------------------------------------- movetext

def movetext_tokens(moves: Column) -> Column:
    """Movetext split into comments, parentheses and space-separated tokens."""
    return F.regexp_extract_all(moves, _re(TOKEN_PATTERN), F.lit(0))


def main_line(tokens: Column) -> Column:
    """The tokens outside all parentheses. One left open hides the rest; a closing one too many has no effect."""
    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kept"))

    def read(state: Column, token: Column) -> Column:
        depth = (F.when(token == "(", state["depth"] + 1).when(token == ")", F.greatest(state["depth"] - 1, F.lit(0)))
                 .otherwise(state["depth"]))
        outside = (state["depth"] == 0) & ~token.isin("(", ")")
        return F.struct(depth.alias("depth"), F.when(outside, F.array_append(state["kept"], token)).otherwise(state["kept"]).alias("kept"))

    return F.when(F.array_contains(tokens, "("), F.aggregate(tokens, start, read, lambda state: state["kept"])).otherwise(tokens)


def main_line_entries(moves: Column, entries: Column) -> Column:
    """Those of a game's ``entries`` that stand outside parentheses.

    Variations are cut out of the text, inner ones first. Texts that still hold
    an opening parenthesis or have errors are read token by token.
    """
    text = moves
    for _ in range(2):
        text = F.regexp_replace(text, VARIATION, "$1 ")
    found = F.regexp_extract_all(text, _re(NEXT_ENTRY), F.lit(1))
    return (F.when(~moves.contains("("), entries)
            .when(~text.contains("(") & (F.try_element_at(found, F.lit(-1)) == ""), F.array_remove(found, ""))
            .otherwise(movetext_entries(main_line(movetext_tokens(moves)))))


def _is_glyph_token(t: Column) -> Column:
    return t.rlike(rf"^\$[0-9]+$") | t.rlike(rf"^(?:{GLYPH})$")


def movetext_entries(tokens: Column) -> Column:
    """Ordered entry strings: each move (glyph suffix cut off), each glyph and
    each ``[%...]`` command inside a comment. Move numbers, parentheses,
    results and plain comment text give no entry."""
    def per_token(t: Column) -> Column:
        san = F.regexp_extract(t, MOVE_TOKEN, 1)
        glyph = F.regexp_extract(t, MOVE_TOKEN, 2)
        return (
            F.when(t.startswith("{"), F.regexp_extract_all(t, _re(COMMAND), F.lit(0)))
            .when(t.rlike(MOVE_TOKEN),
                  F.when(glyph == "", F.array(san)).otherwise(F.array(san, glyph)))
            .when(_is_glyph_token(t), F.array(t))
            .otherwise(F.array().cast("array<string>"))
        )
    return F.flatten(F.transform(tokens, per_token))


def movetext_errors(tokens: Column, entries: Column) -> Column:
    """Messages for tokens that are no move, number, glyph, comment,
    parenthesis or result, for glyphs outside $1..$6, and for commands other
    than a valid ``%clk`` (under 24 hours) or ``%eval``."""
    def valid_token(t: Column) -> Column:
        comment_ok = t.rlike(r"^\{[^}]*\}$") & (
            F.size(F.regexp_extract_all(t, F.lit(r"\[%"), F.lit(0)))
            == F.size(F.regexp_extract_all(t, _re(COMMAND), F.lit(0))))
        return F.when(t.startswith("{"), comment_ok).otherwise(t.rlike(VALID_TOKEN))
    bad_tokens = F.transform(F.filter(tokens, lambda t: ~valid_token(t)),
                             lambda t: F.concat(F.lit("Unexpected token: "), t))

    def valid_command(e: Column) -> Column:
        return F.when(e.startswith("[%clk"), e.rlike(CLOCK_UNDER_24)).otherwise(e.rlike(SCORE))

    bad_commands = F.transform(
        F.filter(entries, lambda e: e.startswith("[%") & ~valid_command(e)),
        lambda e: F.when(e.rlike(r"^\[%(clk|eval)[ \]]"), F.concat(F.lit("Invalid command value: "), e))
        .otherwise(F.concat(F.lit("Unexpected command: "), e)))
    return F.concat(bad_tokens, bad_commands)


# ---------------------------------------------------------------- games

def with_game_key(raw: DataFrame) -> DataFrame:
    """Adds ``id``, the content key of ``(metadata, moves)``."""
    return raw.withColumn("id", game_key(F.col("metadata"), F.col("moves")))


def distinct_games(raw: DataFrame) -> DataFrame:
    """One row per distinct content key: ``id, metadata, moves``.

    ``dropDuplicates`` aggregates partially before its shuffle, so a game
    delivered many times is collapsed inside each map task first.
    """
    return with_game_key(raw).select("id", "metadata", "moves").dropDuplicates(["id"])


def parse_games(games: DataFrame) -> DataFrame:
    """Adds ``tags``, ``tag_values``, ``entries`` and ``errors`` to rows with
    ``metadata`` and ``moves``."""
    read = games.select(
        "*",
        tag_array(F.col("metadata")).alias("tags"),
        F.regexp_extract_all("moves", _re(NEXT_ENTRY), F.lit(1)).alias("_found"),
    )
    # Most movetexts have no error. Only the others are read token by token.
    clean = F.coalesce(F.try_element_at("_found", F.lit(-1)) == "", F.lit(False))
    tokens = movetext_tokens(F.col("moves"))
    parsed = read.select(
        *games.columns, "tags", tag_values(F.col("tags")).alias("tag_values"), clean.alias("_clean"),
        F.when(clean, F.array_remove("_found", "")).otherwise(movetext_entries(tokens)).alias("entries"))
    return parsed.withColumn("errors", F.concat(
        tag_errors(F.col("tags"), F.col("tag_values")),
        F.when(F.col("_clean"), F.array().cast("array<string>")).otherwise(movetext_errors(tokens, F.col("entries"))))
    ).drop("_clean")


def with_headers(parsed: DataFrame) -> DataFrame:
    """Adds the typed header columns computed from ``tags`` (or from
    ``tag_values`` when the parse kept them)."""
    values = F.col("tag_values") if "tag_values" in parsed.columns else None
    return parsed.select("*", *header_columns(F.col("tags"), values))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.size("errors") == 0)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.size("errors") > 0)


# ---------------------------------------------------------------- entries

def explode_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry: ``id, move_id, entry``; ``move_id`` counts from 1."""
    return parsed.select("id", F.posexplode("entries").alias("pos", "entry")).select(
        "id", (F.col("pos") + 1).cast("int").alias("move_id"), "entry")


def entry_kind(e: Column) -> Column:
    return (
        F.when(e.startswith("[%clk"), "clock")
        .when(e.startswith("[%eval #"), "mate")
        .when(e.startswith("[%eval"), "eval")
        .when(e.startswith("$") | e.startswith("!") | e.startswith("?"), "nag")
        .when(e.startswith("O-O"), "castle")
        .when(e.contains("@"), "drop")
        .when(e.startswith("--"), "null")
        .otherwise("move")
    )


def clock_seconds(e: Column) -> Column:
    """Seconds left on the clock of a ``[%clk H:MM:SS]`` entry."""
    return (F.substring_index(F.substring(e, 7, 2), ":", 1).cast("int") * 3600
            + F.substring(e, -6, 2).cast("int") * 60
            + F.substring(e, -3, 2).cast("int"))


def eval_score(e: Column) -> Column:
    """The decimal score of an ``[%eval 1.5]`` entry, as text."""
    return F.substring(e, F.lit(8), F.length(e) - 8)


def is_ply(kind: Column) -> Column:
    """Entries that are a half-move of one side: moves, castles, drops, null moves."""
    return kind.isin("move", "castle", "drop", "null")


def decode_entries(entries: DataFrame) -> DataFrame:
    """Typed entry columns: ``kind, san, nag, clock, eval, mate``."""
    e = F.col("entry")
    kind = entry_kind(e)
    clock = clock_seconds(e)
    return entries.select(
        "*",
        kind.alias("kind"),
    ).select(
        "*",
        F.when(F.col("kind").isin("move", "castle", "drop", "null"), e).alias("san"),
        F.when(F.col("kind") == "nag",
               F.when(e.startswith("$"), F.substring(e, 2, 10).cast("int") - 1)
               .otherwise(lookup(NAG_CODES, e))).cast("int").alias("nag"),
        F.when(F.col("kind") == "clock", clock).cast("int").alias("clock"),
        F.when(F.col("kind") == "eval", eval_score(e).cast("float")).alias("eval"),
        F.when(F.col("kind") == "mate", F.regexp_extract(e, MATE, 1).cast("int")).alias("mate"),
    )


def move_fields(san: Column, kind: Column) -> list[Column]:
    """Piece, origin hint, target, capture, promotion, castle side, check and
    mate of a SAN move, read from the notation only (no board is replayed)."""
    square = F.rtrim(F.substring_index(san, "=", 1), F.lit("+#"))
    before = F.substring(square, F.lit(1), F.length(square) - 2)
    piece = lookup(ROLE_CODES, F.substring(san, 1, 1))
    is_move = kind == "move"
    is_drop = kind == "drop"
    return [
        F.when(is_move, F.coalesce(piece, F.lit(0))).when(is_drop, piece).cast("tinyint").alias("role"),
        F.when(is_move, file_code(F.translate(before, "KQRBNx12345678", ""))).alias("from_file"),
        F.when(is_move, rank_code(F.translate(before, "KQRBNxabcdefgh", ""))).alias("from_rank"),
        F.when(is_move | is_drop, file_code(F.substring(square, -2, 1))).alias("to_file"),
        F.when(is_move | is_drop, rank_code(F.substring(square, -1, 1))).alias("to_rank"),
        san.contains("x").alias("capture"),
        F.when(is_move & san.contains("="), lookup(ROLE_CODES, F.substring(F.substring_index(san, "=", -1), 1, 1)))
        .cast("tinyint").alias("promotion"),
        F.when(kind == "castle", F.when(san.startswith("O-O-O"), 1).otherwise(0))
        .cast("tinyint").alias("castle_side"),
        san.endswith("+").alias("is_check"),
        san.endswith("#").alias("is_checkmate"),
    ]
