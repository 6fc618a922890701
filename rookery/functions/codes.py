"""Code tables of the chess data model, as literal maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game result text -> code.
RESULT_CODES = {"0-1": 0, "1-0": 1, "1/2-1/2": 2, "*": 3}

# Termination text -> code.
TERMINATION_CODES = {
    "Normal": 0,
    "Time forfeit": 1,
    "Abandoned": 2,
    "Unterminated": 3,
    "Rules infraction": 4,
}

# Player titles, in code order (FM is 0, WCM is 10).
TITLES = ["FM", "IM", "NM", "BOT", "CM", "GM", "WIM", "WFM", "LM", "WGM", "WCM"]

# Piece letter -> role code; pawn is 0 and has no letter in SAN (P only in drops).
ROLE_CODES = {"P": 0, "N": 1, "B": 2, "R": 3, "Q": 4, "K": 5}

# Suffix annotation glyph -> code; $1..$6 are the same six glyphs, code n - 1.
NAG_CODES = {"!": 0, "?": 1, "!!": 2, "??": 3, "!?": 4, "?!": 5}

# The nineteen tag names a game may carry.
KNOWN_TAGS = [
    "Event", "Site", "Date", "Round", "White", "Black", "Result", "UTCDate", "UTCTime",
    "WhiteElo", "BlackElo", "WhiteTitle", "BlackTitle", "WhiteRatingDiff",
    "BlackRatingDiff", "ECO", "Opening", "TimeControl", "Termination",
]

# Tags a game must have; Date, Round, titles and rating changes are optional.
REQUIRED_TAGS = [
    "Event", "Site", "White", "Black", "Result", "UTCDate", "UTCTime",
    "WhiteElo", "BlackElo", "ECO", "Opening", "TimeControl", "Termination",
]


def literal_map(mapping: dict) -> Column:
    """A map literal built from a small, fixed Python dict."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup(mapping: dict, key: Column) -> Column:
    """``mapping[key]``, or null when the key is absent or null."""
    return F.try_element_at(literal_map(mapping), key)


def file_code(c: Column) -> Column:
    """Board file letter a..h as 0..7; empty or null gives null."""
    return (F.ascii(F.nullif(c, F.lit(""))) - 97).cast("tinyint")


def rank_code(c: Column) -> Column:
    """Board rank digit 1..8 as 0..7; empty or null gives null."""
    return (F.ascii(F.nullif(c, F.lit(""))) - 49).cast("tinyint")
