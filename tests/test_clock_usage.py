"""Clock usage per game and side against a plain-Python walk over the movetext."""

import re

from rookery.operators import games as G
from rookery.operators import pgn
from rookery.schemas import read_table
from tests.conftest import data_dir
from tests.test_pgn import META

CLK = re.compile(r"\[%clk (\d+):(\d\d):(\d\d)\]")
PLY = re.compile(rf"^(?:{pgn.MOVE_BODY})(?:{pgn.GLYPH})?$")


def brute_force(moves: str, inc: int) -> dict:
    """``side -> (clocks, timed, total, max, avg, final)`` by walking the tokens."""
    ply, own = 0, {"white": [], "black": []}
    for tok in re.findall(pgn.TOKEN_PATTERN, moves):
        if tok.startswith("{"):
            for h, m, s in CLK.findall(tok):
                if ply > 0:
                    own["white" if ply % 2 else "black"].append(int(h) * 3600 + int(m) * 60 + int(s))
        elif PLY.match(tok):
            ply += 1
    out = {}
    for side, c in own.items():
        if not c:
            continue
        spent = [a - b + inc for a, b in zip(c, c[1:])]
        out[side] = (len(c), len(spent), sum(spent), max(spent) if spent else None,
                     sum(spent) / len(spent) if spent else None, c[-1])
    return out


def spark_result(df) -> dict:
    got = {}
    for r in df.collect():
        got.setdefault(r.id, {})[r.side] = (r.clocks, r.timed_moves, r.total_spent, r.max_spent,
                                            r.avg_spent, r.final_clock)
    return got


def test_made_up_games(spark):
    # Made-up games: clocks on every ply with an increment, a clock before the
    # first move, a castle and a glyph between clocks, and no clocks at all.
    games = [
        ("1. e4 { [%clk 0:03:00] } 1... e5 { [%clk 0:02:59] } 2. Nf3 { [%clk 0:02:50] } "
         "2... Nc6!? { [%eval 0.3] [%clk 0:02:40] } 3. Bc4 { [%clk 0:02:45] } 1-0", "180+2"),
        ("{ [%clk 0:05:00] } 1. d4 { [%clk 0:04:58] } 1... d5 2. c4 { [%clk 0:04:30] } "
         "2... e6 { [%clk 0:04:10] } 3. O-O { [%clk 0:04:31] } 1-0", "300+0"),
        ("1. e4 e5 2. Nf3 1-0", "-"),
    ]
    rows = []
    for moves, tc in games:
        meta = META.replace('[TimeControl "180+2"]', f'[TimeControl "{tc}"]')
        rows.append((meta, moves))
    raw = spark.createDataFrame(rows, "metadata string, moves string")
    parsed = pgn.accepted(pgn.parse_games(pgn.distinct_games(raw))).cache()
    assert parsed.count() == 3
    got = spark_result(G.clock_usage(parsed))
    ids = {r.moves: r.id for r in parsed.select("id", "moves").collect()}
    incs = [2, 0, 0]
    for (moves, _), inc in zip(games, incs):
        assert got.get(ids[moves], {}) == brute_force(moves, inc)
    first = got[ids[games[0][0]]]
    assert first["white"] == (3, 2, 19, 12, 9.5, 165)
    assert first["black"] == (2, 1, 21, 21, 21.0, 160)
    assert ids[games[2][0]] not in got


def test_odd_tables_match_brute_force(spark):
    raw = read_table(spark, data_dir("odd"), "pgn_games")
    parsed = pgn.accepted(pgn.parse_games(pgn.distinct_games(raw))).cache()
    got = spark_result(G.clock_usage(parsed))
    expected = {}
    for r in parsed.select("id", "metadata", "moves").collect():
        m = re.search(r'^\[TimeControl "([0-9]+)\+([0-9]+)"\]$', r.metadata, re.M)
        b = brute_force(r.moves, int(m.group(2)) if m else 0)
        if b:
            expected[r.id] = b
    assert expected
    assert got == expected
