"""Opening tree, sessions and move quality against plain Python over the tables."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rookery.operators import openings, pgn
from rookery.plans import chess
from tests.conftest import data_dir
from tests.test_pgn import META, parsed

FOLDERS = ["sf0.01", "odd"]
PLY = re.compile(r"(?:[KQRBN]?[a-h]?[1-8]?x?[a-h][1-8](?:=[QRBN])?|O-O-O|O-O|[KQRBNP]@[a-h][1-8]|--)[+#]?")


def read_main_line(moves):
    """[[move, scores, blunder]] outside parentheses, read character by character."""
    line, depth, at = [], 0, 0
    while at < len(moves):
        c = moves[at]
        if c == "{":
            end = moves.index("}", at) + 1
            if depth == 0 and line:
                line[-1][1] += [float(x) for x in re.findall(r"\[%eval ([+-]?[0-9.]+)\]", moves[at:end])]
        elif c in "() \n\r\t":
            depth = max(depth + (c == "(") - (c == ")"), 0)
            end = at + 1
        else:
            end = at + re.match(r"[^\s{}()]+", moves[at:]).end()
            found = PLY.match(moves[at:end])
            if depth == 0 and found:
                line.append([found[0], [], moves[at + found.end():end] == "??"])
            elif depth == 0 and line:
                line[-1][2] |= moves[at:end] in ("??", "$4")
        at = end
    return line


@pytest.fixture(scope="module")
def games(spark):
    """Accepted games of a folder with their headers and main lines."""
    made = {}

    def read(folder):
        if folder not in made:
            rows = pgn.with_headers(pgn.accepted(chess.parsed_distinct(spark, data_dir(folder)))).drop("tags", "entries").collect()
            made[folder] = [(r, read_main_line(r["moves"])) for r in rows]
        return made[folder]
    return read


@pytest.mark.parametrize("folder", FOLDERS)
def test_opening_tree(spark, games, folder):
    shared = defaultdict(list)
    for g, line in games(folder):
        for k in range(1, len(line) + 1):
            shared[" ".join(m[0] for m in line[:k])].append(g)
    expected = {m: (m.count(" ") + 1, len(gs), *(sum(g["result"] == code for g in gs) for code in (1, 0, 2)),
                    pytest.approx(sum(g["white_player_elo"] for g in gs) / len(gs))) for m, gs in shared.items() if len(gs) > 1}
    rows = chess.opening_tree_query(spark, data_dir(folder)).collect()
    assert {r["moves"]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)


def test_long_shared_lines_take_several_rounds(spark):
    # Made-up knight moves: two games part after 40 plies, a third is the beginning of both.
    line = ["Nf3 Nf6 Ng1 Ng8"] * 10
    texts = [" ".join(line + ["e4 *"]), " ".join(line + ["d4 (d3 Nf6) d5 *"]), " ".join(line[:5] + ["*"]), "*", "(e4) *"]
    tree = openings.opening_tree(pgn.accepted(parsed(spark, [(META, t) for t in texts])), first_plies=4).collect()
    assert sorted((r["ply"], r["games"]) for r in tree) == [(k, 3 if k <= 20 else 2) for k in range(1, 41)]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("gap", [3600, 86400 * 20])
def test_player_sessions(spark, games, folder, gap):
    played = defaultdict(list)
    for g, _ in games(folder):
        for side, won in (("white", 1), ("black", 0)):
            played[g[f"{side}_player_name"]].append((g["game_time"].timestamp(), g["result"], won, g[f"rating_outcome_for_{side}"]))
    expected = set()
    for player, own in played.items():
        own.sort(key=lambda x: x[0])
        cuts = [0, *(k for k in range(1, len(own)) if own[k][0] - own[k - 1][0] > gap), len(own)]
        for a, b in zip(cuts, cuts[1:]):
            part = own[a:b]
            changes = [x[3] for x in part if x[3] is not None]
            expected.add((player, part[0][0], part[-1][0], b - a, sum(r == w for _, r, w, _ in part), sum(r == 1 - w for _, r, w, _ in part),
                          sum(r == 2 for _, r, _, _ in part), sum(changes) if changes else None))
    rows = chess.player_sessions_query(spark, data_dir(folder), gap).collect()
    assert {(r[0], r[1].timestamp(), r[2].timestamp(), *r[3:]) for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_player_move_quality(spark, games, folder):
    found = defaultdict(lambda: [0, [], 0])
    for g, line in games(folder):
        for parity, side in enumerate(("white", "black")):
            own = found[g[f"{side}_player_name"]]
            own[0] += 1
            for k in range(parity, len(line), 2):
                own[2] += line[k][2]
                if k and line[k][1] and line[k - 1][1]:
                    own[1].append(max(0, (line[k - 1][1][-1] - line[k][1][-1]) * (1 - 2 * parity)))
    rows = chess.player_move_quality_query(spark, data_dir(folder)).collect()
    assert {r["player"]: tuple(r)[1:] for r in rows} == {
        p: (n, len(losses), pytest.approx(sum(losses) / len(losses)) if losses else None, b) for p, (n, losses, b) in found.items()}
    assert sum(r["scored_moves"] for r in rows) > 100 and sum(r["blunders"] for r in rows) > 0


# Made-up texts with nested, unclosed and commented parentheses.
@pytest.mark.parametrize("moves, entries", [
    ("1. e4 (1. d4 {a ) b} d5) e5 1-0", ["e4", "e5"]),
    ("1. e4 (1. d4 (1. c4) (1. a3 (1. b3)) d5) e5 $4 1-0", ["e4", "e5", "$4"]),
    ("1. e4 {(} (1. d4) e5 {)[%eval 1]} 1-0", ["e4", "e5", "[%eval 1]"]),
    ("1. e4 ) e5 (1. d4) c5 (d5 a6 *", ["e4", "e5", "c5"]),
])
def test_main_line_leaves_variations_out(spark, moves, entries):
    game = spark.createDataFrame([("", moves)], "metadata string, moves string")
    line = pgn.parse_games(game).select(pgn.main_line_entries(F.col("moves"), F.col("entries")).alias("line"))
    assert line.first().line == entries
