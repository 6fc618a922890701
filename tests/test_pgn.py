"""Parsing rules on a hand-built annotated game and its variants."""

import pytest
from pyspark.sql import functions as F

from rookery.operators import games as G
from rookery.operators import pgn
from rookery.plans import chess

META = "\n".join([
    '[Event "Rated Blitz game"]', '[Site "https://example.org/g1"]', '[Date "2023.01.01"]',
    '[Round "-"]', '[White "w1"]', '[Black "b1"]', '[Result "1-0"]', '[UTCDate "2023.01.02"]',
    '[UTCTime "03:04:05"]', '[WhiteElo "1500"]', '[BlackElo "1480"]', '[WhiteRatingDiff "+6"]',
    '[BlackRatingDiff "-6"]', '[WhiteTitle "FM"]', '[ECO "B01"]',
    '[Opening "Scandinavian Defense, Main Line"]', '[TimeControl "180+2"]', '[Termination "Normal"]',
])
MOVES = ("1. e4 { [%eval 0.25] [%clk 0:03:00] } 1... d5?! { [%eval 0.5] [%clk 0:02:58] } "
         "2. exd5 Nbd7 3. O-O R8a6+ { [%eval #-3] } 4. bxa8=Q# { better than h4! } 1-0")


def parsed(spark, rows):
    raw = spark.createDataFrame(rows, "metadata string, moves string")
    return pgn.parse_games(pgn.distinct_games(raw)).cache()


def test_golden_game_row(spark):
    p = parsed(spark, [(META, MOVES)])
    g = G.games_table(pgn.accepted(p)).collect()
    assert len(g) == 1
    r = g[0].asDict()
    r.pop("id")
    assert r == {
        "event_name": "Rated Blitz game", "link": "https://example.org/g1", "game_date": 1672628645,
        "black_player_name": "b1", "black_player_elo": 1480, "black_player_title": None,
        "white_player_name": "w1", "white_player_elo": 1500, "white_player_title": "FM",
        "result": 1, "rating_outcome_for_white": 6, "rating_outcome_for_black": -6, "eco": "B01",
        "opening": "Scandinavian Defense, Main Line", "timecontrol_duration": 180,
        "timecontrol_increment": 2, "termination": 0, "day": "2023-01-02",
    }


def test_golden_entries_moves_evals(spark):
    p = pgn.accepted(parsed(spark, [(META, MOVES)]))
    kinds = [(r.move_id, r.kind) for r in G.game_entries(p).orderBy("move_id").collect()]
    assert kinds == [(1, "move"), (2, "eval"), (3, "clock"), (4, "move"), (5, "nag"), (6, "eval"),
                     (7, "clock"), (8, "move"), (9, "move"), (10, "castle"), (11, "move"),
                     (12, "mate"), (13, "move")]
    moves = [tuple(r)[1:] for r in G.moves_table(p).orderBy("move_id").collect()]
    assert moves == [
        (1, None, None, 4, 3, False, None, False, False),
        (4, None, None, 3, 4, False, None, False, False),
        (8, 4, None, 3, 4, True, None, False, False),
        (9, 1, None, 3, 6, False, None, False, False),
        (11, None, 7, 0, 5, False, None, True, False),
        (13, 1, None, 0, 7, True, 4, False, True),
    ]
    evals = [(r.move_id, r.eval) for r in G.evals_table(p).orderBy("move_id").collect()]
    assert evals == [(2, 0.25), (6, 0.5)]
    e = {r.move_id: r for r in G.game_entries(p).collect()}
    assert e[3].clock == 180 and e[7].clock == 178 and e[5].nag == 5 and e[12].mate == -3


def test_game_key_is_content_hash(spark):
    raw = spark.createDataFrame([("a", 1, "x", "y"), ("b", 2, "x", "y"), ("c", 3, "x", "Y")],
                                "archive string, game_no bigint, metadata string, moves string")
    ids = [r.id for r in pgn.with_game_key(raw).orderBy("game_no").collect()]
    assert ids[0] == ids[1] != ids[2]
    assert len(ids[0]) == 16


@pytest.mark.parametrize("change, message", [
    (lambda m, v: (m + '\n[Variant "Standard"]', v), "Unexpected header: Variant = Standard"),
    (lambda m, v: (m.replace('"FM"', '"XX"'), v), "Unexpected player title: XX"),
    (lambda m, v: (m.replace('"Normal"', '"Other"'), v), "Unexpected termination: Other"),
    (lambda m, v: (m.replace('[UTCTime "03:04:05"]\n', ""), v), None),
    (lambda m, v: (m.replace('"1500"', '"?"'), v), None),
    (lambda m, v: (m.replace('[Round "-"]', '[Round "3"]'), v), None),
    (lambda m, v: (m.replace('"180+2"', '"300"'), v), None),
    (lambda m, v: (m.replace('[White "w1"]\n', ""), v), None),
    (lambda m, v: (m, v.replace("d5?!", "d5 $14")), None),
    (lambda m, v: (m, v.replace("[%clk 0:03:00]", "[%cal Ge2e4]")), None),
    (lambda m, v: (m, v.replace("[%clk 0:03:00]", "[%clk 24:00:00]")), None),
])
def test_rejections(spark, change, message):
    m, v = change(META, MOVES)
    p = parsed(spark, [(m, v)])
    rows = G.dead_letter(p).collect()
    assert len(rows) == 1
    assert rows[0].errors
    if message:
        assert message in rows[0].errors


def test_three_errors_listed_together(spark):
    m = (META.replace('"FM"', '"XX"').replace('"Normal"', '"Other"') + '\n[Variant "Standard"]')
    errors = G.dead_letter(parsed(spark, [(m, MOVES)])).first().errors
    assert set(errors) >= {"Unexpected header: Variant = Standard", "Unexpected player title: XX",
                           "Unexpected termination: Other"}


def test_variants(spark):
    cases = [
        (META.replace('"180+2"', '"-"'), MOVES),
        (META.replace('"1-0"', '"*"'), MOVES),
        (META + '\n[Event "Second"]', MOVES),
        (META, "1-0"),
        (META.replace('[UTCTime "03:04:05"]\n', "") + '\n[UTCTime "03:04:05"]', "1. -- N@f3 2. O-O-O+ e5 *"),
    ]
    p = parsed(spark, cases)
    assert G.dead_letter(p).count() == 0
    g = {(r.event_name, r.result, r.timecontrol_duration) for r in G.games_table(pgn.accepted(p)).collect()}
    assert ("Rated Blitz game", 1, None) in g
    assert ("Rated Blitz game", 3, 180) in g
    assert ("Second", 1, 180) in g
    dropped = [r for r in G.move_details(pgn.accepted(p)).collect() if r.role is not None and r.to_file == 5]
    assert dropped and dropped[0].role == 1
    mt = G.moves_table(pgn.accepted(p)).filter(F.col("to_rank") == 4).collect()
    assert [r.move_id for r in mt if r.to_file == 4] == [4]


def test_accepted_plus_rejected_is_distinct_input(spark):
    rows = [(META, MOVES), (META, MOVES), (META.replace('"FM"', '"XX"'), MOVES), (META, "1-0")]
    p = parsed(spark, rows)
    assert pgn.accepted(p).count() + pgn.rejected(p).count() == 3


# Made-up comments that look like moves, commands or ends of comments.
@pytest.mark.parametrize("moves, entries", [
    ("1. e4 {a [%eval 1.5] b [%clk 0:01:00]e5 12. } e5!? $3 1-0", ["e4", "[%eval 1.5]", "[%clk 0:01:00]", "e5", "!?", "$3"]),
    ("1. e4 {[%clk 0:01:00]12. d4 {x [%eval 2] } (1. d4) *", ["e4", "[%clk 0:01:00]", "[%eval 2]", "d4"]),
    ("{]} e8=Q+ {" + "[ " * 20000 + "}", ["e8=Q+"]),
    ("", []),
])
def test_texts_without_errors_are_read_in_one_pass(spark, moves, entries):
    found = spark.createDataFrame([(moves,)], "moves string").select(F.regexp_extract_all("moves", F.lit(pgn.NEXT_ENTRY), F.lit(1))).first()[0]
    assert found[-1] == "" and [e for e in found if e] == entries
    row = parsed(spark, [(META, moves)]).first()
    assert row.entries == entries and row.errors == []


def test_errors_are_listed_without_parsing_twice(spark):
    raw = spark.createDataFrame([(META, MOVES), (META.replace('"FM"', '"XX"'), MOVES)], "metadata string, moves string")
    errors = G.dead_letter_errors(pgn.parse_games(pgn.with_game_key(raw)))
    assert [r.error for r in errors.collect()] == ["Unexpected player title: XX"]
    assert errors._jdf.queryExecution().optimizedPlan().toString().count("Unexpected header: ") == 1


def test_ingest_keeps_the_text_of_rejected_games_only(spark, tmp_path, monkeypatch):
    written, write = [], chess.materialize
    monkeypatch.setattr(chess, "materialize", lambda df, name: written.append(write(df, name)) or written[-1])
    rejected = META.replace('"Normal"', '"Lost"')
    chess.ingest(spark, spark.createDataFrame([(META, MOVES), (rejected, MOVES)], "metadata string, moves string"), str(tmp_path / "out"))
    assert {(r["metadata"], r["moves"]) for r in written[0].collect()} == {(None, None), (rejected, MOVES)}
