"""Decoded entries of games, and how often each is decoded."""

import pyarrow as pa

from rookery.operators import entries as E
from rookery.operators import games as G
from rookery.operators import pgn

# A made-up game with every kind of entry.
MOVES = ("1. e4! { [%eval -1.25] [%clk 0:03:01] } 1... R8xa6+ { [%eval #-3] } 2. bxa8=Q# $4 O-O O-O-O+ N@f3 -- "
         "3. Nbd7?! { text [%clk 23:59:59] [x] } 1/2-1/2")


def test_every_kind_of_entry_is_decoded(spark):
    raw = spark.createDataFrame([("g", "", MOVES)], "id string, metadata string, moves string")
    found = G.nested_games(pgn.parse_games(raw)).first()["game_entries"]

    def move(role, file, rank, capture, to, promotion=None, check=False, mate=False):
        return ((role, file, rank, capture, to, promotion), None, None, check, mate), None, None

    assert found == [
        move(0, None, None, False, (4, 3)), (None, 0, None), (None, None, (None, -1.25, None)), (None, None, (181, None, None)),
        move(3, None, 7, True, (0, 5), check=True), (None, None, (None, None, -3)),
        move(0, 1, None, True, (0, 7), 4, mate=True), (None, 3, None),
        ((None, (0,), None, False, False), None, None), ((None, (1,), None, True, False), None, None),
        ((None, None, (1, (5, 2)), False, False), None, None), ((None, None, None, False, False), None, None),
        move(1, 1, None, False, (3, 6)), (None, 5, None), (None, None, (86399, None, None))]


def test_equal_entries_are_decoded_once(monkeypatch):
    calls, decode = [], E.decode_entry
    monkeypatch.setattr(E, "decode_entry", lambda entry: calls.append(entry) or decode(entry))
    games = pa.array([["e4", "e5", "e4"], None, [], ["e5"] * 1000])
    found = E.decode_entries.func(games)
    assert sorted(calls) == ["e4", "e5"]
    assert [None if g is None else len(g) for g in found.to_pylist()] == [3, None, 0, 1000]
