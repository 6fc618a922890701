"""Rare characters in tags, URLs and file names. All inputs are made up."""

import pytest
from pyspark.sql import functions as F

from rookery.functions.paths import url_path
from rookery.operators import games as G
from rookery.operators import pgn
from rookery.sources.csvio import read_comment_csv
from rookery.sources.pgn import read_pgn_archives
from rookery.streaming.jobs import read_batches
from tests.test_pgn import META, MOVES, parsed


@pytest.mark.parametrize("odd", [" ", "\u0085", "\r"])
def test_line_separators_inside_a_tag_value(spark, odd):
    p = parsed(spark, [(META.replace('"w1"', f'"w{odd}1"'), MOVES)])
    assert pgn.accepted(p).count() == 1
    assert G.game_headers(p).first()["white_player_name"] == f"w{odd}1"


def test_a_line_that_is_no_tag_is_malformed_but_names_no_header(spark):
    p = parsed(spark, [(META + "\nno tag at all", MOVES)])
    assert pgn.accepted(p).count() == 0
    assert G.unexpected_header_counts(p).count() == 0
    assert not [e for e in p.first()["errors"] if e.startswith("Unexpected header")]


def test_white_space_around_a_url(spark):
    rows = spark.createDataFrame([("\n\thttps://example.org/a/b.pgn.zst\t\n",)], "url string")
    assert rows.select(url_path(F.col("url"))).first()[0] == "/a/b"


def test_plus_sign_in_an_archive_name(spark, tmp_path):
    for name in ("a+b.pgn", "a b.pgn"):
        (tmp_path / name).write_text(f"{META}\n\n{MOVES}\n")
    found = read_pgn_archives(spark, str(tmp_path)).select("archive").distinct().collect()
    assert sorted(r[0] for r in found) == ["a b", "a+b"]


def test_an_output_without_files_is_an_empty_table(spark, tmp_path):
    assert read_batches(spark, str(tmp_path), "id string, day string").count() == 0


@pytest.mark.parametrize("tag, column", [("WhiteElo", "white_player_elo"), ("BlackRatingDiff", "rating_outcome_for_black"),
                                         ("TimeControl", "timecontrol_duration"), ("UTCDate", "game_time"), ("UTCTime", "game_time")])
def test_a_line_break_after_a_value_makes_it_invalid(spark, tag, column):
    value = {"WhiteElo": "1500", "BlackRatingDiff": "+5", "TimeControl": "300+3", "UTCDate": "2023.01.02", "UTCTime": "10:00:00"}[tag]
    for end in ("", "\r"):
        p = parsed(spark, [(f'{META}\n[{tag} "{value}{end}"]', MOVES)])
        assert (G.game_headers(p).first()[column] is None) == (pgn.accepted(p).count() == 0) == bool(end)


def test_a_broken_line_does_not_replace_a_tag(spark):
    name = G.game_headers(parsed(spark, [(META, MOVES)])).first()["white_player_name"]
    p = parsed(spark, [(META + '\n[White "zz', MOVES)])
    assert G.game_headers(p).first()["white_player_name"] == name and pgn.accepted(p).count() == 0


def test_a_csv_header_of_any_length(spark, tmp_path):
    extra = [f"column_{k}" for k in range(8_000)]  # about 90 KB
    (tmp_path / "a.csv").write_text(",".join([*extra, "text", "id"]) + "\n" + "," * len(extra) + '"one, two",7\n')
    assert [tuple(r) for r in read_comment_csv(spark, str(tmp_path)).collect()] == [("7", "one, two")]
