"""Exports, headers, nested games, cluster reports and incremental ingest on
the odd tables, each against an exact round trip, a plain-Python reading of
the rules, or the query it must agree with."""

import math
import re
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import pgn
from rookery.plans import chess, text, warehouse
from rookery.schemas import read_table
from rookery.session import run_dir
from rookery.sources.csvio import read_warehouse_csv, write_warehouse_csv
from tests.conftest import data_dir

ODD = "odd"


def rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


# ------------------------------------------------------------------ CSV export

def test_csv_round_trip_keeps_every_row(spark):
    d = data_dir(ODD)
    out = run_dir(spark, "csv_round_trip")
    for kind, table, columns in [("games", "game_rows", schemas.GAMES_COLUMNS),
                                 ("moves", "move_rows", schemas.MOVES_COLUMNS),
                                 ("evals", "eval_rows", schemas.EVALS_COLUMNS)]:
        src = read_table(spark, d, table).select(*columns)
        write_warehouse_csv(src, kind, f"{out}/{kind}")
        back = read_warehouse_csv(spark, kind, f"{out}/{kind}")
        assert rows(back, columns) == rows(src), kind


def test_csv_export_counts(spark):
    d = data_dir(ODD)
    got = {r.kind: (r.rows, r.files) for r in warehouse.csv_export_query(spark, d).collect()}
    for kind, table in [("games", "game_rows"), ("moves", "move_rows"), ("evals", "eval_rows")]:
        n = read_table(spark, d, table).count()
        cap = schemas.KINDS[kind][1]
        assert got[kind][0] == n
        assert got[kind][1] >= math.ceil(n / cap)


# ------------------------------------------------------------------ headers

TITLES = {"FM", "IM", "NM", "BOT", "CM", "GM", "WIM", "WFM", "LM", "WGM", "WCM"}
RESULTS = {"0-1": 0, "1-0": 1, "1/2-1/2": 2, "*": 3}
TERMINATIONS = {"Normal": 0, "Time forfeit": 1, "Abandoned": 2, "Unterminated": 3, "Rules infraction": 4}
INT_MAX = 2 ** 31 - 1


def _int(v, pattern):
    if v is None or not re.fullmatch(pattern, v):
        return None
    n = int(v)
    return n if -INT_MAX - 1 <= n <= INT_MAX else None


def _tags(metadata):
    tags = {}
    for line in metadata.split("\n"):
        if not line:
            continue
        name = line[1:].split(" ")[0] if line.startswith("[") else ""
        i, j = line.find('"'), line.rfind('"')
        tags[name] = line[i + 1:j] if 0 <= i < j else ""
    return tags


def _game_time(date, time):
    if (date is None or time is None or not re.fullmatch(r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}", date)
            or not re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", time)):
        return None
    try:
        t = datetime.strptime(f"{date} {time}", "%Y.%m.%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp())


def expected_headers(metadata):
    t = _tags(metadata)
    tc = re.fullmatch(r"([0-9]+)\+([0-9]+)", t.get("TimeControl") or "")
    return (
        t.get("Event"), t.get("Site"), _game_time(t.get("UTCDate"), t.get("UTCTime")),
        t.get("White"), _int(t.get("WhiteElo"), r"[0-9]+"),
        t.get("WhiteTitle") if t.get("WhiteTitle") in TITLES else None,
        t.get("Black"), _int(t.get("BlackElo"), r"[0-9]+"),
        t.get("BlackTitle") if t.get("BlackTitle") in TITLES else None,
        RESULTS.get(t.get("Result")),
        _int(t.get("WhiteRatingDiff"), r"[+-]?[0-9]+"), _int(t.get("BlackRatingDiff"), r"[+-]?[0-9]+"),
        t.get("ECO"), t.get("Opening"),
        _int(tc.group(1), r"[0-9]+") if tc else None, _int(tc.group(2), r"[0-9]+") if tc else None,
        TERMINATIONS.get(t.get("Termination")),
    )


def test_game_headers_match_plain_reading(spark):
    d = data_dir(ODD)
    got = chess.game_headers_query(spark, d).withColumn("game_time", F.unix_seconds("game_time"))
    got = {r[0]: tuple(r[1:]) for r in got.collect()}
    games = pgn.distinct_games(read_table(spark, d, "pgn_games")).select("id", "metadata").collect()
    expected = {r.id: expected_headers(r.metadata) for r in games}
    assert len(got) == len(expected)
    bad = [(i, got[i], expected[i]) for i in expected if got.get(i) != expected[i]]
    assert not bad, bad[:3]


# ------------------------------------------------------------------ nested games

def test_nested_games_agree_with_entries_and_headers(spark):
    d = data_dir(ODD)
    nested = chess.nested_games_query(spark, d).cache()
    flat = nested.select("id", F.posexplode("game_entries").alias("pos", "e")).select(
        "id", (F.col("pos") + 1).alias("move_id"), F.col("e.nag").alias("nag"),
        F.col("e.comment.clock").alias("clock"), F.col("e.comment.eval").alias("eval"),
        F.col("e.comment.getting_mated_in").alias("mate"),
        F.col("e.san.is_check").alias("is_check"))
    entries = chess.game_entries_query(spark, d)
    cols = ["id", "move_id", "nag", "clock", "eval", "mate"]
    assert rows(flat, cols) == rows(entries, cols)
    checks = entries.filter(F.col("san").isNotNull()).select(
        "id", "move_id", F.col("san").endswith("+").alias("is_check"))
    assert rows(flat.filter(F.col("is_check").isNotNull()), ["id", "move_id", "is_check"]) == rows(checks)
    headers = chess.game_headers_query(spark, d)
    accepted_headers = headers.join(nested.select("id"), "id", "left_semi")
    assert rows(nested, ["id", "event_name", "opening", "result"]) == \
        rows(accepted_headers, ["id", "event_name", "opening", "result"])


# ------------------------------------------------------------------ cluster report

def test_cluster_report_matches_clusters_and_text(spark):
    d = data_dir(ODD)
    report = {r.id: (r.cluster, r.preview) for r in text.cluster_report_query(spark, d).collect()}
    clusters = {r.id: r.cluster for r in text.kmeans_clusters_query(spark, d).collect()}
    texts = {r.id: r.text for r in read_table(spark, d, "comment_vectors").collect()}
    assert set(report) == set(clusters) == set(texts)
    for i, (cluster, preview) in report.items():
        assert cluster == clusters[i]
        assert preview == texts[i][:250]


# ------------------------------------------------------------------ ingest

def test_ingest_in_two_loads_equals_one(spark):
    raw = chess.raw_games(spark, data_dir(ODD)).cache()
    archives = sorted(r.archive for r in raw.select("archive").distinct().collect())
    first = raw.filter(F.col("archive").isin(archives[: len(archives) // 2]))
    split = run_dir(spark, "ingest_split")
    chess.ingest(spark, first, split)
    chess.ingest(spark, raw, split)
    again = {r.name: r.rows for r in chess.ingest(spark, raw, split).collect()}
    whole = {r.name: r.rows for r in chess.ingest(spark, raw, run_dir(spark, "ingest_whole")).collect()}
    assert again == whole
    assert whole["games"] + whole["rejected"] == pgn.distinct_games(raw).count()
