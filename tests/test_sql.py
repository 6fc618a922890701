"""Each query with a ``_SQL`` statement matches DuckDB over the same tables."""

import glob
import os

import duckdb
import pytest

from rookery.plans import chess, files, text, warehouse
from tests.compare import rows_equal
from tests.conftest import data_dir

CASES = {
    "games_count": (warehouse.games_count_query, warehouse.GAMES_COUNT_SQL),
    "opening_avg_elo": (warehouse.opening_avg_elo_query, warehouse.OPENING_AVG_ELO_SQL),
    "opening_avg_elo_count": (warehouse.opening_avg_elo_count_query, warehouse.OPENING_AVG_ELO_COUNT_SQL),
    "moves_join_games": (warehouse.moves_join_games_query, warehouse.MOVES_JOIN_GAMES_SQL),
    "game_move_counts": (warehouse.game_move_counts_query, warehouse.GAME_MOVE_COUNTS_SQL),
    "orphan_moves": (warehouse.orphan_moves_query, warehouse.ORPHAN_MOVES_SQL),
    "opening_stats": (warehouse.opening_stats_query, warehouse.OPENING_STATS_SQL),
    "player_activity": (warehouse.player_activity_query, warehouse.PLAYER_ACTIVITY_SQL),
    "opening_result_trends": (warehouse.opening_result_trends_query, warehouse.OPENING_RESULT_TRENDS_SQL),
    "eval_swings": (warehouse.eval_swings_query, warehouse.EVAL_SWINGS_SQL),
    "eval_move_pairs": (warehouse.eval_move_pairs_query, warehouse.EVAL_MOVE_PAIRS_SQL),
    "serving_games": (warehouse.serving_games_query, warehouse.SERVING_GAMES_SQL),
    "serving_moves": (warehouse.serving_moves_query, warehouse.SERVING_MOVES_SQL),
    "games_by_day_table": (warehouse.games_by_day_table_query, warehouse.GAMES_BY_DAY_TABLE_SQL),
    "games_for_days": (warehouse.games_for_days_query, warehouse.GAMES_FOR_DAYS_SQL),
    "games_merge": (warehouse.games_merge_query, warehouse.GAMES_MERGE_SQL),
    "moves_merge": (warehouse.moves_merge_query, warehouse.MOVES_MERGE_SQL),
    "bucketed_tables": (warehouse.bucketed_tables_query, warehouse.BUCKETED_TABLES_SQL),
    "manifest_head": (files.manifest_head_query, files.MANIFEST_HEAD_SQL),
    "pending_files": (files.pending_files_query, files.PENDING_FILES_SQL),
    "file_cap": (files.file_cap_query, files.FILE_CAP_SQL),
    "ledger_union": (files.ledger_union_query, files.LEDGER_UNION_SQL),
    "corpus_size": (text.corpus_size_query, text.CORPUS_SIZE_SQL),
    "game_keys": (chess.game_keys_query, chess.GAME_KEYS_SQL),
    "comment_thread_activity": (text.comment_thread_activity_query, text.COMMENT_THREAD_ACTIVITY_SQL),
    "topic_records": (text.topic_records_query, text.TOPIC_RECORDS_SQL),
    "jsonl_sink": (text.jsonl_sink_query, text.JSONL_SINK_SQL),
}


def duck(sf_dir: str):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, sf):
    d = data_dir(sf)
    query, sql = CASES[name]
    got = query(spark, d)
    expected = duck(d).execute(sql).fetchall()
    ok, diff = rows_equal([tuple(r) for r in got.collect()], expected)
    assert ok, diff


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["eval_swings", "eval_move_pairs"])
def test_small_move_ranges_match_sql(spark, monkeypatch, name, sf):
    """With ranges of three move ids, nearly every pair crosses a range
    boundary, so the joining of neighbouring ranges is what is tested."""
    from rookery.operators import warehouse as W
    monkeypatch.setattr(W, "MOVE_CHUNK", 3)
    d = data_dir(sf)
    query, sql = CASES[name]
    ok, diff = rows_equal([tuple(r) for r in query(spark, d).collect()], duck(d).execute(sql).fetchall())
    assert ok, diff
