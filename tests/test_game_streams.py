"""Parsed games on their way to several outputs."""

import re

from rookery.sources.pgn import read_pgn_archives
from rookery.streaming.jobs import fan_out_streams, ingest_stream
from tests.test_pgn import META, MOVES


def test_outputs_share_one_parse(spark, tmp_path):
    schema = "metadata string, moves string"
    queries = []
    for moves in (MOVES, "1. e4 e5 1-0"):
        spark.createDataFrame([(META, moves), (META, MOVES)], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw")
        raw = spark.readStream.schema(schema).parquet(f"{tmp_path}/raw")
        queries = fan_out_streams(raw, f"{tmp_path}/out", f"{tmp_path}/checkpoints")
        for q in queries:
            q.awaitTermination()
    readers = [q for q in queries if any(f"{tmp_path}/raw" in s.description for p in q.recentProgress for s in p.sources)]
    assert len(readers) == 1
    rows = {name: spark.read.parquet(f"{tmp_path}/out/{name}").count() for name in ("games", "moves", "evals", "serving_games_b*", "serving_moves_b*")}
    assert rows == {"games": 2, "moves": 8, "evals": 2, "serving_games_b*": 2, "serving_moves_b*": 8}


def test_a_batch_writes_few_files_for_each_day(spark, tmp_path):
    # Made-up players and dates; every task gets games of most days.
    games = [(re.sub(r'(UTCDate ")[^"]*', rf"\g<1>2024.01.{day:02}", META).replace('"w1"', f'"w{k}"'), MOVES)
             for day in range(1, 13) for k in range(20)]
    spark.createDataFrame(games, "metadata string, moves string").write.parquet(f"{tmp_path}/raw")
    raw = spark.readStream.schema("metadata string, moves string").parquet(f"{tmp_path}/raw")
    ingest_stream(raw, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    written = spark.read.parquet(f"{tmp_path}/out/games")
    assert written.count() == 240 and written.select("day").distinct().count() == 12
    assert len(written.inputFiles()) <= 12 + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_games_of_an_archive_are_dealt_out_without_a_sort(spark, tmp_path):
    (tmp_path / "a.pgn").write_text(f"{META}\n\n{MOVES}\n\n" * 50)
    games = read_pgn_archives(spark, str(tmp_path), 5)
    assert games.count() == 50 and games.rdd.getNumPartitions() == 5
    assert "roundrobin" not in games._jdf.queryExecution().toString().lower()
