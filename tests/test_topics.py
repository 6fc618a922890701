"""Streams between topics. The games are made up for the test."""

from rookery.operators import pgn
from rookery.sources.topic import Topic, decode_json, json_records, publish, read_topic
from rookery.streaming import jobs
from tests.test_pgn import META, MOVES


def games(spark, numbers):
    rows = [(f'{META}\n[Annotator "x"]' if k % 3 == 0 else META, f"{MOVES} {k}.") for k in numbers]
    return spark.createDataFrame(rows, "metadata string, moves string")


def test_topics_after_a_restart_and_redelivery(spark, tmp_path):
    raw, good, bad = (Topic(name, folder=str(tmp_path)) for name in ("raw", "good", "bad"))
    for numbers in (range(5), range(3, 12)):
        publish(json_records(games(spark, numbers), "moves"), raw)
        jobs.game_topics_stream(raw, good, bad, spark, str(tmp_path / "checkpoint")).awaitTermination()
    parsed = pgn.parse_games(pgn.distinct_games(games(spark, range(12)))).collect()
    expected = {(r["id"], "errors", None) if r["errors"] else (r["id"], "games", len(r["entries"])) for r in parsed}
    rows = jobs.game_topic_rows(spark, good, bad).collect()
    assert {(r["id"], r["topic"], r["entries"]) for r in rows} == expected and len(rows) == 12
    assert read_topic(spark, good).count() == 8 and read_topic(spark, bad).count() == 4


def test_a_repeated_batch_adds_no_records(spark, tmp_path):
    topic = Topic("numbers", folder=str(tmp_path))
    for batch in (0, 1, 1):
        publish(json_records(spark.range(3), "id"), topic, batch)
    assert sorted(r["id"] for r in decode_json(read_topic(spark, topic), "id long").collect()) == [0, 0, 1, 1, 2, 2]


def test_kafka_topics_are_read_from_the_earliest_record():
    class Reader:
        def __init__(self):
            self.set = {}

        def option(self, name, value):
            self.set[name] = value
            return self

        def options(self, **more):
            return self

        format = lambda self, name: self
        load = lambda self: self
        select = lambda self, *columns: self

    from rookery.sources.topic import _open
    opened = _open(Reader(), Topic("games", bootstrap="broker:9092"))
    assert opened.set == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "games", "startingOffsets": "earliest"}
