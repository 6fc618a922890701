"""Keyed records on a topic: Kafka when its connector is available, else a
folder of ``key, value`` Parquet files that plays the topic's role."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "key binary, value binary"


@dataclass
class Topic:
    """A Kafka topic (``bootstrap`` set) or a record folder (``folder`` set)."""

    name: str
    bootstrap: str | None = None
    folder: str | None = None
    options: dict = field(default_factory=dict)


def comment_records(comments: DataFrame) -> DataFrame:
    """``key`` (UTF-8 bytes of id) and ``value`` (JSON ``{id, text}``)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return comments.select(
        F.encode(F.col("id"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(F.col("id"), text.alias("text"))), "UTF-8").alias("value"))


def publish(records: DataFrame, topic: Topic, batch_id: int | None = None) -> None:
    """Writes ``key, value`` records to the topic.

    A record folder takes the records of a numbered batch once, however often
    the batch is repeated after a failure. Kafka may then hold records twice.
    """
    if topic.bootstrap:
        (records.write.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap)
         .option("topic", topic.name).options(**topic.options).save())
    elif batch_id is None:
        records.select("key", "value").write.mode("append").parquet(f"{topic.folder}/{topic.name}")
    else:
        records.select("key", "value").write.mode("overwrite").parquet(f"{topic.folder}/{topic.name}/batch={batch_id}")


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records of the topic from the earliest offset, as ``key, value``."""
    return _open(spark.read, topic)


def stream_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as a stream of ``key, value`` records, from the earliest one."""
    return _open(spark.readStream, topic)


def _open(reader, topic: Topic) -> DataFrame:
    if topic.bootstrap:
        return (reader.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap)
                .option("subscribe", topic.name).option("startingOffsets", "earliest")
                .options(**topic.options).load().select("key", "value"))
    return reader.schema(RECORDS).parquet(f"{topic.folder}/{topic.name}").select("key", "value")


def json_records(df: DataFrame, key: str) -> DataFrame:
    """``key`` (UTF-8 bytes of the column ``key``) and ``value``, the whole row as a JSON object."""
    return df.select(F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
                     F.encode(F.to_json(F.struct("*")), "UTF-8").alias("value"))


def decode_json(records: DataFrame, ddl: str) -> DataFrame:
    """The rows of JSON records, with the columns of ``ddl``."""
    return records.select(F.from_json(F.decode("value", "UTF-8"), ddl).alias("row")).select("row.*")


def decode_comments(records: DataFrame) -> DataFrame:
    """``key, id, text`` decoded from comment records."""
    v = F.from_json(F.decode(F.col("value"), "UTF-8"), "id string, text string")
    return records.select("key", v["id"].alias("id"), v["text"].alias("text"))
