"""JSON lines of comment embedding records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas


def append_jsonl(records: DataFrame, path: str) -> None:
    """Appends ``id, text, embeddings`` records as JSON lines (never overwrites).

    Floats are written in their shortest round-trip form, so they read back
    as the same float values.
    """
    records.select("id", "text", "embeddings").write.mode("append").json(path)


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Embedding records of every JSON-lines file below ``path``, fixed schema
    (no inference; field order in a line does not matter)."""
    return spark.read.schema(schemas.EMBEDDINGS).option("mode", "FAILFAST").json(path)
