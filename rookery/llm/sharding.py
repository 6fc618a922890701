"""Uniform shuffling into shards of exact size.

A communication matrix says how many rows each input partition sends to each
shard. Drawing it from the multivariate hypergeometric distribution gives the
same law as one shuffle of all rows, so partitions permute on their own,
exchange, and the shards permute again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.llm.texts import read_table
from rookery.session import materialize

#: Rows of a shard that are sorted together.
BIN_ROWS = 100_000
#: numpy draws hypergeometric counts for populations below this.
_NUMPY_LIMIT = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows drawn without replacement are good ones."""
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws))
    low, high = max(0, draws - bad), min(good, draws)
    share = good / (good + bad)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    reach = int(12 * math.sqrt(draws * share * (1 - share))) + 12
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[1:]) * (bad - draws + k[1:]))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.exp(weights - weights.max())
    return int(rng.choice(k, p=weights / weights.sum()))


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    left = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for i, count in enumerate(rows):
        others = sum(left)
        for k in range(shards):
            others -= left[k]
            matrix[i, k] = hypergeometric(rng, left[k], others, count) if count else 0
            count -= int(matrix[i, k])
            left[k] -= int(matrix[i, k])
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = 8, seed: int = 11) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot``, the row's place in it (gapless from 0).

    Every arrangement of the rows is equally likely, up to the quality of the
    random generator. Values play no part: missing, repeated and very long ones
    are rows like any other. Existing columns named ``shard`` and ``slot`` are
    replaced; an empty table gives an empty result.

    The rows are written once with their partition and place, so a task that
    runs again sends the same rows to the same shards. The matrix has one row
    for each input partition. A shard is sorted in bins of random keys and not
    as a whole, so more rows mean more tasks and not larger ones.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    fixed = materialize(
        df.select(F.struct(*[f"`{c}`" for c in columns]).alias("row"),
                  F.monotonically_increasing_id().alias("place")), "shards")
    source = F.shiftright("place", 33)
    counts = sorted((r[0], r[1]) for r in fixed.groupBy(source).count().collect())
    total = sum(n for _, n in counts)
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    shared = spark.sparkContext.broadcast(
        (np.array([p for p, _ in counts], np.int64), matrix))
    bins = 1 << max(0, math.ceil(math.log2(max(1, total / shards / BIN_ROWS))))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources, sends = shared.value
        known, labels, keys = -1, None, None
        for batch in batches:
            place = batch.column("place").to_numpy()
            shard, order = np.zeros(len(place), np.int32), np.zeros(len(place), np.int64)
            of = place >> 33
            for part in np.unique(of):
                if part != known:
                    known, rng = part, np.random.default_rng([seed, int(part)])
                    sent = sends[np.searchsorted(sources, part)]
                    labels = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), sent))
                    keys = rng.integers(0, 2**62, len(labels))
                mine = of == part
                at = place[mine] & ((1 << 33) - 1)
                shard[mine], order[mine] = labels[at], keys[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shard), pa.array(order)],
                [*batch.schema.names, "shard", "key"])

    schema = T.StructType([*fixed.schema.fields, T.StructField("shard", T.IntegerType()),
                           T.StructField("key", T.LongType())])
    sent = fixed.mapInArrow(assign, schema).withColumn("bin", F.col("key") % bins)
    # The bins' sizes need no row contents, so this second run reads only the places.
    sizes = (fixed.select("place").mapInArrow(assign, T.StructType(schema.fields[1:]))
             .groupBy("shard", (F.col("key") % bins).alias("bin")).count())
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "bin").orderBy("key", "place")
    return (sent.withColumn("rank", F.row_number().over(inside))
            .join(starts, ["shard", "bin"])
            .select("row.*", "shard", (F.col("start") + F.col("rank") - 1).alias("slot")))


def shard_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of eight, with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
