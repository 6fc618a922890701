"""Warehouse table layouts: games by UTC day, moves and evals in buckets,
keyed tables that only take new keys, and append-only folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas

BUCKETS = 24


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def list_files(spark: SparkSession, path: str, pattern: str = "part-*") -> list[str]:
    """Paths of the data files of a folder (a metadata listing, no data read)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/**/{pattern}")) or []
    direct = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{pattern}")) or []
    return sorted({s.getPath().toString() for s in list(found) + list(direct)})


def write_games_by_day(games: DataFrame, path: str, mode: str = "append") -> None:
    """Games partitioned by ``day`` folders.

    Rows are range-partitioned on ``(day, id)`` first: each task writes a
    contiguous run of days (few files per day), and a day holding a large
    share of the games is split across tasks by id.
    """
    n = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (games.repartitionByRange(n, "day", "id")
     .write.mode(mode).partitionBy("day").parquet(path))


def read_games_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned games with the fixed schema, so ``day`` stays text
    (``0000-00-00`` is no date) and filters on it prune folders."""
    return spark.read.schema(schemas.GAMES).parquet(path).select(*schemas.GAMES_COLUMNS)


def bucketed_table(spark: SparkSession, path: str, ddl: str, key: str | list[str] = "game_id",
                   buckets: int = BUCKETS) -> str:
    """Registers (if needed) a Parquet table at ``path`` clustered by ``key``
    (one column or several) into ``buckets`` buckets and returns its catalog
    name. The name is derived from the path, so a later session finds the
    same files."""
    name = "rookery_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    cols = ", ".join([key] if isinstance(key, str) else key)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
              f"CLUSTERED BY ({cols}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def num_buckets(spark: SparkSession, table: str) -> int:
    """The bucket count recorded in the catalog for ``table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Num Buckets'").collect()
    return int(rows[0]["data_type"])


def append_bucketed(df: DataFrame, table: str, key: str | list[str] = "game_id",
                    buckets: int | None = BUCKETS, files_per_bucket: int = 1) -> None:
    """Appends rows to a bucketed table (``buckets=None`` reads the count
    from the catalog).

    Rows are hash-partitioned on ``key`` into ``buckets * files_per_bucket``
    partitions. Spark's bucket id is the same hash modulo ``buckets``, so
    every task holds exactly one bucket and writes one file.
    """
    n = num_buckets(df.sparkSession, table) if buckets is None else buckets
    keys = [key] if isinstance(key, str) else key
    df.repartition(n * files_per_bucket, *keys).write.insertInto(table)


def insert_new_keys(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str]) -> None:
    """Appends to the Parquet folder ``path`` the rows of ``incoming`` whose
    key is not stored yet, one row per key.

    Rows with equal keys are equal in the sources, so keeping the stored row
    is the whole upsert, and merging the same rows again adds nothing.
    """
    new = incoming.dropDuplicates(keys)
    if path_exists(spark, path):
        stored = spark.read.schema(incoming.schema).parquet(path).select(*keys)
        new = new.join(stored, keys, "left_anti")
    new.write.mode("append").parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions of a shuffle as planned: adaptive execution starts from
    ``initialPartitionNum`` when it is set, otherwise from
    ``spark.sql.shuffle.partitions``."""
    conf = spark.conf
    adaptive = (conf.get("spark.sql.adaptive.enabled", "true") == "true"
                and conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true") == "true")
    initial = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    if adaptive and initial:
        return int(initial)
    return int(conf.get("spark.sql.shuffle.partitions"))


def keyed_table(spark: SparkSession, folder: str, name: str, ddl: str, keys: list[str]) -> str:
    """A catalog table at ``{folder}/{name}_b{n}`` bucketed on ``keys``, for
    keyed inserts with :func:`merge_new_keys`; returns its name.

    ``n`` is the session's shuffle partition count when the table is first
    made, and is kept in the folder name so later runs reuse it. With equal
    counts, the deduplicated incoming rows and the stored buckets are already
    co-partitioned and neither side of the anti-join is shuffled again.
    """
    jvm = spark._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}_b*")) or []
    counts = sorted(int(st.getPath().getName().rsplit("_b", 1)[1]) for st in found)
    n = counts[0] if counts else shuffle_partitions(spark)
    return bucketed_table(spark, f"{folder.rstrip('/')}/{name}_b{n}", ddl, key=keys, buckets=n)


def merge_new_keys(spark: SparkSession, incoming: DataFrame, table: str, keys: list[str]) -> None:
    """Appends to ``table`` (bucketed on exactly ``keys``) the rows of
    ``incoming`` whose key is not stored yet, one row per key.

    The stored rows are read already bucketed on the join keys, so the
    anti-join shuffles only the incoming rows, into the table's buckets; the
    deduplication after it reuses that partitioning, and each task then
    writes its own bucket. The table is never reshuffled, however large it
    grows.
    """
    stored = spark.table(table).select(*keys)
    fresh = incoming.join(stored, keys, "left_anti").dropDuplicates(keys)
    fresh.write.insertInto(table)
