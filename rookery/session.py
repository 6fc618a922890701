"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Removes a query's shuffle files at its end instead of when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "rookery",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI.

    On a cluster, pass the cluster master and size ``shuffle_partitions`` so
    that one shuffle partition holds roughly 128-256 MB.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so every executor of a
    cluster sees them. When the setting is missing and Spark runs in local
    mode (as in tests), a fresh folder becomes the context's checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        # Spark core settings cannot change once the session runs, so a
        # missing setting is replaced by the context's checkpoint folder.
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rookery-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/rookery/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def table_name(prefix: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries both made and run inside leave no shuffle files behind."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet below the shared folder and reads it back.

    Later stages read the written copy, so the work above it runs once and a
    lost executor costs no recomputation of that lineage. Nothing needs the
    shuffle files behind it any more, so Spark removes them once it is written.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/data"
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


class WorkTables:
    """Tables that a job writes for its own later steps, removed as soon as none needs them.

    Each name stands for one table: writing it again removes the former one.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``materialize`` for a table that may go before the job ends; ``df`` may read the former one."""
        path = f"{run_dir(self._spark, name)}/data"
        with shuffles_removed(self._spark):
            # Smaller files are worth the time, as these tables stand beside each other.
            df.write.option("compression", "zstd").parquet(path)
        self.remove(name)
        self._made[name] = path
        return self._spark.read.parquet(path)

    def remove(self, name: str) -> None:
        """Removes the table of this name that this object has written, if any."""
        if name in self._made:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartitions ``df`` when it has fewer partitions than the
    cluster has cores (for example one small file), so CPU-heavy per-row work
    uses every core; otherwise returns it unchanged."""
    sc = df.sparkSession.sparkContext
    if df.rdd.getNumPartitions() < sc.defaultParallelism:
        return df.repartition(sc.defaultParallelism)
    return df
