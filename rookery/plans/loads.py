"""Loading exported files into the warehouse's landing tables, each file once.

A load writes its rows and its ledger entries into folders of its own and then
one small marker file. Only loads with a marker are ever read, so the rows of all
tables and the ledger appear together, and a load that stopped halfway
leaves nothing behind that a later one would repeat.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas

#: The table schema of each kind of exported file.
KINDS = {"games": schemas.GAMES, "moves": schemas.MOVES, "comments-eval": schemas.EVALS}
LEDGER = "path string, kind string, loaded_at timestamp"


def _markers(spark: SparkSession, root: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/_loads")
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_loads(spark: SparkSession, root: str) -> list[str]:
    """Names of the finished loads."""
    folder, files = _markers(spark, root)
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def read_loaded(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows that finished loads brought to ``table``: a kind of file, or ``ledger``.

    Rows of a kind come with the ``path`` of their file.
    """
    ddl = LEDGER if table == "ledger" else f"path string, {KINDS[table]}"
    loads = committed_loads(spark, root)
    folders = [f"{root}/{table}/load={load}" for load in loads]
    if not folders:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(*folders)


def _commit(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    load = uuid.uuid4().hex
    for name in ["ledger", *KINDS]:
        rows = tables.get(name)
        if rows is None:
            rows = spark.createDataFrame([], LEDGER if name == "ledger" else f"path string, {KINDS[name]}")
        rows.write.parquet(f"{root}/{name}/load={load}")
    _mark(spark, root, load)


def _mark(spark: SparkSession, root: str, load: str) -> None:
    folder, files = _markers(spark, root)
    files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, load), False).close()


def adopt_ledger(spark: SparkSession, ledger: DataFrame, root: str) -> None:
    """Takes files that were loaded elsewhere (``path, loaded_at``) into the ledger, without rows."""
    kind = F.element_at(F.split("path", "/"), 2)
    _commit(spark, root, {"ledger": ledger.select("path", kind.alias("kind"), "loaded_at")})


def load_pending(spark: SparkSession, listing: DataFrame, root: str,
                 read: Callable[[str, DataFrame], DataFrame]) -> bool:
    """Loads the listed files (``path, kind``) that are not in the ledger; returns whether there were any.

    ``read(kind, files)`` gives the rows of files of one kind, with the
    columns of its table and each row's ``path``. Kinds without a table stay
    pending.
    """
    files = listing.select("path", "kind").distinct().filter(F.col("kind").isin(list(KINDS)))
    pending = files.join(read_loaded(spark, root, "ledger").select("path"), "path", "left_anti").checkpoint()
    kinds = [r["kind"] for r in pending.select("kind").distinct().collect()]
    if kinds:
        rows = {kind: read(kind, pending.filter(F.col("kind") == kind)) for kind in kinds}
        _commit(spark, root, rows | {"ledger": pending.select("path", "kind", F.current_timestamp().alias("loaded_at"))})
    return bool(kinds)


def load_report(spark: SparkSession, listing: DataFrame, root: str) -> DataFrame:
    """Per listed kind: ``files`` and ``rows`` loaded here, and ``ledger``, its listed files in the ledger."""
    counts = None
    for kind in KINDS:
        found = read_loaded(spark, root, kind).groupBy("path").agg(F.count("*").alias("rows")).withColumn("kind", F.lit(kind))
        counts = found if counts is None else counts.unionByName(found)
    loaded = counts.groupBy("kind").agg(F.count("*").alias("files"), F.sum("rows").alias("rows"))
    known = read_loaded(spark, root, "ledger").select("path").distinct()
    listed = listing.select("path", "kind").distinct().join(known.withColumn("known", F.lit(1)), "path", "left")
    return (listed.groupBy("kind").agg(F.count("known").alias("ledger")).join(loaded, "kind", "left")
            .select("kind", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files", "rows", "ledger"))))
