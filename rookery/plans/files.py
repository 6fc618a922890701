"""Archive feed, export listing and ledger queries: ``(spark, tables_dir)``.

Constants ending in ``_SQL`` state what the query beside them returns, as
DuckDB SQL over the same tables registered as views; the tests compare
each query with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import files as L
from rookery.schemas import read_table

# File caps per kind for file_cap: games and moves capped, evals never.
DEFAULT_CAPS = {"games": 2, "moves": 2}


MANIFEST_HEAD_SQL = "SELECT seq, url FROM archive_feed ORDER BY seq LIMIT 1"


def manifest_head_query(spark: SparkSession, d: str, n: int = 1) -> DataFrame:
    return L.manifest_head(read_table(spark, d, "archive_feed"), n)


def archive_paths_query(spark: SparkSession, d: str) -> DataFrame:
    return L.archive_paths(read_table(spark, d, "archive_feed"))


PENDING_FILES_SQL = """
SELECT path, kind FROM export_files WHERE path NOT IN (SELECT path FROM load_ledger)
"""


def pending_files_query(spark: SparkSession, d: str) -> DataFrame:
    return L.pending_files(read_table(spark, d, "export_files"), read_table(spark, d, "load_ledger"))


FILE_CAP_SQL = """
WITH r AS (SELECT path, kind, row_number() OVER (PARTITION BY kind ORDER BY path) AS rn
           FROM export_files)
SELECT path, kind FROM r
WHERE (kind NOT IN ('games', 'moves') OR rn <= 2)
  AND path NOT IN (SELECT path FROM load_ledger)
"""


def file_cap_query(spark: SparkSession, d: str, games_cap: int | None = 2,
                   moves_cap: int | None = 2) -> DataFrame:
    return L.file_cap(read_table(spark, d, "export_files"), read_table(spark, d, "load_ledger"),
                      {"games": games_cap, "moves": moves_cap})


LEDGER_UNION_SQL = """
SELECT DISTINCT path FROM (
  SELECT path FROM load_ledger
  UNION ALL
  SELECT path FROM export_files WHERE path NOT IN (SELECT path FROM load_ledger))
"""


def ledger_union_query(spark: SparkSession, d: str) -> DataFrame:
    listing, ledger = read_table(spark, d, "export_files"), read_table(spark, d, "load_ledger")
    return L.ledger_union(ledger, L.pending_files(listing, ledger))
