"""PGN archive source: plain or zstd-compressed files to one row per game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Games are separated by a blank line before the next tag block.
GAME_SEPARATOR = "\n\n["


def read_pgn_archives(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Every ``*.pgn`` and ``*.pgn.zst`` file below ``root`` as ``(archive, metadata, moves)``.

    The text source splits records on ``"\\n\\n["`` so that a game never
    spans two records, whatever the split size; Hadoop decodes ``.zst``. Each
    record but a file's first has lost its leading ``[``, which is restored,
    and trailing newlines are cut (the last game may lack its blank line).
    Invalid UTF-8 bytes become U+FFFD. ``archive`` is the file's path below
    ``root`` without ``.pgn`` and ``.zst``.

    A compressed file is read by one task, so the rows are spread over
    ``partitions`` (default: the session's shuffle partitions) before the
    per-game work.
    """
    root = root.rstrip("/")
    raw = (spark.read.option("lineSep", GAME_SEPARATOR)
           .option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.{pgn,pgn.zst}")
           .text(root)
           .select(F.col("value"), F.col("_metadata.file_path").alias("file_path")))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # By number, as Spark sorts all of a task's rows before it deals them out in turn.
    raw = raw.withColumn("number", F.monotonically_increasing_id()).repartition(n, "number")
    text = F.make_valid_utf8(F.col("value"))
    record = F.when(text.startswith("["), text).otherwise(F.concat(F.lit("["), text))
    base = _strip_scheme(root)
    # Only %xx is encoded in file paths; a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.substring(path, F.locate(base, path) + len(base) + 1, 1 << 30)
    rel = F.regexp_replace(rel, "^/+", "")
    archive = F.regexp_replace(rel, r"\.pgn(\.zst)?$", "")
    parts = F.split(record, "\n\n", 2)
    return raw.select(
        archive.alias("archive"),
        F.regexp_replace(F.get(parts, 0), r"\n+$", "").alias("metadata"),
        F.regexp_replace(F.coalesce(F.get(parts, 1), F.lit("")), r"\n+$", "").alias("moves"),
    )


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path.split("://", 1)[1].split("/", 1)[1] if "://" in path else path
