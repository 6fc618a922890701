"""Archive manifests, export listings and the load ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.paths import last_segment, url_path


def manifest_head(feed: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` announced archives with the smallest ``seq``, URLs as written."""
    return feed.select("seq", "url").orderBy("seq").limit(n)


def archive_paths(feed: DataFrame) -> DataFrame:
    """Storage path (URL path without ``.pgn.zst``) and file name per announcement."""
    p = url_path(F.col("url"))
    return feed.select("seq", p.alias("path"), last_segment(p).alias("name"))


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose path is not in the ledger."""
    return listing.select("path", "kind").join(ledger.select("path"), "path", "left_anti")


def file_cap(listing: DataFrame, ledger: DataFrame, caps: dict[str, int | None]) -> DataFrame:
    """Files to load this round: per kind, the first ``caps[kind]`` files by
    path (files already loaded count against the cap), minus loaded ones.
    Kinds without a cap, or with a null cap, are not limited.

    A capped kind is an ``orderBy(path).limit(cap)``: each partition keeps
    its first ``cap`` paths and only those are merged, so no task sorts a
    whole kind. Uncapped kinds pass through a filter.
    """
    files = listing.select("path", "kind")
    capped = {k: v for k, v in caps.items() if v is not None}
    parts = [files.filter(~F.col("kind").isin(list(capped)) | F.col("kind").isNull())]
    for kind, cap in capped.items():
        parts.append(files.filter(F.col("kind") == kind).orderBy("path").limit(cap))
    kept = parts[0]
    for part in parts[1:]:
        kept = kept.unionByName(part)
    return pending_files(kept, ledger)


def ledger_union(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct paths of the ledger and of the newly loaded files."""
    return ledger.select("path").unionByName(loaded.select("path")).distinct()
