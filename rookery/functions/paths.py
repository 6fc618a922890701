"""Archive URL and file path rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_path(url: Column) -> Column:
    """Path part of an absolute http(s) URL, leading ``/`` kept, with every
    ``.pgn.zst`` removed. Surrounding white space is ignored; anything that is
    not an absolute http(s) URL gives null."""
    u = F.regexp_replace(url, r"(?U)^\s+|\s+$", "")
    raw = F.regexp_extract(u, r"^[hH][tT][tT][pP][sS]?://[^/?#\s]+(/[^?#]*)?(?:[?#].*)?$", 1)
    ok = u.rlike(r"^[hH][tT][tT][pP][sS]?://[^/?#\s]+")
    return F.when(ok, F.replace(raw, F.lit(".pgn.zst"), F.lit("")))


def last_segment(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.when(path.isNotNull(), F.substring_index(path, "/", -1))
