"""Content keys of raw games."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def game_key(metadata: Column, moves: Column) -> Column:
    """Base64 text (16 characters) of the first 12 bytes of the SHA-256 of
    ``metadata + "\\n\\n" + moves``: a redelivered game keeps its id."""
    digest = F.sha2(F.concat(metadata, F.lit("\n\n"), moves), 256)
    return F.base64(F.unhex(F.substring(digest, 1, 24)))
