"""The movetext entries of accepted games as nested records.

Games share most of their entries, so each task decodes every distinct entry of
a batch once and puts the result wherever that entry stands.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rookery.functions.codes import NAG_CODES, ROLE_CODES

_BYTE, _BIT, _INT = pa.int8(), pa.bool_(), pa.int32()
_SQUARE = pa.struct({"file": _BYTE, "rank": _BYTE})
ENTRY = pa.struct({
    "san": pa.struct({
        "normal": pa.struct({"role": _BYTE, "file": _BYTE, "rank": _BYTE, "capture": _BIT, "to": _SQUARE, "promotion": _BYTE}),
        "castle": pa.struct({"side": _BYTE}),
        "put": pa.struct({"role": _BYTE, "to": _SQUARE}),
        "is_check": _BIT, "is_checkmate": _BIT}),
    "nag": _INT,
    "comment": pa.struct({"clock": _INT, "eval": pa.float32(), "getting_mated_in": _INT})})
MOVE = re.compile(r"([KQRBN]?)([a-h]?)([1-8]?)(x?)([a-h])([1-8])(?:=([QRBN]))?[+#]?")


def _square(file: str, rank: str) -> dict:
    return {"file": ord(file) - ord("a") if file else None, "rank": int(rank) - 1 if rank else None}


def decode_entry(entry: str) -> dict:
    """The decoded move, glyph or comment command of one valid entry."""
    if entry.startswith("[%clk"):
        hours, minutes, seconds = map(int, entry[6:-1].split(":"))
        return {"comment": {"clock": hours * 3600 + minutes * 60 + seconds}}
    if entry.startswith("[%eval #"):
        return {"comment": {"getting_mated_in": int(entry[8:-1])}}
    if entry.startswith("[%eval"):
        return {"comment": {"eval": float(entry[7:-1])}}
    if entry[0] in "$!?":
        return {"nag": int(entry[1:]) - 1 if entry[0] == "$" else NAG_CODES[entry]}
    san = {"is_check": entry.endswith("+"), "is_checkmate": entry.endswith("#")}
    if entry.startswith("O-O"):
        san["castle"] = {"side": int(entry.startswith("O-O-O"))}
    elif "@" in entry:
        san["put"] = {"role": ROLE_CODES[entry[0]], "to": _square(*entry[2:4])}
    elif not entry.startswith("--"):
        piece, file, rank, capture, to_file, to_rank, promotion = MOVE.fullmatch(entry).groups()
        san["normal"] = {"role": ROLE_CODES[piece or "P"], **_square(file, rank), "capture": capture == "x",
                         "to": _square(to_file, to_rank), "promotion": ROLE_CODES.get(promotion)}
    return {"san": san}


@F.arrow_udf(from_arrow_type(pa.list_(ENTRY)))
def decode_entries(entries: pa.Array) -> pa.Array:
    """The decoded entries of each game, in order."""
    coded = entries.flatten().dictionary_encode()
    decoded = pa.array(map(decode_entry, coded.dictionary.to_pylist()), ENTRY)
    ends = np.cumsum(entries.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), decoded.take(coded.indices), mask=entries.is_null())
