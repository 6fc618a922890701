"""Which hashes are frequent or repeated in a corpus, as a bitmap of fixed size.

A bitmap answers "maybe" for some hashes that were never put in. Operators use
it only where that costs work and never changes a result: to order tokens, or
to leave out what certainly occurs once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.texts import runs, slices
from rookery.session import shuffles_removed

#: Bits of a bitmap: 16 MB.
BITS = 1 << 27
_PAGE = 1 << 15
#: Bytes of text hashed at once.
TOGETHER = 1 << 20


def bitmap(hashes: DataFrame) -> np.ndarray:
    """Sets a bit for each value of the long column ``hash``.

    Spark builds the pages; the driver gets 16 MB at most.
    """
    bit = F.col("hash").bitwiseAND(BITS - 1)
    with shuffles_removed(hashes.sparkSession):
        pages = (hashes.select(F.shiftright(bit, 15).alias("page"), bit.bitwiseAND(_PAGE - 1).alias("bit"))
                 .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))).collect()
    found = np.zeros((BITS // _PAGE, _PAGE // 8), np.uint8)
    for row in pages:
        found[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def within(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for hashes whose bit is set."""
    bit = hashes & np.uint64(BITS - 1)
    return (bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def counted(texts: DataFrame, hashes: Callable[[list[bytes]], np.ndarray], least_here: int = 1) -> DataFrame:
    """(hash, n) over all texts in the binary column ``text``.

    ``hashes`` gives the hashes of a few texts at once, as its arrays are many
    times as large as the texts. Those with fewer than ``least_here``
    occurrences in 16 MB of text are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in slices(batches, "text", 16 << 20):
            found, n = np.unique(np.concatenate([hashes(part[a:b]) for a, b in runs(part, TOGETHER)]), return_counts=True)
            found, n = found[n >= least_here], n[n >= least_here]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
