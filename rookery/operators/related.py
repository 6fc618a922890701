"""Nearest neighbours among embeddings, exact, by comparing blocks that can hold any."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.session import materialize

#: Vectors from which the cells are learned, at most.
SAMPLE = 100_000
#: Vectors of a block that are compared with another block at once.
ROWS = 256


def _closest(own: np.ndarray, others: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``others`` with the highest cosine to each row of ``own``, and the cosines."""
    k = min(k, len(others) - same)
    at, found = np.zeros((len(own), k), np.int64), np.zeros((len(own), k))
    for i in range(0, len(own) if k else 0, ROWS):
        cosines = own[i:i + ROWS] @ others.T
        if same:
            np.fill_diagonal(cosines[:, i:], -np.inf)
        at[i:i + ROWS] = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        found[i:i + ROWS] = np.take_along_axis(cosines, at[i:i + ROWS], 1)
    return at, found


def _unit(vectors: np.ndarray) -> np.ndarray:
    own = vectors.astype(float)
    return own / np.linalg.norm(own, axis=1, keepdims=True)


def _matrix(row: pd.Series, size: int) -> np.ndarray:
    """The unit vectors of a block, which travel as they were given, in single or double precision."""
    count = len(row["ids"]) * size
    return _unit(np.frombuffer(row["vectors"], f"f{len(row['vectors']) // count}").reshape(-1, size))


def related(vectors: DataFrame, k: int = 10, size: int = 384, block: int = 8192, most_cells: int = 1024) -> DataFrame:
    """The ``k`` vectors closest to each one by cosine: ``id, rank, related_id, similarity``.

    Takes the distinct ``id`` whose ``embeddings`` are ``size`` finite numbers, not all zero.

    K-means divides the vectors into cells and a hash of the id divides cells into
    blocks. Each block first searches itself. How close these neighbours are
    bounds how far away better ones may lie, so only blocks of cells within that
    angle are compared. That keeps the result exact; how much it saves depends on how well
    the vectors fall into groups. Very many equal vectors are all compared with each other.
    """
    usable = (F.size("embeddings") == size) & F.forall("embeddings", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) \
        & F.exists("embeddings", lambda x: x != 0)
    points = materialize(vectors.filter(usable).dropDuplicates(["id"]).select("id", "embeddings"), "points")
    n = points.count()
    cells = min(most_cells, n // block)
    if cells > 1:
        featured = points.withColumn("features", array_to_vector("embeddings"))
        sample = featured.sample(min(1.0, SAMPLE / n), seed=1)
        points = KMeans(k=cells, seed=1, distanceMeasure="cosine", predictionCol="cell").fit(sample).transform(featured).drop("features")
    else:
        points = points.withColumn("cell", F.lit(0))
    parts = points.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("parts"))
    points = points.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        given = np.stack(rows["embeddings"])
        own = _unit(given)
        least = _closest(own, own, k, True)[1].min(1, initial=1.0) if len(own) > k else [-1.0]
        return pd.DataFrame([(rows["cell"][0], rows["part"][0], list(rows["id"]), given.tobytes(), own.sum(0).tolist(), float(min(least)))],
                            columns=["cell", "part", "ids", "vectors", "total", "reach"])

    packed = materialize(points.groupBy("cell", "part").applyInPandas(
        pack, "cell int, part long, ids array<string>, vectors binary, total array<double>, reach double"), "blocks")
    near = packed.sparkSession.createDataFrame(_near_cells(packed, size), "cell int, other int")

    # Each pair of blocks is one group of two rows, or of one row for a block with itself.
    one, two = packed.select("cell", "part"), packed.select(F.col("cell").alias("other"), F.col("part").alias("other_part"))
    pairs = one.join(near, "cell").join(two, "other")
    sides = pairs.select("cell", "part", F.struct("*").alias("pair"), F.lit(True).alias("asks")).unionByName(
        pairs.select(F.col("other").alias("cell"), F.col("other_part").alias("part"), F.struct("*").alias("pair"), F.lit(False).alias("asks")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows["asks"]].iloc[0], rows[~rows["asks"]].iloc[0]
        same = a["cell"] == b["cell"] and a["part"] == b["part"]
        at, cosines = _closest(_matrix(a, size), _matrix(b, size), k, same)
        return pd.DataFrame({"id": np.repeat(np.array(a["ids"], object), at.shape[1]),
                             "related_id": np.array(b["ids"], object)[at.ravel()], "similarity": cosines.ravel()})

    found = (packed.select("cell", "part", "ids", "vectors").join(sides, ["cell", "part"]).groupBy("pair")
             .applyInPandas(compare, "id string, related_id string, similarity double"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "related_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("id", "rank", "related_id", "similarity")


def _near_cells(packed: DataFrame, size: int) -> list[tuple[int, int]]:
    """Pairs of cells of which the second may hold close neighbours of the first; at most ``most_cells`` squared."""
    totals = packed.groupBy("cell").agg(F.min("reach").alias("reach"), *(F.sum(F.get("total", k)).alias(f"t{k}") for k in range(size))).toPandas()
    if totals.empty:
        return []
    centres = totals.drop(columns=["cell", "reach"]).to_numpy(float)
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    of = packed.sparkSession.sparkContext.broadcast(dict(zip(totals["cell"].tolist(), centres)))

    def widest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"cell": rows["cell"], "angle": [
                float(np.arccos(np.clip(_matrix(r, size) @ of.value[r["cell"]], -1, 1)).max()) for _, r in rows.iterrows()]})

    widths = packed.select("cell", "ids", "vectors").mapInPandas(widest, "cell int, angle double").groupBy("cell").agg(F.max("angle").alias("angle"))
    angle = totals[["cell"]].merge(widths.toPandas(), on="cell")["angle"].to_numpy()
    apart = np.arccos(np.clip(centres @ centres.T, -1, 1)) - angle[:, None] - angle[None, :]
    one, two = np.nonzero(np.cos(np.maximum(apart - 1e-6, 0)) >= totals["reach"].to_numpy()[:, None])
    names = totals["cell"].tolist()
    return [(names[a], names[b]) for a, b in zip(one.tolist(), two.tolist())]
