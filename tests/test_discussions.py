"""Threads, related comments and cluster keywords against plain Python."""

import random
from collections import defaultdict

import numpy as np
import pytest

from rookery.operators import related as R
from rookery.operators.clustering import cluster_keywords
from rookery.operators.threads import comment_threads
from rookery.plans import text
from tests.conftest import data_dir


def threads_one_by_one(rows):
    parent = {}
    for i, p in rows:
        parent[i] = min(p, parent.get(i, p))
    found, below = {}, defaultdict(int)
    for i in parent:
        way, at = [], i
        while at in parent and at not in way:
            way.append(at)
            at = str(parent[at])
        found[i] = None if at in parent else (parent[way[-1]], len(way))
        if found[i]:
            for above in way[1:]:
                below[above] += 1
    return {i: (*f, below[i]) if f else (None, None, None) for i, f in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_threads_of_the_comment_dump(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/hn_comments.parquet").select("id", "parent").collect()]
    got = text.comment_threads_query(spark, data_dir(folder)).collect()
    assert {r["id"]: tuple(r)[1:] for r in got} == threads_one_by_one(rows)


def test_long_chains_wide_threads_and_circles(spark):
    rng = random.Random(2)
    rows = [(str(k), k - 1) for k in range(100, 260)]  # one chain below post 99
    rows += [(str(k), 150) for k in range(1000, 1200)] + [(str(k), rng.randrange(2000, k)) for k in range(2001, 2300)]
    rows += [("1", 1), ("2", 3), ("3", 4), ("4", 2), ("5", 4), ("6", 5), ("007", 6), ("8", 7), ("9", 8), ("9", 3)]
    got = comment_threads(spark.createDataFrame(rows, "id string, parent long").repartition(3)).collect()
    assert {r["id"]: tuple(r)[1:] for r in got} == threads_one_by_one(rows) and len(got) == len({i for i, _ in rows})


@pytest.mark.parametrize("block", [16, 2048])
def test_related_vectors_are_the_closest(spark, block):
    # Invented vectors around a few directions, some of them equal, and some that take no part.
    rng = np.random.default_rng(5)
    made = rng.normal(size=(6, 24))[rng.integers(0, 6, 300)] + 0.2 * rng.normal(size=(300, 24))
    made[40:60] = made[40]
    rows = [(str(k), v) for k, v in enumerate(made.astype("f4").tolist())]
    odd = [("nan", [float("nan")] * 24), ("zero", [0.0] * 24), ("short", [1.0]), ("null", None), ("hole", [None] + [1.0] * 23), rows[3]]
    got = R.related(spark.createDataFrame(rows + odd, "id string, embeddings array<float>"), 10, 24, block).toPandas()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosines = unit @ unit.T
    a, b = got["id"].astype(int), got["related_id"].astype(int)
    assert len(got) == 3000 and not got.duplicated(["id", "related_id"]).any() and (a != b).all()
    assert np.allclose(got["similarity"], cosines[a, b])
    np.fill_diagonal(cosines, -2)
    got = got.sort_values(["id", "rank"])
    best = -np.sort(-cosines, 1)[:, :10]
    assert np.allclose(got["similarity"].to_numpy().reshape(-1, 10), best[got["id"].astype(int).to_numpy()[::10]])


def test_few_vectors_have_all_others(spark):
    rows = [("a", [1.0, 0.0]), ("b", [1.0, 1.0]), ("c", [-1.0, 0.0])]
    got = R.related(spark.createDataFrame(rows, "id string, embeddings array<float>"), 10, 2).collect()
    assert sorted((r["id"], r["rank"], r["related_id"]) for r in got) == [
        ("a", 1, "b"), ("a", 2, "c"), ("b", 1, "a"), ("b", 2, "c"), ("c", 1, "b"), ("c", 2, "a")]
    assert R.related(spark.createDataFrame([], "id string, embeddings array<float>")).count() == 0


def test_keywords_tell_two_topics_apart(spark):
    # Invented comments on two topics that share their common words.
    rng = random.Random(1)
    topics = [["Sail", "harbour", "wind"], ["oven", "flour", "yeast"]]
    rows = [(str(k), " ".join(["the", "and", *rng.sample(topics[k % 2], 2)]), k % 2) for k in range(60)] + [("x", None, 1)]
    got = cluster_keywords(spark.createDataFrame(rows, "id string, text string, cluster int"), 3).collect()
    assert {c: {r["word"] for r in got if r["cluster"] == c} for c in (0, 1)} == {c: {w.lower() for w in topics[c]} for c in (0, 1)}
