"""Model jobs: vocabulary, pieces, and models loaded once per worker."""

import os
import uuid
from collections import Counter

import numpy as np
import pytest

from rookery.operators import models


def texts(spark, *rows):
    return spark.createDataFrame(list(enumerate(rows)), "id long, text string")


def test_every_text_of_the_corpus_has_pieces_that_give_it_back(spark):
    # Made-up texts with more characters than the vocabulary has room for, and a very long word.
    docs = texts(spark, "Don't stop, naïve café", "漢字 and​ kana", "x" * 5_000 + "yz", "".join(map(chr, range(0x1200, 0x1248))), "", None)
    vocab = models.corpus_vocabulary(docs, size=40)
    got = {r["id"]: r["tokens"] for r in models.tokenize(docs, vocab).collect()}
    joined = {k: "".join(t.removeprefix("##") for t in tokens) for k, tokens in got.items()}
    assert joined == {k: "".join((t or "").replace("​", "").split()) for k, t in docs.collect()}


def test_longest_pieces_come_first(spark):
    docs = texts(spark, "walking walks talk!")
    vocab = ["walk", "w", "##a", "##ing", "##in", "##s", "!"]
    assert models.tokenize(docs, vocab).first()["tokens"] == ["walk", "##ing", "walk", "##s", "[UNK]", "!"]


@pytest.mark.parametrize("job", ["embed", "sentiment"])
def test_each_worker_loads_the_model_once(spark, tmp_path, job):
    def load():
        (tmp_path / f"{os.getpid()}-{uuid.uuid4().hex}").touch()
        if job == "embed":
            return lambda batch: np.array([[len(t), 1.0] for t in batch])
        return lambda batch: {"polarity": np.array(["positive"] * len(batch)), "score": np.array([1 / (1 + len(t)) for t in batch])}

    docs = texts(spark, *("ab" * k for k in range(500)), None).repartition(24)
    rows = getattr(models, job)(docs, load, batch_size=5).collect()
    loads = Counter(f.name.split("-")[0] for f in tmp_path.iterdir())
    assert len(rows) == 501 and loads and set(loads.values()) == {1}
    assert all((r["embeddings"][0] if job == "embed" else round(1 / r["sentiment"]["score"]) - 1) == len(r["text"] or "") for r in rows)


def test_the_word_list_tells_praise_from_complaint(spark):
    rows = models.sentiment(texts(spark, "great, useful and fast", "slow and broken", "")).orderBy("id").collect()
    assert [r["sentiment"]["polarity"] for r in rows[:2]] == ["positive", "negative"]
    assert all(0.5 <= r["sentiment"]["score"] <= 1 for r in rows)
