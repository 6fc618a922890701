"""Alignment of two vocabularies against brute force over whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from rookery.llm import token_alignment
from rookery.llm.packing import byte_ranks

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, n_a string, pair string"  # two names that the operator uses itself


def odd_texts():
    rng = random.Random(3)
    letters = ["the", "don't", "'s", "é", "ﬁ", "漢字", "👍🏽", "42", "...", "x<|endoftext|>", "<s>", "<0x41>", "\x1c", " ", " ", "▁"]
    gaps = [" ", " ", " ", "  ", "\n", " \n ", "\t", "\n ", "    "]
    made = ["".join(rng.choice(letters[:-1] if k % 4 else letters) + rng.choice(gaps) for _ in range(rng.randrange(30)))
            for k in range(60)]
    return made + ["", None, " ", "  x", "a▁ b", "a" * 3_000, "same text here", "same text here", "the end\n"]


def brute_force(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each text, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(PATHS[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_bytes, b_bytes = {i: t for t, i in byte_ranks(PATHS[0]).items()}, token_alignment.piece_bytes(b_model)
    links, groups = [], []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if any(b"".join(table[i] for i in ids) != (" " + text).encode() for table, ids in ((a_bytes, a), (b_bytes, b)) if text):
            a, b = [], []
        spans = []
        for table, ids in ((a_bytes, a), (b_bytes, b)):
            at, found = 0, []
            for i in ids:
                found.append((at, at + len(table[i]), i))
                at += len(table[i])
            spans.append(found)
        links.append([(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]])
        both = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups.append((len(a), len(b), [tuple([str(i) for s, e, i in side if low < e <= high] for side in spans)
                                        for low, high in zip([0, *both], both)]))
    counts = Counter(link for found in links for link in found)
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(n_a, n_b, len(cut), len(found), sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found),
             hashlib.sha256(";".join(f"{','.join(p)}|{','.join(q)}" for p, q in cut).encode()).hexdigest() if cut else "")
            for (n_a, n_b, cut), found in zip(groups, links)]


@pytest.mark.parametrize("most_broadcast", [token_alignment.MOST_BROADCAST, 0])
def test_alignment_equals_brute_force(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(token_alignment, "MOST_BROADCAST", most_broadcast)
    texts = odd_texts()
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in token_alignment.align_texts(docs, *PATHS).collect()}
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = brute_force(texts)
    assert {k: tuple(r[c] for c in names) for k, r in got.items()} == dict(enumerate(expected))
    assert got[0]["pair"] == "y" and sum(e[0] == 0 for e in expected) > 3


def test_an_empty_table_and_rows_without_text(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_alignment.align_texts(empty, *PATHS).count() == 0
    blank = spark.createDataFrame([(1, None, None, None), (1, "", None, None)], SCHEMA)
    assert [(r["n_a"], r["count_sum"], r["groups_sha256"]) for r in token_alignment.align_texts(blank, *PATHS).collect()] == [(0, 0, "")] * 2
