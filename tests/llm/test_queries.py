"""The columns that the corpus queries return, against brute force over small made-up tables."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rookery.llm import (
    decontaminate, exact_dedup, hidden_markov, jaccard_join, license_scan, packing, sharding, substring_dedup,
    texts)

SPACE, PLAIN = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def made():
    rng = random.Random(12)

    def words(n, of=300):
        return [rng.choice(["W", "w", "é"]) + str(rng.randrange(of)) for _ in range(n)]

    base, passage, item = words(120), words(45), words(30)
    docs = [" ".join(words(rng.randrange(1, 60))) for _ in range(25)]
    docs += [" ".join(base), "\t".join(base), " ".join(base[:70] + ["new"] + base[71:]), " ".join(words(20) + passage + words(9))]
    docs += [" ".join(passage + passage), " ".join(words(30) + item[4:24] + words(500)), "short item", "x SHORT, item y " * 3]
    docs += ["See the MIT\nLicense, cc-by or gnu general public license. Apache License!", "loop " * 80, " ", "", None, "a b", "a b", "A b"]
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a  # two long words built from the same parts in another order
    docs += [f"{a} x y", f"{b} x y"]
    return dict(enumerate(docs)), {"i1": " ".join(item), "i2": "Short item", "i3": None, "i4": " ".join(words(13))}


@pytest.fixture(scope="module")
def folder(spark, made, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(made[0].items()), "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(made[1].items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(query, spark, folder, *columns):
    found = query(spark, folder).select("doc_id", *columns).collect()
    assert len({r["doc_id"] for r in found}) == len(found)
    return {r["doc_id"]: tuple(r)[1:] for r in found}


def test_words_from_the_same_parts_have_different_hashes():
    a, b = b"a", b"b"
    for _ in range(12):
        a, b = a + b, b + a
        first, second = texts.place_words(a + b" " + b)[2].tolist()
        assert first != second


def test_shards(spark, folder, made):
    got = rows(sharding.shard_documents_query, spark, folder, "size", "text_crc32", "shard", "slot")
    assert {k: r[:2] for k, r in got.items()} == {
        k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in made[0].items()}
    sizes = Counter(r[2] for r in got.values())
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {r[2:] for r in got.values()} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_near_copies(spark, folder, made):
    sets = {}
    for k, t in made[0].items():
        w = re.findall(SPACE, lowered(t))
        sets[k] = {tuple(w[a:a + 3]) for a in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    assert rows(jaccard_join.near_copies_query, spark, folder, "n_shingles", "component_id") == {k: (len(s), group[k]) for k, s in sets.items()}


def test_packed_pieces(spark, folder, made):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.packing_query(spark, folder).collect():
        pieces[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, t in made[0].items():
        ids, at = np.array(model.encode(t or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for start, length, crc, total in sorted(pieces[k]):
            assert (start, crc, total) == (at, zlib.crc32(ids[at:at + length].tobytes()), len(ids))
            at += length
        assert at == len(ids)
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist() and sum(own[-1]) <= 2048


def test_licence_phrases(spark, folder, made):
    expected = {}
    for k, t in made[0].items():
        w = re.findall(PLAIN, lowered(t))
        found = [(a, label) for p, label in PHRASES.items() for a in range(len(w)) if w[a:a + len(p.split())] == p.split()]
        at = [a for a, _ in found]
        expected[k] = (len(w), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))
    assert rows(license_scan.license_query, spark, folder, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def test_benchmark_overlap(spark, folder, made):
    expected = {}
    for k, t in made[0].items():
        w, hit, found = re.findall(PLAIN, lowered(t)), set(), set()
        for i, text in made[1].items():
            item = re.findall(PLAIN, lowered(text))
            size = min(13, len(item))
            windows = {tuple(item[a:a + size]) for a in range(len(item) - size + 1)} if item else set()
            at = [a for a in range(len(w)) if tuple(w[a:a + size]) in windows]
            hit |= {x for a in at for x in range(a, a + size)}
            found |= {i} if at else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[k] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    assert sum(e[1] > 0 for e in expected.values()) >= 3
    assert rows(decontaminate.benchmark_overlap_query, spark, folder, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_likelihood_base(spark, folder, made):
    tokens = {k: re.findall(SPACE, lowered(t)) + [None] for k, t in made[0].items()}
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in tokens}
    counts = Counter(w for k, own in tokens.items() if not held[k] for w in own)
    total = sum(counts.values())
    expected = {k: (held[k], len(own), sum(counts[w] > 0 for w in own), total, pytest.approx(
        sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))) for k, own in tokens.items()}
    assert rows(hidden_markov.likelihood_query, spark, folder, "held_out", "n_tokens", "n_known", "train_tokens", "base_score") == expected


def test_repeated_passages(spark, folder, made):
    split = {k: re.findall(SPACE, t or "") for k, t in made[0].items()}
    seen = Counter(tuple(w[a:a + 35]) for w in split.values() for a in range(len(w) - 34))
    expected = {}
    for k, w in split.items():
        gone = {x for a in range(len(w) - 34) if seen[tuple(w[a:a + 35])] > 1 for x in range(a, a + 35)}
        kept = " ".join(x for a, x in enumerate(w) if a not in gone)
        expected[k] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert rows(substring_dedup.repeated_passages_query, spark, folder, "n_words", "n_removed", "kept_sha256") == expected


def test_exact_copies(spark, folder, made):
    text = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in made[0].items()}
    groups = defaultdict(list)
    for k in sorted(text):
        groups[text[k]].append(k)
    expected = {k: (groups[t][0], len(groups[t]), groups[t][0] == k, hashlib.sha256(t.encode()).hexdigest()) for k, t in text.items()}
    assert rows(exact_dedup.exact_dedup_query, spark, folder, "keep_id", "group_size", "kept", "text_sha256") == expected
