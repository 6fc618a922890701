"""Corpus operators against brute force on small made-up rows."""

import glob
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.llm import (
    decontaminate, exact_dedup, hidden_markov, jaccard_join, language_id, license_scan, packing, sharding,
    substring_dedup, toxicity)
from rookery.llm.graph import components
from rookery.session import WorkTables, shared_dir

SCHEMA = "doc_id long, text string, Shard string, kept string"  # two names that operators use themselves


def words(seed, n, of=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(of)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base, other = words(1, 200), words(2, 120)
    changed = base[:100] + ["other"] + base[101:]
    texts = [" ".join(base), "\n ".join(base), " ".join(changed), " ".join(other), " ".join(other[:60] + words(3, 90)),
             "a", "A", "", None, None, " \t", "loop " * 90, "é ü " * 20, " ".join(words(4, 30_000, 10**6)), "a b", "a b"]
    return [(k, t, None, "x") for k, t in enumerate(texts)] + [(3, " ".join(other), None, "x"), (None, "a b", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_have_exact_sizes_and_gapless_slots(docs, empty, rows):
    got = sharding.shuffle_into_shards(docs, 4).collect()
    sizes = Counter(r["shard"] for r in got)
    assert sum(sizes.values()) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in got))) == sorted(map(str, (r[:2] for r in rows)))
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_large_hypergeometric_draws_have_the_right_mean():
    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(rng, 10**10, 3 * 10**10, 10_000) for _ in range(300)]
    assert abs(np.mean(draws) - 2500) < 15 and abs(np.std(draws) - 43.3) < 8


def test_exact_copies(docs, empty, rows):
    groups = {}
    for k, t, *_ in rows:
        key = " ".join((t or "").replace("\n", " ").replace("\t", " ").split(" ")) if t != " \t" else " "
        key = key.replace("  ", " ")
        groups.setdefault(key, []).append(k)
    expected = Counter((k, min((x for x in ids if x is not None), default=None), len(ids))
                       for ids in groups.values() for k in ids)
    got = exact_dedup.mark_copies(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == expected
    assert sum(r["kept"] for r in got) == len(groups)
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.mark_copies(empty).count() == 0


def test_copies_that_differ_in_a_long_run_of_white_space(spark):
    texts = [" hello world, this is a text", " " * 60 + "hello world, this is a text", "\n" * 500 + "hello world, this is a text"]
    got = exact_dedup.mark_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got} == {(0, 0, 3, True), (1, 0, 3, False), (2, 0, 3, False)}


def test_a_large_group_of_copies_keeps_one(spark):
    many = spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    got = exact_dedup.mark_copies(many).groupBy("keep_id", "group_size").agg(F.sum(F.col("kept").cast("int"))).collect()
    assert [tuple(r) for r in got] == [(0, 2_000, 1)]


def test_near_copies(docs, empty):
    got = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in jaccard_join.mark_near_copies(docs).collect()}
    groups = {k: v for (k, _), v in got.items()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[3] == 3 and groups[4] == 4
    assert groups[5] == groups[6] == 5 and groups[14] == groups[15] == groups[None] == 14
    assert got[7, 0] == 7 and got[8, 0] == 8 and got[10, 0] == 10
    assert jaccard_join.drop_near_copies(docs).filter("doc_id in (0, 1, 2)").count() == 1
    assert jaccard_join.mark_near_copies(empty).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    base, other = words(11, 200), words(12, 200)
    near = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in (50, 100, 150)]
    rows = [(None, near[0]), (None, near[1]), (None, near[1]), (5, " ".join(other)), (5, " ".join(other + ["end"])),
            (5, " ".join(other)), (7, " ".join(other)), (8, ""), (8, ""), (None, None)]
    kept = jaccard_join.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r["doc_id"] for r in kept) == {None: 2, 5: 1, 8: 2}


def test_long_lists_are_cut_and_all_pairs_apart_meet_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TOGETHER", 20)
    lists = spark.range(300).selectExpr("id % 2 as token", "id as node", "50L as n", "cast(repeat('x', 32) as binary) as bits",
                                        "if(id < 200, 0, id div 3) as root")
    cut = jaccard_join.cut_lists(lists, jaccard_join.main_roots(lists.filter("token = 0"))).orderBy("token").toArrow()
    root = {r["node"]: r["root"] for r in lists.collect()}
    token, node = cut.column("token").to_numpy(), cut.column("node").to_numpy()
    assert max(Counter(token[token != 1].tolist()).values()) < 80
    met = Counter(tuple(sorted((int(node[x]), int(node[y])))) for a, b in jaccard_join.pairs_apart(cut, 80) for x, y in zip(a, b))
    assert met == Counter((a, b) for a in range(300) for b in range(a + 2, 300, 2) if root[a] != root[b])


def test_a_family_over_many_blocks_is_one_component(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TOGETHER", 16)
    base, rng = words(7, 200, 10**6), random.Random(9)
    texts = []
    for k in range(300):
        changed = list(base)
        changed[rng.randrange(200)] = f"new{k}"
        texts.append((k, " ".join(changed)))
    texts += [(k, " ".join(base[:100] + words(k, 100, 10**6))) for k in range(300, 340)]
    got = jaccard_join.mark_near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: 0 if k < 300 else k for k in range(340)}


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(61)}


def test_repeated_passages(docs, empty, rows):
    split = [(k, (t or "").split()) for k, t, *_ in rows]
    seen = Counter(tuple(w[a:a + 35]) for _, w in split for a in range(len(w) - 34))
    expected = Counter()
    for k, w in split:
        gone = {x for a in range(len(w) - 34) if seen[tuple(w[a:a + 35])] > 1 for x in range(a, a + 35)}
        expected[k, len(w), len(gone), " ".join(x for a, x in enumerate(w) if a not in gone)] += 1
    got = substring_dedup.remove_repeats(docs).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got) == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_benchmark_passages(spark, docs, empty, rows):
    base = words(1, 200)
    items = spark.createDataFrame([(1, " ".join(base[20:50])), (1, " ".join(base[20:50])), (2, "B a"), (3, None), (4, "")],
                                  "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_benchmark_text(docs, items).collect()}
    assert [tuple(s) for s in got[0]["spans"]] == [(20, 50)] and got[0]["items"] == ["1"]
    assert got[14]["items"] == [] and got[8]["n_words"] == 0
    assert decontaminate.find_benchmark_text(docs, items.limit(0)).filter("size(spans) > 0").count() == 0
    assert decontaminate.find_benchmark_text(empty, items).count() == 0


def test_backward_search_counts_and_locates():
    text = np.array([1, 2, 1, 2, 3, 0, 1, 2, 1, 2, 0])
    index = decontaminate.FmIndex(text, 4)
    low, high = index.search(np.array([[0, 1, 2], [2, 1, 2], [3, 3, 3]]), np.array([2, 3, 3]))
    assert (high - low).clip(0).tolist() == [4, 2, 0]
    assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == [0, 2, 6, 8]


def test_licences(spark, empty):
    mit = next(t for t, label in license_scan.NOTICES.items() if label == "mit")
    texts = ["x " * 70 + "the MIT\nLicense, cc-by", mit.replace("software", "thing"), "license mit", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_scan.find_licenses(docs).collect()}
    assert got[0]["places"] == [71, 73] and got[0]["named"] == ["cc-by", "mit"]
    assert got[1]["named"] == [] and got[1]["licenses"] == ["mit"]
    assert got[2]["licenses"] == [] and got[3]["n_words"] == 0
    assert license_scan.find_licenses(empty).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    odd = ["a  b ", " x", "x ", " ", "a \n b", "a  b", "don't  's", "", "x<|endoftext|> y", "é\tz  "]
    assert ([x.tolist() for x in packing.Tokenizer(path).encode([t.encode() for t in odd])]
            == [plain.encode(t, add_special_tokens=False).ids + [packing.END_ID] for t in odd])
    pieces = packing.pack_texts(docs.filter("doc_id is not null and doc_id <> 3"), path).collect()
    for k, t, *_ in rows:
        if k not in (None, 3):
            mine = sorted((p for p in pieces if p["doc_id"] == k), key=lambda p: p["start"])
            ids = np.frombuffer(b"".join(p["token_ids"] for p in mine), "<u4").tolist()
            assert ids == plain.encode(t or "", add_special_tokens=False).ids + [packing.END_ID]
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == used[p["sequence_id"]]
        used[p["sequence_id"]] += p["length"]
    assert max(used.values()) <= packing.LENGTH
    assert packing.pack_texts(empty, path).count() == 0


def test_neighbours_are_those_of_bm25_over_all_terms():
    rng = np.random.default_rng(4)
    family = rng.integers(10, 400, 60)  # near copies, each with a few terms changed
    texts = [np.where(rng.random(60) < 0.1, rng.integers(10, 400, 60), family) for _ in range(100)]
    texts += [rng.integers(10, 400, rng.integers(5, 90)) for _ in range(100)]
    texts = [np.append(t, packing.END_ID).astype("<u4") for t in texts]
    counts = [Counter(t[:-1].tolist()) for t in texts]
    found_in = Counter(x for c in counts for x in c)
    mean = sum(map(len, texts)) / len(texts)

    def bm25(a, b):
        return sum(np.log(1 + (len(texts) - found_in[x] + 0.5) / (found_in[x] + 0.5)) * counts[b][x] * (packing.K1 + 1)
                   / (counts[b][x] + packing.K1 * (1 - packing.B + packing.B * len(texts[b]) / mean)) for x in counts[a])

    index, free = packing.Index(texts), np.ones(len(texts), bool)
    for seed in (0, 50, 150):
        free[seed] = False
        expected = {k: bm25(seed, k) for k in np.flatnonzero(free).tolist()}
        got = index.neighbours(seed, free, 40)
        assert [expected[k] for k in got] == pytest.approx(sorted(expected.values(), reverse=True)[:40])
    assert packing.pack_shard(texts[:1]) == [(0, 0, 61, 0, 0)]


def test_similar_texts_of_a_large_family_share_sequences():
    rng = np.random.default_rng(6)
    families = rng.integers(10, 5_000, (2, 99))
    texts = [np.append(families[k % 2], packing.END_ID).astype("<u4") for k in range(600)]
    sequences: dict[int, set[int]] = {}
    for k, _, _, sequence, _ in packing.pack_shard(texts, 1_000):
        sequences.setdefault(sequence, set()).add(k % 2)
    assert sum(len(s) > 1 for s in sequences.values()) <= 1


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(2)
    model = hidden_markov.Model(*(x / x.sum(-1, keepdims=True) for x in (rng.random(3), rng.random((3, 3)), rng.random((3, 5)))))
    ids = rng.integers(0, 5, 200)
    state = model.start
    for symbol in ids:
        state = (state @ model.steps) * model.emissions[:, symbol]
    got = hidden_markov.log10_likelihoods(model, ids, np.array([0, 200]))
    assert got[0] == pytest.approx(np.log10(state.sum()))


def test_likelihoods_cover_odd_rows(docs, empty, rows):
    got = hidden_markov.score_texts(docs, docs.filter("doc_id < 5")).collect()
    assert len(got) == len(rows) and all(np.isfinite(r["score"]) and r["score"] <= 0 for r in got)
    assert hidden_markov.score_texts(docs, empty).filter("n_known > 0").count() == 0


def test_frequent_and_other_words_give_the_same_scores(spark, monkeypatch):
    # Invented texts whose words differ much in frequency.
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def scores():
        return {r["doc_id"]: (r["n_known"], r["base_score"], r["score"]) for r in hidden_markov.score_texts(docs, docs.filter("doc_id % 3 > 0")).collect()}

    expected = scores()
    for most in (0, 20):
        monkeypatch.setattr(hidden_markov, "FREQUENT", most)
        got = scores()
        assert all(got[k] == pytest.approx(v, rel=1e-5) for k, v in expected.items())


def test_work_tables_go_when_they_are_written_again(spark, docs):
    tables = WorkTables(spark)
    first = tables.write(spark.range(5), "numbers")
    second = tables.write(first.filter("id > 2"), "numbers")
    assert second.count() == 2
    assert not any(os.path.exists(f.replace("file://", "")) for f in first.inputFiles())
    hidden_markov.train(docs.select(F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("text")), tables=tables)
    assert not glob.glob(f"{shared_dir(spark).removeprefix('file:')}/rookery/training-texts-*/data")


def test_every_word_has_its_own_states(spark):
    # Invented texts of two kinds that share no word; most words occur a few times only.
    rng = random.Random(8)
    texts = [" ".join(f"{'ab'[k % 2]}{rng.randrange(400_000)}" for _ in range(700)) for k in range(1_000)]
    docs = spark.createDataFrame([(t.encode(),) for t in texts], "text binary").repartition(3)
    sums, totals = hidden_markov.train(docs)
    counts = Counter(w for t in texts for w in t.split())
    assert (totals.tokens, totals.distinct) == (701_000, len(counts) + 1) and len(counts) > 400_000
    rows = sums.toPandas()
    uses = rows[["s0", "s1", "s2", "s3"]].to_numpy()
    assert sorted(rows["n"]) == sorted([*counts.values(), len(texts)]) and np.allclose(uses.sum(1), rows["n"], rtol=1e-4)
    emissions = (uses + hidden_markov.PRIOR * totals.shares) / (uses.sum(1, keepdims=True) + hidden_markov.PRIOR)
    emissions *= (rows[["n"]].to_numpy() + hidden_markov.SMOOTHING) / totals.norms
    assert np.allclose(emissions.sum(0) + totals.unseen(), 1)


def test_language_and_toxicity_learn_from_few_rows(spark, empty):
    # Invented texts: each language has its own syllables, and toxic ones hold the word "scoundrel".
    rng = random.Random(5)
    made = []
    for k in range(400):
        name, parts = ("aa", ["ka", "to", "mi"]) if k % 2 else ("bb", ["zer", "und", "sch"])
        text = " ".join("".join(rng.choices(parts, k=3)) for _ in range(30)) + " scoundrel" * (k % 5 == 0)
        made.append((k, text, name, int(k % 5 == 0)))
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, toxic int")
    network = language_id.train(docs)
    found = language_id.identify_language(docs, network)
    assert found.filter("language <> lang").count() <= 4
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model)
    assert scored.filter("(toxicity >= 0.5) <> (toxic = 1)").count() <= 4
    blank = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r["language"] for r in language_id.identify_language(blank, network).collect()} == {"und"}
    assert toxicity.score_toxicity(blank, model).filter("toxicity between 0 and 1").count() == 3
    assert language_id.train(empty.withColumn("lang", F.lit("x"))) is None
