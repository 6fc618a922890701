"""Queries without reference SQL, checked against plain-Python versions
computed from the same tables (sf0.01 and the odd copy)."""

import math
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from rookery.functions.murmur import buckets
from rookery.plans import chess, files, text
from tests.conftest import data_dir

WS = re.compile(r"\s+")


def table(sf, name):
    return pq.read_table(f"{data_dir(sf)}/{name}.parquet").to_pylist()


def py_tokens(t):
    return [x for x in WS.split(t or "") if x]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return request.param


def test_hash_tokens(spark, sf):
    got = Counter((r.id, tuple(r.tokens), tuple(r.hashes)) for r in text.hash_tokens_query(spark, data_dir(sf)).collect())
    exp = Counter()
    for r in table(sf, "hn_comments"):
        toks = py_tokens(r["text"])
        exp[(r["id"], tuple(toks), tuple(int(b) for b in buckets(toks)))] += 1
    assert got == exp


def test_bag_of_words_and_top_words(spark, sf):
    exp = Counter(t.lower() for r in table(sf, "hn_comments") for t in py_tokens(r["text"]))
    got = {r.word: r["count"] for r in text.bag_of_words_query(spark, data_dir(sf)).collect()}
    assert got == dict(exp)
    top = [(r["rank"], r.word, r["count"]) for r in text.top_words_query(spark, data_dir(sf)).orderBy("rank").collect()]
    ranked = sorted(exp.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    assert top == [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]


def test_doc_frequency_tf_tfidf(spark, sf):
    docs = [(r["id"], [int(b) for b in buckets(py_tokens(r["text"]))]) for r in table(sf, "hn_comments")]
    n = len(docs)
    df = Counter(b for _, hs in docs for b in set(hs))
    got_df = {r.bucket: r.df for r in text.doc_frequency_query(spark, data_dir(sf)).collect()}
    assert got_df == dict(df)
    exp_tf, exp_tfidf = Counter(), Counter()
    for i, hs in docs:
        for b, c in Counter(hs).items():
            tf = c / len(hs)
            exp_tf[(i, b, round(tf, 9))] += 1
            exp_tfidf[(i, b, round(tf * math.log(n / df[b]), 9))] += 1
    got_tf = Counter((r.id, r.bucket, round(r.tf, 9)) for r in text.term_frequency_query(spark, data_dir(sf)).collect())
    assert got_tf == exp_tf
    got_tfidf = Counter((r.id, r.bucket, round(r.tfidf, 9)) for r in text.tfidf_query(spark, data_dir(sf)).collect())
    assert got_tfidf == exp_tfidf


def test_lemmatize(spark, sf):
    lex = defaultdict(list)
    for r in table(sf, "noun_lexicon"):
        lex[r["form"]].append(r["lemma"])
    best = {f: min(ls, key=lambda x: (len(x), x.encode("utf-8"))) for f, ls in lex.items()}
    exp = Counter()
    for r in table(sf, "hn_comments"):
        toks = py_tokens(r["text"])
        exp[(r["id"], tuple(toks), tuple(best.get(t, t) for t in toks))] += 1
    got = Counter((r.id, tuple(r.tokens), tuple(r.lemmas)) for r in text.lemmatize_query(spark, data_dir(sf)).collect())
    assert got == exp


def test_archive_paths(spark, sf):
    exp = {}
    for r in table(sf, "archive_feed"):
        u = (r["url"] or "").strip()
        p = urlsplit(u)
        if p.scheme.lower() in ("http", "https") and p.netloc:
            path = p.path.replace(".pgn.zst", "")
            exp[r["seq"]] = (path, path.rsplit("/", 1)[-1])
        else:
            exp[r["seq"]] = (None, None)
    got = {r.seq: (r.path, r.name) for r in files.archive_paths_query(spark, data_dir(sf)).collect()}
    assert got == exp


def test_chess_laws(spark, sf):
    d = data_dir(sf)
    raw = table(sf, "pgn_games")
    v = {r.id: r.accepted for r in chess.validate_games_query(spark, d).collect()}
    keys = {r.id for r in chess.game_keys_query(spark, d).collect()}
    assert set(v) == keys
    counts = {r.name: r.rows for r in chess.chess_ingest_query(spark, d).collect()}
    assert counts["games"] + counts["rejected"] == len(keys)
    assert counts["games"] == sum(v.values())
    per_archive = {r.archive: r for r in chess.archive_game_counts_query(spark, d).collect()}
    assert sum(r.records for r in per_archive.values()) == len(raw)
    for r in per_archive.values():
        assert r.accepted + r.rejected == r.games <= r.records
    unknown = chess.unexpected_header_counts_query(spark, d).collect()
    for r in unknown:
        assert r.tag not in ("Event", "Site", "White")
    moves = {(r.game_id, r.move_id) for r in chess.moves_table_query(spark, d).collect()}
    evals = {(r.game_id, r.move_id) for r in chess.evals_table_query(spark, d).collect()}
    assert not moves & evals
