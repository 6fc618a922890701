"""Hash buckets, TF-IDF, word counts, lemmas and WordPiece on small corpora."""

import math

from pyspark.sql import functions as F

from rookery.functions.murmur import buckets
from rookery.operators import models
from rookery.operators import text as X
from rookery.streaming import jobs


def test_bucket_values():
    toks = ["a", "é", "the", "The", "cat", "dog", "##s", "test", "hello"]
    assert list(buckets(toks)) == [92594, 67463, 237410, 114717, 38695, 68059, 44853, 250387, 260679]


def corpus(spark):
    return spark.createDataFrame(
        [("d1", "the the the cat"), ("d2", "the dog"), ("d3", "The"), ("d4", None)], "id string, text string")


def test_tfidf_fixture(spark):
    h = X.with_hashes(X.with_tokens(X.documents(corpus(spark))))
    got = {(r.id, r.bucket): r.tfidf for r in X.tfidf(h).collect()}
    b = dict(zip(["the", "cat", "dog", "The"], buckets(["the", "cat", "dog", "The"])))
    expected = {("d1", b["the"]): 0.75 * math.log(2), ("d1", b["cat"]): 0.25 * math.log(4),
                ("d2", b["the"]): 0.5 * math.log(2), ("d2", b["dog"]): 0.5 * math.log(4),
                ("d3", b["The"]): math.log(4)}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9
    assert X.corpus_size(X.documents(corpus(spark))).first().documents == 4


def test_term_frequency_sums_to_one(spark):
    docs = spark.createDataFrame([("a", "x y x z x y"), ("b", "q"), ("c", "")], "id string, text string")
    h = X.with_hashes(X.with_tokens(X.documents(docs)))
    tf = X.term_frequency(h).groupBy("id").agg(F.sum("tf").alias("s")).collect()
    assert {r.id: round(r.s, 9) for r in tf} == {"a": 1.0, "b": 1.0}


def test_bag_of_words_folds_case(spark):
    counts = {r.word: r["count"] for r in X.bag_of_words(X.with_tokens(X.documents(corpus(spark)))).collect()}
    assert counts == {"the": 5, "cat": 1, "dog": 1}


def test_top_words_ties_by_text(spark):
    c = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count bigint")
    assert [tuple(r) for r in X.top_words(c, 3).collect()] == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_lemmatize_shortest_then_code_point(spark):
    lex = spark.createDataFrame([("data", "datum"), ("data", "data"), ("cars", "car"), ("cars", "cars"),
                                 ("indices", "index"), ("indices", "indice")], "form string, lemma string")
    docs = spark.createDataFrame([("1", "cars Cars data indices x")], "id string, text string")
    r = X.lemmatize(X.with_tokens(X.documents(docs)), lex).first()
    assert r.lemmas == ["car", "Cars", "data", "index", "x"]


def test_lemmatize_repeated_ids_and_empty_texts(spark):
    lex = spark.createDataFrame([("cars", "car"), ("cars", "cars"), ("mice", "mouse")],
                                "form string, lemma string")
    docs = spark.createDataFrame([("1", "cars and mice"), ("2", ""), ("2", "cars cars"), ("3", None)],
                                 "id string, text string")
    rows = X.lemmatize(X.with_tokens(X.documents(docs)), lex).collect()
    assert sorted((r.id, tuple(r.lemmas)) for r in rows) == [
        ("1", ("car", "and", "mouse")), ("2", ()), ("2", ("car", "car")), ("3", ())]


def test_lemmatize_with_a_large_lexicon(spark, tmp_path):
    forms = spark.range(600_000).select(F.concat(F.lit("w"), "id").alias("form"), F.concat(F.lit("l"), "id").alias("lemma"))
    docs = spark.createDataFrame([("1", "w0 x w599999 w7 w0")], "id string, text string")
    expected = ["l0", "x", "l599999", "l7", "l0"]
    assert X.lemmatize(X.with_tokens(docs), forms).first().lemmas == expected
    docs.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(docs.schema).parquet(str(tmp_path / "in"))
    jobs.text_stages_stream(stream, forms, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).first().lemmas == expected


def test_wordpiece_fixture(spark):
    docs = spark.createDataFrame([("1", "The cats purr!")], "id string, text string")
    assert models.tokenize(docs, ["[UNK]", "The", "cat", "##s", "!"]).first().tokens == ["The", "cat", "##s", "[UNK]", "!"]


def test_embeddings_unit_length(spark):
    docs = spark.createDataFrame([("1", "a b c"), ("2", "")], "id string, text string")
    rows = {r.id: r.embeddings for r in models.embed(docs).collect()}
    assert len(rows["1"]) == 384 and abs(sum(x * x for x in rows["1"]) - 1) < 1e-4
    assert all(x == 0 for x in rows["2"])
