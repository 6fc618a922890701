"""Loading of exported files. All files are made up for the test."""

import pytest
from pyspark.sql import functions as F

from rookery.plans import loads
from rookery.sources.csvio import read_exported_files


@pytest.fixture
def exported(spark, tmp_path):
    folder = tmp_path / "files" / "game-data"
    for name, text in {"comments-eval/a": 'g1,1,0.5\ng1,3,\n"g,2",4,-1\n', "comments-eval/b": "g3,1,2\ng3,2",
                       "moves/a": "g1,1,,,4,3,false,,false,false\n"}.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    listing = spark.createDataFrame([("game-data/comments-eval/a", "comments-eval"), ("game-data/comments-eval/b", "comments-eval"),
                                     ("game-data/moves/a", "moves"), ("game-data/moves/a", "moves"), ("x/notes/a", "notes")],
                                    "path string, kind string")

    def read(kind, files):
        return read_exported_files(spark, kind, loads.KINDS[kind], str(tmp_path / "files"), files)
    return listing, str(tmp_path / "tables"), read


def test_each_file_is_loaded_once(spark, exported):
    listing, root, read = exported
    assert loads.load_pending(spark, listing.filter("path like '%/a'"), root, read)
    assert loads.load_pending(spark, listing, root, read) and not loads.load_pending(spark, listing, root, read)
    rows = {tuple(r) for r in loads.read_loaded(spark, root, "comments-eval").collect()}
    assert rows == {("game-data/comments-eval/a", "g1", 1, 0.5), ("game-data/comments-eval/a", "g1", 3, None),
                    ("game-data/comments-eval/a", "g,2", 4, -1.0), ("game-data/comments-eval/b", "g3", 1, 2.0)}
    report = {tuple(r) for r in loads.load_report(spark, listing, root).collect()}
    assert report == {("comments-eval", 2, 4, 2), ("moves", 1, 1, 1), ("notes", 0, 0, 0)}


def test_a_load_that_stops_halfway_adds_nothing(spark, exported, monkeypatch):
    listing, root, read = exported

    def broken(kind, files):
        rows = read(kind, files)
        return rows if kind == "moves" else rows.withColumn("eval", F.expr("raise_error('stopped')"))

    def stop(*_):
        raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        loads.load_pending(spark, listing, root, broken)
    monkeypatch.setattr(loads, "_mark", stop)
    with pytest.raises(RuntimeError):
        loads.load_pending(spark, listing, root, read)
    monkeypatch.undo()
    assert loads.read_loaded(spark, root, "moves").count() == loads.read_loaded(spark, root, "ledger").count() == 0
    assert loads.load_pending(spark, listing, root, read) and loads.read_loaded(spark, root, "moves").count() == 1


def test_files_loaded_elsewhere_stay_out(spark, exported):
    listing, root, read = exported
    loads.adopt_ledger(spark, listing.filter("kind = 'moves'").selectExpr("path", "current_timestamp() as loaded_at"), root)
    loads.load_pending(spark, listing, root, read)
    assert loads.read_loaded(spark, root, "moves").count() == 0
