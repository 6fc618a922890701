"""From raw documents to packed training sequences, stage by stage.

Each stage gets the documents that the stage before it kept, written as
Parquet and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rookery.llm.decontaminate import drop_contaminated
from rookery.llm.exact_dedup import drop_copies
from rookery.llm.jaccard_join import drop_near_copies
from rookery.llm.packing import pack_texts
from rookery.llm.texts import keep_columns, read_table
from rookery.llm.toxicity import score_toxicity, train
from rookery.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by a model of the labelled ones."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).filter("toxicity < 0.5").select(*keep_columns(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by sharing four fifths of their five-word shingles."""
    return drop_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 2048."""
    return pack_texts(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
                      ).select("sequence_id", "offset", "doc_id", "start", "length", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_copies", drop_similar),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
