"""How two tokenizers cut the same texts: a byte-level BPE (A) and a sentence-piece model (B).

Texts are grouped by their full content first, so each distinct text is
tokenised and aligned once; the number of its copies weights what is counted
over the corpus, and the measures are joined back to every row.

Both vocabularies always cut before a space between two visible characters.
The parts between such cuts therefore align by themselves, and each distinct
part is tokenised once per task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.packing import byte_ranks
from rookery.llm.texts import keep_columns, read_table, slices
from rookery.session import materialize

#: Distinct id pairs up to which their counts are broadcast (about 100 MB); more are joined by a shuffle.
MOST_BROADCAST = 2_000_000

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CUT = re.compile("(?<=[^ ▁]) (?=\\S)")
_MEASURES = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def piece_bytes(model) -> list[bytes]:
    """What each piece of a sentence-piece model stands for in a text."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


class Aligner:
    """Token counts, groups and links of text parts, kept for parts seen before."""

    def __init__(self, bytes_path: str, pieces_path: str, most_parts: int = 400_000):
        import sentencepiece
        import tiktoken

        ranks = byte_ranks(bytes_path)
        self.a = tiktoken.Encoding("parts", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.pieces = piece_bytes(self.b)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, self.pieces)))
        digits = np.array([b"%d" % i for i in range(max(len(self.a_sizes), len(self.b_sizes)))])
        self.digits = digits.view(np.uint8).reshape(len(digits), -1)
        self.most_parts = most_parts
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[bytes] = []
        #: Per part: tokens of A and of B, groups, links, and 1 if B does not give the text back.
        self.counts = np.zeros((0, 5), np.int64)
        #: Id pairs as A's id and B's id in one number, and the pair of each link, ordered by part.
        self.pairs: dict[int, int] = {}
        self.links = np.zeros(0, np.int64)

    def _learn(self, parts: list[str]) -> None:
        a, b = [self.a.encode_ordinary(" " + p) for p in parts], self.b.encode(parts, num_threads=1)
        faithful = [b"".join(map(self.pieces.__getitem__, y)) == b" " + p.encode() for p, y in zip(parts, b)]
        a, b = ([x if ok else [] for x, ok in zip(side, faithful)] for side in (a, b))
        n_a, n_b = (np.array(list(map(len, side))) for side in (a, b))
        a, b = (np.array([i for x in side for i in x], np.int64) for side in (a, b))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        size = int(a_ends[-1]) + 1 if len(a_ends) else 1
        a_cut, b_cut, part_cut = np.zeros(size, bool), np.zeros(size, bool), np.zeros(size, bool)
        part_ends = np.append(0, a_ends)[np.cumsum(n_a)]
        a_cut[a_ends], b_cut[b_ends], part_cut[part_ends] = True, True, True
        # Between two neighbouring ends of any tokens lies one overlap of an A and a B token.
        ends, both = np.flatnonzero(a_cut | b_cut), np.flatnonzero(a_cut & b_cut)
        links = (a[(np.cumsum(a_cut) - a_cut)[ends]] << 32) | b[(np.cumsum(b_cut) - b_cut)[ends]]
        pairs, which = np.unique(links, return_inverse=True)
        places = np.array([self.pairs.setdefault(p, len(self.pairs)) for p in pairs.tolist()], np.int64)
        counts = [n_a, n_b, *(np.diff(np.searchsorted(e, part_ends, "right"), prepend=0) for e in (both, ends)),
                  ~np.array(faithful)]
        self.index.update(zip(parts, range(len(self.index), len(self.index) + len(parts))))
        texts = iter(self._write_groups((a, a_ends), (b, b_ends), a_cut & b_cut, part_cut))
        self.groups += [next(texts) if ok else b"" for ok in faithful]
        self.counts = np.concatenate([self.counts, np.stack(counts, 1)])
        self.links = np.concatenate([self.links, places[which]])

    def _write_groups(self, a: tuple, b: tuple, both: np.ndarray, part_cut: np.ndarray) -> list[bytes]:
        """The groups of each part, such as ``5,6|7;8|9``."""
        group = np.cumsum(both) - both
        a_group, b_group = group[a[1]], group[b[1]]
        width = self.digits.shape[1]
        out = np.zeros((len(a_group) + len(b_group), width + 1), np.uint8)
        a_at = np.arange(len(a_group)) + np.searchsorted(b_group, a_group)
        b_at = np.arange(len(b_group)) + np.searchsorted(a_group, b_group, "right")
        out[a_at, :width], out[b_at, :width] = self.digits[a[0]], self.digits[b[0]]
        out[a_at, width] = np.where(both[a[1]], ord("|"), ord(","))
        out[b_at, width] = np.where(part_cut[b[1]], ord("\n"), np.where(both[b[1]], ord(";"), ord(",")))
        return out[out > 0].tobytes().split(b"\n")

    def parts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The parts of all texts as places in this object's arrays, and each part's text."""
        if len(self.index) > self.most_parts:
            self._clear()
        cut = [_CUT.split(t.decode("utf-8", "replace")) if t else [] for t in texts]
        flat = [p for c in cut for p in c]
        new = list(dict.fromkeys(p for p in flat if p not in self.index))
        if new:
            self._learn(new)
        return (np.fromiter(map(self.index.__getitem__, flat), np.int64, len(flat)),
                np.repeat(np.arange(len(texts)), list(map(len, cut))))

    def links_of(self, parts: np.ndarray) -> np.ndarray:
        """Places in ``links`` of all links of the parts, in order."""
        last = np.cumsum(self.counts[:, 3])
        n = self.counts[parts, 3]
        return np.arange(n.sum()) + np.repeat(last[parts] - np.cumsum(n), n)


def _faithful(aligner: Aligner, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """As ``Aligner.parts``, without the texts that B does not give back."""
    parts, of = aligner.parts(texts)
    lost = np.zeros(len(texts), bool)
    lost[of[aligner.counts[parts, 4] > 0]] = True
    return parts[~lost[of]], of[~lost[of]]


def align_texts(docs: DataFrame, bytes_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """Adds how the tokens of two vocabularies lie over each other to every row.

    A encodes a space and the text, B the text, to which it adds that space.
    ``n_a`` and ``n_b`` count their tokens; ``n_groups`` the runs between byte
    offsets where both end a token; ``n_links`` the pairs of overlapping tokens.
    The count of an id pair is the number of links that join it in all rows.
    ``n_best`` counts the links whose pair has the highest count of its B id,
    ties included, and ``count_sum`` adds up the counts over the links.
    ``groups_sha256`` is the hash of the groups written as ``5,6|7;8|9``.

    A missing or empty text, and one that B's tokens do not give back, has
    zeros and an empty hash. Repeated rows each get their values and count
    each. Existing columns of these names are replaced; an empty table gives
    an empty result.
    """
    texts = docs.select(F.col(f"`{text}`").alias("text")).filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(bytes_path, pieces_path)
        for part, raw in slices(batches, "text"):
            parts, of = _faithful(aligner, raw)
            begins = np.searchsorted(of, np.arange(len(raw) + 1))
            sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(aligner.counts[parts, :4], 0)])
            sums = sums[begins[1:]] - sums[begins[:-1]]
            groups = [aligner.groups[k] for k in parts.tolist()]
            names = [hashlib.sha256(b";".join(groups[x:y])).hexdigest() if y > x else ""
                     for x, y in zip(begins[:-1].tolist(), begins[1:].tolist())]
            # Each text's distinct pairs, with the number of its links that join them.
            known = np.fromiter(aligner.pairs, np.int64, len(aligner.pairs))
            keys = np.repeat(of, aligner.counts[parts, 3]) * max(1, len(known)) + aligner.links[aligner.links_of(parts)]
            keys, times = np.unique(keys, return_counts=True)
            first = pa.array(np.searchsorted(keys, np.arange(len(raw) + 1) * max(1, len(known))).astype(np.int32))
            found = pa.StructArray.from_arrays([pa.array(known[keys % max(1, len(known))]), pa.array(times)], ["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([hashlib.sha256(t).digest() for t in raw]), part.column("copies"),
                 *(pa.array(s) for s in sums.T.copy()), pa.array(names), pa.ListArray.from_arrays(first, found)],
                ["text_hash", "copies", *_MEASURES, "pairs"])

    measured = materialize(texts.select(F.encode("text", "utf-8").alias("text"), "copies").mapInArrow(
        measure, "text_hash binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
                 " pairs array<struct<pair:long,times:long>>"), "aligned")
    counts = (measured.select("copies", F.explode("pairs").alias("link"))
              .groupBy("link.pair").agg(F.sum(F.col("link.times") * F.col("copies")).alias("n")))
    counts = counts.withColumn("most", F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))))
    counts = materialize(counts.select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best")), "pair_counts")
    if counts.count() <= MOST_BROADCAST:
        counts = F.broadcast(counts)
    measured = (measured.select("text_hash", *_MEASURES, F.explode_outer("pairs").alias("link"))
                .select("text_hash", *_MEASURES, "link.*").join(counts, "pair", "left")
                .groupBy("text_hash", *_MEASURES)
                .agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    added = [*_MEASURES[:4], "n_best", "count_sum", "groups_sha256"]
    rows = docs.select(*keep_columns(docs, *added), F.unhex(F.sha2(F.encode(f"`{text}`", "utf-8"), 256)).alias("text_hash of row"))
    return (rows.join(measured, F.col("text_hash of row") == F.col("text_hash"), "left")
            .select(*keep_columns(docs, *added),
                    *(F.coalesce(measured[c], F.lit("" if c == "groups_sha256" else 0)).alias(c) for c in added)))


def alignment_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document: how a byte-level and a sentence-piece vocabulary cut its text."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return align_texts(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).drop("text")
