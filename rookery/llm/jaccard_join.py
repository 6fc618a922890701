"""Texts that share most of their word shingles, found by prefix filters.

Under any order of all shingles, two sufficiently similar sets share one of
their first few, and one more for each further one looked at. Texts become
candidates by sharing enough under an order that puts frequent ones last; they must also share one under further, random orders
before their sets are compared. Equal sets are one node from the start.

Links are found in two steps. First, nodes with the same smallest shingle are
compared with their sets at hand, which joins most similar ones. Then the
prefixes find every pair that is still apart. So a family of many similar texts
gives a tree of links and not all its pairs, and no link between components
is lost.

Both steps cut long lists into blocks for different tasks. The first does so
twice, each time at random, so that blocks of one family overlap and join. The
second compares each two blocks that may hold nodes of different components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.frequency import bitmap, counted, within
from rookery.llm.graph import components
from rookery.llm.substring_dedup import whole_buckets
from rookery.llm.texts import hash_words, keep_columns, mix, read_table, slices, window_hashes
from rookery.session import materialize

#: Occurrences from which a shingle counts as frequent.
FREQUENT = 64
#: 64-bit words of a set's parity bits.
PARITY = 4
#: Further orders of the shingles; each value scrambles their hashes anew.
ORDERS = tuple(np.uint64(x) for x in (0x243F6A8885A308D3, 0x13198A2E03707344))
#: Nodes of one list that a task compares at a time; longer lists are cut into blocks of about this size.
TOGETHER = 4096


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; a shorter text is one shingle."""
    words, first = hash_words([t.lower() for t in texts])
    every = window_hashes(words, size)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found = np.sort(every[a:b - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            sets.append(window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def prefix_size(n, percent: int):
    """Shingles of a set of ``n`` among which a similar set must have one."""
    return n - (percent * n + 99) // 100 + 1


def extra(n, percent: int):
    """Further shingles in a set's prefix. Similar sets then share one more for each."""
    return prefix_size(n, percent) // 4


def most_different(n, m, percent: int):
    """Shingles that two similar sets of ``n`` and ``m`` may hold alone."""
    return n + m - 2 * ((percent * (n + m) + 99 + percent) // (100 + percent))


def parity(sets: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it."""
    bits = np.bincount((mix(sets) % np.uint64(64 * PARITY)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets overlap enough; the random orders' prefixes are looked at first."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if percent * len(large) > 100 * len(small):
        return False
    for order in ORDERS:
        first = [np.partition(x, k - 1)[:k] for x, k in
                 ((mix(s ^ order), int(prefix_size(len(s), percent))) for s in (small, large))]
        if not np.isin(first[0], first[1]).any():
            return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def near(sizes: np.ndarray, bits: np.ndarray, k: int, others: slice, percent: int) -> np.ndarray:
    """Places of other sets that size and parity allow to be similar to set ``k``, nearest first.

    Each shingle that only one of two sets holds flips one bit at most.
    """
    apart = np.bitwise_count(bits[others] ^ bits[k]).sum(1, dtype=np.int64)
    n, m = sizes[k], sizes[others]
    fits = np.flatnonzero((apart <= most_different(n, m, percent)) & (percent * np.maximum(n, m) <= 100 * np.minimum(n, m)))
    return fits[np.argsort(apart[fits], kind="stable")] + (others.start or 0)


def tree_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar among the sets, without those inside a connected part."""
    sizes, bits = np.array([len(s) for s in sets]), np.stack([parity(s) for s in sets])
    part, links = np.arange(len(sets)), []
    for k in range(1, len(sets)):
        for j in near(sizes, bits, k, slice(0, k), percent):
            if part[j] != part[k] and similar(sets[j], sets[k], percent):
                part[part == part[k]] = part[j]
                links.append((int(nodes[j]), int(nodes[k])))
    return links


def pairs_apart(table: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose nodes share a list but no component, and may be similar."""
    token, root, sizes, side = (table.column(c).to_numpy() for c in ("token", "root", "n", "side"))
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(-1, PARITY)
    left, step = np.arange(len(token)), 1
    while True:
        # Rows of a list lie together, so each is compared with the one ``step`` rows on.
        left = left[left + step < len(token)]
        left = left[token[left] == token[left + step]]
        if not len(left):
            return
        a = left[(root[left] != root[left + step]) & ((side[left] == 0) | (side[left] != side[left + step]))]
        b = a + step
        apart = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
        fits = ((apart <= most_different(sizes[a], sizes[b], percent))
                & (percent * np.maximum(sizes[a], sizes[b]) <= 100 * np.minimum(sizes[a], sizes[b])))
        yield a[fits], b[fits]
        step += 1


def main_roots(lists: DataFrame) -> DataFrame:
    """(token, main, homes, guests): each list's largest component, and the blocks for its nodes and for all others."""
    return (lists.groupBy("token", "root").count().groupBy("token")
            .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.max("count").alias("most"), F.sum("count").alias("all"))
            .select("token", "main", F.ceil(F.col("most") / TOGETHER).alias("homes"),
                    F.ceil((F.col("all") - F.col("most")) / TOGETHER).alias("guests")))


def cut_lists(lists: DataFrame, cuts: DataFrame) -> DataFrame:
    """Replaces the lists in ``cuts`` by shorter ones, in which each two nodes of different components meet once.

    Nodes of the largest component, which need no comparing with each other,
    meet each block of the others; and the others' blocks meet each other.
    Nodes with the same ``side`` are not compared, unless it is 0.
    """
    def cell(kind: int, x, y, side):
        return F.struct(F.xxhash64("token", F.lit(kind), x, y).alias("token"), side.cast("int").alias("side"))

    def blocks(count: str):
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    home, guest = (F.pmod(F.xxhash64("node"), F.col(c)) for c in ("homes", "guests"))
    cells = (F.when(F.col("main").isNull(), F.array(F.struct("token", F.lit(0).alias("side"))))
             .when(F.col("root") == F.col("main"), F.transform(blocks("guests"), lambda y: cell(0, home, y, F.lit(1))))
             .otherwise(F.concat(
                 F.transform(blocks("homes"), lambda x: cell(0, x, guest, F.lit(2))),
                 F.transform(blocks("guests"), lambda y: cell(
                     1, F.least(guest, y), F.greatest(guest, y), F.when(guest == y, 0).when(guest < y, 1).otherwise(2))))))
    return (lists.join(F.broadcast(cuts), "token", "left").filter("main is null or guests > 0")
            .select(F.explode(cells).alias("cell"), "node", "n", "bits", "root")
            .select("cell.token", "node", "n", "bits", "root", "cell.side"))


def find_links(texts: DataFrame, sketches: DataFrame, frequent, size: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes whose components are those of all similar pairs."""
    context = texts.sparkSession.sparkContext
    nodes = sketches.filter("n > 0").groupBy("node").agg(
        F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("prefix").alias("prefix"),
        F.first("least").alias("least"))
    nodes = materialize(nodes, "shingle-nodes")
    shared = materialize(
        nodes.select(F.explode("prefix").alias("hash")).groupBy("hash").count().filter("count > 1"), "shingle-lists")
    again = context.broadcast(bitmap(shared))
    long = context.broadcast(np.sort([r["hash"] for r in shared.filter(F.col("count") > TOGETHER).collect()]).astype(np.int64))
    blocks = context.broadcast({r["key"]: -(-r["count"] // TOGETHER) for r in nodes.select(
        F.explode("least").alias("key")).groupBy("key").count().filter(F.col("count") > TOGETHER).collect()})

    def sets_of(wanted: Callable[[int, np.ndarray], bool], keys: Callable[[int, np.ndarray], list[int]]) -> DataFrame:
        """(key, node, shingles) of each wanted set and key; copies from other tasks may remain."""
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Copies of a set end here, so each arrives once from a task at most.
            seen: set[int] = set()
            for _, raw in slices(batches, "text"):
                rows = []
                for s in shingle_sets(raw, size):
                    if len(s) and (node := name(s)) not in seen and wanted(node, s):
                        seen.add(node)
                        rows += [(key, node, s.tobytes()) for key in keys(node, s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in
                     enumerate((pa.int64(), pa.int64(), pa.binary()))], ["key", "node", "shingles"])
        return texts.mapInArrow(read, "key long, node long, shingles binary")

    def is_in(bits):
        return lambda node, _: bool(within(bits.value, np.array([node]).view(np.uint64))[0])

    def block_keys(node: int, s: np.ndarray) -> list[int]:
        """The set's smallest shingles; where too many sets share one, with a block drawn anew for each order."""
        keys = []
        for key, order in zip(least_shingles(s), ORDERS):
            if key in blocks.value:
                drawn = int(mix(np.array([node]).view(np.uint64) ^ order)[0]) % blocks.value[key]
                key = int(mix(np.array([key]).view(np.uint64) + np.uint64(drawn)).view(np.int64)[0])
            keys.append(key)
        return keys

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_buckets(distinct_rows(batches), "key", 2_000):
            keys, names = group.column("key").to_numpy(), group.column("node").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            cuts = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)).tolist()
            links = [x for a, b in zip(cuts, cuts[1:]) for at in range(a, b, TOGETHER)
                     if min(b, at + TOGETHER) - at > 1
                     for x in tree_links(names[at:min(b, at + TOGETHER)], sets[at:min(b, at + TOGETHER)], percent)]
            yield link_batch(links)

    def lists(rooted: DataFrame, find: Callable, extra_column: str) -> DataFrame:
        """One row for each repeated shingle in a node's prefix; ``find`` completes (token, node)."""
        def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                prefixes = batch.column("prefix")
                of = np.repeat(np.arange(batch.num_rows), prefixes.value_lengths().to_numpy())
                tokens, node = prefixes.flatten().to_numpy(), batch.column("node").to_numpy()[of]
                mine = within(again.value, tokens.view(np.uint64))
                token, added, wanted = find(tokens[mine], node[mine], np.isin(tokens[mine], long.value))
                rows = pa.array(of[mine][wanted])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token[wanted]), *[batch.column(c).take(rows) for c in ("node", "n", "bits", "root")], pa.array(added[wanted])],
                    ["token", "node", "n", "bits", "root", extra_column.split()[0]])
        return (rooted.select("node", "n", "bits", "prefix", "root")
                .mapInArrow(repeated, f"token long, node long, n long, bits binary, root long, {extra_column}"))

    def taken_apart(token: np.ndarray, node: np.ndarray, alone: np.ndarray) -> tuple:
        """Takes long lists apart, as each of their nodes counts as one with a possible partner."""
        own = mix(token.view(np.uint64) ^ mix(node.view(np.uint64))).view(np.int64)
        return np.where(alone, own, token), alone.astype(np.int32), np.ones(len(token), bool)

    def with_partner(token: np.ndarray, node: np.ndarray, alone: np.ndarray) -> tuple:
        return token, alone, within(partnered.value, node.view(np.uint64))

    def together(listed: DataFrame) -> DataFrame:
        return listed.repartition("token").sortWithinPartitions("token")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_buckets(batches, "token"):
            found = [np.unique(np.concatenate(x)) for x in pairs_apart(group, percent)]
            rows = np.unique(np.concatenate([*found, np.flatnonzero(group.column("side").to_numpy())]))
            least = -(-percent * group.column("n").to_numpy()[rows] // 100)  # size of the smallest partner
            yield pa.RecordBatch.from_arrays([pa.array(group.column("node").to_numpy()[rows]),
                                              pa.array(1 + extra(least, percent))], ["hash", "needed"])

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_buckets(batches, "token"):
            node, sizes = group.column("node").to_numpy(), group.column("n").to_numpy()
            for a, b in pairs_apart(group, percent):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(node[a], node[b])), pa.array(np.maximum(node[a], node[b])),
                     pa.array(1 + extra(np.minimum(sizes[a], sizes[b]), percent))], ["a", "b", "needed"])

    # Sets are large, so only those with a possible partner are sent.
    partnered = context.broadcast(bitmap(
        together(lists(nodes.withColumn("root", F.col("node")), taken_apart, "side int"))
        .mapInArrow(members, "hash long, needed long")
        .groupBy("hash", "needed").count().filter("count >= needed")))
    first = materialize(
        sets_of(is_in(partnered), block_keys).repartition("key").sortWithinPartitions("key", "node")
        .mapInArrow(connect, "a long, b long"), "shingle-links")
    roots = components(first)

    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Written once, as both the cuts and the lists themselves need it.
    listed = materialize(lists(rooted, with_partner, "long boolean"), "shingle-tokens")
    cuts = materialize(main_roots(listed.filter("long").select("token", "root")), "shingle-cuts")
    pairs = materialize(together(cut_lists(listed, cuts)).mapInArrow(apart, "a long, b long, needed long")
                        .groupBy("a", "b", "needed").count().filter("count >= needed").select("a", "b"), "shingle-pairs")
    ends = pairs.select(F.col("a").alias("hash")).unionByName(pairs.select(F.col("b").alias("hash")))
    open_ = context.broadcast(bitmap(ends))
    sets = materialize(
        sets_of(is_in(open_), lambda node, _: [0]).drop("key").dropDuplicates(["node"]), "shingle-sets")

    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                          for x, y in zip(a, b)], dtype=bool)

    second = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
              .filter(check("of_a", "of_b")).select("a", "b"))
    return first.unionByName(second)


def distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops rows whose key and node are those of the row before."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([batch.column("key").to_numpy(), batch.column("node").to_numpy()])
        new = np.append(last is None or (rows[0] != last).any(), (rows[1:] != rows[:-1]).any(1))
        last = rows[-1]
        yield batch.filter(pa.array(new))


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()),
                                       pa.array([b for _, b in links], pa.int64())], ["a", "b"])


def name(shingles: np.ndarray) -> int:
    """A 64-bit hash that stands for a whole set."""
    return int(mix(np.add.reduce(mix(shingles ^ ORDERS[0]), keepdims=True)).view(np.int64)[0])


def least_shingles(shingles: np.ndarray) -> list[int]:
    """The first shingle under each random order, scrambled."""
    return [int(mix(shingles ^ order).min().view(np.int64)) for order in ORDERS]


def prefix(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The set's first shingles: rare ones before frequent ones, each by hash."""
    rank = (shingles >> np.uint64(1)) | (within(frequent, shingles).astype(np.uint64) << np.uint64(63))
    size = int(prefix_size(len(shingles), percent) + extra(len(shingles), percent))
    return shingles[np.argpartition(rank, size - 1)[:size]]


def link_near_copies(docs: DataFrame, text: str, key: str, size: int, percent: int) -> DataFrame:
    """(id, text_hash, node, n, root) for every row; rows with one root are linked, and wordless ones have none."""
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.encode(text, "utf-8").alias("text"))
    texts = rows.select("text")
    frequent = context.broadcast(bitmap(
        counted(texts, lambda part: window_hashes(hash_words([t.lower() for t in part])[0], size), 3)
        .filter(F.col("n") >= FREQUENT)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, raw in slices(batches, "text"):
            sets = shingle_sets(raw, size)
            firsts = [prefix(s, frequent.value, percent) if len(s) else s for s in sets]
            ends = np.cumsum([0] + [len(f) for f in firsts]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_hash"),
                 pa.array([name(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([parity(s).tobytes() for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(firsts).view(np.int64))),
                 pa.array([least_shingles(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                ["id", "text_hash", "node", "n", "bits", "prefix", "least"])

    key_type = rows.schema["id"].dataType.simpleString()
    sketches = materialize(rows.mapInArrow(
        sketch, f"id {key_type}, text_hash long, node long, n long, bits binary, prefix array<long>, least array<long>"), "shingles")
    roots = components(find_links(texts, sketches, frequent, size, percent))
    return (sketches.select("id", "text_hash", "node", "n").join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node")))


def mark_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """(key, text_hash, n_shingles, component_id) for every row.

    Words are lower-cased runs without ASCII white space; a text's set holds
    its distinct shingles of ``size`` words, or all its words as one if it has
    fewer. Texts link when their sets' intersection is at least ``percent``
    hundredths of the union. ``component_id`` is the smallest key reachable by
    links, the row's own included. A missing or wordless text has no shingles
    and links with nothing. ``text_hash`` tells rows with equal keys apart.
    """
    rooted = link_near_copies(docs, text, key, size, percent)
    # Written first, so that the join below can split the rows of a very large component.
    smallest = materialize(
        rooted.filter("root is not null").groupBy("root").agg(F.min("id").alias("smallest")), "shingle-components")
    return rooted.join(smallest, "root", "left").select(
        F.col("id").alias(key), "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of linked texts, and every wordless row.

    The row with the smallest key stays, a missing key counting as larger than
    any other; among equal keys the text's hash decides.
    """
    rooted = link_near_copies(docs, text, key, size, percent).filter("root is not null")
    chosen = materialize(rooted.groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "text_hash")).alias("first")), "shingle-components")
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    found = materialize(rooted.join(chosen, "root").withColumn("stays", stays)
                        .groupBy(F.col("id").alias("of"), "text_hash", "stays").count()
                        .filter("not stays or count > 1"), "shingle-copies")
    rows = docs.select(F.struct(*keep_columns(docs)).alias("row"), F.col(key).alias("id"), F.xxhash64(text).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("text_hash"))
    # Rows that agree in key and text are told apart by nothing else, so any one of them stays.
    one = rows.join(found.filter("stays"), same, "left_semi").dropDuplicates(["id", "hash"])
    return rows.join(found, same, "left_anti").unionByName(one).select("row.*")


def near_copies_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies: nine tenths of all three-word shingles shared."""
    return mark_near_copies(read_table(spark, sf_dir, "documents"), size=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
