"""The tree of common beginnings of conversations, and what sharing them saves.

A conversation is cut into blocks of ``WIDTH`` turns, one column for each place,
so that a single ROLLUP over these columns counts all beginnings that end in
the block. The blocks of long conversations are told apart by the node at which
the block before them ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.session import materialize

#: Turns of a block.
WIDTH = 4

_COLUMNS = ", ".join(f"t{k}" for k in range(WIDTH))


def _node(seed: int, until: str = "true") -> str:
    """The node reached from the one before the block, as one half of a 128-bit hash.

    A node's hash is the exclusive or of those of its turns at their places.
    """
    return " ^ ".join([f"before{seed}", *(f"if(t{k} is not null and {until.format(k=k)}, "
                                          f"xxhash64({seed}, {WIDTH} * block + {k}, t{k}.name), 0)" for k in range(WIDTH))])


BLOCKS_SQL = f"""
SELECT * FROM (
  SELECT conv_id, count(*) OVER (PARTITION BY conv_id) AS n_turns, place div {WIDTH} AS block, place,
    {", ".join(f"lead(turn, {k}) OVER turns AS t{k}" for k in range(WIDTH))},
    {", ".join(f"bit_xor(xxhash64({s}, place, turn.name)) OVER turns ^ xxhash64({s}, place, turn.name) AS before{s}" for s in (1, 2))}
  FROM {{numbered}} WINDOW turns AS (PARTITION BY conv_id ORDER BY place))
WHERE place % {WIDTH} = 0"""

#: Aggregates of every beginning; a group with an empty last place only holds conversations that ended before it.
ROLLUP_SQL = f"""
SELECT *, {WIDTH} * block + level AS depth, {_node(1)} AS node1, {_node(2)} AS node2,
  {_node(1, "{k} < level - 1")} AS parent1, {_node(2, "{k} < level - 1")} AS parent2,
  coalesce({", ".join(f"t{k}.words" for k in reversed(range(WIDTH)))}, 0) AS words
FROM (
  SELECT block, before1, before2, {_COLUMNS}, {WIDTH} - bit_count(grouping_id()) AS level, {{measures}}
  FROM {{{{blocks}}}} GROUP BY block, before1, before2, ROLLUP({_COLUMNS}))
WHERE if(level = 0, block = 0, array({_COLUMNS})[greatest(level, 1) - 1] IS NOT NULL)"""

NODES_SQL = f"""
SELECT depth, node1, node2, parent1, parent2, conv_id, n_convs, longest = depth AS childless,
  (n_convs - 1) * words AS saved
FROM ({ROLLUP_SQL.format(measures="min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest")})"""

#: A conversation is the smallest member of its last nodes only, from some depth on. What these nodes save is
#: credited to it, so that the sum over a node's members holds its subtree and what its smallest member has above it.
CREDITS_SQL = "SELECT conv_id, sum(saved) AS saved, sum(int(childless)) AS leaves FROM {nodes} GROUP BY conv_id"
SUBTREES_SQL = ROLLUP_SQL.format(measures="sum(saved) AS saved_below, sum(leaves) AS n_leaves")

TREE_SQL = """
WITH own AS (
  SELECT *, coalesce(sum(saved) OVER (PARTITION BY conv_id ORDER BY depth
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS saved_above FROM {nodes}),
families AS (SELECT depth - 1 AS depth, parent1 AS node1, parent2 AS node2, count(*) AS n_children
  FROM {nodes} WHERE depth > 0 GROUP BY ALL)
SELECT own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs, coalesce(n_children, 0) AS n_children,
  n_leaves, saved_below - saved_above AS saved_tokens, coalesce(ends_sha256, sha2('', 256)) AS ends_sha256
FROM own JOIN {subtrees} USING (depth, node1, node2)
LEFT JOIN families USING (depth, node1, node2)
LEFT JOIN {ends} USING (depth, node1, node2)
LEFT JOIN {nodes} AS parent ON parent.depth = own.depth - 1 AND parent.node1 = own.parent1 AND parent.node2 = own.parent2"""

#: Ids of the conversations that end at a node, in runs of at most 4096.
ENDS_SQL = f"""
SELECT depth, node1, node2, shiftright(conv_id, 12) AS run, array_join(sort_array(collect_list(conv_id)), ',') AS ids
FROM (SELECT n_turns AS depth, {_node(1)} AS node1, {_node(2)} AS node2, conv_id
      FROM {{blocks}} WHERE {WIDTH} * (block + 1) >= n_turns AND {WIDTH} * block < greatest(n_turns, 1))
GROUP BY ALL"""


def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node over its sorted runs of ids, without joining them in memory."""
    names = ["depth", "node1", "node2", "ends_sha256"]
    last, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *node, ids in zip(*(batch.column(c).to_pylist() for c in [*names[:3], "ids"])):
            if node == last:
                digest.update(b",")
            else:
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*last, digest.hexdigest())], names)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    other columns have no effect. A conversation's turns follow by ``turn``,
    missing numbers first and equal ones in an arbitrary but fixed order. A
    missing role or text equals an empty one; a repeated row is one more turn.
    ``conversations`` may name further ids in ``conv_id`` that have no turns. Without any
    conversation there is no row.

    ``conv_id`` is the smallest one that begins so, ``depth`` the number of
    turns and ``parent_conv_id`` the ``conv_id`` of the beginning one turn
    shorter. ``n_convs`` counts the conversations with this beginning,
    ``n_children`` the beginnings one turn longer and ``n_leaves`` the longest
    ones below or here. ``saved_tokens`` are the words that need not be
    read again if each beginning from here on is read once. ``ends_sha256``
    hashes the ids of the conversations that end here, in order and separated by commas.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    numbered = turns.select("conv_id", F.col("turn").alias("at"), F.struct(
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("name"),
        F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words")).alias("turn"))
    numbered = numbered.selectExpr("conv_id", "turn", "row_number() OVER (PARTITION BY conv_id ORDER BY at NULLS FIRST, turn) - 1L AS place")
    blocks = spark.sql(BLOCKS_SQL, numbered=numbered)
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(turns, "conv_id", "left_anti")
        blocks = blocks.unionByName(silent.selectExpr(
            "conv_id", "0L AS n_turns", "0L AS block", "0L AS place", "0L AS before1", "0L AS before2"), allowMissingColumns=True)
    blocks = materialize(blocks, "blocks")
    nodes = materialize(spark.sql(NODES_SQL, blocks=blocks), "nodes")
    credited = blocks.join(spark.sql(CREDITS_SQL, nodes=nodes), "conv_id")
    ends = (spark.sql(ENDS_SQL, blocks=blocks).repartition("depth", "node1", "node2")
            .sortWithinPartitions("depth", "node1", "node2", "run")
            .mapInArrow(hash_runs, "depth long, node1 long, node2 long, ends_sha256 string"))
    return spark.sql(TREE_SQL, nodes=nodes, subtrees=spark.sql(SUBTREES_SQL, blocks=credited), ends=ends)
