"""Prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

A node is a distinct sequence of opening turns. Conversations are sorted by the
hashes of their turns and dealt to shards by range, so that all members of a node
are neighbours. Only an opening of a shard's first path can have members in two
shards. These openings form the skeleton: a small tree that every task knows.
Each shard finishes all other nodes in one pass over its sorted rows and returns
partial sums for the skeleton's nodes, which are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from campaignlens.sources.tables import fresh_path, materialize_table

#: Sampled conversations per shard, from which the shards' limits are taken.
SAMPLED = 20
#: Characters of the digest that stands for a turn in a path.
KEY = 32
#: Characters of a list of ids that leave a shard in one row.
CHUNK = 1 << 16

ROW = ("conv_id long, depth int, parent_conv_id long, parent_node int, node int, part long, n_convs long, "
       "n_children long, n_leaves long, saved_tokens long, chars long, ends string")


class Node:
    """An open node of the walk: what its members seen so far add up to."""

    __slots__ = ("depth", "skeleton", "chars", "first", "convs", "children", "leaves", "saved", "ends", "held")

    def __init__(self, depth: int, skeleton: int | None, chars: int):
        self.depth, self.skeleton, self.chars = depth, skeleton, chars
        self.first: int | None = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []
        self.held: list[tuple] = []

    def add(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs


class Shard:
    """One pass over the sorted paths of a shard; finished rows gather in ``rows``."""

    def __init__(self, number: int, skeleton: dict[tuple[int, str], int]):
        self.number, self.skeleton, self.rows, self.part = number, skeleton, [], 0
        self.open, self.path = [Node(0, 0, 0)], ""

    def visit(self, path: str, chars: list[int], conv: int) -> None:
        """Count a conversation at the node of its whole path."""
        shared, most = 0, min(len(path), len(self.path))
        if path != self.path:
            while shared < most and path[shared:shared + KEY] == self.path[shared:shared + KEY]:
                shared += KEY
            self.close(shared // KEY)
            for at in range(shared, len(path), KEY):
                above = self.open[-1].skeleton
                known = None if above is None else self.skeleton.get((above, path[at:at + KEY]))
                self.open.append(Node(at // KEY + 1, known, chars[at // KEY]))
            self.path = path
        node = self.open[-1]
        node.add(conv, 1)
        node.ends.append(str(conv))
        if node.skeleton is not None and len(node.ends) * 8 > CHUNK:
            self.send(node)

    def send(self, node: Node) -> None:
        """Pass on the ids that a skeleton node has gathered."""
        self.rows.append((None, node.depth, None, None, node.skeleton, (self.number << 32) + self.part,
                          0, 0, 0, 0, node.chars, ",".join(node.ends)))
        node.ends, self.part = [], self.part + 1

    def close(self, depth: int) -> None:
        """Finish all open nodes below ``depth``."""
        while self.open and self.open[-1].depth > depth:
            node = self.open.pop()
            above = self.open[-1] if self.open else None
            if above:
                above.add(node.first, node.convs)
            if node.skeleton is not None:
                if node.ends:
                    self.send(node)
                self.rows.append((node.first, node.depth, None, None, node.skeleton, None, node.convs, node.children,
                                  node.leaves, node.saved, node.chars, None))
                continue
            leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.chars
            self.rows += [row[:2] + (node.first,) + row[3:] for row in node.held]
            row = (node.first, node.depth, None, above.skeleton, None, None, node.convs, node.children, leaves, saved,
                   node.chars, hashlib.sha256(",".join(node.ends).encode()).hexdigest())
            (above.held if above.skeleton is None else self.rows).append(row)
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved


def _walk(skeleton: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of (shard, path, chars, conv), sorted, become finished nodes and parts of skeleton nodes."""
    schema = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])
                        for name, kind in (column.split() for column in ROW.split(", "))])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in
                                           zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for number, path, chars, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if shard is None or shard.number != number:
                    if shard:
                        shard.close(-1)
                        yield batch_of(shard.rows)
                    shard = Shard(number, skeleton.value)
                shard.visit(path, chars, conv)
            if shard and shard.rows:
                yield batch_of(shard.rows)
                shard.rows = []
        if shard:
            shard.close(-1)
            yield batch_of(shard.rows)
    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from rows of (node, part, ends), sorted by node and part."""
    give = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.int32()), pa.array([digest.hexdigest()])],
                                              ["node", "ends_sha256"])
    node = digest = None
    for batch in batches:
        for at, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if at != node:
                if digest:
                    yield give()
                node, digest = at, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if digest:
        yield give()


def _skeleton_of(paths: list[str]) -> dict[tuple[int, str], int]:
    """Number all openings of the given paths: (number of the opening before, last turn) to number, root 0."""
    found: dict[tuple[int, str], int] = {}
    for path in paths:
        at = 0
        for i in range(0, len(path), KEY):
            at = found.setdefault((at, path[i:i + KEY]), len(found) + 1)
    return found


def _finish_skeleton(skeleton: dict[tuple[int, str], int], parts: dict[int, tuple]) -> list[tuple]:
    """Add every skeleton node to the one above it; nodes are numbered from the root down."""
    above = {node: up for (up, _), node in skeleton.items()}
    children, leaves, saved = ({n: p[i] for n, p in parts.items()} for i in (3, 4, 5))
    rows = []
    for node in sorted(parts, reverse=True):
        first, depth, convs, chars = (parts[node][i] for i in (0, 1, 2, 6))
        leaves[node] = leaves[node] or 1
        saved[node] += (convs - 1) * chars
        up = above.get(node)
        if up is not None:
            children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[node], saved[up] + saved[node]
        rows.append((node, first, depth, None if up is None else parts[up][0], convs, children[node], leaves[node],
                     saved[node]))
    return rows


def conversation_prefixes(messages: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                          turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                          shards: int | None = None) -> DataFrame:
    """One row per distinct sequence of opening turns (role and text) of any conversation.

    ``conversations`` may list ids of which some have no messages; they are members
    of the root, the empty opening, alone. Messages are ordered by turn, null
    first, and equal turns by a hash of what they say. A null role or text is
    empty; messages without a conversation id belong to none and are left out; a
    repeated row is a turn of its own. Without conversations there is no row.

    Returns ``conv_id`` (the smallest member, whose first ``depth`` turns are the
    opening), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (characters that members need not repeat, over
    the whole subtree) and ``ends_sha256`` (digest of the ids, ascending, of the
    members that end here). A shard holds hashes and lengths of turns, no texts.
    """
    spark = messages.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turns = (messages.filter(F.col(conv_col).isNotNull())
             .select(F.col(conv_col).cast("long").alias("conv"),
                     F.struct(F.col(turn_col).alias("turn"), said.alias("key"), F.length(text).alias("chars")).alias("t")))
    paths = (turns.groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t"))
             .select("conv", F.array_join("t.key", "").alias("path"), F.col("t.chars").alias("chars")))
    if conversations is not None:
        listed = conversations.select(F.col(conv_col).cast("long").alias("conv")).filter("conv is not null").distinct()
        paths = listed.join(paths, "conv", "full").select(
            "conv", F.coalesce("path", F.lit("")).alias("path"),
            F.coalesce("chars", F.array().cast("array<int>")).alias("chars"))
    paths = materialize_table(paths, fresh_path(spark, "conversation-paths"))

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted((r.path, r.conv) for r in paths.select("path", "conv").orderBy(F.xxhash64("conv"))
                    .limit(SAMPLED * shards).collect())
    limits = sample[SAMPLED::SAMPLED]
    known = _skeleton_of([path for path, _ in limits])
    cuts = spark.sparkContext.broadcast(limits)

    @F.arrow_udf(IntegerType())
    def shard_of(path: pa.Array, conv: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts.value, x) for x in zip(path.to_pylist(), conv.to_pylist())], pa.int32())

    walked = materialize_table(
        paths.select(shard_of("path", "conv").alias("shard"), "path", "chars", "conv")
        .repartitionById(len(limits) + 1, F.col("shard")).sortWithinPartitions("shard", "path", "conv")
        .mapInArrow(_walk(spark.sparkContext.broadcast(known)), ROW), fresh_path(spark, "conversation-nodes"))

    parts = walked.filter("node is not null")
    sums = parts.groupBy("node").agg(
        F.min("conv_id"), F.max("depth"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"),
        F.sum("saved_tokens"), F.max("chars"))
    finished = _finish_skeleton(known, {r[0]: tuple(r)[1:] for r in sums.collect()})
    digests = (parts.filter("ends is not null").select("node", "part", "ends").repartition("node")
               .sortWithinPartitions("node", "part").mapInArrow(_digests, "node int, ends_sha256 string"))
    top = spark.createDataFrame(finished, "node int, conv_id long, depth int, parent_conv_id long, n_convs long, "
                                          "n_children long, n_leaves long, saved_tokens long")
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
               "n_leaves", "saved_tokens", "ends_sha256"]
    shared = top.join(digests, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(*columns)
    above = F.broadcast(top.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above")))
    own = (walked.filter("node is null").join(above, "parent_node", "left")
           .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
           .withColumnRenamed("ends", "ends_sha256").select(*columns))
    return shared.unionAll(own)
