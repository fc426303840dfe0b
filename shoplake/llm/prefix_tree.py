"""Prefix tree of conversations: which conversations begin alike, and what sharing their turns saves.

Turns are numbered by a dictionary of the distinct ones, and every conversation
becomes a sequence of numbers.  Sequences are sorted into range shards.  Each
shard builds a ternary search tree, middle sequence first so that it stays
balanced, and sums up its nodes from the leaves to the root.  Only nodes on the
way to a shard's first and last sequence can go on in other shards; those are
merged afterwards.
"""

from __future__ import annotations

import hashlib
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from .common import stored

TURNS_PER_SHARD = 400_000
IDS_PER_PIECE = 50_000
EMPTY_HASH = hashlib.sha256().hexdigest()
# Space and the control characters from tab to carriage return separate words.
WORD = r"[^\x20\x09-\x0D]+"

# What a shard says of a node.  ``key`` and ``parent_key`` name nodes that other
# shards may hold too.  ``ends`` is the finished hash of the conversations that
# end at a node of this shard only; for others it is a piece of their list that
# begins with ``ends_from``.
LONGS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words", "ends_from"]
NODE = T.StructType(
    [T.StructField(name, T.BinaryType()) for name in ("key", "parent_key")]
    + [T.StructField(name, T.LongType()) for name in LONGS]
    + [T.StructField("ends", T.StringType())]
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_dictionary(turns: DataFrame) -> DataFrame:
    """``digest``, ``turn_id`` and ``words`` of each distinct turn; ids follow the digests."""
    distinct = turns.where("digest is not null").groupBy("digest").agg(F.first("words").alias("words"))
    return distinct.repartitionByRange("digest").sortWithinPartitions("digest").withColumn("turn_id", F.monotonically_increasing_id())


def turn_sequences(df: DataFrame, conversations: DataFrame | None, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id``, ``turns`` (dictionary ids in order) and ``words`` (of each turn) per conversation."""
    said = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text)]
    # The role's length keeps ('a', 'bc') apart from ('ab', 'c').
    digest = F.unhex(F.sha2(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said), 256))
    turns = df.select(
        F.col(f"`{conv}`").cast("long").alias("conv_id"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        digest.alias("digest"),
        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"),
    ).where("conv_id is not null")
    turns = stored(turns, "turns")
    dictionary = stored(turn_dictionary(turns), "turn-dictionary")
    numbered = turns.select("conv_id", "turn", "digest").join(dictionary, "digest").select(
        "conv_id", F.struct("turn", "turn_id", "words").alias("item")
    )
    if conversations is not None:
        ids = conversations.select(F.col(f"`{conv}`").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        numbered = numbered.unionByName(ids, allowMissingColumns=True)
    # Nulls sort first within a struct, and collect_list leaves out the missing item of a conversation without turns.
    items = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return items.select("conv_id", F.col("items.turn_id").alias("turns"), F.col("items.words").alias("words"))


class _Tree:
    """Ternary search tree over the distinct turn sequences of one shard.

    ``low`` and ``high`` lead to other turns after the same beginning, ``down``
    to the turns that follow.  Node 0 is the empty beginning.
    """

    def __init__(self):
        self.turn, self.low, self.high, self.down = [None], [0], [0], [0]
        self.parent, self.depth, self.words = [-1], [0], [0]

    def _new(self, turn: int, parent: int, words: int) -> int:
        for column, value in zip(
            (self.turn, self.low, self.high, self.down, self.parent, self.depth, self.words),
            (turn, 0, 0, 0, parent, self.depth[parent] + 1, words),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns, words) -> int:
        """The node of a sequence, made if needed."""
        at = 0
        for turn, n in zip(turns, words):
            links, owner = self.down, at
            while links[owner]:
                owner = links[owner]
                if turn == self.turn[owner]:
                    break
                links = self.low if turn < self.turn[owner] else self.high
            else:
                links[owner] = self._new(turn, at, n)
                owner = links[owner]
            at = owner
        return at

    def path(self, node: int) -> list[int]:
        """Nodes from the root to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def _middle_first(n: int):
    """Numbers 0 to n-1, the middle of every range before its two halves."""
    todo = [(0, n)]
    while todo:
        lo, hi = todo.pop()
        if lo < hi:
            middle = (lo + hi) // 2
            yield middle
            todo += [(middle + 1, hi), (lo, middle)]


def _shard_nodes(groups: list[tuple[list[int], list[int], np.ndarray]]):
    """Node rows of one shard, from its distinct sequences in order, each with words and ascending conversation ids."""
    tree = _Tree()
    node_of = {k: tree.insert(*groups[k][:2]) for k in _middle_first(len(groups))}
    ends = {node_of[k]: groups[k][2] for k in node_of}
    shared = {*tree.path(node_of[0]), *tree.path(node_of[len(groups) - 1])}
    key = {}
    for node in sorted(shared):
        above = key[tree.parent[node]] if node else b""
        key[node] = hashlib.sha256(above + str(tree.turn[node]).encode()).digest()
    size = len(tree.turn)
    members, least = [0] * size, [1 << 63] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, ids in ends.items():
        members[node], least[node] = len(ids), int(ids[0])
    # A node is made after its parent, so going backwards visits all children before their parent.
    for node in range(size - 1, 0, -1):
        above = tree.parent[node]
        members[above] += members[node]
        least[above] = min(least[above], least[node])
        if node not in shared:
            children[above] += 1
            leaves[node] += children[node] == 0
            leaves[above] += leaves[node]
            saved[node] += (members[node] - 1) * tree.words[node]
            saved[above] += saved[node]
    for node in range(size):
        above, ids = tree.parent[node], ends.get(node, np.empty(0, np.int64))
        pieces = [",".join(map(str, ids[lo : lo + IDS_PER_PIECE].tolist())) for lo in range(0, len(ids), IDS_PER_PIECE)]
        row = [key.get(node), key.get(above), least[node], tree.depth[node], least[above] if node else None]
        row += [members[node], children[node], leaves[node], saved[node], tree.words[node]]
        if node not in shared:
            yield [*row, None, hashlib.sha256(",".join(pieces).encode()).hexdigest()]
            continue
        yield [*row, None, None]
        for k, piece in enumerate(pieces):
            yield [key[node], *[None] * 9, int(ids[k * IDS_PER_PIECE]), piece]


def shard_nodes(sequences: DataFrame) -> DataFrame:
    """NODE rows of all shards."""
    spark = sequences.sparkSession
    size = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-size // TURNS_PER_SHARD))
    order = ["turns", "conv_id"]

    def build(batches):
        groups, ids = [], []
        for batch in batches:
            for turns, words, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if not groups or turns != groups[-1][0]:
                    ids = []
                    groups.append((turns, words, ids))
                ids.append(conv)
        if groups:
            rows = _shard_nodes([(turns, words, np.array(ids, np.int64)) for turns, words, ids in groups])
            while part := list(islice(rows, 10_000)):
                columns = [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(zip(*part), NODE.fields)]
                yield pa.RecordBatch.from_arrays(columns, names=NODE.names)

    return (
        sequences.select("turns", "words", "conv_id")
        .repartitionByRange(shards, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(build, NODE)
    )


def _ends_hashes(pieces: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256`` from the ordered pieces of each list, one piece in memory at a time."""

    def join(batches):
        key, found = None, None
        for batch in batches:
            done = []
            for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == key:
                    found.update(b"," + piece.encode())
                else:
                    done += [(key, found.hexdigest())] if found else []
                    key, found = name, hashlib.sha256(piece.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([found.hexdigest()])], ["key", "ends_sha256"])

    ordered = pieces.repartition("key").sortWithinPartitions("key", "ends_from")
    return ordered.select("key", "ends").mapInArrow(join, "key binary, ends_sha256 string")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``key`` with ``n_leaves`` and ``saved_tokens`` summed over the node and all below it.

    Every turn adds what lies one to two reaches further down and doubles the reach.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = nodes.select("key", F.col("parent_key").alias("ahead"), "n_leaves", "saved_tokens")
    for _ in range(deepest.bit_length()):
        below = sums.where("ahead is not null").groupBy(F.col("ahead").alias("key"))
        below = below.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        further = sums.select(F.col("key").alias("ahead"), F.col("ahead").alias("further"))
        sums = stored(
            sums.join(below, "key", "left")
            .join(further, "ahead", "left")
            .select(
                "key",
                F.col("further").alias("ahead"),
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            ),
            "tree-sums",
        )
    return sums.select("key", "n_leaves", "saved_tokens")


def merge_shared(found: DataFrame) -> DataFrame:
    """One row with ``key`` and the RESULT columns for each node that several shards may hold."""
    parts = found.where("key is not null")
    nodes = parts.where("depth is not null").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"),
        F.first("depth").alias("depth"),
        F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    nodes = stored(nodes, "shared-nodes")
    inner = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("inner"))
    nodes = nodes.join(inner, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
    own = nodes.select(
        "key",
        "parent_key",
        "depth",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    hashes = _ends_hashes(parts.where("ends is not null").select("key", "ends_from", "ends"))
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(_subtree_sums(own), "key")
        .join(parents, "parent_key", "left")
        .join(hashes, "key", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_HASH)))
        .select("key", *RESULT)
    )


def prefix_tree(
    df: DataFrame,
    conversations: DataFrame | None = None,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """All distinct beginnings of the conversations in ``df``, which has one row per turn.

    A node of depth d is a sequence of d turns (role and text) that at least one
    conversation begins with; the root has depth 0.  Per node: ``conv_id``, the
    smallest conversation that begins so; ``depth``; ``parent_conv_id`` (null
    for the root); ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes
    from here on; ``saved_tokens``, the words not needed again if shared turns
    are kept once, from here on; ``ends_sha256``, a hash of the conversations that
    end here, ascending and joined by commas.

    Turns follow their number, null first, and those with equal numbers a hash
    of their content; repeated rows are repeated turns.  A null role or text is
    empty, and rows without a conversation id are left out.  ``conversations``
    may name conversations that have no turn.  An empty table has no nodes.
    One conversation has to fit into a task's memory, at some 100 bytes a turn.
    """
    found = stored(shard_nodes(stored(turn_sequences(df, conversations, conv, turn, role, text), "sequences")), "tree-nodes")
    shared = stored(merge_shared(found), "merged-nodes")
    single = found.where("key is null").withColumnRenamed("ends", "ends_sha256")
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below_shared = single.where("parent_key is not null").drop("parent_conv_id").join(above, "parent_key")
    parts = [shared, single.where("parent_key is null"), below_shared]
    return parts[0].select(RESULT).union(parts[1].select(RESULT)).union(parts[2].select(RESULT))
