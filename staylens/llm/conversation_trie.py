"""The trie of conversations that begin alike, with totals for every subtree.

Conversations that share their first turns share the nodes for these turns, so the trie shows what a
prefix cache saves. Totals are computed by parallel tree contraction. Each round first rakes the
leaves into their parents, then compresses chains: about half of the nodes with a single child hand
their values down to that child and leave. When only the root is left, the compressed nodes are put
back in reverse order, each with its child's total plus what it had itself. Rounds grow with the
logarithm of the number of turns, also for very long conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import stored

WORDS = r"[^\x20\x09-\x0D]+"
PATH = ["depth", "path", "path2"]
PIECE_IDS = 100_000
NO_ENDS = hashlib.sha256().hexdigest()


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn, with two 64-bit hashes of all turns so far (``path``, ``path2``) and up
    to the turn before (``up``, ``up2``), the words of the turn, and whether it is the last."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = slim.select("conv_id", "words", "turn", "a", "b", F.row_number().over(order).alias("depth"))
    hashed = placed.withColumns({"x": F.xxhash64("depth", "a", "b"), "y": F.xxhash64("b", "depth", "a")})
    return (hashed.withColumns({"path": F.bit_xor("x").over(so_far), "path2": F.bit_xor("y").over(so_far),
                                "last": F.lead("depth").over(order).isNull()})
            .select("conv_id", *PATH, F.col("path").bitwiseXOR(F.col("x")).alias("up"),
                    F.col("path2").bitwiseXOR(F.col("y")).alias("up2"), "words", "last"))


def _node_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs of ascending ids of one node into pieces of bounded length."""
    for node, rows in groupby(_node_rows(batches), key=lambda r: r[:3]):
        ids = [r[3] for r in rows]
        for at in range(0, len(ids), PIECE_IDS):
            part = ids[at:at + PIECE_IDS]
            yield pa.RecordBatch.from_pydict({**{c: [v] for c, v in zip(PATH, node)}, "first": [part[0]],
                                              "ids": [",".join(map(str, part))]},
                                             schema=pa.schema([("depth", pa.int32()), ("path", pa.int64()), ("path2", pa.int64()),
                                                               ("first", pa.int64()), ("ids", pa.string())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's pieces one after the other; only one piece is in memory."""
    for node, rows in groupby(_node_rows(batches), key=lambda r: r[:3]):
        digest = hashlib.sha256()
        for i, row in enumerate(rows):
            digest.update(("," if i else "").encode() + row[4].encode())
        yield pa.RecordBatch.from_pydict({**{c: [v] for c, v in zip(PATH, node)}, "ends_sha256": [digest.hexdigest()]},
                                         schema=pa.schema([("depth", pa.int32()), ("path", pa.int64()), ("path2", pa.int64()),
                                                           ("ends_sha256", pa.string())]))


def ending_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids that end at each node. Ids are dealt out by range first, so a node where
    a large share of all conversations ends is put together from pieces."""
    pieces = (ends.select(*PATH, "conv_id").repartitionByRange(*PATH, "conv_id").sortWithinPartitions(*PATH, "conv_id")
              .mapInArrow(_pieces, "depth int, path long, path2 long, first long, ids string"))
    return (pieces.repartition(*PATH).sortWithinPartitions(*PATH, "first")
            .mapInArrow(_digests, "depth int, path long, path2 long, ends_sha256 string"))


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each value column over the node's subtree, by tree contraction.

    ``nodes`` holds ``node`` and ``parent`` (any type that can be joined; null for the root), ``depth``
    and the value columns. There must be one root.
    """
    more = [f"more_{v}" for v in values]
    bits = max(1, (nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    live = nodes.select("node", "parent", "depth", *values, *[F.lit(0).cast("long").alias(m) for m in more])
    raked, compressed = [], []
    while True:
        step = len(raked)
        children = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("children"), F.min(F.struct("node", "depth")).alias("child"))
        marked = stored(live.join(children, "node", "left"))
        leaves = marked.where("children is null")
        raked.append(leaves.select("node", *values))
        gained = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("gone"), *[F.sum(F.col(v) + F.col(m)).alias(f"plus_{v}") for v, m in zip(values, more)])

        def leaves_now(depth):
            return F.expr(f"(shiftright({depth}, {step % bits}) + {step // bits}) % 2 = 1")

        alone = (F.col("children") == 1) & F.col("gone").isNull() & F.col("parent").isNotNull()
        rest = stored(marked.where("children is not null").join(gained, "node", "left").select(
            "node", "parent", "depth", "child", *more,
            *[(F.col(v) + F.coalesce(f"plus_{v}", F.lit(0))).alias(v) for v in values],
            F.coalesce(alone & leaves_now("depth") & ~leaves_now("child.depth"), F.lit(False)).alias("leaving")))
        leaving = rest.where("leaving").select(
            F.col("child.node").alias("node"), F.col("node").alias("above"), F.col("parent").alias("new_parent"),
            *[F.col(v).alias(f"had_{v}") for v in values], *[F.col(m).alias(f"had_{m}") for m in more])
        joined = stored(rest.where("not leaving").join(leaving, "node", "left"))
        compressed.append(joined.where("above is not null").select(
            F.col("above").alias("node"), F.col("node").alias("child"),
            *[(F.col(f"had_{v}") + F.col(m)).alias(v) for v, m in zip(values, more)]))
        live = joined.select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", *values,
            *[(F.col(m) + F.coalesce(F.col(f"had_{v}") + F.col(f"had_{m}"), F.lit(0))).alias(m) for v, m in zip(values, more)])
        if live.isEmpty():
            break

    known = reduce(DataFrame.unionByName, raked)
    for chains in reversed(compressed):
        if not chains.isEmpty():
            below = known.select(F.col("node").alias("child"), *[F.col(v).alias(f"below_{v}") for v in values])
            known = known.unionByName(stored(chains.join(below, "child").select(
                "node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])))
    return known


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, as a node of their trie.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. ``conversations`` may list
    more ``conv_id``, which have no turns. A node of depth d stands for the first d turns (role and text)
    of its members; the root, depth 0, has all conversations. Returned per node: ``conv_id``, its smallest
    member; ``depth``; ``parent_conv_id``; ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes
    in its subtree; ``saved_tokens``, the words that sharing saves in its subtree; ``ends_sha256``, the
    SHA-256 of the comma-joined ascending ids that end there.

    Turns are ordered by ``turn``, null first, and turns of equal number by a hash of their content. Null
    roles and texts count as empty. Rows without ``conv_id`` belong to no conversation and are left out. No
    conversations give no nodes. Beginnings are told apart by 128 bits of hash.
    """
    turns = turns.where("conv_id is not null")
    members = stored(prefixes(turns))
    ids = members.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    ids = stored(ids)
    top = {"depth": F.lit(0), "path": F.lit(0).cast("long"), "path2": F.lit(0).cast("long")}

    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[v.alias(c) for c, v in top.items()], "conv_id", "n_convs", F.lit(0).cast("long").alias("words"),
        F.lit(None).cast("long").alias("up"), F.lit(None).cast("long").alias("up2"))
    shared = members.groupBy(*PATH).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
                                        F.max("up").alias("up"), F.max("up2").alias("up2"))
    nodes = stored(shared.unionByName(root))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("path").alias("up"), F.col("path2").alias("up2"),
                         F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "up", "up2"], "left")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["depth", "conv_id"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")))

    totals = subtree_totals(nodes.select(
        F.struct("conv_id", "depth").alias("node"), "depth",
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves")), ["saved_tokens", "n_leaves"])

    silent = ids.join(members.where("depth = 1"), "conv_id", "left_anti").select(*[v.alias(c) for c, v in top.items()], "conv_id")
    digests = ending_digests(members.where("last").select(*PATH, "conv_id").unionByName(silent))
    return (nodes.join(digests, PATH, "left")
            .join(totals.select("node.conv_id", "node.depth", "saved_tokens", "n_leaves"), ["conv_id", "depth"])
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
