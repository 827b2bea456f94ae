"""Exact search for the vectors with the largest inner products, by pairs of cover trees.

Queries and candidates are dealt out in blocks, and every block of queries meets every block of
candidates once. For each meeting both blocks become trees whose nodes know a centre and the radius
that covers their vectors. No inner product of two nodes exceeds

    <q, c> + r_q |c| + r_c |q| + r_q r_c

so a pair of nodes is skipped when that is below the worst k-th score of the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.storage import numbered, table

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
LEAF = 64
FAN_OUT = 16


@dataclass
class Node:
    """Vectors ``first`` to ``last`` in tree order, all within ``radius`` of ``centre``."""

    first: int
    last: int
    centre: np.ndarray
    radius: float
    size: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> tuple[Node, np.ndarray]:
    """The root, and the order in which nodes hold the vectors.

    A node's children stand around vectors chosen farthest first, until half its radius covers the rest
    or there are ``FAN_OUT`` of them; so centres are apart and radii shrink from level to level.
    """
    order = np.arange(len(vectors))

    def grow(first: int, last: int, centre: np.ndarray) -> Node:
        rows = vectors[order[first:last]]
        distance = np.sqrt(((rows - centre) ** 2).sum(1))
        node = Node(first, last, centre, float(distance.max()), float(np.sqrt(centre @ centre)))
        if last - first <= LEAF or not node.radius:
            return node
        near, nearest = distance, np.zeros(last - first, int)
        centres = [centre]
        while len(centres) < FAN_OUT and near.max() > node.radius / 2:
            centres.append(rows[near.argmax()])
            to_new = np.sqrt(((rows - centres[-1]) ** 2).sum(1))
            nearest[to_new < near] = len(centres) - 1
            near = np.minimum(near, to_new)
        by_child = np.argsort(nearest, kind="stable")
        order[first:last] = order[first:last][by_child]
        ends = first + np.r_[0, np.cumsum(np.bincount(nearest, minlength=len(centres)))]
        node.children = [grow(a, b, c) for a, b, c in zip(ends[:-1], ends[1:], centres) if b > a]
        return node
    return grow(0, len(vectors), vectors[0]), order


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and score of each query's ``k`` best, ties to the smaller id.

    Vectors hold whole numbers, so products are exact. A vector with the query's own id is left out.
    """
    by_id = np.argsort(ids, kind="stable")
    vectors, ids = vectors[by_id], ids[by_id]
    query_root, query_order = cover_tree(queries)
    root, order = cover_tree(vectors)
    queries, query_ids = queries[query_order], query_ids[query_order]
    held = vectors[order]
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)
    place_bits = len(ids).bit_length()  # score and place share one 64-bit key
    last_place = (1 << place_bits) - 1

    def bound(q: Node, c: Node) -> float:
        return q.centre @ c.centre + q.radius * c.size + c.radius * q.size + q.radius * c.radius + 1e-3

    def visit(q: Node, c: Node, most: float) -> None:
        worst = best[q.first:q.last, 0].min()
        if worst != none and most < worst >> place_bits:
            return
        if not q.children and not c.children:
            for at in range(c.first, c.last, 4096):
                part = slice(at, min(at + 4096, c.last))
                for row in range(q.first, q.last, 256):
                    some = slice(row, min(row + 256, q.last))
                    keys = (queries[some] @ held[part].T).astype(np.int64) * (last_place + 1) + (last_place - order[part])
                    keys[query_ids[some][:, None] == ids[order[part]]] = none
                    best[some] = np.sort(np.partition(np.c_[best[some], keys], -k, axis=1)[:, -k:], axis=1)
            return
        split_query = q.children and (not c.children or q.radius > c.radius)
        pairs = [(x, c) for x in q.children] if split_query else [(q, x) for x in c.children]
        for most, (x, y) in sorted(((bound(*p), p) for p in pairs), key=lambda p: -p[0]):
            visit(x, y, most)

    visit(query_root, root, bound(query_root, root))
    row, rank = np.nonzero(best != none)
    keys = best[row, rank]
    return query_order[row], by_id[last_place - (keys & last_place)], keys >> place_bits


def _search(k: int):
    kinds = pa.schema([("_row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(meeting: pa.Table) -> pa.Table:
        asks, ids, rows = (meeting.column(c).to_numpy() for c in ("is_query", "vec_id", "_row"))
        vectors = meeting.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        if asks.all() or not asks.any():
            return kinds.empty_table()
        # candidates are numbered by id, so rows that share an id stay apart and a query leaves out only its own
        by_id = np.lexsort((rows[~asks], ids[~asks]))
        numbers = np.empty(len(by_id), np.int64)
        numbers[by_id] = np.arange(len(by_id))
        by_row = np.argsort(rows[~asks])
        at = np.minimum(np.searchsorted(rows[~asks][by_row], rows[asks]), len(by_row) - 1)
        own = np.where(rows[~asks][by_row][at] == rows[asks], numbers[by_row][at], -1)
        query, found, score = best_products(vectors[asks], own, vectors[~asks], numbers, k)
        return pa.Table.from_arrays([pa.array(x) for x in (rows[asks][query], ids[asks][query], ids[~asks][found], score)], schema=kinds)
    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other rows with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; vectors of different lengths do
    not meet. All rows are candidates, the query's own excepted. Ties go to the smaller ``vec_id``. A
    query with fewer other rows gets them all. Rows that share a ``vec_id`` are queries and candidates of
    their own, each with its own ranks. Rows without a ``vec_id`` take no part.
    """
    vectors = numbered(vectors.where("vec_id is not null").select("vec_id", "vector", is_query.alias("asks"), F.size("vector").alias("length")))
    sizes = vectors.agg(F.count("*").alias("all"), F.count_if("asks").alias("queries")).first()
    blocks, query_blocks = -(-sizes["all"] // CANDIDATE_BLOCK) * 2, -(-sizes["queries"] // QUERY_BLOCK) * 2
    dealt = lambda n: F.pmod(F.xxhash64("_row"), F.lit(max(n, 1)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n, 1) - 1).cast("long")))
    meetings = vectors.where("asks").select("*", dealt(query_blocks).alias("q"), F.lit(True).alias("is_query")).withColumn("c", every(blocks)).unionByName(
        vectors.select("*", dealt(blocks).alias("c"), F.lit(False).alias("is_query")).withColumn("q", every(query_blocks)))
    found = meetings.groupBy("length", "q", "c").applyInArrow(_search(k), "_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one.

    Components count as floor(256 x). Vectors that are null or hold null or non-finite components take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = table(spark, folder, "embeddings").where(usable).select("vec_id", whole.alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0)
