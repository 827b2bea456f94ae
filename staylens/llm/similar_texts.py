"""Find texts whose sets of word 5-grams overlap by Jaccard similarity, with the chosen-path join.

In each run a set starts at one root and follows the tokens that a hash of path and token chooses.
Choices are scaled so that two sets at the threshold share about one child per step: similar sets
meet in some node, others part. Sets that share a node are compared exactly. Runs are independent,
so their number follows from the recall asked for.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.storage import numbered, stored, table
from staylens.llm.word_arrays import LOWERED, PUNCTUATION, concatenated, mix, slices, split_words, window_hashes, window_starts, word_hashes
from staylens.operators.joins import maybe_broadcast

SHINGLE = 5
DEPTH = 2
#: sets of one node that are compared in one task; larger nodes are compared block against block
BLOCK = 1024
#: distinct tokens whose holders are multiplied at once
COLUMNS = 4096


def token_sets(texts: pa.Array, width: int = SHINGLE) -> list[np.ndarray]:
    """Sorted hashes of the distinct word n-grams of each text, letters and digits only, case ignored.

    A text with fewer than ``width`` words has one n-gram of all its words; one without words has none.
    """
    words = split_words(texts, PUNCTUATION)
    hashes = word_hashes(words, LOWERED)
    grams, whole, bounds = window_hashes(hashes, width), window_starts(words, width), words.bounds()
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        short = window_hashes(hashes[a:b], int(b - a)) if a < b < a + width else None
        out.append(short if short is not None else np.unique(grams[a:b][whole[a:b]]))
    return out


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which two sets at the threshold have met with probability ``recall``."""
    common = (1 + similarity) / 2  # expected shared choices per step when one set holds the other
    meet = 1.0
    for _ in range(DEPTH):
        meet = 1 - math.exp(-common * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def chosen_paths(sets: list[np.ndarray], runs: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Set number and node of every path of ``DEPTH`` steps."""
    sizes = np.array([len(s) for s in sets])
    tokens, start = np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum(sizes) - sizes
    share = 2 * similarity / (1 + similarity)
    limit = np.minimum(2.0 ** 64 / (share * np.maximum(sizes, 1)), 2.0 ** 64 - 2048).astype(np.uint64)
    owners, nodes = [], []
    for run in range(runs):
        owner = np.flatnonzero(sizes)
        path = mix(np.full(len(owner), run + 1, np.uint64))
        for _ in range(DEPTH):
            length = sizes[owner]
            child = mix(tokens[concatenated(start[owner], length)] ^ np.repeat(path, length))
            owner = np.repeat(owner, length)
            chosen = child < limit[owner]
            owner, path = owner[chosen], mix(child[chosen] + np.uint64(run))
        owners.append(owner)
        nodes.append(path)
    return np.concatenate(owners), np.concatenate(nodes)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _paths(runs: int, similarity: float):
    def find(batches):
        for batch, texts in slices(batches):
            sets = token_sets(texts)
            owner, node = chosen_paths(sets, runs, similarity)
            order = np.argsort(owner, kind="stable")
            ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(sets)))].astype(np.int32)
            keys = [int(mix(s).sum().view(np.int64)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), batch.column("doc_id"), pa.array(keys, pa.int64()), pa.ListArray.from_arrays(ends, _signed(node[order]))],
                ["_row", "doc_id", "set_key", "nodes"])
    return find


def _tokens(batches):
    for batch, texts in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("set_id", "copies", "nodes")], pa.array([s.tobytes() for s in token_sets(texts)], pa.binary())],
            ["set_id", "copies", "nodes", "tokens"])


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each set on the left with each set on the right."""
    sides = [(np.concatenate(s), np.repeat(np.arange(len(s)), [len(x) for x in s])) for s in (left, right)]
    held_left, held_right = (np.unique(values) for values, _ in sides)
    values = np.intersect1d(held_left, held_right, assume_unique=True)
    columns = []
    for elements, owner in sides:
        at = np.searchsorted(values, elements)
        at[at == len(values)] = 0
        known = values[at] == elements if len(values) else np.zeros(len(elements), bool)
        order = np.argsort(at[known], kind="stable")
        columns.append((at[known][order], owner[known][order]))
    counts = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(values), COLUMNS):
        held = []
        for (column, owner), sets in zip(columns, (left, right)):
            a, b = np.searchsorted(column, [first, first + COLUMNS])
            held.append(np.zeros((len(sets), min(COLUMNS, len(values) - first)), np.float32))
            held[-1][owner[a:b], column[a:b] - first] = 1
        counts += held[0] @ held[1].T
    return counts


def _compare(similarity: float):
    """Links within a block of a node or between two of its blocks: for each set their number and a root."""
    kinds = pa.schema([("set_id", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())])

    def compare(key: tuple[pa.Scalar, ...], node: pa.Table) -> pa.Table:
        name, low, high = (k.as_py() for k in key)
        ids, copies, block = (node.column(c).to_numpy() for c in ("set_id", "copies", "block"))
        sides = left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(left) or not len(right):
            return kinds.empty_table()
        tokens = [np.frombuffer(x.as_py(), np.uint64) for x in node.column("tokens")]
        sizes = np.array([len(t) for t in tokens], np.float32)
        common = common_counts(*([tokens[i] for i in side] for side in sides))
        linked = common >= similarity * (sizes[left][:, None] + sizes[right] - common) - 1e-3
        if low == high:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return kinds.empty_table()
        # two sets that also share an earlier node have been counted there
        earlier = [np.array([n for n in x.as_py() if n < name], np.int64) for x in node.column("nodes")]
        fresh = linked & (common_counts(*([earlier[i] for i in side] for side in sides)) == 0)
        n_links, some, root = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool), ids.copy()
        n_links[left], some[left] = fresh @ copies[right], linked.any(1)
        if low < high:
            n_links[right], some[right] = copies[left] @ fresh, linked.any(0)
        while True:
            lower, none = root.copy(), np.iinfo(np.int64).max
            lower[left] = np.minimum(lower[left], np.where(linked, root[right], none).min(1))
            lower[right] = np.minimum(lower[right], np.where(linked, root[left][:, None], none).min(0))
            if (lower == root).all():
                break
            root = lower
        return pa.Table.from_arrays([pa.array(x[some]) for x in (ids, root, n_links)], schema=kinds)
    return compare


def similar_texts(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs`` (``doc_id`` and ``text``).

    A link joins two documents whose sets of word 5-grams have a Jaccard similarity of at least
    ``similarity``. ``n_links`` counts a document's links, ``class_id`` is the smallest ``doc_id`` that
    links lead to. Rows with a null or repeated ``doc_id`` are documents of their own. Documents with equal sets are compared once and counted each. Documents without
    words link to none. Every link reported is exact; each is found with probability ``recall`` or more.
    """
    return _classes(numbered(docs.select("doc_id", "text")), similarity, recall).select("doc_id", "class_id", "n_links")


def _classes(docs: DataFrame, similarity: float, recall: float = 0.999) -> DataFrame:
    """``similar_texts`` of numbered rows, with ``_row`` and whether the row is the ``first`` of its class."""
    found = stored(docs.select("_row", "doc_id", "text").mapInArrow(
        _paths(runs_for(recall, similarity), similarity),
        f"_row long, doc_id {dict(docs.dtypes)['doc_id']}, set_key long, nodes array<long>"))
    sets = stored(found.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"),
        F.count("*").alias("copies"), F.any_value("nodes").alias("nodes")).withColumn("set_id", F.col("first._row")))

    nodes = sets.select("set_id", "copies", F.explode(F.array_distinct("nodes")).alias("node"))
    # nodes with the same members would compare the same sets again
    shared = (nodes.groupBy("node").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members"), F.min("set_id").alias("low"))
              .where("n > 1").groupBy("n", "members", "low").agg(F.min("node").alias("node")).select("node", "n"))
    members = stored(nodes.join(shared, "node"))
    candidates = members.groupBy("set_id").agg(F.first("copies").alias("copies"), F.collect_list(F.struct("node", "n")).alias("places"))
    # only texts that share a node are moved; while their keys are few, the others stay where they are
    texts = (docs.select(F.col("_row").alias("set_id"), "text")
             .join(maybe_broadcast(members.select("set_id").distinct()), "set_id", "left_semi").join(candidates, "set_id"))
    tokens = texts.select("set_id", "copies", F.col("places").alias("nodes"), "text").mapInArrow(
        _tokens, "set_id long, copies long, nodes array<struct<node:long,n:long>>, tokens binary")

    placed = (tokens.select("set_id", "copies", "tokens", F.col("nodes.node").alias("nodes"), F.explode("nodes").alias("at"))
              .select("*", "at.node", F.ceil(F.col("at.n") / BLOCK).alias("blocks")).drop("at")
              .withColumn("block", F.pmod(F.xxhash64("set_id", "node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    links = stored(placed.groupBy("node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
                   .applyInArrow(_compare(similarity), "set_id long, root long, n_links long"))

    roots = components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "set_id")
    firsts = stored(roots.join(sets.select("set_id", "first"), "set_id").groupBy("root").agg(F.min("first").alias("class_first")))
    linked = roots.join(maybe_broadcast(firsts), "root").select("set_id", "class_first")
    counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    classes = (sets.select("set_key", "set_id", "first", "copies").join(linked, "set_id", "left").join(counts, "set_id", "left")
               .select("set_key", F.coalesce("class_first", "first").alias("class_first"),
                       (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")))
    return found.select("_row", "doc_id", "set_key").join(classes, "set_key", "left").select(
        "_row", "doc_id", F.coalesce("class_first.doc_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("class_first._row") == F.col("_row"), F.lit(True)).alias("first"))


def keep_one_of_each_class(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row of each class, that with the smallest ``doc_id`` (null last), with all its columns."""
    rows = numbered(docs.select(F.struct("*").alias("doc")))
    later = stored(_classes(rows.select("_row", "doc.doc_id", "doc.text"), similarity).where(~F.col("first")).select("_row"))
    return rows.join(maybe_broadcast(later), "_row", "left_anti").select("doc.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document at a 5-gram similarity of 0.8."""
    return similar_texts(table(spark, folder, "documents"))
