"""Mix sources to target weights by repeating or thinning their documents.

Word counts per source give each source a repetition rate. A document is emitted floor(rate)
times, and once more with probability equal to the fraction, decided by a hash of its id, so the
same documents are taken however the rows are dealt out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.storage import stored, table
from staylens.operators.joins import maybe_broadcast

WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Target size of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` holds ``source`` and ``source_size``. Sources in code-point order, null last, take the
    weights in turn and share ``share`` times the total size. A target stops at ``most_repeats``
    times its source's size and the rest shares what is left, by weight. So each target is the
    smaller of its limit and ``level`` times its weight. The window over all sources holds one row
    per source.
    """
    turn = Window.orderBy(F.asc_nulls_last("source"))
    ranked = sizes.select("source", "source_size", F.element_at(
        F.array(*map(F.lit, weights)), ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most_repeats).alias("limit"))
    # sources reach their limits in this order as the common level rises
    full = F.col("limit") / F.col("weight")
    earlier = Window.orderBy(full, F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = ranked.withColumn("level", left / weight_left)
    level = F.max(F.when(F.col("level") <= full, F.col("level"))).over(everywhere)
    return levels.select("source", "source_size",
                         F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def repeats(rate: Column, key: Column, seed: int = 0) -> Column:
    """floor(rate), plus one with probability equal to the fraction, decided by a hash of ``key``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def with_repeats(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """``docs`` as struct ``doc`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Documents of a source without any words are
    taken once. Rows with the same ``doc_id`` and text get the same number of copies in a source.
    """
    sized = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    by_source = stored(source_targets(
        sized.groupBy(F.col("doc.source").alias("source")).agg(F.sum("size").alias("source_size")), **targets))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    return (sized.join(maybe_broadcast(by_source), F.col("doc.source").eqNullSafe(F.col("source")))
            .select("doc", "size", "source_size", "target", repeats(rate, F.struct("doc.doc_id", "doc.text"), seed).alias("copies")))


def mix_sources(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as its source's rate asks for."""
    mixed = with_repeats(docs, seed, **targets)
    return (mixed.where("copies > 0").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return with_repeats(docs).select(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken"))
