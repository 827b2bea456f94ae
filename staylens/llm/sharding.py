"""Contiguous shards of nearly equal byte size, cut from global prefix sums.

Rows are range-partitioned by the order columns. Per-partition totals (one row per partition)
give every partition its starting offset, so the running sum inside a partition is a global one.
A shard is the rows whose middle byte falls into its equal share of the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.storage import stored, table

ROW_OVERHEAD = 16


def text_size(text: Column, overhead: int = ROW_OVERHEAD) -> Column:
    """UTF-8 bytes of the text plus a fixed overhead per row; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(overhead)


def byte_balanced_shards(rows: DataFrame, n_shards: int, order_by: list[str], size: Column) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (its place in the shard, from 0).

    Shards are contiguous in ``order_by`` (nulls first). Their sizes differ from an equal share by
    at most one row's size. ``size`` is a non-negative whole number per row; null counts as 0. Rows
    with equal order values may lie on both sides of a cut, so one key can hold any share of the
    rows. With fewer rows than shards some shards stay empty. Columns of ``rows`` that are called
    ``shard`` or ``slot`` are replaced.
    """
    keep = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*keep).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    order = [F.col("row")[c] for c in order_by]
    # the last range column deals out rows with equal order values
    ordered = (packed.withColumn("tie", F.monotonically_increasing_id())
               .repartitionByRange(*order, "tie").sortWithinPartitions(*order, "tie").drop("tie")
               .select("row", "size", F.spark_partition_id().alias("part"),
                       F.monotonically_increasing_id().alias("at")))
    ordered = stored(ordered)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    parts = stored(
        ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("at").alias("first"))
        .select("part", "first", F.sum("bytes").over(everywhere).alias("total"),
                F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")))
    index = F.col("at") - F.col("first") + F.col("rows_before")

    inside = Window.partitionBy("part").orderBy("at")
    running = ordered.select("part", "at", "size", F.sum("size").over(inside).alias("end")).join(F.broadcast(parts), "part")
    shard = F.expr(f"least((2 * (bytes_before + end) - size) * {n_shards} div greatest(2 * total, 1), {n_shards - 1})")
    cuts = (running.select(shard.cast("int").alias("shard"), "at", index.alias("index"))
            .groupBy("shard").agg(F.min("at").alias("at"), F.min("index").alias("index")).orderBy("at").collect())

    if not cuts:
        return rows.select(*keep).withColumns({"shard": F.lit(None).cast("int"), "slot": F.lit(None).cast("long")})
    starts, shards, firsts = (F.array(*[F.lit(c[k]) for c in cuts]) for k in ("at", "shard", "index"))
    cut = F.size(F.filter(starts, lambda x: x <= F.col("at")))
    return (ordered.join(F.broadcast(parts), "part").withColumn("cut", cut)
            .select("row.*", F.element_at(shards, F.col("cut")).alias("shard"),
                    (index - F.element_at(firsts, F.col("cut"))).cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Every document's shard: size in bytes, checksum of the text, shard and slot.

    Documents stay in ``doc_id`` order across shards 0 to ``n_shards`` - 1, whose byte sizes are
    nearly equal. A null text has size 16 and the checksum of no bytes.
    """
    slim = table(spark, folder, "documents").select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return byte_balanced_shards(slim, n_shards, ["doc_id"], F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
