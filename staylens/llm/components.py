"""Connected components of a link table by smallest labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``links`` (``a, b``); ``root`` is the smallest id it is linked to.

    Each round takes the smallest label among a node's neighbours, then the label of that label, so
    rounds grow with the logarithm of the longest chain. Minima are aggregated before the shuffle.
    """
    both = stored(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
                    .select("id", F.least("id", "low").alias("root")))
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("root").alias("near")))
        lower = labels.join(near, labels.id == near.a).select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = labels.select(F.col("id").alias("root"), F.col("root").alias("next"))
        new = stored(lower.join(jump, "root").select("id", "old", F.least("root", "next").alias("root")))
        labels = new.select("id", "root")
        if new.where("root < old").isEmpty():
            return labels
