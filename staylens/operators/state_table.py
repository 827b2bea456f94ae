"""A current-state table on files: one merged part and a few later ones.

Every batch adds a part with its latest row per listing. After some batches all parts are merged into one, so
readers never open more than a bounded number. A version is the list of parts that make up the table; it is
written last, so a stopped write or merge leaves the table as it was and is simply repeated.

Files that a merge replaces are kept until the next merge, for readers that began before it. Then the table
deletes them, but only those that this object wrote. What an earlier run left is named by ``replaced_parts``.
One writer at a time may add batches.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.state import latest_rows, recency_key
from staylens.session import remove_folder

ROWS = "id bigint, scrape_id bigint, last_scraped string, price string, availability_365 bigint, room_type string"
LOG = "batch bigint, applied int, inserted bigint, replaced bigint, ignored bigint"


class StateTable:
    def __init__(self, spark: SparkSession, root: str, most_parts: int = 8):
        self.spark, self.root, self.most_parts = spark, root, most_parts
        self._current: list[str] = []  # folders this object wrote since the last merge
        self._replaced: list[str] = []  # those that the last merge replaced

    def rows(self) -> DataFrame:
        """The latest row of every listing, as of the last finished batch."""
        return self._rows(self._version()[1])

    def log(self) -> DataFrame:
        """What each counted batch changed, with the number of the version that applied it."""
        return self._read(self._version()[1], "log", LOG)

    def apply(self, batch: DataFrame, number: int | None = None) -> None:
        """Merge rows into the table. A row with an older date than the stored one changes nothing.

        Rows may come again or late. With a ``number`` the log counts the listings that the batch inserted,
        replaced and left as they were.
        """
        version, parts = self._version()
        part = self._new_folder()
        latest_rows(batch).write.parquet(os.path.join(part, "rows"))
        counts = self.spark.createDataFrame([], LOG) if number is None else self._count(part, parts, number, version + 1)
        counts.coalesce(1).write.parquet(os.path.join(part, "log"))
        self._commit(version + 1, [*parts, part])
        if len(parts) >= self.most_parts:
            self.merge()

    def merge(self) -> None:
        """Write all parts as one; readers get the same rows before, meanwhile and after."""
        version, parts = self._version()
        if len(parts) < 2:
            return
        earlier, self._current = self._current, []
        part = self._new_folder()
        self._rows(parts).write.parquet(os.path.join(part, "rows"))
        self._read(parts, "log", LOG).coalesce(1).write.parquet(os.path.join(part, "log"))
        self._commit(version + 1, [part])
        for folder in self._replaced:
            remove_folder(self.spark, folder)
        self._replaced = earlier

    def replaced_parts(self) -> list[str]:
        """Parts of older versions that the table no longer needs, whichever run wrote them."""
        _, parts = self._version()
        named = self.spark.read.schema("part string").parquet(os.path.join(self.root, "versions")).select("part").distinct()
        return [r.part for r in named.where(~F.col("part").isin(parts)).collect()]

    def _new_folder(self) -> str:
        self._current.append(os.path.join(self.root, f"part-{uuid.uuid4().hex}"))
        return self._current[-1]

    def _version(self) -> tuple[int, list[str]]:
        versions = os.path.join(self.root, "versions")
        try:
            files = self.spark.read.schema("part string").parquet(versions).inputFiles()
        except AnalysisException:
            return 0, []
        last = max((int(re.search(r"/number=(\d+)/", f)[1]) for f in files), default=0)
        if not last:
            return 0, []
        return last, [r.part for r in self.spark.read.schema("part string").parquet(os.path.join(versions, f"number={last}")).collect()]

    def _commit(self, version: int, parts: list[str]) -> None:
        folder = os.path.join(self.root, "versions", f"number={version}")
        self._current.append(folder)
        self.spark.createDataFrame([(p,) for p in parts], "part string").coalesce(1).write.mode("append").parquet(folder)

    def _read(self, parts: list[str], kind: str, schema: str) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(p, kind) for p in parts])

    def _rows(self, parts: list[str]) -> DataFrame:
        rows = self._read(parts, "rows", ROWS)
        return latest_rows(rows) if len(parts) > 1 else rows

    def _count(self, part: str, parts: list[str], number: int, version: int) -> DataFrame:
        new = self._read([part], "rows", ROWS).select("id", recency_key().alias("key"))
        held = self._rows(parts).select(F.col("id").alias("held_id"), recency_key().alias("held"))
        older = F.col("key") < F.col("held")
        return new.join(held, F.col("id").eqNullSafe(F.col("held_id")), "left").agg(
            F.lit(number).cast("bigint").alias("batch"), F.lit(version).alias("applied"), F.count_if(F.col("held").isNull()).alias("inserted"),
            F.count_if(F.col("held").isNotNull() & ~older).alias("replaced"), F.count_if(older).alias("ignored"))
