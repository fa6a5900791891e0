"""Keyed tables that take changed rows in.

A table is split into parts by a hash of its key. A load is compared with those
parts only that its keys fall into, and only parts in which a row is new or
changed are written again, to a new folder. A list names the current folder of
every part; it is written last, so readers never see half a load. Earlier
folders stay readable for audit and can be expired by their owner.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebill import schemas
from leasebill.sources.sinks import read_table, replace_by_key


@dataclass
class KeyedTable:
    """``parts`` bounds the files of a load and has to stay the same for the life of a table."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: list[str]
    parts: int = 64

    def folders(self) -> dict[int, str]:
        """The current folder of each part."""
        known = read_table(self.spark, f"{self.path}/loads", schemas.LOADS)
        if known is None:
            return {}
        return {r.part: r.folder for r in known.groupBy("part").agg(F.max_by("folder", "load").alias("folder")).collect()}

    def _read(self, folders: dict[int, str]) -> DataFrame:
        paths = [f"{self.path}/{folder}/part={part}" for part, folder in sorted(folders.items())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        return self._read(self.folders())

    def _part(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int").alias("part")

    def upsert(self, rows: DataFrame) -> list[int]:
        """Replaces rows by key and adds new ones; returns the parts that were written again. ``rows`` holds a key once."""
        rows, folders = rows.select(*self.schema.names), self.folders()
        met = {r.part for r in rows.select(self._part()).distinct().collect()}
        before = self._read({part: folder for part, folder in folders.items() if part in met})
        changed = sorted(r.part for r in rows.exceptAll(before).select(self._part()).distinct().collect())
        if not changed:
            return []
        within = lambda df: df.where(self._part().isin(changed))
        folder = f"load-{uuid.uuid4().hex[:12]}"
        merged = replace_by_key(within(rows), within(before), self.key)
        (merged.select("*", self._part()).hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path}/{folder}"))
        known = read_table(self.spark, f"{self.path}/loads", schemas.LOADS)
        load = 1 + ((known.agg(F.max("load")).first()[0] or 0) if known is not None else 0)
        (self.spark.createDataFrame([(load, part, folder) for part in changed], schemas.LOADS).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/loads"))
        return changed
