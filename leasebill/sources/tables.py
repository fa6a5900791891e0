"""Scans of the raw billing tables, always with a declared schema.

``Sources`` names where the tables live; every read goes through
``spark.read.schema(...)`` so that Parquet column pruning and filter pushdown
apply and no job depends on schema inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leasebill import schemas


@dataclass(frozen=True)
class Sources:
    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ""
        return f"{self.root.rstrip('/')}/{name}{suffix}"

    def read(self, name: str) -> DataFrame:
        return (self.spark.read.schema(schemas.RAW_TABLES[name])
                .format(self.fmt).load(self.path(name)))

    def contracts(self) -> DataFrame:
        return self.read("contracts")

    def payments(self) -> DataFrame:
        return self.read("payments")

    def devices(self) -> DataFrame:
        return self.read("devices")

    def device_acks(self) -> DataFrame:
        return self.read("device_acks")

    def message_log(self) -> DataFrame:
        return self.read("message_log")

    def price_plans(self) -> DataFrame:
        return self.read("price_plans")

    def activation_calls(self) -> DataFrame:
        return self.read("activation_calls")
