"""Exports that are replaced as a whole.

Each export of a run date is written to a folder of its own and then named in a
list; readers take the one named last. A repeated export replaces the earlier
one at once, an export that stopped half way is never seen, and nothing that
somebody may still be reading is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebill import schemas
from leasebill.sources.sinks import read_table


def write_export(rows: DataFrame, folder: str, run_date: dt.date) -> None:
    """Makes ``rows`` the export of ``run_date`` under ``folder``."""
    spark, name = rows.sparkSession, f"{run_date}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{folder}/{name}")
    known = read_table(spark, f"{folder}/exports", schemas.EXPORTS)
    number = 1 + ((known.agg(F.max("number")).first()[0] or 0) if known is not None else 0)
    spark.createDataFrame([(run_date, number, name)], schemas.EXPORTS).coalesce(1).write.mode("append").parquet(f"{folder}/exports")


def read_export(spark: SparkSession, folder: str, run_date: dt.date) -> DataFrame:
    """The current export of ``run_date``."""
    known = read_table(spark, f"{folder}/exports", schemas.EXPORTS)
    name = None if known is None else known.where(F.col("run_date") == F.lit(run_date)).agg(F.max_by("name", "number")).first()[0]
    if name is None:
        raise FileNotFoundError(f"no export of {run_date} in {folder}")
    return spark.read.parquet(f"{folder}/{name}")
