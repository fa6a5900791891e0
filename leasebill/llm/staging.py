"""Tables written to the shared folder, and tables cut into consecutive runs of ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebill.session import run_dir

LOWEST = -(1 << 63)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder that all executors share, and read back."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_bounds(df: DataFrame, rows_per_run: int) -> np.ndarray:
    """Ascending ids that cut the table into runs of about ``rows_per_run`` rows.

    Every bound is the largest id of its run; the last is the table's largest.
    Null ids count as the lowest. Only one number per run reaches the driver.
    """
    key = F.coalesce("doc_id", F.lit(LOWEST))
    runs = max(1, -(-df.count() // rows_per_run))
    shares = [(i + 1) / runs for i in range(runs)]
    found = df.select(F.percentile_approx(key, shares, max(10_000, 20 * runs)).alias("b"), F.max(key).alias("m")).first()
    return np.unique(np.array([*(found["b"] or []), LOWEST if found["m"] is None else found["m"]], dtype=np.int64))


def run_number(bounds: np.ndarray):
    """A column function: the number of the run that an id falls in."""
    @F.pandas_udf("int")
    def number(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(dtype=np.int64)).astype(np.int32))
    return lambda column: number(F.coalesce(column, F.lit(LOWEST)))
