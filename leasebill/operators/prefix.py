"""Running totals over long per-customer sequences without a hot task.

A plain ``sum().over(partitionBy(customer).orderBy(...))`` sends all of a
customer's rows to one task; a group account holding a third of all payments
would then own a third of the job. Here the sequence is cut into chunks (for
example one per customer and day). Chunk totals are prefix-summed per
customer (one row per chunk, a calendar-bounded window), joined back, and the
running total inside each chunk is a window over (customer, chunk). No task
ever holds more than one chunk of one customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chunked_running_totals(df: DataFrame, key: str, chunk: str, order: list, value: str,
                           total_col: str, position_col: str | None = None) -> DataFrame:
    """Add ``total_col`` (running sum of ``value`` in ``order`` within
    ``key``, inclusive) and optionally ``position_col`` (1-based row number).
    ``chunk`` must be non-decreasing along ``order`` (e.g. the day of the
    ordering timestamp)."""
    chunks = (df.groupBy(key, chunk)
              .agg(F.sum(value).alias("_chunk_sum"), F.count(F.lit(1)).alias("_chunk_rows")))
    wc = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (chunks
               .withColumn("_sum_before", F.coalesce(F.sum("_chunk_sum").over(wc), F.lit(0)))
               .withColumn("_rows_before", F.coalesce(F.sum("_chunk_rows").over(wc), F.lit(0)))
               .drop("_chunk_sum", "_chunk_rows"))
    wi = Window.partitionBy(key, chunk).orderBy(*order)
    out = (df.join(offsets, [key, chunk])
           .withColumn(total_col, F.col("_sum_before") + F.sum(value).over(
               wi.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    if position_col:
        out = out.withColumn(position_col, (F.col("_rows_before") + F.row_number().over(wi)).cast("int"))
    return out.drop("_sum_before", "_rows_before")
