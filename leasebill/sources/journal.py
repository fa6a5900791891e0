"""Change logs that many small runs append to, and one order over all of them.

Every run, whatever started it (a file batch, a clock, a scheduled job), first
claims a number, and all rows that it appends carry it. The current state of a
log is the row with the highest number for each key. A run that failed and is
repeated gets its old number back, so its rows are recognised and skipped.

From time to time ``compact`` writes the current state of all logs to a new
folder, where later runs go on. Reading a log then costs its current rows and
the runs since, however many came before. Older folders are left to their
owner. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebill.sources.sinks import append_new, read_table

RUNS = T.StructType([T.StructField("run", T.LongType()), T.StructField("source", T.StringType()),
                     T.StructField("number", T.LongType()), T.StructField("through", T.TimestampNTZType())])
FOLDERS = T.StructType([T.StructField("run", T.LongType()), T.StructField("folder", T.StringType())])


@dataclass
class Journal:
    """``logs`` names each log with the schema of its rows and their key."""

    spark: SparkSession
    base: str
    logs: dict[str, tuple[T.StructType, list[str]]]
    folder: str = field(init=False)

    def __post_init__(self):
        known = read_table(self.spark, f"{self.base}/folders", FOLDERS)
        last = known.agg(F.max_by("folder", "run")).first()[0] if known is not None else None
        self.folder = last or "start"

    # ------------------------------------------------------------ runs

    def _runs(self) -> list:
        """The runs since the last compaction, and the last one of each source before it."""
        found = read_table(self.spark, f"{self.base}/{self.folder}/runs", RUNS)
        return [] if found is None else found.collect()

    def _note(self, *rows: tuple) -> None:
        self.spark.createDataFrame(list(rows), RUNS).coalesce(1).write.mode("append").parquet(f"{self.base}/{self.folder}/runs")

    def claim(self, source: str, number: int | None = None) -> int:
        """The run's place among all runs; the same again when ``number`` of ``source`` is repeated. Without a
        number it is the next one of its source."""
        runs = self._runs()
        own = {r.number: r.run for r in runs if r.source == source}
        if number is None:
            number = max(own, default=-1) + 1
        if number not in own:
            own[number] = max((r.run for r in runs), default=0) + 1
            self._note((own[number], source, number, None))
        return own[number]

    def finish(self, run: int, source: str, through: dt.datetime | None) -> None:
        """Notes how far ``source`` has come with this run."""
        if through is not None:
            self._note((run, source, -1, through))

    def through(self, *sources: str, before: int | None = None) -> dt.datetime | None:
        """How far the runs of ``sources`` have come, those numbered ``before`` or higher left out."""
        return max((r.through for r in self._runs() if r.source in sources and r.through is not None
                    and (before is None or r.run < before)), default=None)

    # ------------------------------------------------------------ logs

    def append(self, name: str, rows: DataFrame, run: int) -> None:
        """Adds the rows of one run; those that an earlier try of it has written are skipped."""
        schema, key = self.logs[name]
        append_new(rows.select(*schema.names), f"{self.base}/{self.folder}/{name}/run={run}", key)

    def read(self, name: str) -> DataFrame:
        """All rows since the last compaction, and the state that it wrote."""
        schema, _ = self.logs[name]
        whole = T.StructType([*schema.fields, T.StructField("run", T.LongType())])
        found = [read_table(self.spark, f"{self.base}/{self.folder}/{part}", whole) for part in (name, f"{name}-before")]
        found = [f.select(*whole.names) for f in found if f is not None] or [self.spark.createDataFrame([], whole)]
        return found[0].unionByName(found[1]) if len(found) > 1 else found[0]

    def latest(self, name: str, keep_run: bool = False) -> DataFrame:
        """The current row of each key."""
        schema, key = self.logs[name]
        values = [c for c in [*schema.names, "run"] if c not in key]
        rows = self.read(name).groupBy(*key).agg(F.max_by(F.struct(*values), "run").alias("_row"))
        return rows.select(*[F.col(c) if c in key else F.col("_row")[c].alias(c) for c in [*schema.names, *["run"] * keep_run]])

    def compact(self) -> None:
        """Goes on in a new folder that begins with the current state of every log."""
        runs = self._runs()
        last = {(r.source, r.through is None): r for r in sorted(runs, key=lambda r: (r.number, r.through or dt.datetime.min))}
        if not runs:
            return
        new = f"after-{max(r.run for r in runs)}-{uuid.uuid4().hex[:8]}"
        for name in self.logs:
            self.latest(name, keep_run=True).write.parquet(f"{self.base}/{new}/{name}-before")
        self.spark.createDataFrame([tuple(r) for r in last.values()], RUNS).coalesce(1).write.parquet(f"{self.base}/{new}/runs")
        # Only now do readers find the new folder; a compaction that stopped half way is never seen.
        self.spark.createDataFrame([(max(r.run for r in runs), new)], FOLDERS).coalesce(1).write.mode("append").parquet(f"{self.base}/folders")
        self.folder = new
