"""Exact duplicates by a stateful stream over text digests.

Each delivery's digests are appended to a feed. A stream reads the feed and
keeps, in disk-backed state that never expires, one entry per digest: the
largest document id, the file that holds that document's text, and the number
of documents. Texts themselves stay out of the state; where a digest is hit
again, the whole texts behind it are compared before they count as equal,
those of earlier deliveries by reading the files that they lie in.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebill.llm.staging import staged
from leasebill.session import run_dir

_FEED = "doc_id long, text_sha256 string, located_in string"
_STATE = "spark.sql.streaming.stateStore."
# State on disk, without the megabytes that each of many small stores would reserve ahead.
_ON_DISK = {_STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            _STATE + "rocksdb.allowFAllocate": "false"}


def sha256(text):
    return F.sha2(text, 256)


def without(digests: DataFrame, others: DataFrame) -> DataFrame:
    """The rows of ``digests`` whose document and digest are not among ``others``."""
    return digests.alias("a").join(others.alias("b"), F.expr("a.text_sha256 = b.text_sha256 and a.doc_id <=> b.doc_id"), "left_anti")


class DigestIndex:
    """The lasting state of all digests seen so far, under one shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.feed, self.checkpoint = spark, f"{folder}/feed", f"{folder}/state"
        spark.createDataFrame([], _FEED).write.mode("append").parquet(self.feed)

    def documents(self) -> DataFrame:
        """doc_id, text_sha256 and located_in of every document taken in."""
        return self.spark.read.schema(_FEED).parquet(self.feed)

    def add(self, digests: DataFrame) -> DataFrame:
        """Takes in one delivery (doc_id, text_sha256, located_in); a restart resumes where it stopped.

        Documents delivered before, with the same text, are not counted again.
        """
        without(digests, self.documents()).select("doc_id", "text_sha256", "located_in").write.mode("append").parquet(self.feed)
        before = {k: self.spark.conf.get(k, None) for k in _ON_DISK}
        for key, value in _ON_DISK.items():
            self.spark.conf.set(key, value)
        try:
            stream = self.spark.readStream.schema(_FEED).parquet(self.feed)
            held = stream.groupBy("text_sha256").agg(
                F.max(F.struct("doc_id", "located_in")).alias("held"), F.count(F.lit(1)).alias("group_size"))
            query = (held.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
                     .option("checkpointLocation", self.checkpoint).start())
            query.awaitTermination()
        finally:
            for key, value in before.items():
                self.spark.conf.unset(key) if value is None else self.spark.conf.set(key, value)
        return self.table()

    def table(self) -> DataFrame:
        """One row per digest: the kept document, where its text lies, and the number of documents."""
        state = self.spark.read.format("statestore").load(self.checkpoint)
        return state.select(F.col("key.text_sha256"), F.col("value.max.doc_id").alias("keep_id"),
                            F.col("value.max.located_in").alias("located_in"), F.col("value.count").alias("group_size"))


def located_texts(documents: DataFrame, digest) -> DataFrame:
    """text_sha256, doc_id and text of ``documents`` (doc_id, text_sha256, located_in), read from the files that hold them.

    Only the names of these files reach the driver, as for any scan.
    """
    spark = documents.sparkSession
    files = [unquote(r[0]) for r in documents.where("located_in != ''").select("located_in").distinct().collect()]
    if not files:
        return spark.createDataFrame([], "text_sha256 string, doc_id long, text string")
    texts = spark.read.parquet(*files).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_sha256", digest(F.col("text")))
    return texts.alias("a").join(documents.alias("b"), F.expr("a.text_sha256 = b.text_sha256 and a.doc_id <=> b.doc_id"), "left_semi") \
        .select("text_sha256", "doc_id", "text")


def exact_duplicates(docs: DataFrame, digest=sha256, index: DigestIndex | None = None) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): the document kept for its text, and the group's size.

    Texts are equal when all their bytes are; null counts as empty. The
    largest id of a group stays. A row delivered twice (same id and text) is
    one document; an id with two texts is two. A document without an id is
    kept only if no equal text has one. Other columns are ignored.

    With an ``index`` that outlives the call, groups span all deliveries that
    it has taken in. Texts of an earlier delivery are compared again if it was
    read from Parquet files that still exist under their names; for one from
    elsewhere, equal digests count as equal texts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    feed = docs.select(F.col("doc_id").cast("long"), digest(F.coalesce("text", F.lit(""))).alias("text_sha256"),
                       F.input_file_name().alias("located_in"))
    feed = staged(feed.groupBy("doc_id", "text_sha256").agg(F.min("located_in").alias("located_in")), "digests")
    earlier = staged(without(index.documents(), feed), "earlier-digests") if index else None
    index = index or DigestIndex(spark, run_dir(spark, "digest-index"))
    marks = staged(feed.drop("located_in").join(index.add(feed).drop("located_in"), "text_sha256"), "digest-groups")

    # A hit counts only if the whole texts agree: then the least and the greatest are one.
    hit = marks.where(F.col("group_size") > 1).select(F.col("doc_id").alias("hit_id"), "text_sha256")
    compared = texts.join(hit, (F.col("doc_id").eqNullSafe(F.col("hit_id")))
                          & (digest(F.col("text")) == F.col("text_sha256"))).select("text_sha256", "doc_id", "text")
    held = compared
    if earlier:
        # Texts of earlier deliveries were compared with each other then, so one for each digest will do.
        one = earlier.join(hit, "text_sha256", "left_semi").groupBy("text_sha256").agg(F.max(F.struct("doc_id", "located_in")).alias("d"))
        held = compared.unionByName(located_texts(one.select("text_sha256", "d.*"), digest))
    unequal = staged(held.groupBy("text_sha256").agg(F.min("text").alias("a"), F.max("text").alias("b"))
                     .where(F.col("a") != F.col("b")).select("text_sha256"), "digest-collisions")
    if not unequal.isEmpty():
        apart = compared.join(unequal, "text_sha256", "left_semi").distinct()
        every = apart
        if earlier:
            every = apart.unionByName(located_texts(earlier.join(unequal, "text_sha256", "left_semi"), digest)).distinct()
        groups = every.groupBy("text_sha256", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        resolved = apart.join(groups, ["text_sha256", "text"]).drop("text")
        marks = marks.join(unequal, "text_sha256", "left_anti").unionByName(resolved)
    return marks.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns kept."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    rows = docs.select("doc_id", sha256(F.coalesce("text", F.lit(""))).alias("text_sha256"), F.struct("*").alias("row"))
    found = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_sha256") == F.col("kept_text")))
    return found.dropDuplicates(["doc_id", "text_sha256"]).select("row.*")
