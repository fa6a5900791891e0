"""The named jobs on the corpus tables: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebill.llm import exact_dedup, html_text, jaccard_join, mixing, packing, quality, secret_scan, token_files, warc
from leasebill.llm.encoding import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from leasebill.llm.staging import read_table
from leasebill.session import run_dir


def held_out() -> Column:
    """A fifth of the ids, which no classifier learns from; a null id is not one of them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, and how many share it."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents"), vocabulary_path(secret_scan.RANKS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, folder, "documents")
    net = quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(net)("text").alias("score")).select(
        "doc_id", "held_out", "score",
        (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return jaccard_join.similar_classes(read_table(spark, folder, "documents"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should be seen for the domains to get their shares of all tokens."""
    return mixing.mix_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and lists them as read back from there."""
    out = run_dir(spark, "token-files")
    files = token_files.write_token_files(read_table(spark, folder, "documents"), out, vocabulary_path(WORD_VOCABULARY))
    return token_files.read_token_files(files, out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in packed training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_path(BYTE_VOCABULARY))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as web archives, equal payloads once, and lists the records as read back from there."""
    out = run_dir(spark, "page-archive")
    warc.archive_pages(read_table(spark, folder, "pages"), out)
    headers = "record_id string, record_type string, refers_to string, payload_digest string, payload_length long"
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return warc.read_archive(spark, out, headers, verify=True).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
