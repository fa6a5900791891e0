"""MinHash fingerprints of texts, and near-duplicate search by signature bands.

A text's word shingles are hashed by many universal hash functions; the
least value of each, cut to 16 bits, is the signature. The share of equal
places of two signatures estimates the Jaccard similarity of the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from leasebill.llm.shingles import shingle_sets

PERMUTATIONS = 128
BANDS = 32
SIMILARITY = 0.8

_random = np.random.default_rng(20240229)
_FACTORS = (_random.integers(1 << 63, size=(PERMUTATIONS, 1), dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
_SHIFTS = _random.integers(1 << 63, size=(PERMUTATIONS, 1), dtype=np.uint64)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of 16-bit values per text; a text without words has the highest value everywhere."""
    found = np.full((len(texts), PERMUTATIONS), 0xFFFF, dtype=np.uint16)
    for i, shingles in enumerate(shingle_sets(texts)):
        least = None
        for at in range(0, len(shingles), 2048):
            part = (_FACTORS * (shingles[at:at + 2048] >> np.uint64(32)) + _SHIFTS).min(axis=1)
            least = part if least is None else np.minimum(least, part)
        if least is not None:
            found[i] = ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal places of two signatures, row by row."""
    return (a == b).mean(axis=1)


def _hexadecimal(marks: np.ndarray) -> pa.Array:
    return pa.array([row.astype(">u2").tobytes().hex() for row in marks], pa.string())


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and the fingerprint (hexadecimal signature) of every whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _hexadecimal(signatures(batch["text"]))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def compared_fingerprints(texts: DataFrame, other: str, third: str) -> DataFrame:
    """Fingerprints of each row's ``text`` and of column ``other``, and how alike the text is to ``other`` and ``third``.

    Returns doc_id, n_chars, {other}_sha256, fingerprint, {other}_fingerprint, near_{other} and near_{third}.
    Texts that recur within a batch are fingerprinted once.
    """
    columns = [("doc_id", "long"), ("n_chars", "long"), (f"{other}_sha256", "string"), ("fingerprint", "string"),
               (f"{other}_fingerprint", "string"), (f"near_{other}", "double"), (f"near_{third}", "double")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                encoded = pa.chunked_array([part["text"], part[other], part[third]]).combine_chunks().dictionary_encode()
                a, b, c = np.split(signatures(encoded.dictionary)[encoded.indices.to_numpy()], 3)
                digests = [hashlib.sha256(t or b"").hexdigest() for t in part[other].cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pc.utf8_length(part["text"]).cast(pa.int64()), pa.array(digests, pa.string()),
                     _hexadecimal(a), _hexadecimal(b), pa.array(likeness(a, b)), pa.array(likeness(a, c))],
                    [name for name, _ in columns])

    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("text", other, third)]
    return texts.select(F.col("doc_id").cast("long"), *filled).mapInArrow(run, ", ".join(" ".join(c) for c in columns))


@F.pandas_udf(DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """The exact Jaccard similarity of the shingle sets of two texts; 0 if either has none."""
    values = []
    for x, y in zip(shingle_sets(pa.array(a, pa.string())), shingle_sets(pa.array(b, pa.string()))):
        both = len(np.intersect1d(x, y, assume_unique=True))
        values.append(both / max(1, len(x) + len(y) - both))
    return pd.Series(values, dtype="float64")


def near_duplicates(docs: DataFrame, marks: DataFrame | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that resemble another one: doc_id, near_id, similarity (exact, at least ``similarity``).

    Documents that agree in a whole band of their signatures meet in a bucket.
    Each is compared with the bucket's smallest id alone, so a bucket of any
    size gives as many pairs as it has members. Null ids and texts without
    words take part in no pair.
    """
    marks = fingerprints(docs) if marks is None else marks
    width = 4 * PERMUTATIONS // BANDS
    bands = F.array(*[F.concat(F.lit(f"{i}:"), F.substring("fingerprint", 1 + i * width, width)) for i in range(BANDS)])
    rows = marks.where(F.col("doc_id").isNotNull() & (F.col("fingerprint") != "f" * 4 * PERMUTATIONS)) \
        .select("doc_id", F.explode(bands).alias("band"))
    first = rows.groupBy("band").agg(F.min("doc_id").alias("near_id"))
    pairs = rows.join(first, "band").where("doc_id != near_id").select("doc_id", "near_id").distinct()
    texts = docs.select("doc_id", "text").where("doc_id is not null").dropDuplicates(["doc_id"])
    other = texts.select(F.col("doc_id").alias("near_id"), F.col("text").alias("near_text"))
    return pairs.join(texts, "doc_id").join(other, "near_id").select(
        "doc_id", "near_id", jaccard("text", "near_text").alias("similarity")).where(F.col("similarity") >= similarity)

