"""Finds credentials in texts: known shapes, and random strings by token efficiency.

A byte-pair vocabulary learnt from prose spends few tokens on words and many
on random characters. A long run of key characters that needs a token for
every two characters or so is therefore reported as random, unless it is a
digest of a usual length or an identifier such as a UUID.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

RANKS = "byte_bpe_50k.tiktoken"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# Maximal runs: a run that is too short cannot hold a longer one.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
SECRET_LENGTH = 8

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])")
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})\Z", re.I)
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\Z", re.I)
CHARS_PER_TOKEN = 2.0

# How a vocabulary of ranks splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KINDS = ("assign", "access", "hex", "random")

SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
          "n_random long")


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def known_shapes(text: str) -> list[tuple[int, str, int]]:
    """Spans of credentials with a known shape, as (start, kind, end)."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), "assign", m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SECRET_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text)]
    return found + [(m.start(), "hex", m.end()) for m in HEX_RUN.finditer(text)]


def random_strings(text: str, vocabulary, threshold: float = CHARS_PER_TOKEN) -> list[tuple[int, str, int]]:
    """Spans whose characters per token fall below ``threshold``, without digests and identifiers."""
    found = []
    for m in CANDIDATE.finditer(text):
        run = m[0]
        if run.strip("-_=+/") == "" or DIGEST.match(run) or UUID.match(run):
            continue
        if len(run) < threshold * len(vocabulary.encode_ordinary(run)):
            found.append((m.start(), "random", m.end()))
    return found


def _joined(spans: list[tuple[int, str, int]]) -> str:
    spans.sort(key=lambda s: (s[0], KINDS.index(s[1])))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, ranks_path: str, threshold: float = CHARS_PER_TOKEN) -> DataFrame:
    """Credentials in every whole text of ``docs`` (doc_id, text), one row per input row.

    Null and empty texts have no spans; a null id stays null; repeated rows
    are each reported; other columns are ignored. Spans are in code points,
    end exclusive, ordered by start and then by kind.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                base = known_shapes(text or "")
                kinds = [s[1] for s in base]
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                random = random_strings(text or "", vocabulary, threshold)
                rows.append((doc_id, kinds.count("assign"), kinds.count("access"), kinds.count("hex"), digest,
                             _joined(base + random), len(random)))
            columns = zip(*rows) if rows else [[]] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
