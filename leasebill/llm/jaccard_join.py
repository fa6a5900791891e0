"""Exact similarity classes of texts by the Jaccard similarity of their word shingles.

Two sets with a similarity of at least 0.8 share most of their elements, so in
any common order of all shingles their prefixes overlap. A longer prefix costs
more to look up but demands more matches. The search narrows in steps:

1. Texts with the same set are one. Each set's prefix is lengthened with its
   cost of comparison, and the set stays only if so many shingles of the
   prefix occur in other sets as any partner would have to share.
2. The sets that stay are ordered by their shingles' frequency, rarest first.
   The frequencies estimate how many candidates a prefix brings. Where these
   would cost much to compare, the prefix is lengthened, and a candidate has
   to share one more shingle of it for each place that it is longer.
3. Candidates gather around the first set that has most of their shortest
   prefix, and are compared with it. Sets that resemble it are linked through
   it; only the others are compared with the rest of the family, in blocks,
   and so are sets of smaller families that share enough of the prefix with it.
4. Links are joined into classes, each named by its smallest document id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from leasebill.llm.shingles import shingle_sets, small_batches
from leasebill.llm.staging import staged

PERCENT = 80
TOKENS_PER_TASK = 400_000
BLOCK = 256
BROADCAST_IDS = 2_000_000
COMPARISON = 0.1  # cost of comparing a candidate, per shingle, against looking up one shared shingle


def least_overlap(n):
    """Shingles that a set of ``n`` shares with any set it links to."""
    return -(-n * PERCENT // 100)


def matches_demanded(n):
    """Prefix matches asked of a set of ``n``: more for larger sets, which cost more to compare."""
    return 1 + n // 10


def _set_key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, the size of its shingle set, and a key that equal sets share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, sets), pa.int64()),
                                              pa.array(map(_set_key, sets), pa.int64())], ["doc_id", "n", "set_key"])
    return docs.mapInArrow(run, "doc_id long, n long, set_key long")


def _dealt(sets: Iterator[tuple[int, np.ndarray]], parts: int) -> pa.RecordBatch:
    """Shingles of many sets as one row per part: the shingles and, side by side, their sets' keys."""
    keys, shingles = zip(*sets) if (sets := list(sets)) else ((), ())
    owner = np.repeat(np.array(keys, dtype=np.int64), [len(s) for s in shingles])
    tokens = np.concatenate(shingles) if shingles else np.empty(0, np.uint64)
    part = (tokens % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    rows = [(p, tokens[i].tobytes(), owner[i].tobytes())
            for p, i in enumerate(np.split(order, ends[:-1])) if len(i)]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in
                                       enumerate((pa.int32(), pa.binary(), pa.binary()))], ["part", "tokens", "owners"])


def _shared(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all dealt shingles: those that several sets have, with their owners and the number of owners."""
    rows = [(t, o) for b in batches for t, o in zip(b["tokens"].to_pylist(), b["owners"].to_pylist())]
    tokens = np.frombuffer(b"".join(t for t, _ in rows), np.uint64)
    owners = np.frombuffer(b"".join(o for _, o in rows), np.int64)
    order = np.lexsort((owners, tokens))
    tokens, owners = tokens[order], owners[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
    tokens, owners = tokens[new], owners[new]
    _, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    held = counts[place]
    return tokens[held > 1], owners[held > 1], held[held > 1]


def sets_with_partners(docs: DataFrame, described: DataFrame) -> DataFrame:
    """set_key of every set whose prefix has enough shingles that other sets have too."""
    parts = max(1, int((described.agg(F.sum("n")).first()[0] or 0) * 0.3) // TOKENS_PER_TASK + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches, "text"):
            found = {_set_key(s): s for s in shingle_sets(batch["text"]) if len(s)}
            new = [(k, s[:len(s) - least_overlap(len(s)) + matches_demanded(len(s))]) for k, s in found.items() if k not in seen]
            seen |= found.keys()
            yield _dealt(iter(new), parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(_shared(batches)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts, pa.int64())], ["set_key", "matches"])

    dealt = docs.mapInArrow(deal, "part int, tokens binary, owners binary")
    matches = dealt.repartition(parts, "part").mapInArrow(count, "set_key long, matches long")
    sizes = described.groupBy("set_key").agg(F.max("n").alias("n"))
    return matches.groupBy("set_key").agg(F.sum("matches").alias("matches")).join(sizes, "set_key") \
        .where(F.col("matches") >= matches_demanded_column(F.col("n"))).select("set_key")


def matches_demanded_column(n):
    return F.floor(n / 10) + 1


def shingled(docs: DataFrame) -> DataFrame:
    """doc_id, n and the sorted shingles of every text, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, sets), pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "n", "shingles"])
    return docs.mapInArrow(run, "doc_id long, n long, shingles binary")


def rare_prefixes(sets: DataFrame) -> DataFrame:
    """Shared shingles in each set's prefix: doc_id, token, n, shared (the set's shingles that others have),
    early (whether the shortest prefix has the token) and demanded (how many a candidate must share).

    A prefix for m matches has m - 1 shingles more than the shortest one. Of
    the candidates looked up through it, at most one in m can share m
    shingles, which gives the estimated cost; m is chosen to make it least.
    """
    parts = max(1, (sets.agg(F.sum("n")).first()[0] or 0) // TOKENS_PER_TASK + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "shingles"):
            yield _dealt(((d, np.frombuffer(s, np.uint64)) for d, s in zip(b["doc_id"].to_pylist(), b["shingles"].to_pylist())), parts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, owners, held = _shared(batches)
        yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(tokens.view(np.int64)), pa.array(held.astype(np.int64))],
                                         ["doc_id", "token", "held"])

    found = sets.select("doc_id", "shingles").mapInArrow(deal, "part int, tokens binary, owners binary") \
        .repartition(parts, "part").mapInArrow(find, "doc_id long, token long, held long")
    own = Window.partitionBy("doc_id")
    ranked = found.withColumns({"shared": F.count(F.lit(1)).over(own),
                                "rank": F.row_number().over(own.orderBy("held", "token"))})
    # Shingles that no other set has come first and match nothing.
    matches = F.col("rank") + F.ceil(F.col("n") * PERCENT / 100) - F.col("shared")
    met = F.sum(F.col("held") - 1).over(own.orderBy("held", "token").rowsBetween(Window.unboundedPreceding, 0))
    priced = ranked.join(sets.select("doc_id", "n"), "doc_id").withColumns({"matches": matches, "met": met})
    cost = F.when(F.col("matches") >= 1, F.col("met") * (1 + COMPARISON * F.col("n") / F.col("matches")))
    chosen = priced.withColumn("demanded", F.min(F.when(cost.isNotNull(), F.struct(cost, "matches"))).over(own)["matches"])
    return chosen.where("matches <= demanded").select("doc_id", "token", "n", "shared", (F.col("matches") <= 1).alias("early"), "demanded")


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


@F.pandas_udf(BooleanType())
def linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two sets of shingles are similar enough."""
    return pd.Series([_linked(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)], dtype=bool)


def families(prefixes: DataFrame) -> DataFrame:
    """doc_id and family: the smallest id that holds most of the document's shortest prefix."""
    prefixes = prefixes.where("early")
    first = prefixes.groupBy("token").agg(F.min("doc_id").alias("family"))
    votes = prefixes.select("doc_id", "token").join(first, "token").groupBy("doc_id", "family").count()
    return votes.groupBy("doc_id").agg(F.max(F.struct("count", -F.col("family"))).alias("m")) \
        .select("doc_id", (-F.col("m.col2")).alias("family"))


def compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the probes and the members of one block: for each probe, one link per class found so far."""
    members, probes = rows[~rows["probe"]], rows[rows["probe"]]
    links: list[tuple[int, int]] = []
    if len(members) and len(probes):
        sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
        sizes, ids = np.array([len(s) for s in sets]), members["doc_id"].to_numpy()
        known, place = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        class_of = {i: i for i in [*ids.tolist(), *probes["doc_id"].tolist()]}

        def top(i: int) -> int:
            while class_of[i] != i:
                class_of[i] = class_of[class_of[i]]
                i = class_of[i]
            return i

        for doc_id, shingles in zip(probes["doc_id"].tolist(), probes["shingles"]):
            own = np.frombuffer(shingles, np.uint64)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            hit = np.zeros(len(known), bool)
            hit[at[known[at] == own]] = True
            both = np.add.reduceat(hit[place].astype(np.int64), starts)
            for other in ids[100 * both >= PERCENT * (sizes + len(own) - both)].tolist():
                if top(other) != top(doc_id):
                    class_of[top(other)] = top(doc_id)
                    links.append((doc_id, other))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _within_families(members: DataFrame, guests: DataFrame) -> DataFrame:
    """Links of each family with its guests and with those members that do not resemble its first, found block by block."""
    guests = guests.join(members.select("doc_id", "shingles"), "doc_id").withColumn("guest", F.lit(True))
    probing = members.where(~F.col("near")).select("doc_id", "family", "shingles", F.lit(False).alias("guest")).unionByName(guests)
    rows = members.groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    columns = probing.groupBy("family").agg(F.count(F.lit(1)).alias("probes"), F.count_if("guest").alias("guests"))
    sizes = rows.join(columns, "family").where("size + guests > 1").select(
        "family", F.ceil(F.col("size") / BLOCK).alias("rows"), F.ceil(F.col("probes") / BLOCK).alias("columns"))
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    base = members.join(sizes, "family").select("family", own("rows").alias("row"), every("columns").alias("column"),
                                                "doc_id", "shingles", F.lit(False).alias("probe"))
    probes = probing.join(sizes, "family").select("family", every("rows").alias("row"), own("columns").alias("column"),
                                                  "doc_id", "shingles", F.lit(True).alias("probe"))
    return base.unionByName(probes).groupBy("family", "row", "column").applyInPandas(compare_block, "a long, b long")


def guests_of(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """doc_id and family: the other families that may hold partners of a set.

    A set and its partner share as many prefix shingles as one of them demands,
    so the set shares at least as many with the partner's family. Of two
    families, the sets of the smaller one visit the larger one. A family
    counts once for each shingle, however many of its sets have it.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("family"))
    placed = prefixes.join(members.select("doc_id", F.struct(size.alias("size"), "family").alias("home")), "doc_id")
    hosts = placed.groupBy("token", "home").agg(F.min("n").alias("least_n"), F.max("shared").alias("most_shared"),
                                                F.min("demanded").alias("least_demanded"))
    mixed = hosts.groupBy("token").agg(F.min("home").alias("x"), F.max("home").alias("y")).where("x != y").select("token")
    a, b = placed.join(mixed, "token").alias("a"), hosts.join(mixed, "token").alias("b")
    # No set can share more than its shingles that others have.
    able = F.expr(f"(100 + {PERCENT}) * least(a.shared, b.most_shared) >= {PERCENT} * (a.n + b.least_n)")
    visits = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.home") < F.col("b.home")) & able)
    return visits.groupBy("a.doc_id", F.col("b.home.family").alias("family")).agg(
        F.count(F.lit(1)).alias("matches"), F.min(F.least("a.demanded", "b.least_demanded")).alias("demanded")) \
        .where("matches >= demanded").select("doc_id", "family")


def classes_of(links: DataFrame) -> DataFrame:
    """doc_id and component_id (smallest reachable id) of every document in ``links`` (a, b)."""
    # Turned round row by row: a union with itself would plan the search for links twice.
    link = lambda x, y: F.struct(F.col(x).alias("a"), F.col(y).alias("b"))
    both = staged(links.select(F.inline(F.array(link("a", "b"), link("b", "a")))).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("component_id")), "classes")
    while True:
        near = both.join(labels, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.min("component_id").alias("near"))
        lower = labels.join(near, F.col("doc_id") == F.col("a")).select(
            "doc_id", F.col("component_id").alias("before"), F.least("component_id", "near").alias("lower"))
        # The label of the label halves the way that is left.
        jump = labels.select(F.col("doc_id").alias("lower"), F.col("component_id").alias("far"))
        new = staged(lower.join(jump, "lower").select("doc_id", "before", F.least("lower", "far").alias("component_id")), "classes")
        labels = new.select("doc_id", "component_id")
        if new.where("component_id != before").isEmpty():
            return labels


def similar_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document of ``docs`` (doc_id, text).

    Null and empty texts have no shingles and link with nothing. A repeated
    row gives a repeated result; an id with two texts joins the classes of
    both. Rows with a null id are returned with a null class and link nothing.
    Sets and shingles are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = staged(describe_sets(docs), "shingle-sets")
    real = described.where("n > 0 and doc_id is not null")
    kept = real.join(sets_with_partners(docs.where("doc_id is not null"), real), "set_key", "left_semi") \
        .groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    kept = staged(kept.select("doc_id").distinct(), "sets-with-partners")
    # Few texts have partners: broadcast their ids as long as these are bounded, else join by shuffle.
    ids = F.broadcast(kept) if kept.count() <= BROADCAST_IDS else kept
    sets = staged(shingled(docs.join(ids, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "partner-sets")
    prefixes = staged(rare_prefixes(sets), "prefixes")
    firsts = sets.select(F.col("doc_id").alias("family"), F.col("shingles").alias("first"))
    members = staged(sets.join(families(prefixes), "doc_id").join(firsts, "family").select(
        "doc_id", "family", "shingles", linked("shingles", "first").alias("near")), "families")
    guests = staged(guests_of(prefixes, members), "guests")
    links = members.where("near and doc_id != family").select(F.col("doc_id").alias("a"), F.col("family").alias("b")) \
        .unionByName(_within_families(members, guests))
    # Texts with equal sets are linked through the smallest id among them.
    same = real.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    linked_by_set = real.join(same, "set_key").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    classes = classes_of(links.unionByName(linked_by_set))
    return described.join(classes, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each class of near duplicates; rows without an id stay."""
    kept = similar_classes(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    return docs.alias("all").join(kept.alias("kept"), F.expr("all.doc_id <=> kept.doc_id"), "left_semi")
