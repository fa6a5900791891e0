"""Packs documents into as few fixed-length training sequences as it can.

Each task packs its own documents by best fit, longest first. Nearly full
sequences are final. The underfull ones move on as items of the next round,
in fewer and larger groups, until no round closes a gap any more. A sequence
carries the list of its pieces, so no token leaves the task that encoded it.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebill.llm.encoding import END_ID, encoder
from leasebill.llm.staging import staged

LENGTH = 1024
NEARLY_FULL = 0.995
ITEMS_PER_TASK = 100_000

_PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("offset", pa.int64())])
_NAMES = [f.name for f in _PIECE]
_BINS = "sequence_id long, used long, pieces array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>>"


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups items of at most ``capacity`` each: every item, largest first, goes where the least room remains.

    Bins are kept by their free room, and the rooms in use as the bits of one
    number, so the tightest bin is found in constant time.
    """
    rooms: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    in_use, bins = 0, []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = in_use >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                in_use ^= 1 << room
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(item)
        rooms[room - size].append(chosen)
        in_use |= 1 << (room - size)
    return bins


def _packed(used: np.ndarray, pieces: pa.ListArray, capacity: int, level: int) -> pa.RecordBatch:
    """Items (tokens used, list of pieces) joined into sequences, with the places of their pieces."""
    first = (level << 56) | (TaskContext.get().partitionId() << 32)
    groups = best_fit(used.tolist(), capacity)
    order = np.array([i for group in groups for i in group], dtype=np.int64)
    sizes, members = used[order], np.cumsum([0, *map(len, groups)])
    # An item begins where those before it in its sequence end.
    ends = np.concatenate([[0], np.cumsum(sizes)])
    shift = ends[:-1] - np.repeat(ends[members[:-1]], np.diff(members))
    pieces = pieces.take(pa.array(order))
    counts, flat = pieces.value_lengths().to_numpy(zero_copy_only=False), pieces.flatten()
    columns = dict(zip(_NAMES, flat.flatten()))
    columns["offset"] = pa.array(columns["offset"].to_numpy() + np.repeat(shift, counts))
    joined = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)])[members].astype(np.int32)),
                                      pa.StructArray.from_arrays(list(columns.values()), fields=list(_PIECE)))
    return pa.RecordBatch.from_arrays(
        [pa.array(range(first, first + len(groups)), pa.int64()), pa.array(ends[members[1:]] - ends[members[:-1]], pa.int64()), joined],
        ["sequence_id", "used", "pieces"])


def cut_lengths(n: int, capacity: int) -> list[int]:
    """The lengths of a document's pieces: all full, but the first, which takes what remains."""
    return ([n % capacity] if n % capacity else []) + [capacity] * (n // capacity)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = LENGTH, nearly_full: float = NEARLY_FULL,
                   items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Packs every whole text of ``docs`` (doc_id, text); returns one row per piece.

    A document is its ids and the end id; a null or empty text is the end id
    alone. Repeated rows and rows with a null id are packed like any other.
    Pieces of a sequence lie side by side from offset 0. An empty table gives
    no rows.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One number each per piece: all that a task keeps of its texts.
        encode, found = encoder(vocabulary).encode, {name: array("q") for name in _NAMES}
        no_id = array("b")
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids, start = ids + end, 0
                for k, n in enumerate(cut_lengths(len(ids) // 4, capacity)):
                    values = (doc_id or 0, k, start, n, zlib.crc32(ids[4 * start:4 * (start + n)]), 0)
                    for name, value in zip(_NAMES, values):
                        found[name].append(value)
                    no_id.append(doc_id is None)
                    start += n
        columns = [pa.array(np.array(found[f.name], dtype=np.int64).astype(f.type.to_pandas_dtype()),
                            mask=np.array(no_id, dtype=bool) if f.name == "doc_id" else None) for f in _PIECE]
        alone = pa.ListArray.from_arrays(pa.array(range(len(no_id) + 1), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_PIECE)))
        yield _packed(np.array(found["length"], dtype=np.int64), alone, capacity, 0)

    def pack_again(level: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (items := list(batches)):
                items = pa.Table.from_batches(items).combine_chunks()
                yield _packed(items["used"].to_numpy(), items["pieces"].chunk(0), capacity, level)
        return pack

    bins = staged(docs.select("doc_id", "text").mapInArrow(encode_and_pack, _BINS), "packed-0")
    enough, final, level = int(capacity * nearly_full), [], 0
    left = bins.where(F.col("used") < enough)
    waiting = left.count()
    while waiting > 1:
        level += 1
        groups = -(-waiting // items_per_task)
        # Fewer groups each round; the order within a group is by size, so any dealing will do.
        again = staged(left.repartition(groups, F.hash("sequence_id")).mapInArrow(pack_again(level), _BINS),
                       f"packed-{level}")
        final.append(bins.where(F.col("used") >= enough))
        bins, before = again, waiting
        left = bins.where(F.col("used") < enough)
        waiting = left.count()
        if groups == 1 or bins.count() > 0.99 * before:
            break
    for done in final:
        bins = bins.unionByName(done)
    return bins.select("sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
