"""Token ids as files of equal-length sequences in the Arrow stream format.

Documents are joined in ascending order of their ids and cut into sequences of
one length. Each file holds record batches of fixed-size lists: the ids and a
mask that is false for padding. A memory-mapped file gives any sequence as a
view, without a copy. Next to each file of sequences lies a small one that
names its documents and their numbers of ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebill.llm.encoding import END_ID, encoder
from leasebill.llm.staging import id_bounds, run_number, staged

LENGTH = 1024
DOCS_PER_FILE = 4000
SEQUENCES_PER_BATCH = 256


def _schema(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceFile:
    """Random access to the sequences of one file; ``[i]`` gives the ids and the mask of sequence i."""

    def __init__(self, path: str):
        filesystem, inner = fs.FileSystem.from_uri(path)
        local = isinstance(filesystem, fs.LocalFileSystem)
        source = pa.memory_map(inner) if local else filesystem.open_input_file(inner)
        self.batches = list(pa.ipc.open_stream(source))
        self.firsts = np.cumsum([0, *(len(b) for b in self.batches)])

    def __len__(self) -> int:
        return int(self.firsts[-1])

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        k = int(np.searchsorted(self.firsts, i, side="right")) - 1
        ids, mask = (self.batches[k][name][i - int(self.firsts[k])].values for name in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)

    def ids(self) -> np.ndarray:
        """All ids without padding."""
        parts = [b["ids"].flatten().filter(b["mask"].flatten()).to_numpy() for b in self.batches]
        return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint16)


class _Writer:
    """Writes one run of documents; the files appear under their names only when complete."""

    def __init__(self, folder: str, run: int, length: int):
        self.filesystem, self.folder = fs.FileSystem.from_uri(folder)
        self.run, self.length, self.rest = run, length, np.empty(0, dtype=np.uint16)
        self.filesystem.create_dir(self.folder, recursive=True)
        self.temporary = f"{self.folder}/.writing-{run:08d}-{id(self)}-{np.random.default_rng().integers(1 << 60)}"
        self.sink = self.filesystem.open_output_stream(self.temporary)
        self.stream = pa.ipc.new_stream(self.sink, _schema(length))
        self.doc_ids: list[int | None] = []
        self.sizes: list[int] = []

    def add(self, doc_ids: list[int | None], ids: list[np.ndarray]) -> None:
        self.doc_ids += doc_ids
        self.sizes += [len(x) for x in ids]
        self.rest = np.concatenate([self.rest, *ids])
        whole = len(self.rest) // (self.length * SEQUENCES_PER_BATCH) * self.length * SEQUENCES_PER_BATCH
        self._write(self.rest[:whole], whole)
        self.rest = self.rest[whole:]

    def _write(self, ids: np.ndarray, real: int) -> None:
        for at in range(0, len(ids), self.length * SEQUENCES_PER_BATCH):
            part = ids[at:at + self.length * SEQUENCES_PER_BATCH]
            mask = np.arange(at, at + len(part)) < real
            self.stream.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(part), self.length),
                 pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=_schema(self.length)))

    def close(self) -> None:
        real = len(self.rest)
        self._write(np.pad(self.rest, (0, -real % self.length)), real)
        self.stream.close()
        self.sink.close()
        docs = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "n_tokens": pa.array(self.sizes, pa.int64())})
        with self.filesystem.open_output_stream(self.temporary + "-docs") as sink:
            with pa.ipc.new_stream(sink, docs.schema) as stream:
                stream.write_table(docs)
        self.filesystem.move(self.temporary, f"{self.folder}/ids-{self.run:08d}.arrows")
        self.filesystem.move(self.temporary + "-docs", f"{self.folder}/docs-{self.run:08d}.arrows")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, length: int = LENGTH,
                      docs_per_file: int = DOCS_PER_FILE) -> DataFrame:
    """Encodes every whole text of ``docs`` (doc_id, text) and writes ``folder``; returns one row per file.

    Ids fit 16 bits. Each document ends with the end id; an empty or null text
    is that id alone. Null ids come first; repeated ids follow each other in
    the order of their texts. An empty table writes no file.
    """
    if encoder(vocabulary).tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("the ids of this vocabulary need more than 16 bits")
    number = run_number(id_bounds(docs, docs_per_file))
    end = np.array([END_ID], dtype=np.uint16)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(vocabulary).encode, None
        done: list[tuple[int, int]] = []
        for batch in batches:
            rows = zip(batch["run"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            for run, group in groupby(rows, key=lambda r: r[0]):
                _, doc_ids, texts = zip(*group)
                if writer is None or writer.run != run:
                    if writer:
                        writer.close()
                        done.append((writer.run, sum(writer.sizes)))
                    writer = _Writer(folder, run, length)
                ids = [np.append(np.frombuffer(x, "<u4").astype(np.uint16), end) for x in encode(list(texts))]
                writer.add(list(doc_ids), ids)
        if writer:
            writer.close()
            done.append((writer.run, sum(writer.sizes)))
        runs, sizes = zip(*done) if done else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(runs, pa.int32()), pa.array(sizes, pa.int64())], ["run", "n_ids"])

    ordered = docs.select(number("doc_id").alias("run"), "doc_id", "text")
    ordered = ordered.repartition("run").sortWithinPartitions("run", "doc_id", "text")
    # Staged: the list of files is read several times, the files are written once.
    return staged(ordered.mapInArrow(write, "run int, n_ids long"), "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of the files that ``files`` (run, n_ids) lists: place, number and checksum of their ids."""
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, first in zip(batch["run"].to_pylist(), batch["first"].to_pylist()):
                ids = SequenceFile(f"{folder}/ids-{run:08d}.arrows").ids().astype("<u4")
                filesystem, inner = fs.FileSystem.from_uri(f"{folder}/docs-{run:08d}.arrows")
                with filesystem.open_input_stream(inner) as source:
                    docs = pa.ipc.open_stream(source).read_all()
                sizes = docs["n_tokens"].to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[end - n:end]) for n, end in zip(sizes.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [docs["doc_id"].combine_chunks(), pa.array(ends - sizes + first), pa.array(sizes),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.select("run", "first").repartition("run").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
