"""Groups the spelling variants of words over a whole corpus.

A word that differs from a far more frequent one by a single inserted, deleted
or replaced letter is taken for a variant of it. One edit changes the counts of
letters by two at most, so near words lie close together in the space of
letter counts. For each length, that space is cut into cells by a k-d tree over
a sample. Each word lies in one cell and is looked up there and in those within
its reach: the later cells of its own length and all of the next length, so
that every pair is met once. Inside a cell, a k-d tree over all of its words
leaves few candidates, whose order of letters decides.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebill.llm.staging import staged

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 7, 2
TIMES = 10  # how much more frequent the form of a variant is
DIMENSIONS = 32  # letters that share their last five bits are counted together
CELL_WORDS, SAMPLE_WORDS, LEAF_WORDS = 40_000, 100_000, 256
BLOCK_WORDS, HELD_WORDS = 8192, 200_000


RUN = re.compile(f"[{LETTERS}]{{{MIN_LENGTH},}}")
WORD_COUNTS = "word string, n long"


def words_of(text: str | None) -> Counter:
    """How often each unbroken run of enough letters occurs in a text. Only A to Z are put in lower case, as bytes are."""
    return Counter(RUN.findall((text or "").encode().lower().decode()))


def summed(counts: Iterable[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Batches of word counts, added up as far as memory for a bounded number of words allows."""
    held = Counter()
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
    for word, n in counts:
        held[word] += n
        if len(held) >= HELD_WORDS:
            yield pack()
            held = Counter()
    yield pack()


def corpus_words(docs: DataFrame) -> DataFrame:
    """The words of all whole texts of ``docs`` (text) and how often each occurs, in parts that are still to be added up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from summed(pair for b in batches for text in b["text"] for pair in words_of(text.as_py()).items())
    return docs.select("text").mapInArrow(count, WORD_COUNTS)


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and the place where each word begins."""
    starts = np.cumsum([0, *map(len, words)])
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), starts


def letter_counts(words: list[str]) -> np.ndarray:
    points, starts = letters_of(words)
    row = np.repeat(np.arange(len(words)), np.diff(starts))
    return np.bincount(row * DIMENSIONS + points % DIMENSIONS, minlength=len(words) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.int32)


class Tree:
    """A k-d tree over letter counts; a node is its box (lowest and highest counts) and either two children or its points.

    ``tight`` boxes hold the given points only. Else the boxes fill the whole
    space, so that points outside the sample have a place too.
    """

    def __init__(self, points: np.ndarray, leaf: int, tight: bool):
        self.points, self.leaf, self.tight, self.leaves = points, leaf, tight, []
        whole = np.zeros(DIMENSIONS, np.int32), np.full(DIMENSIONS, 1 << 30, np.int32)
        self.root = self._node(np.arange(len(points)), *whole)

    def _node(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
        own = self.points[at]
        if self.tight and len(at):
            low, high = own.min(axis=0), own.max(axis=0)
        if len(at) > self.leaf:
            # The letter and count that come closest to halving the points.
            middle = np.median(own, axis=0).astype(np.int32)
            cuts = np.stack([middle - 1, middle])
            below = np.stack([(own <= cut).sum(axis=0) for cut in cuts])
            side, letter = np.unravel_index(np.abs(2 * below - len(at)).argmin(), below.shape)
            cut = int(cuts[side, letter])
            if 0 < below[side, letter] < len(at):
                under = own[:, letter] <= cut
                less, more = high.copy(), low.copy()
                less[letter], more[letter] = cut, cut + 1
                return low, high, (self._node(at[under], low, less), self._node(at[~under], more, high)), None
        self.leaves.append(at)
        return low, high, None, len(self.leaves) - 1

    def reach(self, points: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the numbers of those ``points`` from which ``more`` added and ``less`` removed letters lead there."""
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            (low, high, children, leaf), at = todo.pop()
            own = points[at]
            at = at[(np.maximum(low - own, 0).sum(axis=1) <= more) & (np.maximum(own - high, 0).sum(axis=1) <= less)]
            if len(at) and children:
                todo += [(child, at) for child in children]
            elif len(at):
                yield leaf, at


# Letters that an edit adds and removes on the way to a word of the same length, and to one that is a letter longer.
EDITS = {0: (1, 1), 1: (1, 0)}


def _cells(words: DataFrame) -> dict[int, Tree]:
    """For each length, a tree that cuts its words into cells of about ``CELL_WORDS``, from a bounded sample of them."""
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sample = sorted((r.word for r in words.select("word").sample(share, seed=7).collect()), key=len)
    leaf = max(8, int(CELL_WORDS * share))
    return {n: Tree(letter_counts(list(group)), leaf, tight=False) for n, group in groupby(sample, key=len)}


def _near(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each word (code points) is one edit from the word in the same row of ``others``, which may be longer by one."""
    if words.shape[1] == others.shape[1]:
        return (words != others).sum(axis=1) == 1
    n = words.shape[1]
    head = np.logical_and.accumulate(words == others[:, :n], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((words == others[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= n


class Cell:
    """The words of one length in one cell, in code-point order, ready to be searched."""

    def __init__(self, words: list[str], n: list[int]):
        self.words, self.n = np.array(words, dtype=object), np.array(n, dtype=np.int64)
        self.points = letters_of(words)[0].reshape(len(words), -1)
        vectors = letter_counts(words)
        self.tree, self.odd = Tree(vectors, LEAF_WORDS, tight=True), odd_letters(vectors)

    def search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of one of ``words``, which have one length, and a word of this cell that is near it."""
        points, vectors = letters_of(words)[0].reshape(len(words), -1), letter_counts(words)
        edits = EDITS[self.points.shape[1] - points.shape[1]]
        odd, found = odd_letters(vectors), [(np.empty(0, int), np.empty(0, int))]
        for leaf, at in self.tree.reach(vectors, *edits):
            inside = self.tree.leaves[leaf]
            # Each letter added or removed makes one count odd or even.
            i, j = np.nonzero(np.bitwise_count(odd[at][:, None] ^ self.odd[inside]) <= sum(edits))
            i, j = at[i], inside[j]
            near = _near(points[i], self.points[j])
            found.append((i[near], j[near]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def own_answers(self) -> Iterator[pa.RecordBatch]:
        """Each word of the cell with those near it in the cell."""
        for at in range(0, len(self.words), BLOCK_WORDS):
            i, j = self.search(self.words[at:at + BLOCK_WORDS].tolist())
            yield _answers(i, j, self.words[at:], self.words, self.n)

    def answers(self, words: list[str], n: list[int]) -> Iterator[pa.RecordBatch]:
        """The same between ``words``, in code-point order, and the words of the cell, for both sides."""
        i, j = self.search(words)
        others = np.array(words, dtype=object), np.array(n, dtype=np.int64)
        yield _answers(i, j, others[0], self.words, self.n)
        yield _answers(j, i, self.words, *others)


def odd_letters(vectors: np.ndarray) -> np.ndarray:
    """One bit for each letter with an odd count."""
    return ((vectors & 1).astype(np.uint64) << np.arange(DIMENSIONS, dtype=np.uint64)).sum(axis=1).astype(np.uint32)


def near_words(words: DataFrame) -> DataFrame:
    """Every row of ``words`` (word, n; distinct) with its number of near words (n_near) and the most frequent of
    them: form and form_n. Of equally frequent ones, it is the first in code-point order."""
    trees = _cells(words)
    cells = sum(len(t.leaves) for t in trees.values())
    kinds = [pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.int64()]
    names = ["length", "cell", "asks", "word", "n"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word in its own cell, and as a question in the others within reach."""
        def rows(length, cell, asks, words, n):
            columns = [np.full(len(n), length), np.full(len(n), cell), np.full(len(n), asks), words.tolist(), n]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            pairs = sorted(zip(batch["word"].to_pylist(), batch["n"].to_pylist()), key=lambda r: len(r[0]))
            for length, group in groupby(pairs, key=lambda r: len(r[0])):
                words, n = zip(*group)
                vectors, words, n, home = letter_counts(words), np.array(words, dtype=object), np.array(n), np.zeros(len(n), int)
                for cell, at in trees[length].reach(vectors, 0, 0) if length in trees else []:
                    home[at] = cell
                for cell in np.unique(home):
                    yield rows(length, cell, False, words[home == cell], n[home == cell])
                for more, edits in EDITS.items():
                    found = trees[length + more].reach(vectors, *edits) if length + more in trees else [(0, np.arange(len(n)))]
                    for cell, at in found:
                        at = at if more else at[home[at] < cell]
                        yield rows(length + more, cell, True, words[at], n[at])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of a cell come first and are kept; the questions after them pass through."""
        key, kept, cell = None, [], None
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in names))
            for (length, number, asks, _), group in groupby(rows, key=lambda r: (*r[:3], len(r[3]))):
                _, _, _, words, n = zip(*group)
                if key != (length, number):
                    if kept and cell is None:
                        yield from Cell(*map(list, zip(*kept))).own_answers()
                    key, kept, cell = (length, number), [], None
                if not asks:
                    kept += zip(words, n)
                elif kept:
                    if cell is None:
                        cell = Cell(*map(list, zip(*kept)))
                        yield from cell.own_answers()
                    yield from cell.answers(list(words), list(n))
        if kept and cell is None:
            yield from Cell(*map(list, zip(*kept))).own_answers()

    answers = "word string, n_near long, form string, form_n long"
    rows = words.select("word", "n").mapInArrow(placed, "length int, cell int, asks boolean, word string, n long")
    # As many partitions as cells, so that each can have a task of its own.
    rows = rows.repartition(max(8, 2 * cells), "length", "cell").sortWithinPartitions("length", "cell", "asks", F.length("word"), "word")
    order = F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), F.col("form")))
    best = (rows.mapInArrow(searched, answers).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min_by(F.struct("form", "form_n"), order).alias("f")))
    return words.select("word", "n").join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "f.form", "f.form_n")


def _answers(i: np.ndarray, j: np.ndarray, words: np.ndarray, others: np.ndarray, others_n: np.ndarray) -> pa.RecordBatch:
    """For each word i in the pairs (i, j): how many there are, and the most frequent j, the first of several."""
    order = np.lexsort((j, -others_n[j], i))
    i, j = i[order], j[order]
    asked, first, near = np.unique(i, return_index=True, return_counts=True)
    best = j[first]
    return pa.RecordBatch.from_arrays(
        [pa.array(words[asked].tolist(), pa.string()), pa.array(near, pa.int64()), pa.array(others[best].tolist(), pa.string()),
         pa.array(others_n[best], pa.int64())], ["word", "n_near", "form", "form_n"])


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word of ``words`` (word, n; the counts of repeated words add up) that is long and frequent enough, with

    * n, n_near: how often it occurs, and how many other words are one edit away;
    * form, form_n: the most frequent of those, if at least ten times as frequent, else null;
    * root: the word that its forms lead to in the end, or the word itself.

    Null and short words and those that occur once are left out, as are null
    counts. An empty table gives no rows. Other columns are ignored.
    """
    counted = (words.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= MIN_COUNT))
    found = near_words(staged(counted, "word-counts"))
    far = F.col("form_n") >= TIMES * F.col("n")
    found = staged(found.select("word", "n", "n_near", F.when(far, F.col("form")).alias("form"),
                                F.when(far, F.col("form_n")).alias("form_n")), "word-forms")
    # Each step to a form is to a word ten times as frequent, so a path has few; its length doubles every time.
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    steps = math.log((found.agg(F.max("n")).first()[0] or 1) / MIN_COUNT + 1, TIMES)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
