"""Web archives, repaired conversations and spelling variants against plain versions, on made-up rows that include odd ones."""

from __future__ import annotations

import heapq
import io
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leasebill.llm import conversation_repair as repair
from leasebill.llm import spelling, warc

PAGES = "page_id long, url string, html string, record_type string, payload string"


@pytest.fixture(scope="module")
def pages():
    """Distinct and equal payloads, empty, null and long ones, text that looks like a record; columns with clashing names."""
    htmls = ["<p>one</p>", "<p>two é</p>", "<p>one</p>", "", None, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 3_000_000,
             "<p>one</p>", "WARC/1.1"]
    return [(i, None if i == 3 else f"http://example.org/{i} \r\nx", h, "odd", "odd") for i, h in enumerate(htmls)]


@pytest.mark.parametrize("smallest", [0, 5])
def test_archive_round_trip(spark, scratch, pages, smallest):
    warc.archive_pages(spark.createDataFrame(pages, PAGES).repartition(3), f"file://{scratch}/archive", smallest)
    found = {r.record_id: r for r in warc.read_archive(spark, f"file://{scratch}/archive", verify=True).collect()}
    top = {}
    for i, _, html, *_ in pages:
        top[html or ""] = max(top.get(html or "", i), i)
    assert len(found) == len(pages)
    for i, url, html, *_ in pages:
        r, payload = found[f"urn:page:{i}"], (html or "").encode()
        holder = top[html or ""] if len(payload) >= smallest else i
        assert (r.record_type, r.refers_to) == (("response", None) if holder == i else ("revisit", f"urn:page:{holder}"))
        assert (r.payload_length, r.payload_digest) == (len(payload), warc.digest(payload))
        assert r.payload == (payload if holder == i else None)
        assert r.target_uri == (url and url.replace(" \r\n", "%20%0D%0A"))


def test_header_filters_are_pushed_into_the_reader(spark, scratch, pages):
    warc.archive_pages(spark.createDataFrame(pages, PAGES), f"file://{scratch}/archive")
    revisits = warc.read_archive(spark, f"file://{scratch}/archive").where(
        (F.col("record_type") == "revisit") & F.col("target_uri").startswith("http://example.org/0"))
    assert [r.record_id for r in revisits.collect()] == ["urn:page:0"]
    assert "Filter (" not in revisits._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("gzipped", [False, True])
def test_unwanted_payloads_are_not_read(gzipped):
    """A made-up damaged payload only matters to those who ask for it."""
    good, bad = (warc.record(f"urn:page:{i}", None, b"payload", None, "2026-01-01T00:00:00Z") for i in range(2))
    parts = [good, bad.replace(b"\r\n\r\npayload", b"\r\n\r\ndamaged")]
    if gzipped:
        import gzip
        parts = [gzip.compress(p) for p in parts]
    source = lambda: pa.PythonFile(io.BytesIO(b"".join(parts)), mode="r")
    read = lambda wanted, verify: [r["record_id"] for r in warc.read_records(source(), gzipped, wanted, False, verify)]
    assert read(lambda r: True, False) == ["urn:page:0", "urn:page:1"]
    assert read(lambda r: r["record_id"] == "urn:page:0", True) == ["urn:page:0"]
    with pytest.raises(ValueError, match="damaged"):
        read(lambda r: True, True)


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    warc.archive_pages(spark.createDataFrame([], PAGES), f"file://{scratch}/archive")
    assert warc.read_archive(spark, f"file://{scratch}/archive").count() == 0


def _searched(turns):
    """Cheapest edits by a plain search over all of them; turns are (role's initial, has to go, broken off)."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (i, roles[-1:]) in seen or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        seen.add((i, roles[-1:]))
        ways = [(3, "I", 0, r) for r in "ua"]
        if i < len(turns):
            role, must_go, broken = turns[i]
            ways += [(4, "D", 1, "")] + [(3 * broken, "K", 1, role), *((3 + 3 * broken, "R", 1, r) for r in "ua")] * (not must_go)
        for c, edit, step, role in ways:
            heapq.heappush(heap, (cost + c, edits + edit, i + step, roles + role))


def test_cheapest_edits_equal_a_plain_search():
    r = random.Random(5)
    kinds = {" ": 0, "s": 1, "u": 2, "a": 3}
    for _ in range(1500):
        turns = [(r.choice("suaaua "), r.random() < 0.2, r.random() < 0.2) for _ in range(r.randint(0, 16))]
        codes = bytes(kinds[role] + 4 * (repair.BLANK if go else repair.TRUNCATED if broken else 0) for role, go, broken in turns)
        assert repair.cheapest_edits(codes) == _searched(turns)


TURNS = "conv_id long, turn long, role string, text string, place long, said string"


def test_repaired_conversations(spark):
    """Made-up turns, some with deliberate faults."""
    talk = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 4, "assistant", "So."),
            (2, 0, "user", "Hello."), (2, 1, "user", "Anyone?"), (3, None, None, None), (None, 0, "user", "No id."),
            (4, 0, "tool", "x!"), (4, 1, "assistant", "It broke")]
    found = repair.Repair(spark.createDataFrame([(*t, 1, "x") for t in talk], TURNS).repartition(4))
    plans = {r.conv_id: tuple(r)[1:] for r in found.plans.collect()}
    assert plans == {1: (1, 0, 1, 0, 1, 4, "KKKD"), 2: (0, 0, 0, 0, 1, 3, "KR"), 3: (0, 1, 0, 0, 0, 4, "D"),
                     None: (0, 0, 0, 0, 0, 3, "KI"), 4: (0, 0, 0, 1, 1, 6, "RK")}
    turns = {}
    for r in sorted(found.repaired().collect(), key=lambda r: (r.conv_id or 0, r.turn)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns == {1: [(t[2], t[3]) for t in talk[:3]], None: [("user", "No id."), ("assistant", "")],
                     2: [("user", "Hello."), ("assistant", "Anyone?")],
                     4: [("user", "x!"), ("assistant", "It broke")]}
    told = spark.createDataFrame([("\n".join(f"{a}:{b}" for a, b in turns.get(c, [])), c) for c in plans], "t string, conv_id long")
    expected = {r.conv_id: r.h for r in told.select("conv_id", F.sha2("t", 256).alias("h")).collect()}
    assert {r.conv_id: r.repaired_sha256 for r in found.digests().collect()} == expected
    nothing = repair.Repair(spark.createDataFrame([], TURNS))
    assert nothing.plans.count() == nothing.repaired().count() == nothing.digests().count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 40])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, cell_words):
    """Small cells make the words of one length meet across cells."""
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 8)
    r = random.Random(3)
    counts = {"".join(r.choices("abcé", k=r.randint(7, 9))): r.choice([2, 3, 30, 31, 400, 5000]) for _ in range(400)}
    counts |= {"q" * (8 - k) + "w" * k: 2 * 12 ** k for k in range(6)}  # a long path of forms
    counts |= {"letters": 1, "z" * 5000: 2, "z" * 4999: 25, "éééééé": 99}
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, "x") for w in counts] + [(None, 5, "x"), ("nullnull", None, "x")]
    found = {x.word: tuple(x)[1:] for x in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, root string")).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert found == {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert any(form[form[w]] for w in words if form[w])


def test_words_of_whole_texts(spark):
    texts = [("Étrange, ÉTRANGE étrange; a-b 12lettersé34", 1), (None, 2), ("", 3), ("LETTERSé\x00letters " * 70_000, 4)]
    docs = spark.createDataFrame(texts, "text string, n long")
    counts = {r.word: r.n for r in spelling.corpus_words(docs).groupBy("word").agg(F.sum("n").alias("n")).collect()}
    assert counts == {"Étrange": 2, "étrange": 1, "letters": 70_000, "lettersé": 70_001}
    assert spelling.spelling_variants(spark.createDataFrame([], spelling.WORD_COUNTS)).count() == 0
