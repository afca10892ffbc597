"""Benchmark passages against a word-by-word search, on texts invented here."""

import random
import re

import pytest

from gustline.llm import decontamination

PARTS = ["Amber", "basin", "CEDAR", "delta", "é", "ünder", "漢字", "7", "x"]
GAPS = [" ", "  ", ", ", "\n", "-", "_", ".\t"]


def invented(r, longest):
    return "".join(r.choice(PARTS) + r.choice(GAPS) for _ in range(r.randint(0, longest)))


def expected(text, items, width):
    """Words, hit places and items by comparing every window with every place."""
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            window = w[i : i + width]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("chars", [10**6, 200])
def test_passages_equal_a_plain_search(spark, scratch, chars):
    r = random.Random(chars)
    items = [(i % 18, invented(r, 9)) for i in range(20)] + [(30, None), (31, " .. "), (32, "basin"), (None, "Amber x 7 é")]
    docs = [(i, invented(r, 40), "kept", i) for i in range(60)] + [(60, None, "kept", 1), (61, "", "kept", 1), (61, "", "kept", 1), (None, "..", "kept", 1)]
    docs.append((70, "x " * 3000 + items[3][1] + " y" * 3000, "kept", 1))
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, n_hit int")
    rows = decontamination.find(table, spark.createDataFrame(items, "item_id long, text string"), scratch, 4, chars).collect()
    assert len(rows) == len(docs)
    for row in rows:
        n, hit, found = expected(row.text, items, 4)
        assert (row.source, row.n_words, row.n_hit, row["items"]) == ("kept", n, len(hit), found)
        places = [m.start() for m in decontamination.WORD.finditer(row.text or "")]
        assert {k for k, at in enumerate(places) if any(p.start <= at < p.end for p in row.passages)} == hit


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "amber basin")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find(docs, items, f"{scratch}/a").first()["n_hit"] == 0
    assert decontamination.find(docs.limit(0), items, f"{scratch}/b").count() == 0
