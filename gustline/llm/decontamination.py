"""Benchmark passages inside documents, found by one Aho-Corasick automaton.

Texts and benchmark items are normalised alike: A to Z in lower case, and every
ASCII character but letters and digits separates words. All runs of ``width``
words of an item, or the whole item if it is shorter, go into the automaton,
which reads each text once, whatever its length. Matches are mapped back to
places in the original text.

An automaton holds ``AUTOMATON_CHARS`` characters of benchmark text at most,
which bounds a worker's memory. A larger benchmark is dealt over several, each
of which adds its matches to those before.

Edge cases: null and empty texts, and texts without words, contain nothing; such
items match nothing. Items with equal ids count as one. Passages of an item
without an id are found but name no item. Repeated documents are judged each.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.batches import add_columns

#: Characters of benchmark windows in one automaton, about 40 bytes of memory each.
AUTOMATON_CHARS = 4_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
#: Bytes of UTF-8 text in lower case, separators as spaces.
NORMAL = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)).lower()

FOUND = {
    "n_words": T.LongType(),
    "n_hit": T.LongType(),
    "passages": T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])),
    "items": T.ArrayType(T.StringType()),
}
PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def normalised(text: str) -> str:
    """The words of a text between single spaces, one character a byte."""
    return b" ".join((b"", *text.encode().translate(NORMAL).split(), b"")).decode("latin-1")


def windows(items: DataFrame, width: int) -> DataFrame:
    """(window, item): the distinct word runs of every item."""
    words = F.filter(F.split(F.translate("text", UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0))),
        lambda i: F.array_join(F.slice("words", i + 1, width), " "),
    )
    cut = items.select(F.col("item_id").cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
    return cut.select(F.explode(runs).alias("window"), "item").distinct()


@functools.lru_cache(1)
def _automaton(pairs: tuple[tuple[str, str | None], ...]) -> ahocorasick.Automaton | None:
    """One automaton for all tasks that a worker process runs; none without windows."""
    if not pairs:
        return None
    owners = defaultdict(list)
    for window, item in pairs:
        owners[window].append(item)
    automaton = ahocorasick.Automaton()
    for window, found in owners.items():
        automaton.add_word(normalised(window), (window.count(" ") + 1, [i for i in found if i is not None]))
    automaton.make_automaton()
    return automaton


def _search(automaton: ahocorasick.Automaton | None, text: str | None, passages: list[dict], items: list[str]) -> tuple:
    """Words, hit words, their passages and items of a text, added to those found earlier."""
    if not text:
        return 0, 0, [], []
    plain = normalised(text)
    n_words = max(0, plain.count(" ") - 1)
    matches = list(automaton.iter(plain)) if automaton and n_words else []
    if not matches and not passages:
        return n_words, 0, [], items
    # A match ends at the space after its last word.
    spaces = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
    ends = np.searchsorted(spaces, np.array([end for end, _ in matches], np.int64))
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, ends - np.array([size for _, (size, _) in matches], np.int64), 1)
    np.add.at(change, ends, -1)
    places = np.array([m.span() for m in WORD.finditer(text)])
    for p in passages:
        first, end = np.searchsorted(places[:, 0], (p["start"], p["end"]))
        change[first] += 1
        change[end] -= 1
    hit = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))).reshape(-1, 2)
    spans = [{"start": int(places[a, 0]), "end": int(places[b - 1, 1])} for a, b in edges]
    return n_words, int(hit.sum()), spans, sorted({*items, *(i for _, (_, found) in matches for i in found)})


def find(docs: DataFrame, items: DataFrame, folder: str, width: int = 10, chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Add to every document ``n_words``, ``n_hit`` (words inside benchmark
    passages), ``passages`` (start and end of each in the text, in characters)
    and ``items`` (sorted ids of the items found). Columns already named so are
    replaced, others pass through.

    ``docs`` has text, ``items`` has item_id and text. ``folder`` is a shared one
    for intermediate tables.
    """
    spark = docs.sparkSession
    windows(items, width).write.parquet(f"{folder}/windows")
    pairs = spark.read.parquet(f"{folder}/windows")
    size = pairs.agg(F.sum(F.length("window") + F.length(F.coalesce("item", F.lit(""))))).first()[0] or 0
    parts = max(1, math.ceil(size / chars))
    found = docs.drop(*FOUND)
    for part in range(parts):
        own = pairs.where(F.pmod(F.xxhash64("window", "item"), F.lit(parts)) == part)
        found = _mark(found, tuple((r["window"], r["item"]) for r in own.toLocalIterator()), part > 0)
        if part < parts - 1:
            found.write.parquet(f"{folder}/found_{part}")
            found = spark.read.parquet(f"{folder}/found_{part}")
    return found


def _mark(docs: DataFrame, pairs: tuple, again: bool) -> DataFrame:
    def values(batch: pa.RecordBatch) -> list[pa.Array]:
        automaton = _automaton(pairs)
        texts = (t.as_py() for t in batch.column("text"))
        before = zip(batch.column("passages").to_pylist(), batch.column("items").to_pylist(), strict=True) if again else iter(lambda: ([], []), None)
        found = [_search(automaton, text, *earlier) for text, earlier in zip(texts, before, strict=False)]
        columns = list(zip(*found, strict=True)) or [[]] * 4
        return [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), PASSAGES, pa.list_(pa.string())), strict=True)]

    return add_columns(docs, FOUND, values)
