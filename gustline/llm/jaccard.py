"""Documents linked by the Jaccard similarity of their word shingles.

Two sets can only be similar enough if they share one of their first few
shingles in a common order and have similar sizes. So documents meet in tiles,
one per shared early shingle; inside, the sizes, the places of the shared
shingle and the common bits of hashed bitmaps bound the overlap from above, and
what remains is decided by exact intersection of the sorted sets. A bitmap grows
with its set's size band, so that it says as much about long texts as about
short ones. The order puts shingles of very common passages last, so that they
hardly ever open a tile.

Equal sets are represented by one document. Large families of near copies are
first tied to one leader per tile; after that only pairs from different
components are compared, and a tile's largest component is never compared with
itself. No link between different components is lost, and a family does not
produce all its pairs.

Edge cases: a null text or one without words has an empty set and no links. A
text shorter than a shingle is one shingle. Repeated ids share one row each in
the result and link through any of their texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.components import components

#: Counters of the common-shingle sketch; raise it with the corpus.
SKETCH = 1 << 19
#: A set's bitmap has the next power of two above so many bits per shingle.
BITS_PER_SHINGLE = 2
#: Bytes of the filter that picks the texts to compare; raise it with the corpus.
MARKS = 1 << 20
#: Bytes of text handled at once; a task needs about fifty times as many.
CHUNK = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct ``width``-word shingles."""
    at = 0
    encoded = [t.encode() if t else b"" for t in texts]
    while at < len(encoded):
        end, size = at, 0
        while end < len(encoded) and (end == at or size + len(encoded[end]) <= CHUNK):
            size += len(encoded[end]) + 1
            end += 1
        data = np.frombuffer(b" ".join(encoded[at:end]) + b" ", np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
        starts, stops = edges[0::2], edges[1::2]
        # A word's hash is a difference of running sums, moved to position 0.
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _powers(_ODD, len(data)), dtype=np.uint64)])
        words = _mixed((sums[stops] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
        borders = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in encoded[at:end])]))
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            own, n = words[a:b], min(width, int(b - a))
            if n == 0:
                yield np.empty(0, np.uint64)
                continue
            total = np.full(len(own) - n + 1, n, np.uint64)
            for k in range(n):
                total = (total + own[k : k + len(total)]) * np.uint64(2 * k + 0xD6E8FEB86659FD93)
            yield np.unique(_mixed(total))
        at = end


def _chunks(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A few rows at a time: only their texts become Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """For each hash bucket, how far its count exceeds an ordinary one (0: not)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH, np.int64)
        for batch in _chunks(batches):
            found = [s % np.uint64(SKETCH) for s in shingle_sets(batch.column("text").to_pylist(), width)]
            total += np.bincount(np.concatenate(found).astype(np.int64), minlength=SKETCH)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((np.frombuffer(c, np.int64) for f in frames for c in f["counts"]), np.zeros(SKETCH, np.int64))
        yield pd.DataFrame({"counts": [total.tobytes()]})

    sketches = docs.select("text").mapInArrow(count, "counts binary")
    # Added up in parallel first: the driver gets a few sketches of fixed size.
    few = sketches.repartition(8).mapInPandas(add, "counts binary")
    total = sum((np.frombuffer(r.counts, np.int64) for r in few.toLocalIterator()), np.zeros(SKETCH, np.int64))
    return np.log2(np.maximum(total / (4 * total.mean() + 32), 0.5)).clip(-1, 60).astype(np.int8) + np.int8(1)


def describe(docs: DataFrame, level: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per document: n_shingles, set_hash, bitmap and its early shingles."""
    kinds = {"n_shingles": pa.int64(), "set_hash": pa.string(), "bitmap": pa.list_(pa.int64()), "early": pa.list_(pa.int64())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            rows = []
            for s in shingle_sets(batch.column("text").to_pylist(), width):
                n = len(s)
                early = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((s, level[(s % np.uint64(SKETCH)).astype(np.int64)]))
                bits = np.zeros(max(64, 1 << (BITS_PER_SHINGLE * n).bit_length()), np.uint8)
                bits[((s >> np.uint64(20)) % np.uint64(len(bits))).astype(np.int64)] = 1
                rows.append((
                    n, f"{int(_mixed(s).sum(dtype=np.uint64)):x}-{int(np.bitwise_xor.reduce(s)) if n else 0:x}-{n}",
                    np.packbits(bits).view(">i8").astype(np.int64), s[order[:early]].view(np.int64),
                ))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *kinds])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_hash string, bitmap array<long>, early array<long>"
    )


def _enough(overlap: Column, percent: int) -> Column:
    """Whether sets of n_a and n_b shingles with this overlap are similar."""
    return 100 * overlap >= percent * (F.col("n_a") + F.col("n_b") - overlap)


def _folded(bits: str, other: str) -> Column:
    """A bitmap, halved if it is wider than the other one: similar sets are at
    most one size band apart."""
    half = (F.size(bits) / 2).cast("int")
    halves = F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda p, q: p.bitwiseOR(q))
    return F.when(F.size(bits) > F.size(other), halves).otherwise(F.col(bits))


def _may_be_similar(percent: int) -> Column:
    """Upper bound on the overlap of sets a and b. Every bit set in only one of
    the bitmaps proves at least one shingle outside the intersection."""
    only = lambda x, y: F.aggregate(
        F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda s, b: s + b
    )
    a, b = _folded("bits_a", "bits_b"), _folded("bits_b", "bits_a")
    return _enough(F.least(F.col("n_a") - only(a, b), F.col("n_b") - only(b, a)), percent)


def _slots(ids: np.ndarray) -> np.ndarray:
    return (_mixed(ids.astype(np.int64).view(np.uint64)) % np.uint64(8 * MARKS)).astype(np.int64)


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id may be among ``ids``: one hash filter of fixed size
    drops the others before their texts are shuffled."""
    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(8 * MARKS, np.uint8)
        for frame in frames:
            bits[_slots(frame["id"].to_numpy())] = 1
        yield pd.DataFrame({"bits": [np.packbits(bits).tobytes()]})

    def either(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (np.frombuffer(b, np.uint8) for f in frames for b in f["bits"])
        yield pd.DataFrame({"bits": [functools.reduce(np.bitwise_or, parts, np.zeros(MARKS, np.uint8)).tobytes()]})

    few = ids.mapInPandas(mark, "bits binary").repartition(8).mapInPandas(either, "bits binary")
    marks = functools.reduce(np.bitwise_or, (np.frombuffer(r.bits, np.uint8) for r in few.toLocalIterator()), np.zeros(MARKS, np.uint8))

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            slot = _slots(frame["rep"].to_numpy())
            yield frame[(marks[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)]

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("rep"), "text")
    return rows.mapInPandas(keep, "rep long, text string")


def _confirm(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """The pairs (a, b) whose sets are similar, after bounds and then exactly."""
    spark = pairs.sparkSession
    side = lambda x: sets.select(F.col("rep").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bitmap").alias(f"bits_{x}"))
    pairs.join(side("a"), "a").join(side("b"), "b").where(_may_be_similar(percent)).select("a", "b").write.parquet(f"{folder}/possible")
    possible = spark.read.parquet(f"{folder}/possible")
    texts = _only(docs, possible.select(F.explode(F.array("a", "b")).alias("id")))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches, 200):
            left, right = batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()
            names = list(dict.fromkeys([*left, *right]))
            found = dict(zip(names, shingle_sets(names, width), strict=True))
            keep = []
            for a, b in zip(left, right, strict=True):
                x, y = found[a], found[b]
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    text = lambda x: texts.select(F.col("rep").alias(x), F.col("text").alias(f"text_{x}"))
    possible.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def link(docs: DataFrame, folder: str, width: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Sets link when 100 times their intersection reaches ``percent`` times their
    union. ``folder`` is a shared one for intermediate tables.
    """
    spark = docs.sparkSession
    step = lambda df, name: (df.write.parquet(f"{folder}/{name}"), spark.read.parquet(f"{folder}/{name}"))[1]
    described = step(describe(docs, common_shingles(docs, width), width, percent), "described")
    filled = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    one = lambda *columns: filled.groupBy("set_hash").agg(F.min("doc_id").alias("rep"), F.min_by(F.struct(*columns), "doc_id").alias("s"))
    sets = step(one("n_shingles", "bitmap").select("set_hash", "rep", "s.*"), "sets")

    # after: how many of the set's shingles follow the shared one in the common order.
    early = one("n_shingles", "early").select("rep", F.col("s.n_shingles").cast("int").alias("n"), F.posexplode("s.early").alias("at", "shingle"))
    tile = Window.partitionBy("shingle")
    tiles = step(
        early.select("shingle", "rep", "n", (F.col("n") - F.col("at") - 1).alias("after"))
        .withColumn("leader", F.min(F.struct("rep", "n")).over(tile)).withColumn("members", F.count("*").over(tile))
        .where("members > 1").drop("members"), "tiles",
    )

    # Tie every document to its most frequent leader, then to the others' families.
    similar_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    votes = (
        tiles.select("rep", F.col("leader.rep").alias("leader"), F.col("n").alias("n_a"), F.col("leader.n").alias("n_b"))
        .where("rep <> leader").where(similar_size).groupBy("rep", "leader").count()
    )
    first = votes.groupBy("rep").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("b")).select(F.col("rep").alias("a"), "b")
    links = _confirm(first, sets, docs, width, percent, f"{folder}/leaders")
    known = components(links, f"{folder}/families")

    named = tiles.drop("leader").join(known, F.col("rep") == F.col("node"), "left").withColumn("c", F.coalesce("component", "rep")).drop("node", "component")
    sizes = named.groupBy("shingle", "c").count()
    main = sizes.groupBy("shingle").agg(F.max_by("c", F.struct("count", "c")).alias("main"), F.count("*").alias("families")).where("families > 1")
    mixed = step(named.join(main.drop("families"), "shingle"), "mixed")
    side = lambda x: [F.col("rep").alias(x), F.col("n").alias(f"n_{x}"), F.col("after").alias(f"after_{x}"), F.col("c").alias(f"c{x}")]
    # A pair of two smaller families appears once, the smaller id as b. The first
    # shingle that a pair shares bounds its overlap by what follows in both sets.
    rest = (
        mixed.where("c <> main").select("shingle", *side("a")).join(mixed.select("shingle", "main", *side("b")), "shingle")
        .where("ca <> cb AND (cb = main OR b < a)").where(similar_size).where(_enough(1 + F.least("after_a", "after_b"), percent))
        .select("a", "b").distinct()
    )
    links = links.union(_confirm(rest, sets, docs, width, percent, f"{folder}/rest"))
    same = filled.join(sets.select("set_hash", "rep"), "set_hash").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    final = components(links.union(same), f"{folder}/components")
    return (
        described.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
        .join(final, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
