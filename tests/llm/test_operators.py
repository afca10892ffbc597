"""Corpus operators against brute force, round trips and held-out accuracy, on
small rows invented for the tests, odd ones included."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.llm import bpe, jaccard, langid, linear, mixing, neighbours, quality, sharding, stages, tokenfiles, toxicity, urls
from gustline.llm.numbering import number_rows
from gustline.llm.queries import tokenizer_spec

WORDS = "amber basin cedar delta ember fjord grove heron inlet juniper kelp lagoon meadow nectar orchid".split()


def invented(seed, count, longest=60):
    r = random.Random(seed)
    return [" ".join(r.choices(WORDS, k=r.randint(0, longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = invented(1, 40) + [None, "", " \n ", "one two", "one two", "x" * 5000]
    near = texts[5].split()
    texts += [" ".join(near[:-1]), texts[7], texts[7].upper()]
    rows = [(i, t, "s" if i % 3 else None, i % 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int")


def test_bpe_equals_the_tokenizer_and_round_trips(spark, docs):
    from tokenizers import Tokenizer

    spec = tokenizer_spec("byte_bpe_50k.json")
    own, theirs = bpe.ByteBpe(spec), Tokenizer.from_str(spec)
    r = random.Random(3)
    parts = ["ab", "the", " ", "  ", "\n", "\t", "é", "漢", "🙂", "'s", "12", "!?", "<|endoftext|>", "zzzz"]
    for text in ["", " " * 500, "a" * 5000, *("".join(r.choices(parts, k=r.randint(1, 30))) for _ in range(500))]:
        ids = own.encode(text)
        assert ids.tolist() == theirs.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text
    back = bpe.decode(bpe.encode(docs, spec), spec)
    assert all(row.decoded == (row.text or "") for row in back.collect())
    both = bpe.encode(docs, spec, decoded="decoded")
    assert all(row.decoded == (row.text or "") for row in both.collect())
    assert bpe.encode(docs.limit(0), spec).count() == 0


def test_bpe_searches_once_where_the_longest_tokens_go_together():
    own, searches = bpe.ByteBpe(tokenizer_spec("byte_bpe_50k.json")), []
    automaton = own.automaton

    class Counted:
        def iter_long(self, text):
            searches.append(text)
            return automaton.iter_long(text)

    own.automaton = Counted()
    assert own.encode_piece(" thunderstormwarning") == (18355, 12135, 43917)
    assert len(searches) == 1


def test_remembered_words_are_forgotten_and_found_again(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    monkeypatch.setattr(tokenfiles, "REMEMBERED", 5)
    own, words = bpe.ByteBpe(tokenizer_spec("byte_bpe_50k.json")), tokenfiles.WordEncoder(tokenizer_spec("word_bpe_49k.json"))
    for text in invented(9, 50):
        assert own.decode(own.encode(text)) == text
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_encode_as_whole_texts_do():
    own = tokenfiles.WordEncoder(tokenizer_spec("word_bpe_49k.json"))
    r = random.Random(8)
    parts = ["end", "\x1f", "\x1c", ". ", ", ", ".", ",", "_", " ", "\n", "\u00a0", "\u2003", "\x85", "it's", "7", "É", "!", "漢", " İx ", " \u0958 ", "e\u0301"]
    for text in ["end\x1f. next", *("".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(3000))]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_read_back(spark, docs, scratch):
    from tokenizers import Tokenizer

    spec, folder = tokenizer_spec("word_bpe_49k.json"), f"file://{scratch}/tokens"
    files = tokenfiles.write(docs, folder, spec, 49_408, 1)
    t, at = Tokenizer.from_str(spec), 0
    got = {r.doc_id: r for r in tokenfiles.read(spark, folder).collect()}
    for row in docs.orderBy("doc_id").collect():
        want = [*t.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert (got[row.doc_id].start, got[row.doc_id].n_tokens) == (at, len(want))
        assert np.frombuffer(got[row.doc_id].token_ids, "<u4").tolist() == want
        at += len(want)
    first = files.orderBy("part").first()
    assert tokenfiles.read_span(first.path, first.tokens - 1, first.tokens).tolist() == [1]


def test_a_large_slice_is_written_as_several_token_files(spark, scratch):
    folder, size = f"file://{scratch}/large_slice", 150_000
    # Equal ids can't be split over tasks, so all of these documents are one slice.
    docs = spark.range(60).select(F.lit(7).cast("long").alias("doc_id"), F.expr(f"repeat('amber ', {size})").alias("text"))
    files = tokenfiles.write(docs, folder, tokenizer_spec("word_bpe_49k.json"), 49_408, 1).orderBy("part", "file").collect()
    assert len(files) > 1 and len({f.part for f in files}) == 1
    assert max(f.tokens for f in files) <= tokenfiles.FILE_IDS + size + 1
    got = tokenfiles.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("crc")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(7, i * (size + 1), size + 1) for i in range(60)]
    assert len({r.crc for r in got}) == 1


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trips(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 20_001).astype("<u4")
    assert (tokenfiles.unpack(np.frombuffer(tokenfiles.pack(ids, bits), np.uint8), bits, len(ids)) == ids).all()


def test_quality_counts_and_bound(spark, docs):
    from math import comb

    rows = quality.measure(docs, keep=("doc_id", "text")).collect()
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        inside = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
    tail = spark.range(1).select(quality.binomial_tail(F.lit(2).cast("long"), F.lit(300).cast("long"), 0.05)).first()[0]
    assert tail == pytest.approx(sum(comb(300, i) * 0.05**i * 0.95 ** (300 - i) for i in range(3)))


def test_jaccard_components_equal_brute_force(docs, scratch):
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {tuple(r) for r in jaccard.link(docs, f"{scratch}/near").collect()}
    assert got == {(i, len(s), group[i]) for i, s in sets.items()}


def test_shingles_of_many_texts_take_little_memory():
    texts = [f"{i} " + "amber basin cedar delta " * 200 for i in range(800)]  # 4 MB
    tracemalloc.start()
    try:
        assert sum(len(s) > 0 for s in jaccard.shingle_sets(texts, 5)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_a_text_and_its_extended_copy_are_near_copies(spark):
    words = [f"w{i}" for i in range(28)]
    texts = [words[:24], words, words[:12] + words[20:]]  # 20 of 24 shingles are shared by the first two
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in stages.drop_near_copies(spark, rows, "").collect()) == [0, 2]


def test_neighbours_equal_brute_force_when_all_are_visited(spark, scratch):
    x = np.random.default_rng(5).normal(size=(60, 6)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, x[3].tolist()), (61, None), (62, [0.0] * 6), (63, [float("nan")] * 6)]
    got = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 5, f"{scratch}/n", share=1.0).collect()
    unit = np.vstack([x, x[3]]) / np.linalg.norm(np.vstack([x, x[3]]), axis=1, keepdims=True)
    for q in range(5):
        near = sorted((-round(float(unit[q] @ unit[i]), 12), i) for i in range(61) if i != q)[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == [i for _, i in near]


def test_most_neighbours_are_found_among_vectors_that_barely_cluster(spark, scratch, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES", 30)  # several groups of queries
    x = np.random.default_rng(6).normal(size=(4000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.search(table, F.col("vec_id") % 50 == 0, scratch).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit[::50] @ unit.T
    near[np.arange(80), np.arange(0, 4000, 50)] = -2
    want = {(50 * q, int(v)) for q, row in enumerate(near) for v in np.argsort(-row)[:5]}
    assert len(got) == 400 and len(got & want) >= 0.9 * len(want)


def test_small_cells_share_a_shelf_and_large_ones_are_cut(spark, scratch, monkeypatch):
    assert neighbours.shelve(np.array([3, 4, 9, 25, 1, 0, 2]), 10).tolist() == [0, 0, 1, 2, 3, 3, 3]
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    monkeypatch.setattr(neighbours, "AT_ONCE", 3)
    x = np.random.default_rng(7).normal(size=(600, 8)).round(3)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.search(table, F.col("vec_id") % 50 == 0, f"{scratch}/n", share=1.0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q in range(0, 600, 50):
        near = sorted((-round(float(unit[q] @ unit[i]), 12), i) for i in range(600) if i != q)[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == [i for _, i in near]


def test_stages_keep_extra_columns_of_any_name(spark):
    names = ["number", "_score", "score", "toxic", "lang_pred", "slot", "place", "others", "_bucket", "_block", "a.b"]
    rows = [(i, t, "x", "s" if i % 3 else None, *(100 * i + k for k in range(len(names)))) for i, t in enumerate(invented(11, 60)) if t]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for stage in (stages.drop_unidentified, stages.mix_sources):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() > 50
        assert set(map(tuple, kept.collect())) <= set(rows)


def test_mixing_stays_within_a_block_of_its_targets(docs, scratch):
    cases = [{"a": 5, "b": 3, "c": 0.7}, {"big": 0.5} | {f"s{i}": 0.5 / 99 for i in range(99)}, {i: (i + 1) ** 0.5 for i in range(20)}]
    for weights in cases:
        total, length = sum(weights.values()), 20_000
        slots = mixing.plan({s: int(length * w / total) + 1 for s, w in weights.items()}, weights)
        first_end = min(x[-1] for x in slots.values()) + 1  # until then all sources take part
        assert first_end > length * 0.9
        for s, places in slots.items():
            w = weights[s] / total
            for done, p in enumerate(places):
                if p < first_end:  # furthest off just before and just after a block
                    assert abs(done - p * w) < 1 and abs(done + 1 - (p + 1) * w) < 1
        assert sorted(p for x in slots.values() for p in x) == list(range(sum(map(len, slots.values()))))
    got = mixing.mix(docs, f"{scratch}/mix", block=4).collect()
    assert len({(r.slot, r.place) for r in got}) == len(got) == docs.count()


def test_encoded_documents_keep_the_mixed_order(spark, scratch):
    # Later files are larger, and large files are read first.
    rows = spark.range(4000).selectExpr("id AS doc_id", "'s' AS source", "repeat(sha2(string(id), 256), int(id / 400)) AS text")
    rows.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write.option("maxRecordsPerFile", 300).parquet(f"{scratch}/mixed")
    stages.encode(spark, spark.read.parquet(f"{scratch}/mixed"), "").write.parquet(f"{scratch}/encoded")
    got = spark.read.parquet(f"{scratch}/encoded")
    assert [r.doc_id for r in got.orderBy("position").select("doc_id").collect()] == list(range(4000))


def test_shards_have_the_smallest_capacity(spark):
    r = random.Random(2)
    sizes = [r.randint(1, 90) for _ in range(200)]
    rows = spark.createDataFrame([(r.getrandbits(63) - 2**62, s) for s in sizes], "key long, size long")
    cuts = sharding.shard_cuts(rows, 7)
    ordered = sorted(map(tuple, rows.collect()))
    largest = max(sum(s for k, s in ordered if sum(k >= c for c in cuts) == shard) for shard in range(7))

    def fits(capacity):
        used, shards = 0, 1
        for _, s in ordered:
            used, shards = (used + s, shards) if used + s <= capacity else (s, shards + 1)
        return shards <= 7

    assert fits(largest) and not fits(largest - 1)
    assert sharding.shard_cuts(rows.limit(0), 7) == []


def test_row_numbers_have_no_gaps(docs, scratch):
    got = number_rows(docs, "source", f"{scratch}/numbers").collect()
    for source in ("s", None):
        n = sorted(r.number for r in got if r.source == source)
        assert n == list(range(len(n)))


def test_language_of_unseen_texts(spark, docs):
    r = random.Random(4)
    say = lambda parts: " ".join("".join(r.choices(parts, k=3)) for _ in range(12))
    parts = {"p": ["ka", "mo", "ti"], "q": ["sch", "ung", "ein"]}
    model = linear.fit([say(parts[k]) for k in "pq" * 40], list("pq" * 40), (1, 2, 3))
    chances = model.probabilities([say(parts[k]) for k in "pq" * 20])
    assert "".join(model.classes[i] for i in chances.argmax(1)) == "pq" * 20
    odd = {row.doc_id: row for row in langid.identify(docs, model).collect()}
    assert odd[40].lang_pred == odd[41].lang_pred == "und" and odd[40].score == 0


def test_cutoffs_count_every_text(spark, scratch):
    class ByNumber:
        def probabilities(self, texts):
            return np.array([[int(t[:4]) / 8000] for t in texts])

    rows = [(i, f"{i:04d} made up words", "p") for i in range(8000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert langid.choose_cutoffs(labelled, ByNumber(), f"{scratch}/c", loss=0.25) == [(16, 0.25)]


def test_texts_in_no_learned_language_are_dropped(spark):
    # All texts are made up, the gibberish too.
    r = random.Random(8)
    parts = {"p": ["ka", "mo", "ti", "lu"], "q": ["sch", "ung", "ein", "er"]}
    say = lambda k, n: " ".join("".join(r.choices(parts[k], k=r.randint(1, 3))) for _ in range(n))
    rows = [(i, say("pq"[i % 2], r.choice([3, 10, 60])), "pq"[i % 2]) for i in range(600)]
    rows += [(i, say("pq"[i % 2], 3), None) for i in range(1000, 1050)]  # short and clean
    rows += [(i, "".join(r.choices("bdfjqvwxyz0123456789#%&  ", k=400)), None) for i in range(2000, 2050)]
    rows += [(3000, "12 34 \u00bd\u00b2\u2460", None), (3001, None, None)]
    kept = {d.doc_id for d in stages.drop_unidentified(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()}
    assert len(kept & set(range(600))) >= 597 and len(kept & set(range(1000, 1050))) >= 49
    assert not kept & set(range(2000, 3002))


def test_insults_with_inserted_characters(docs):
    # The insult is made up.
    texts = invented(6, 300)
    toxic = [int(i % 3 == 0) for i in range(300)]
    machine = toxicity.fit([f"{t} you grobnik now" if y else t for t, y in zip(texts, toxic, strict=True)], toxic)
    seen = machine.scores([toxicity.words_of(t) for t in ["cedar grobnik", "a grob.nik", "g r o b n i k", "amber cedar", ""]])
    assert (seen[:3] > 0.5).all() and (seen[3:] < 0.5).all()
    assert {r.predicted for r in toxicity.score(docs, machine).collect()} == {0}


def test_url_rules(spark):
    pages = spark.createDataFrame([(1, "http://A.x.com/en/1?q"), (2, "https://x.com/de"), (3, None), (4, "no scheme"), (5, "http://other.org/#a")], "page_id long, url string")
    ruled = urls.apply_rules(pages, [("allow", "com", "/"), ("block", "x.com", "/en/")])
    got = {r.page_id: tuple(r)[2:] for r in urls.judge(ruled, urls.train(ruled)).collect()}
    assert got[1] == ("a.x.com", "/en/1", "x.com/en/", "block") and got[2] == ("x.com", "/de", "com/", "allow")
    assert got[3][:3] == got[4][:3] == ("", "", None) and got[5][:3] == ("other.org", "/", None)
    assert {v[3] for v in got.values()} <= {"allow", "block"}
