"""The operators applied to the corpus tables with production parameters.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import (
    bpe,
    clustering,
    decontamination,
    interaction,
    jaccard,
    langid,
    mixing,
    neighbours,
    quality,
    sharding,
    tokenfiles,
    toxicity,
    urls,
)
from gustline.llm.numbering import number_rows
from gustline.session import job_folder
from gustline.sources.tables import read_table


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: the one that
    the environment variable TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts they rest on.
    Cutoffs are chosen per language from the quality labels."""
    folder = job_folder(spark, "quality")
    docs = read_table(spark, root, "documents").withColumn("stratum", F.coalesce("lang", F.lit("")))
    # Measured once; the small counts serve both the choice and the verdicts.
    quality.measure(docs, keep=("doc_id", "stratum")).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    labelled = quality.labelled_signals(measured, read_table(spark, root, "labels"))
    quality.choose_cutoffs(labelled).write.parquet(f"{folder}/cutoffs")
    return quality.judge(measured, spark.read.parquet(f"{folder}/cutoffs")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text, learned from the documents not held out."""
    docs = read_table(spark, root, "documents")
    model = langid.train(docs.where(~held_out()))
    return langid.identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every text is toxic, learned from labels not held out."""
    docs = read_table(spark, root, "documents")
    machine = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out()))
    return toxicity.score(docs.select("doc_id", "text", held_out().alias("held_out")), machine).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.search(vectors, F.col("vec_id") % 50 == 0, job_folder(spark, "neighbours"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 85 in 100."""
    return jaccard.link(read_table(spark, root, "documents"), job_folder(spark, "similar"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document's slot and place in an order that mixes the sources."""
    docs = read_table(spark, root, "documents").select("doc_id", "source")
    return mixing.mix(docs, job_folder(spark, "mixing"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot; shards have nearly equal bytes and
    equal texts share one."""
    folder = job_folder(spark, "shards")
    text = F.coalesce("text", F.lit("")).cast("binary")
    read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    placed = rows.withColumn("shard", sharding.shard_of(sharding.shard_cuts(rows, shards)))
    numbered = number_rows(placed, "shard", f"{folder}/numbers", order=("doc_id", "key"))
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("number").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


#: Verdict, host and start of the path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' URLs pass. URLs that a rule decides also teach the
    classifier that judges the others."""
    ruled = urls.apply_rules(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return urls.judge(ruled, urls.train(ruled)).select("page_id", "host", "path", "rule", "verdict")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length in byte-level BPE ids, with digests of its ids
    and of the text decoded from them."""
    spec = tokenizer_spec("byte_bpe_50k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode(docs, spec, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def store_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum in the corpus's token files, read
    back from the files."""
    folder = job_folder(spark, "token_files")
    docs = read_table(spark, root, "documents")
    tokenfiles.write(docs, folder, tokenizer_spec("word_bpe_49k.json"), vocabulary=49_408, end_id=1)
    return tokenfiles.read(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a digest
    of the items found in it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    items = read_table(spark, root, "benchmark")
    return decontamination.find(docs, items, job_folder(spark, "decontamination")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster of 16 after three rounds. The starting centroids
    are chosen by a digest of their ids."""
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return clustering.cluster(read_table(spark, root, "embeddings"), job_folder(spark, "clusters"), first)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove per language, in every order."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    return interaction.audit(docs, read_table(spark, root, "labels"), job_folder(spark, "interactions"))
