"""The stages of the corpus pipeline: each keeps the columns of documents,
except the last, which returns their token ids.

Extra columns of the documents pass through, whatever their names: operators that
add columns get them packed into one. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import bpe, jaccard, langid, mixing, toxicity
from gustline.llm.queries import held_out, tokenizer_spec
from gustline.session import job_folder
from gustline.sources.tables import read_table


#: The columns that operators read.
READ = ("doc_id", "text", "lang", "source")


def packed(docs: DataFrame) -> DataFrame:
    """The columns ``READ`` and all others in a single one, ``others``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*(c for c in READ if c in docs.columns), F.struct(F.lit(0), *others).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The packed ``rows`` with the columns of ``docs`` again."""
    return rows.select(*(F.col(c) if c in READ else F.col("others").getField(c).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that are more likely toxic than not."""
    machine = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out()))
    return unpacked(toxicity.score(packed(docs), machine, "score", "toxic").where("toxic = 0"), docs)


def drop_unidentified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without texts in no learned language: those without any letter, and
    those that the classifier is less sure of than of nearly all labelled texts
    of their length that it has not learned from."""
    model = langid.train(docs.where(~held_out()))
    sure = langid.sure_enough(langid.choose_cutoffs(docs.where(held_out()), model, job_folder(spark, "cutoffs")))
    return unpacked(langid.identify(packed(docs), model).where("lang_pred <> 'und'").where(sure), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of linked texts: the one with the smallest
    id. Texts link when their five-word shingles agree by 80 in 100. Documents
    without words or without an id are groups of their own."""
    linked = jaccard.link(docs, job_folder(spark, "near_copies"), width=5, percent=80)
    dropped = linked.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, stored in an order that mixes the sources."""
    mixed = mixing.mix(packed(docs), job_folder(spark, "mixing"))
    return unpacked(mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place"), docs)


def stored_position() -> Column:
    """A row's place in the Parquet folder it is read from: number of the task
    that wrote it, of that task's file, and of the row. Reading a folder gives
    its files in no fixed order; sorting by this restores the written one."""
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("int")
    return F.struct(
        number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"), F.col("_metadata.row_index").alias("row")
    )


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, source, position and token_ids of every stored document. Sorted
    by position, they are in the order in which the documents were written."""
    placed = docs.select("doc_id", "source", "text", stored_position().alias("position"))
    return bpe.encode(placed, tokenizer_spec("byte_bpe_50k.json")).drop("text")
