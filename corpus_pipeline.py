"""From raw documents to token ids, in five stages.

Each stage takes the session, its predecessor's documents and the folder of
tables, and returns a DataFrame. ``run`` stores every stage's result as Parquet
in the shared work folder before the next one starts, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gustline.llm import stages
from gustline.session import job_folder
from gustline.sources.tables import read_table

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", stages.drop_toxic),
    ("language", stages.drop_unidentified),
    ("near_duplicates", stages.drop_near_copies),
    ("mixing", stages.mix_sources),
    ("encoding", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = job_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
