"""Language identification by character n-grams.

The classifier (see ``linear``) is trained on the Spark driver from a bounded sample of
labelled texts and applied to every whole text.

Edge cases: a null text, or one without a letter, is ``und`` with score 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm import linear
from gustline.llm.batches import add_columns
from gustline.llm.sampling import bounded_sample

LETTER = regex.compile(r"\p{L}")

#: Text lengths in characters from which another cutoff holds: the classifier
#: is surer of long texts. Shorter texts say too little to be turned down.
LENGTHS = (16, 64, 256, 1024)


def train(labelled: DataFrame, sample: int = 3000, longest: int = 50_000) -> linear.TextClassifier:
    """Fit on at most ``sample`` rows of (doc_id, text, lang), each at most
    ``longest`` characters long and with a letter."""
    usable = labelled.where((F.length("text") <= longest) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = bounded_sample(usable.select("doc_id", "text", "lang"), sample).collect()
    return linear.fit([r.text.lower() for r in rows], [r.lang for r in rows], orders=(1, 2, 3))


def identify(docs: DataFrame, model: linear.TextClassifier, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add every document's language and how sure the classifier is of it."""
    def values(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        chances = model.probabilities([t.lower() for t in texts])
        worded = np.array([bool(LETTER.search(t)) for t in texts], bool)
        best = np.where(worded, np.array(model.classes, object)[chances.argmax(1)], "und")
        return [pa.array(best.tolist(), pa.string()), pa.array(np.where(worded, chances.max(1).clip(0, 1), 0.0))]

    return add_columns(docs, {language: T.StringType(), score: T.DoubleType()}, values)


def choose_cutoffs(labelled: DataFrame, model: linear.TextClassifier, folder: str, loss: float = 0.001) -> list[tuple[int, float]]:
    """For each of ``LENGTHS`` the lowest score of a text in a learned language.

    At most a share ``loss`` of the labelled texts, cut to that length, score
    less. ``labelled`` has text and lang of texts not trained on, and all of them
    count. Their scores go to ``folder``; no text and no score but the
    cutoffs reaches the Spark driver. A length that none reaches has no cutoff.
    """
    names = [f"score_{length}" for length in LENGTHS]

    def scores(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, columns = batch.column("text").to_pylist(), []
        for length in LENGTHS:
            at = [i for i, text in enumerate(texts) if len(text) >= length and LETTER.search(text[:length])]
            column = np.full(len(texts), None, object)
            if at:
                column[at] = model.probabilities([texts[i][:length].lower() for i in at]).max(1).clip(0, 1)
            columns.append(pa.array(column.tolist(), pa.float64()))
        return columns

    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    beginnings = usable.select(F.substring("text", 1, LENGTHS[-1]).alias("text"))
    add_columns(beginnings, dict.fromkeys(names, T.DoubleType()), scores).drop("text").write.parquet(f"{folder}/scores")
    scored = labelled.sparkSession.read.parquet(f"{folder}/scores")
    counts = scored.agg(*(F.count(name).alias(name) for name in names)).first()
    cutoffs = []
    for length, name in zip(LENGTHS, names, strict=True):
        if counts[name]:
            lowest = scored.select(name).where(F.col(name).isNotNull()).orderBy(name).limit(int(loss * counts[name]) + 1)
            cutoffs.append((length, lowest.agg(F.max(name)).first()[0]))
    return cutoffs


def sure_enough(cutoffs: list[tuple[int, float]], score: str = "score") -> Column:
    """Whether a text's score reaches the cutoff for its length."""
    least = F.lit(0.0)
    for length, cutoff in cutoffs:
        least = F.when(F.length("text") >= length, F.lit(cutoff)).otherwise(least)
    return F.col(score) >= least
