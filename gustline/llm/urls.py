"""URL filters: explicit host rules first, a classifier for all other URLs.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.

Edge cases: a null URL, or one without ``://``, has an empty host and path; no
rule fits it and the classifier judges the empty address.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm import linear
from gustline.llm.sampling import first_by_hash


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def apply_rules(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add host, path, rule and verdict; both last are null where no rule fits.

    A rule (verdict, host, path) fits its host and all subdomains where the
    URL's path starts with the rule's. The longest one wins.
    """
    host, path = split_url(F.col("url"))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return pages.withColumns({"host": host, "path": path}).withColumn("_rule", found).select(
        *(c for c in pages.columns if c not in ("host", "path", "rule", "verdict")),
        "host", "path", "_rule.rule", "_rule.verdict",
    )


def train(labelled: DataFrame, sample: int = 5000) -> linear.TextClassifier:
    """Fit on at most ``sample`` rows of (host, path, verdict); without any,
    every URL is allowed."""
    rows = first_by_hash(labelled.select("host", "path", "verdict").where("verdict IS NOT NULL"), sample, "host", "path")
    if not rows:  # nothing is known against any URL
        return linear.fit([""], ["allow"], orders=(3,))
    return linear.fit([r.host + r.path for r in rows], [r.verdict for r in rows], orders=(3, 4, 5), buckets=1 << 14)


def judge(pages: DataFrame, model: linear.TextClassifier) -> DataFrame:
    """Fill the verdict of every page that no rule decided."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best = model.probabilities([h + p for h, p in zip(frame["host"], frame["path"], strict=True)]).argmax(1)
            guess = pd.Series([model.classes[b] for b in best], frame.index, dtype=object)
            yield frame.assign(verdict=frame["verdict"].where(frame["verdict"].notna(), guess))

    return pages.mapInPandas(run, pages.schema)
