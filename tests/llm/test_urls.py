"""The URL classifier on made-up URLs, and the sample it learns from."""

import random

from pyspark.sql import functions as F

from gustline.llm import sampling, urls


def test_classifier_learns_from_labelled_urls(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    bad, good = ("casino", "betting", "jackpot"), ("library", "museum", "school")

    def made_up(n):
        for k in range(n):
            blocked = bool(k % 2)
            yield f"https://{word()}.example/{word()}/{pick.choice(bad if blocked else good)}-{word()}", "block" if blocked else "allow"

    labelled = urls.apply_rules(spark.createDataFrame(list(made_up(600)), "url string, label string"), []).withColumn("verdict", F.col("label"))
    unseen = urls.apply_rules(spark.createDataFrame(list(made_up(400)), "url string, label string"), [])
    got = urls.judge(unseen, urls.train(labelled)).collect()
    assert sum(r.verdict == r.label for r in got) >= 0.95 * len(got) == 380


def test_sample_is_the_first_by_hash(spark):
    rows = spark.range(5000).selectExpr("cast(id AS string) AS host", "id % 7 AS path").repartition(6)
    whole = rows.orderBy(F.xxhash64("host", "path"), "host", "path").limit(50).collect()
    assert sampling.first_by_hash(rows, 50, "host", "path") == whole
    hot = spark.range(5000).selectExpr("'same' AS host", "id % 2 AS path")  # two hashes only
    assert len(sampling.first_by_hash(hot, 50, "host", "path")) == 50
    assert sampling.first_by_hash(rows.limit(0), 50, "host") == []
