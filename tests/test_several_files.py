"""Queries give the same rows for a table of one file and of several."""

import os

import pytest
from conftest import data_dir
from helpers import rows

from gustline.plans import streams, topics


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("split"))
    for table in ("topic_records", "payloads", "locations"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("query", [streams.stream_window_averages, streams.stream_payloads_to_topic])
def test_same_rows(spark, split_tables, query):
    got = rows(query(spark, split_tables).collect())
    assert got and got == rows(query(spark, data_dir("sf0.001")).collect())


def test_stream_equals_batch(spark, split_tables):
    got = streams.stream_window_averages(spark, split_tables)
    want = topics.window_averages(spark, data_dir("sf0.001"))
    assert rows(got.select(want.columns).collect()) == rows(want.collect())


def test_stream_keeps_instants_in_any_session_zone(spark):
    want = rows(streams.stream_window_averages(spark, data_dir("sf0.001")).selectExpr("city", "unix_micros(window_start)", "reading_count").collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        got = streams.stream_window_averages(spark, data_dir("sf0.001")).selectExpr("city", "unix_micros(window_start)", "reading_count").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows(got) == want
