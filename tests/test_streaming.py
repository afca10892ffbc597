"""Streaming jobs: multi-batch runs, restarts and agreement with batch."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows
from landing import land
from gustline.operators import windows
from gustline.plans import topics
from gustline.sources import topics as topic_source
from gustline.streaming import jobs, positions, sinks


def test_merge_ranges_and_cover():
    s, e = positions.merge_ranges(np.empty(0, np.int64), np.empty(0, np.int64), np.array([0, 1, 2, 5, 6, 9]))
    assert s.tolist() == [0, 5, 9] and e.tolist() == [2, 6, 9]
    s, e = positions.merge_ranges(s, e, np.array([3, 4, 7, 8]))
    assert s.tolist() == [0] and e.tolist() == [9]
    assert positions.covered(s, e, np.array([0, 9, 10, -1])).tolist() == [True, True, False, False]


def _stream(spark, folder):
    return topic_source.read_envelope_stream(spark, folder, max_files_per_trigger=1)


def _batch_envelopes(spark, scale):
    return spark.read.parquet(f"{data_dir(scale)}/topic_records.parquet")


@pytest.mark.parametrize("scale", ["odd"])
def test_window_averages_stream_restart_equals_batch(spark, scratch, scale):
    table = f"{data_dir(scale)}/topic_records.parquet"
    land(spark, table, f"{scratch}/in", parts=4, last=2)
    out, ck = f"{scratch}/published", f"{scratch}/ck"
    sinks.run_to_end(jobs.publish_window_updates(jobs.window_update_stream(_stream(spark, f"{scratch}/in")), out, ck))
    land(spark, table, f"{scratch}/in", parts=4, first=2)
    # The restarted job resumes from its checkpoint and sees only the new files.
    sinks.run_to_end(jobs.publish_window_updates(jobs.window_update_stream(_stream(spark, f"{scratch}/in")), out, ck))
    published = sinks.read_batches(spark, out, jobs.PUBLISHED)
    assert published.select("batch_id").distinct().count() >= 4
    final = sinks.latest_per_key(published, ["city", "window_start"]).select(*windows.UPDATE_COLUMNS)
    want = topics.window_averages(spark, data_dir(scale))
    assert rows(final.collect()) == rows(want.collect())


def test_consumer_restart_stores_each_position_once(spark, scratch):
    scale = "odd"
    table = f"{data_dir(scale)}/topic_records.parquet"
    land(spark, table, f"{scratch}/in", parts=3, last=1)
    ck, out = f"{scratch}/ck", f"{scratch}/tables"
    sinks.run_to_end(jobs.consume_to_tables(_stream(spark, f"{scratch}/in"), out, ck))
    land(spark, table, f"{scratch}/in", parts=3, first=1)
    sinks.run_to_end(jobs.consume_to_tables(_stream(spark, f"{scratch}/in"), out, ck))
    stored = sinks.read_batches(spark, f"{out}/readings", jobs.STORED_READINGS)
    valid = topics.validate_raw_records(spark, data_dir(scale)).where("valid")
    assert stored.count() == stored.select("id").distinct().count() == valid.count()
    quarantined = sinks.read_batches(spark, f"{out}/quarantine", jobs.QUARANTINE)
    assert quarantined.count() == topics.rejects(_batch_envelopes(spark, scale)).count()


def test_late_records_revise_then_expire(spark, scratch):
    import datetime as dt
    import json as js

    from gustline.schemas import ENVELOPE

    def reading(offset, ts):
        # A made-up raw reading.
        value = {"city": "A", "latitude": 1.0, "longitude": 2.0, "temperature_c": 10.0, "humidity_pct": 50,
                 "wind_speed_kmh": 3.0, "precipitation_mm": 0.0, "pressure_hpa": 1000.0, "cloud_cover_pct": 5,
                 "observed_at": "2024-01-01T13:00"}
        return ("weather-raw", 0, offset, ts, 0, b"A", js.dumps(value).encode())

    times = [dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 3, 0, 0), dt.datetime(2024, 1, 1, 0, 2),
             dt.datetime(2024, 1, 1, 0, 3)]
    os.makedirs(f"{scratch}/in")
    for i, ts in enumerate(times):
        tmp = f"{scratch}/tmp{i}"
        spark.createDataFrame([reading(i, ts)], ENVELOPE).coalesce(1).write.parquet(tmp)
        (part,) = [f for f in os.listdir(tmp) if f.startswith("part-")]
        os.rename(f"{tmp}/{part}", f"{scratch}/in/chunk-{i:04d}.parquet")
    updates = jobs.window_update_stream(_stream(spark, f"{scratch}/in"), watermark="24 hours")
    late = sinks.DroppedRows()
    spark.streams.addListener(late)
    query = sinks.run_to_end(jobs.publish_window_updates(updates, f"{scratch}/out", f"{scratch}/ck"))
    final = sinks.latest_per_key(sinks.read_batches(spark, f"{scratch}/out", jobs.PUBLISHED), ["city", "window_start"])
    counts = {str(r.window_start): r.reading_count for r in final.collect()}
    assert counts == {"2024-01-01 00:00:00": 2, "2024-01-03 00:00:00": 1}
    assert late.total(query) == 1
    spark.streams.removeListener(late)


def test_late_records_of_all_triggers_are_counted(spark, scratch):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(f"{scratch}/in")
    for i in range(110):  # after the first file, each holds one late record
        at = dt.datetime(2024, 1, 1 if i else 9, tzinfo=dt.timezone.utc)
        pq.write_table(pa.table({"n": [i], "at": pa.array([at], pa.timestamp("us", "UTC"))}), f"{scratch}/in/{i:03d}.parquet")
        os.utime(f"{scratch}/in/{i:03d}.parquet", (1_700_000_000 + i,) * 2)
    stream = spark.readStream.schema("n long, at timestamp").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    once = stream.withWatermark("at", "1 day").dropDuplicatesWithinWatermark(["n"])
    late, partitions = sinks.DroppedRows(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.streams.addListener(late)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        kept = []
        writer = once.writeStream.foreachBatch(lambda b, i: kept.append(b.count()))
        query = sinks.run_to_end(writer.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
        # The first late record still passes: the limit follows one trigger later.
        assert sum(kept) == 2 and late.total(query) == 110 - 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.streams.removeListener(late)


def test_mirror_copies_every_position_in_order(spark, scratch):
    table = f"{data_dir('odd')}/topic_records.parquet"
    for first, last in ((0, 1), (1, 3)):  # stopped after the first part
        land(spark, table, f"{scratch}/in", parts=3, first=first, last=last)
        sinks.run_to_end(jobs.mirror(_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck"))
    copied = spark.read.parquet(f"{scratch}/out")
    want = {tuple(map(repr, r)) for r in spark.read.parquet(table).collect()}
    got = [tuple(map(repr, r)) for r in copied.drop("batch_id").collect()]
    assert len(got) == len(want) and set(got) == want
    files = {}
    for r in copied.select("*", "_metadata.file_path", "_metadata.row_index").orderBy("file_path", "row_index").collect():
        files.setdefault((r.file_path, r.topic, r.topic_partition), []).append(r.msg_offset)
    assert all(offsets == sorted(offsets) for offsets in files.values())


def test_state_has_partitions_for_the_cores_of_the_cluster(spark, scratch):
    land(spark, f"{data_dir('odd')}/topic_records.parquet", f"{scratch}/in", parts=1)
    usual = spark.conf.get("spark.sql.shuffle.partitions")

    def partitions(setting: int) -> set[int]:
        spark.conf.set("spark.sql.shuffle.partitions", str(setting))
        try:
            updates = jobs.window_update_stream(_stream(spark, f"{scratch}/in"))
            query = sinks.run_to_end(jobs.publish_window_updates(updates, f"{scratch}/out{setting}", f"{scratch}/ck{setting}"))
            assert spark.conf.get("spark.sql.shuffle.partitions") == str(setting)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", usual)
        return {op["numShufflePartitions"] for report in query.recentProgress for op in report["stateOperators"]}

    assert partitions(200) == {max(12, 2 * spark.sparkContext.defaultParallelism)}
    assert partitions(3) == {3}


def test_consumer_finds_first_deliveries_once_a_trigger(spark, scratch, monkeypatch):
    spark.range(50).coalesce(1).selectExpr(
        "'weather-raw' topic", "0 topic_partition", "id msg_offset", "timestamp_seconds(id) msg_ts", "0 msg_ts_type",
        "cast('k' as binary) msg_key", "cast('{}' as binary) msg_value",
    ).write.parquet(f"{scratch}/in")
    seen = spark.sparkContext.accumulator(0)

    def count(offset):
        seen.add(1)
        return True

    counted = F.udf(count, "boolean").asNondeterministic()
    first = positions.first_deliveries
    monkeypatch.setattr(positions, "first_deliveries", lambda stream: first(stream).where(counted("msg_offset")))
    sinks.run_to_end(jobs.consume_to_tables(_stream(spark, f"{scratch}/in"), f"{scratch}/tables", f"{scratch}/ck"))
    assert sinks.read_batches(spark, f"{scratch}/tables/quarantine", jobs.QUARANTINE).count() == 50
    assert seen.value == 50


def test_only_measures_reach_the_search_for_first_deliveries(spark, scratch, monkeypatch):
    spark.createDataFrame(
        [(0, "NaN"), (0, "NaN"), (1, "null"), (2, "1.5")], "at long, measure string"
    ).coalesce(1).selectExpr(
        "'weather-raw' topic", "0 topic_partition", "at msg_offset", "timestamp_seconds(at * 600) msg_ts", "0 msg_ts_type",
        "cast('k' as binary) msg_key", """cast(concat('{"temperature_c":', measure, '}') as binary) msg_value""",
    ).write.parquet(f"{scratch}/in")
    columns, first = [], positions.first_deliveries
    monkeypatch.setattr(positions, "first_deliveries", lambda stream: (columns.extend(stream.columns), first(stream))[1])
    updates = jobs.window_update_stream(_stream(spark, f"{scratch}/in"))
    query = sinks.run_to_end(jobs.publish_window_updates(updates, f"{scratch}/out", f"{scratch}/ck"))
    assert not {"msg_key", "msg_value"} & set(columns)
    found = sinks.read_batches(spark, f"{scratch}/out", jobs.PUBLISHED).orderBy("window_start").collect()
    assert [(repr(r.avg_temperature), r.reading_count) for r in found] == [("nan", 1), ("None", 1), ("1.5", 1)]
    # State that grows with the windows stays off the JVM heap.
    assert all(any(m.startswith("rocksdb") for m in op["customMetrics"]) for op in query.lastProgress["stateOperators"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
