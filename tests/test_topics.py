"""Topic queries against the plain-Python model of the message rules."""

import datetime as dt
import math
from collections import defaultdict

import pytest

import message_model as model
from conftest import data_dir
from helpers import rows
from gustline.plans import topics
from gustline.schemas import ENVELOPE
from gustline.sources import topics as topics_source

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def envelopes(spark):
    out = {}
    for scale in SCALES:
        df = spark.read.parquet(f"{data_dir(scale)}/topic_records.parquet")
        out[scale] = model.distinct_envelopes([r.asDict() for r in df.collect()])
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_validate_raw_records(spark, envelopes, scale):
    got = topics.validate_raw_records(spark, data_dir(scale)).collect()
    want = []
    for r in envelopes[scale]:
        if r["topic"] == "weather-raw":
            reason, _ = model.raw_reason(r["msg_value"])
            want.append((r["topic_partition"], r["msg_offset"], reason is None, reason))
    assert rows(got) == rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_validate_window_updates(spark, envelopes, scale):
    got = {(r.topic_partition, r.msg_offset): r for r in topics.validate_window_updates(spark, data_dir(scale)).collect()}
    count = 0
    for r in envelopes[scale]:
        if r["topic"] != "weather-aggregated":
            continue
        count += 1
        reason, fields = model.update_reason(r["msg_key"], r["msg_value"])
        row = got[(r["topic_partition"], r["msg_offset"])]
        assert row.reason == reason, (r, row)
        if fields:
            assert row.city == fields["city"]
            assert int(row.window_start.timestamp() * 1000) == fields["window_start"]
            assert row.reading_count == fields["reading_count"]
            for name in ("avg_temperature", "avg_humidity", "avg_wind_speed"):
                a, b = getattr(row, name), fields[name]
                assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b
    assert count == len(got)


def _valid_readings(envs):
    out = []
    for r in envs:
        if r["topic"] == "weather-raw":
            reason, obj = model.raw_reason(r["msg_value"])
            if reason is None:
                out.append((r, obj))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_current_conditions(spark, envelopes, scale):
    last = {}
    for r, obj in _valid_readings(envelopes[scale]):
        order = (r["msg_ts"], r["topic_partition"], r["msg_offset"])
        if obj["city"] not in last or order > last[obj["city"]][0]:
            last[obj["city"]] = (order, r, obj)
    want = [
        (city, r["topic_partition"], r["msg_offset"], *[model.as_double(obj[k]) for k in model.NUMERIC[2:]], obj["observed_at"])
        for city, (_, r, obj) in last.items()
    ]
    assert rows(topics.current_conditions(spark, data_dir(scale)).collect()) == rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_recent_readings_and_stats(spark, envelopes, scale):
    per_city = defaultdict(list)
    for r, obj in _valid_readings(envelopes[scale]):
        per_city[obj["city"]].append((r["msg_ts"], r["topic_partition"], r["msg_offset"], obj))
    want = []
    for city, items in per_city.items():
        for ts, tp, off, obj in sorted(items, key=lambda x: x[:3], reverse=True)[:500]:
            want.append((city, tp, off, model.as_double(obj["temperature_c"]), model.as_double(obj["humidity_pct"]),
                         model.as_double(obj["wind_speed_kmh"]), obj["observed_at"]))
    assert rows(topics.recent_readings(spark, data_dir(scale)).collect()) == rows(want)
    stats = {r.city: r for r in topics.live_view_stats(spark, data_dir(scale)).collect()}
    for city, items in per_city.items():
        assert stats[city].raw_readings == min(500, len(items))


@pytest.mark.parametrize("scale", SCALES)
def test_window_averages(spark, envelopes, scale):
    groups = defaultdict(list)
    for r in envelopes[scale]:
        if r["topic"] != "weather-raw" or r["msg_key"] is None:
            continue
        reason, obj = model.decode(r["msg_value"])
        if reason:
            continue
        try:
            city = bytes(r["msg_key"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if not all(model.numeric_ok(obj.get(k), k in obj) for k in model.NUMERIC):
            continue
        ms = int(r["msg_ts"].timestamp() * 1000)
        start = ms - ms % 300_000
        groups[(city, start)].append(obj)
    got = {(r.city, int(r.window_start.timestamp() * 1000)): r for r in topics.window_averages(spark, data_dir(scale)).collect()}
    assert set(got) == set(groups)
    for key, objs in groups.items():
        row = got[key]
        assert row.reading_count == len(objs)
        for col, src in (("avg_temperature", "temperature_c"), ("avg_humidity", "humidity_pct"), ("avg_wind_speed", "wind_speed_kmh")):
            vals = [model.as_double(o.get(src)) for o in objs]
            vals = [v for v in vals if v is not None]
            want = None if not vals else (math.nan if any(math.isnan(v) for v in vals) else sum(vals) / len(vals))
            a = getattr(row, col)
            if want is None:
                assert a is None
            elif math.isnan(want):
                assert math.isnan(a)
            else:
                assert a == pytest.approx(want, rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_reading_log_lines(spark, envelopes, scale):
    def text(v):
        if v is None:
            return "None"
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return str(v)

    want = [
        (r["topic_partition"], r["msg_offset"],
         f"[raw] {o['city']}: {text(o['temperature_c'])}°C, {text(o['humidity_pct'])}% humidity, "
         f"{text(o['wind_speed_kmh'])} km/h wind")
        for r, o in _valid_readings(envelopes[scale])
    ]
    assert rows(topics.reading_log_lines(spark, data_dir(scale)).collect()) == rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_window_log_lines(spark, envelopes, scale):
    want = []
    for r in envelopes[scale]:
        if r["topic"] != "weather-aggregated":
            continue
        reason, f = model.update_reason(r["msg_key"], r["msg_value"])
        if reason or any(f[k] is None for k in ("avg_temperature", "avg_humidity", "avg_wind_speed")):
            continue
        line = (f"[agg] {f['city']}: avg {f['avg_temperature']:.1f}°C, avg {f['avg_humidity']:.0f}% humidity, "
                f"avg {f['avg_wind_speed']:.1f} km/h wind")
        want.append((r["topic_partition"], r["msg_offset"], line))
    assert rows(topics.window_log_lines(spark, data_dir(scale)).collect()) == rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_changelog_ends_at_window_averages(spark, scale):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    log = topics.window_changelog(spark, data_dir(scale))
    final = log.withColumn(
        "_n", F.row_number().over(Window.partitionBy("city", "window_start").orderBy(F.desc("reading_count")))
    ).where("_n = 1").drop("_n", "topic_partition", "msg_offset")
    assert rows(final.collect()) == rows(topics.window_averages(spark, data_dir(scale)).collect())
    assert log.count() == topics.typed_reading_stream(spark, data_dir(scale)).count()


def test_reconcile_windows_accounts_for_every_window(spark):
    from gustline.plans import stored

    root = data_dir("sf0.01")
    got = topics.reconcile_windows(spark, root)
    counts = {r.status: r["count"] for r in got.groupBy("status").count().collect()}
    stored_n = stored.final_per_window(spark, root).count()
    recomputed_n = topics.window_averages(spark, root).count()
    both = sum(v for k, v in counts.items() if k not in ("only_stored", "only_recomputed"))
    assert both + counts.get("only_stored", 0) == stored_n
    assert both + counts.get("only_recomputed", 0) == recomputed_n
    same = got.where("status = 'match'").where("stored_reading_count != recomputed_reading_count").count()
    assert same == 0


@pytest.mark.parametrize("scale", SCALES)
def test_observed_at_to_utc(spark, envelopes, scale):
    import datetime as dt
    from zoneinfo import ZoneInfo

    zone = ZoneInfo("Pacific/Auckland")
    texts = set()
    for r in envelopes[scale]:
        if r["topic"] == "weather-raw":
            reason, obj = model.decode(r["msg_value"])
            if reason is None and isinstance(obj.get("observed_at"), str):
                texts.add(obj["observed_at"])
    want = []
    for t in texts:
        wall = model.wallclock(t)
        utc = None
        if wall is not None:
            utc = wall.replace(tzinfo=zone, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)
        want.append((t, utc))
    assert rows(topics.observed_at_to_utc(spark, data_dir(scale)).collect()) == rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_trend_series(spark, scale):
    recent = topics.recent_readings(spark, data_dir(scale)).collect()
    per_city = defaultdict(list)
    for r in recent:
        per_city[r.city].append(r)
    want = []
    for city, items in per_city.items():
        if len(items) < 2:
            continue
        for r in items:
            wall = model.wallclock(r.observed_at)
            for metric in ("temperature_c", "humidity_pct", "wind_speed_kmh"):
                want.append((city, r.topic_partition, r.msg_offset, metric, wall, getattr(r, metric)))
    assert rows(topics.trend_series(spark, data_dir(scale)).collect()) == rows(want)


def test_subscribe_from_saved_offsets(spark, envelopes):
    from gustline.sources import topics as topic_source

    env = spark.read.parquet(f"{data_dir('odd')}/topic_records.parquet")
    starts = {"weather-raw": {0: 5, 3: 1000}, "weather-aggregated": "earliest"}
    got = topic_source.subscribe(env, starts).select("topic", "topic_partition", "msg_offset").collect()
    want = [
        (r["topic"], r["topic_partition"], r["msg_offset"])
        for r in envelopes["odd"]
        if r["topic"] == "weather-aggregated"
        or r["msg_offset"] >= {0: 5, 3: 1000}.get(r["topic_partition"], 0)
    ]
    assert rows(got) == rows(want)


def test_final_windows_report(spark, envelopes):
    scale = "sf0.01"
    per_city = defaultdict(list)
    for r in envelopes[scale]:
        if r["topic"] != "weather-aggregated":
            continue
        reason, f = model.update_reason(r["msg_key"], r["msg_value"])
        if reason is None:
            per_city[f["city"]].append(((r["msg_ts"], r["topic_partition"], r["msg_offset"]), f))
    want = []
    for city, items in per_city.items():
        recent = sorted(items, key=lambda x: x[0], reverse=True)[:100]
        best = {}
        for order, f in sorted(recent, key=lambda x: x[0]):
            count = f["reading_count"] if f["reading_count"] is not None else -1
            key = f["window_start"]
            if key not in best or count > best[key][0]:
                best[key] = (count, f)
        for start, (_, f) in best.items():
            want.append((city, start, f["avg_temperature"], f["avg_humidity"], f["avg_wind_speed"], f["reading_count"]))
    got = topics.final_windows_report(spark, data_dir(scale))
    assert got.columns == ["city", "Window Start", "Avg Temp (°C)", "Avg Humidity (%)", "Avg Wind (km/h)", "Readings"]
    got_rows = [(r[0], int(r[1].timestamp() * 1000), *r[2:]) for r in got.collect()]
    assert rows(got_rows) == rows(want)


def test_broker_columns_map_to_envelopes(spark):
    kafka = spark.createDataFrame(
        [(bytearray(b"k"), bytearray(b"{}"), "weather", 3, 17, dt.datetime(2024, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    read = topics_source.from_kafka(kafka)
    assert read.schema == ENVELOPE
    row = read.first()
    assert (row.topic, row.topic_partition, row.msg_offset, bytes(row.msg_key)) == ("weather", 3, 17, b"k")
    assert topics_source.to_kafka(read).collect() == kafka.select("topic", "key", "value").collect()
