"""Polling the service: through a made-up transport and from recorded replies,
compared with a plain poller over the same table. No network is used."""

import datetime as dt
import json
import time

import fake_service
import pytest
from gustline.sources import service
from gustline.sources.versions import VersionedTable
from gustline.streaming import producer, publishing, sinks

TICK = dt.datetime(2024, 4, 6, tzinfo=dt.timezone.utc)


def _sites(spark):
    # Made-up sites: one answers, one times out, one is not found, one stays busy.
    return spark.createDataFrame(
        [(1, "Alpha", -40.0, 175.0), (2, "Beta", -41.0, 175.0), (3, "Gamma", -42.0, 175.0), (4, "Delta", -43.0, 175.0)],
        "location_id long, city string, latitude double, longitude double",
    )


def _fetch(requests, transport=fake_service.transport):
    return service.fetch_current(requests, "http://service.invalid/v1", transport, backoff=0)


def test_fetch_retries_and_continues(spark):
    by_site = {}
    for r in _fetch(service.requests_between(_sites(spark), TICK, TICK)).orderBy("attempt").collect():
        by_site.setdefault(r.location_id, []).append(r)
        assert r.tick_at == TICK.replace(tzinfo=None) and r.last == (r.attempt == 4 or r.location_id in (1, 3))
    assert [r.status for r in by_site[1]] == [200]
    assert [r.status for r in by_site[2]] == [None] * 4 and "TimeoutError" in by_site[2][3].error
    assert [r.status for r in by_site[3]] == [404]
    assert [r.status for r in by_site[4]] == [503, 503, 503, 503]


def test_retry_then_answer_gives_one_reading():
    fake_service.CALLS.clear()
    waits = []
    attempts = service.fetch_site(fake_service.flaky, "http://service.invalid", -40.0, 175.0, sleep=waits.append)
    assert [a["status"] for a in attempts] == [503, 503, 200] and waits == [2]


def test_live_polls_leave_missed_ticks_out(spark, scratch):
    first = dt.datetime.fromtimestamp((time.time() // 3600 - 3) * 3600, dt.timezone.utc)
    requests = service.request_stream(spark, _sites(spark), shares=2, interval_seconds=3600, first=first)
    sinks.run_to_end(producer.publish_readings(_fetch(requests), _sites(spark), f"{scratch}/out", f"{scratch}/ck"))
    out = spark.read.parquet(publishing.messages_folder(f"{scratch}/out")).collect()
    assert [r.msg_key for r in out] == [b"Alpha"]


def test_producer_keeps_polling(spark, scratch):
    requests = service.request_stream(spark, _sites(spark).limit(1), shares=1, interval_seconds=2)
    query = producer.publish_readings(_fetch(requests), _sites(spark), f"{scratch}/out", f"{scratch}/ck", every="1 second")
    seen, end = 0, time.time() + 90
    while seen < 2 and time.time() < end:
        time.sleep(1)
        seen = sum(p["numInputRows"] > 0 for p in query.recentProgress)
    query.stop()
    offsets = [r.msg_offset for r in spark.read.parquet(publishing.messages_folder(f"{scratch}/out")).collect()]
    assert seen >= 2 and sorted(offsets) == list(range(len(offsets))) and len(offsets) >= 2


def plain_poller(sites, replies):
    """Asks each site at each tick in turn, as a single process would:
    {(site, tick): (attempts, status, seconds until the last one ended, reading)}."""
    known = {(r.location_id, r.tick_at, r.attempt): r for r in replies}
    names = [name for name, _ in service.SERVICE_VARIABLES]
    out = {}
    for site in sites:
        for tick in {r.tick_at for r in replies}:
            waited, attempt, reading = 0.0, 0, None
            while True:
                attempt += 1
                r = known[site.location_id, tick, attempt]
                slow = r.reply_ms > 10_000
                waited += min(r.reply_ms, 10_000) / 1000
                status = None if slow else r.status
                if status not in (None, 500, 502, 503, 504) or attempt == 4:
                    break
                waited += [0, 2, 4][attempt - 1]
            if status == 200:
                try:
                    now = json.loads(r.body)["current"]
                    reading = (now["time"], *(now[n] for n in names))
                except (ValueError, KeyError, TypeError):
                    pass
            out[site.location_id, tick] = (attempt, status, round(waited, 3), reading)
    return out


@pytest.mark.parametrize("step", ["messages", "free_offsets"])
def test_a_repeated_trigger_publishes_the_same_messages(spark, scratch, monkeypatch, step):
    """The job stops after its messages or its offsets are written, before the
    trigger is committed, and starts again while the service answers otherwise."""
    calls = []

    def changing(url, params, timeout):
        calls.append(1)
        return 200, fake_service.answer(params["latitude"]).replace("12.5", str(len(calls)))

    def run(last):
        requests = service.request_stream(spark, _sites(spark), shares=2, every_tick=True, first=TICK, last=last)
        sinks.run_to_end(producer.publish_readings(_fetch(requests, changing), _sites(spark), f"{scratch}/out", f"{scratch}/ck"))

    write = VersionedTable.write

    def stop(self, rows, number=None):
        if step == "free_offsets":
            write(self, rows, number)
        raise RuntimeError("stopped here")

    run(TICK)
    monkeypatch.setattr(VersionedTable, "write", stop)
    with pytest.raises(Exception, match="stopped here"):
        run(TICK + dt.timedelta(minutes=2))
    messages = lambda: sorted(map(tuple, spark.read.parquet(publishing.messages_folder(f"{scratch}/out")).drop("batch_id").collect()))
    before = messages()
    monkeypatch.setattr(VersionedTable, "write", write)
    run(TICK + dt.timedelta(minutes=2))
    assert messages() == before and len(before) == 12
    run(TICK + dt.timedelta(minutes=3))
    places = {}
    for topic, partition, offset, *_ in messages():
        places.setdefault(partition, []).append(offset)
    assert len(messages()) == 16 and all(sorted(o) == list(range(len(o))) for o in places.values())
