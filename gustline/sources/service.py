"""Polling the weather service: one request per site and tick, in parallel tasks.

A request is a row with a site, its coordinates and the tick it belongs to.
``fetch_current`` sends the requests to the live service, ``fetch_recorded``
answers them from recorded replies; both use the same poller, ``fetch_site``.
Statuses 500, 502, 503 and 504, broken connections and timeouts are tried again,
three times at most, after 0, 2 and 4 seconds. Every attempt is a row, and a
site that fails doesn't stop the others.

``TickSource`` is a streaming source of ticks. Joined with the sites it makes a
stream of requests, so the sites are read anew at every trigger and their number
isn't limited by the Spark driver. Offsets are tick numbers: a restarted stream
goes on with the tick after its last one.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from gustline.schemas import SERVICE_VARIABLES

#: Variables asked for, and the zone the service reports local time in.
CURRENT_VARIABLES = ",".join(src for src, _ in SERVICE_VARIABLES)
SERVICE_ZONE = "Pacific/Auckland"

#: Answers worth another attempt.
RETRY_STATUSES = (500, 502, 503, 504)
TIMEOUT, RETRIES, BACKOFF = 10.0, 3, 1.0

#: A request: (url, parameters, timeout in seconds) -> (status, body). It raises
#: an error when no answer comes.
Transport = Callable[[str, dict, float], tuple[int, str]]

#: Times are microseconds here, which no session time zone shifts.
_ATTEMPTS = "location_id long, tick_us long, attempt int, last boolean, fetched_us long, status int, error string, body string"


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with ``params``; (status, body) for any HTTP answer."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as failed:
        return failed.code, failed.read().decode("utf-8", errors="replace")


class RecordedSite:
    """The service as it replied to one site at one tick: the n-th request gets
    the n-th reply, and the clock shows how long that took."""

    def __init__(self, tick_us: int, replies: list):
        self.clock, self.asked = tick_us / 1e6, 0
        self.replies = {r["attempt"]: r for r in reversed(replies)}

    def now(self) -> float:
        return self.clock

    def sleep(self, seconds: float) -> None:
        self.clock += seconds

    def __call__(self, url: str, params: dict, timeout: float) -> tuple[int, str]:
        self.asked += 1
        reply = self.replies.get(self.asked)
        if reply is None:
            raise ConnectionError("no reply is recorded")
        self.sleep(min(reply["reply_ms"] / 1000, timeout))
        if reply["reply_ms"] > timeout * 1000:
            raise TimeoutError(f"no reply within {timeout:g} seconds")
        if reply["status"] is None:
            raise ConnectionError("the connection broke")
        return reply["status"], reply["body"]


def request_params(latitude: float, longitude: float) -> dict:
    return {
        "latitude": latitude,
        "longitude": longitude,
        "current": CURRENT_VARIABLES,
        "timezone": SERVICE_ZONE,
    }


def fetch_site(
    transport: Transport, url: str, latitude: float, longitude: float, timeout: float = TIMEOUT, retries: int = RETRIES,
    backoff: float = BACKOFF, now: Callable[[], float] = time.time, sleep: Callable[[float], None] = time.sleep,
) -> list[dict]:
    """Every attempt for one site: a row per answer or transport error."""
    attempts = []
    for attempt in range(1, retries + 2):
        if attempt > 2 and backoff:  # the first retry follows at once
            sleep(backoff * 2 ** (attempt - 2))
        row = {"attempt": attempt, "last": False, "status": None, "error": None, "body": None}
        try:
            status, body = transport(url, request_params(latitude, longitude), timeout)
            row.update(status=int(status), body=body)
        except Exception as failed:
            row["error"] = f"{type(failed).__name__}: {failed}"
        row["fetched_us"] = round(now() * 1e6)
        attempts.append(row)
        if row["error"] is None and row["status"] not in RETRY_STATUSES:
            break
    attempts[-1]["last"] = True
    return attempts


def _fetch(requests: DataFrame, attempts_of: Callable[[tuple], list[dict]]) -> DataFrame:
    names = [c.split()[0] for c in _ATTEMPTS.split(", ")]

    def poll(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [{"location_id": r.location_id, "tick_us": r.tick_us, **a} for r in frame.itertuples(index=False) for a in attempts_of(r)]
            yield pd.DataFrame(rows, columns=names).astype({"status": "Int32"})

    fetched = requests.withColumn("tick_us", F.unix_micros("tick_at")).drop("tick_at").mapInPandas(poll, _ATTEMPTS)
    return fetched.select(
        "location_id", F.timestamp_micros("tick_us").alias("tick_at"), "attempt", "last",
        F.timestamp_micros("fetched_us").alias("fetched_at"), "status", "error", "body",
    )


def fetch_current(
    requests: DataFrame, url: str, transport: Transport = http_transport,
    timeout: float = TIMEOUT, retries: int = RETRIES, backoff: float = BACKOFF,
) -> DataFrame:
    """Ask the live service; one row per attempt in the layout of the landed
    ``payloads`` table, with ``last`` marking a request's last attempt.

    ``requests`` has location_id, latitude, longitude and tick_at. Each of its
    partitions is polled by one task.
    """
    asked = requests.select("location_id", "latitude", "longitude", "tick_at")
    return _fetch(asked, lambda r: fetch_site(transport, url, r.latitude, r.longitude, timeout, retries, backoff))


def fetch_recorded(
    requests: DataFrame, replies: DataFrame, timeout: float = TIMEOUT, retries: int = RETRIES, backoff: float = BACKOFF,
) -> DataFrame:
    """As ``fetch_current``, from recorded replies (location_id, tick_at,
    attempt, reply_id, reply_ms, status, body). Requests and replies meet by
    site and tick. Replies that no attempt asks for stay unused."""
    reply = F.struct("attempt", "reply_id", "reply_ms", "status", "body")
    known = (
        replies.where(F.col("attempt") <= retries + 1).groupBy("location_id", "tick_at")
        .agg(F.sort_array(F.collect_list(reply)).alias("replies"))  # one per attempt
    )
    asked = requests.join(known, ["location_id", "tick_at"], "left").select("location_id", "latitude", "longitude", "tick_at", "replies")

    def attempts_of(r: tuple) -> list[dict]:
        site = RecordedSite(r.tick_us, [] if r.replies is None else list(r.replies))
        return fetch_site(site, "", r.latitude, r.longitude, timeout, retries, backoff, site.now, site.sleep)

    return _fetch(asked, attempts_of)


def requests_between(locations: DataFrame, first: dt.datetime, last: dt.datetime, interval_seconds: int = 60) -> DataFrame:
    """One request per site and tick from ``first`` to ``last``."""
    ticks = F.sequence(F.lit(first), F.lit(last), F.expr(f"INTERVAL {int(interval_seconds)} SECONDS"))
    return locations.select("location_id", "latitude", "longitude", F.explode(ticks).alias("tick_at"))


class _Share(InputPartition):
    def __init__(self, first: int, last: int, share: int):
        self.first, self.last, self.share = first, last, share


class TickReader(DataSourceStreamReader):
    """Offsets are tick numbers since the epoch."""

    def __init__(self, options: dict):
        self.interval = int(options["interval_seconds"])
        self.shares = int(options["shares"])
        self.every_tick = options["every_tick"] == "true"
        self.first = int(options.get("first_tick", self._now()))
        self.last = int(options.get("last_tick", 2**62))

    def _now(self) -> int:
        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        return {"tick": self.first - 1}

    def latestOffset(self) -> dict:
        return {"tick": max(min(self._now(), self.last), self.first - 1)}

    def partitions(self, start: dict, end: dict) -> list:
        first, last = start["tick"] + 1, end["tick"]
        if last < first:
            return []
        return [_Share(first if self.every_tick else last, last, share) for share in range(self.shares)]

    def read(self, partition: _Share) -> Iterator[tuple]:
        for tick in range(partition.first, partition.last + 1):
            yield dt.datetime.fromtimestamp(tick * self.interval, dt.timezone.utc), partition.share


class TickSource(DataSource):
    """Ticks for ``shares`` groups of sites, each group read by its own task."""

    @classmethod
    def name(cls) -> str:
        return "weather_ticks"

    def schema(self) -> str:
        return "tick_at timestamp, share int"

    def streamReader(self, schema) -> TickReader:
        return TickReader(self.options)


def request_stream(
    spark: SparkSession, locations: DataFrame, interval_seconds: int = 60, shares: int = 8, every_tick: bool = False,
    first: dt.datetime | None = None, last: dt.datetime | None = None,
) -> DataFrame:
    """An unbounded stream of requests, one per site and tick.

    The live service only knows current conditions, so ticks missed while the
    stream was down are left out. With ``every_tick`` they are made up for, as
    recorded replies allow. ``first`` and ``last`` limit the ticks.
    """
    spark.dataSource.register(TickSource)
    options = {"interval_seconds": interval_seconds, "shares": shares, "every_tick": str(every_tick).lower()}
    for name, moment in (("first_tick", first), ("last_tick", last)):
        if moment is not None:
            options[name] = int(moment.timestamp() // interval_seconds)
    ticks = spark.readStream.format("weather_ticks").options(**options).load()
    sites = locations.select("location_id", "latitude", "longitude", F.pmod(F.xxhash64("location_id"), F.lit(shares)).cast("int").alias("share"))
    return ticks.join(sites, "share").drop("share")
