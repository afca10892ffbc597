"""Queries over the stored tables ``readings`` and ``window_rows``.

Each function takes a session and the folder holding the tables and returns
the query's DataFrame without running it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline import session
from gustline.functions import clocks
from gustline.operators import forecast, messages, production, series, spells, stored, windows
from gustline.sources import tables
from gustline.streaming import compaction

#: Lookup used by ``readings_for_city_range``: one busy site over one day.
CITY_RANGE = ("Marovale Junction", "2024-04-03 00:00:00", "2024-04-04 00:00:00")


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The single stored reading with the latest observation time."""
    return stored.latest_reading(tables.readings(spark, root))


def latest_reading_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Each city's stored reading with the latest observation time."""
    return stored.latest_reading_per_city(tables.readings(spark, root))


def readings_over_time(spark: SparkSession, root: str) -> DataFrame:
    """All stored readings in ascending observation time, for trend charts."""
    return stored.readings_over_time(tables.readings(spark, root))


def hourly_averages(spark: SparkSession, root: str) -> DataFrame:
    """Hourly temperature mean, minimum and maximum with humidity and wind
    means over all cities together."""
    return stored.hourly_statistics(tables.readings(spark, root))


def hourly_averages_by_city(spark: SparkSession, root: str) -> DataFrame:
    """The hourly statistics for each city separately."""
    return stored.hourly_statistics(tables.readings(spark, root), by=("city",))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored reading count with first and last observation time."""
    return stored.ingest_summary(tables.readings(spark, root))


def ingest_summary_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Stored reading count with first and last observation time per city."""
    return stored.ingest_summary(tables.readings(spark, root), by=("city",))


def readings_for_city_range(
    spark: SparkSession, root: str, city: str = CITY_RANGE[0], start: str = CITY_RANGE[1], end: str = CITY_RANGE[2]
) -> DataFrame:
    """Stored readings of one city in a half-open observation-time range."""
    return tables.scan_city_range(tables.readings(spark, root), city, start, end)


def temperature_status(spark: SparkSession, root: str) -> DataFrame:
    """Comfort band and severity of every stored reading."""
    return stored.temperature_status(tables.readings(spark, root))


def humidity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings with humidity above 80 percent."""
    return stored.humidity_alerts(tables.readings(spark, root))


def final_per_window(spark: SparkSession, root: str) -> DataFrame:
    """The stored changelog compacted to one final update per city and window."""
    return windows.final_per_window(tables.window_rows(spark, root))


def recent_windows(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most recent stored window updates by window start."""
    return windows.recent_windows(tables.window_rows(spark, root))


def publish_window_updates(spark: SparkSession, root: str) -> DataFrame:
    """Stored window updates encoded as aggregated-topic messages, written to
    an envelope folder and read back."""
    out = session.job_folder(spark, "publish_window_updates")
    messages.update_messages(tables.window_rows(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("id", "msg_key", "msg_value")


def export_results(spark: SparkSession, root: str) -> DataFrame:
    """Hourly averages saved once under a results folder, read back."""
    out = session.job_folder(spark, "results") + "/hourly_averages"
    result = stored.hourly_statistics(tables.readings(spark, root))
    export(result, out)
    return spark.read.parquet(out).orderBy("hour")


def export(df: DataFrame, path: str) -> None:
    """Save a result as Parquet, which keeps every row, column and type."""
    df.write.mode("errorifexists").parquet(path)


def merge_final_windows(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Keep a compacted window table by merging stored updates batch by batch
    in rising id order; returns the table after the last batch."""
    folder = session.job_folder(spark, "merge_final_windows")
    return compaction.merge_in_batches(spark, tables.window_rows(spark, root), folder, batches)


# Reference SQL of the stored-table queries (DuckDB dialect) over the same
# tables registered as views.

LATEST_READING_SQL = """
SELECT id, city, temperature_c, humidity_pct, wind_speed_kmh, observed_at
FROM readings ORDER BY observed_at DESC, id DESC LIMIT 1
"""

LATEST_READING_PER_CITY_SQL = """
SELECT city, id, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pressure_hpa,
       cloud_cover_pct, observed_at
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY observed_at DESC, id DESC) AS rn FROM readings)
WHERE rn = 1
"""

READINGS_OVER_TIME_SQL = """
SELECT id, observed_at, temperature_c, humidity_pct, wind_speed_kmh FROM readings ORDER BY observed_at, id
"""

HOURLY_AVERAGES_SQL = """
SELECT date_trunc('hour', observed_at) AS hour,
       avg(temperature_c) AS avg_temp, min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
       avg(humidity_pct) AS avg_humidity, avg(wind_speed_kmh) AS avg_wind
FROM readings GROUP BY 1 ORDER BY 1
"""

HOURLY_AVERAGES_BY_CITY_SQL = """
SELECT city, date_trunc('hour', observed_at) AS hour,
       avg(temperature_c) AS avg_temp, min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
       avg(humidity_pct) AS avg_humidity, avg(wind_speed_kmh) AS avg_wind
FROM readings GROUP BY 1, 2 ORDER BY 1, 2
"""

INGEST_SUMMARY_SQL = """
SELECT count(*) AS total_readings, min(observed_at) AS first_reading, max(observed_at) AS last_reading FROM readings
"""

INGEST_SUMMARY_BY_CITY_SQL = """
SELECT city, count(*) AS total_readings, min(observed_at) AS first_reading, max(observed_at) AS last_reading
FROM readings GROUP BY city
"""

READINGS_FOR_CITY_RANGE_SQL = """
SELECT * FROM readings
WHERE city = 'Marovale Junction'
  AND observed_at >= TIMESTAMPTZ '2024-04-03 00:00:00+00' AND observed_at < TIMESTAMPTZ '2024-04-04 00:00:00+00'
"""

TEMPERATURE_STATUS_SQL = """
SELECT id, city, temperature_c,
       CASE WHEN temperature_c IS NULL OR isnan(temperature_c) THEN 'unknown'
            WHEN temperature_c > 30 THEN 'heat stress' WHEN temperature_c > 25 THEN 'warm'
            WHEN temperature_c < 2 THEN 'freezing' WHEN temperature_c < 8 THEN 'cold'
            ELSE 'comfortable' END AS status,
       CASE WHEN temperature_c IS NULL OR isnan(temperature_c) THEN NULL
            WHEN temperature_c > 30 THEN 'error' WHEN temperature_c > 25 THEN 'warning'
            WHEN temperature_c < 2 THEN 'error' WHEN temperature_c < 8 THEN 'warning'
            ELSE 'success' END AS severity
FROM readings
"""

HUMIDITY_ALERTS_SQL = """
SELECT id, city, humidity_pct, observed_at FROM readings WHERE humidity_pct > 80 AND NOT isnan(humidity_pct)
"""

FINAL_PER_WINDOW_SQL = """
SELECT city, window_start, window_end, avg_temperature, avg_humidity, avg_wind_speed, reading_count, id
FROM (SELECT *, row_number() OVER (PARTITION BY city, window_start
                                   ORDER BY reading_count IS NULL, reading_count DESC, id) AS rn
      FROM window_rows)
WHERE rn = 1
"""

RECENT_WINDOWS_SQL = """
SELECT id, city, window_start, window_end, avg_temperature, avg_wind_speed, reading_count
FROM window_rows ORDER BY window_start DESC, id DESC LIMIT 20
"""


def observation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every outage: where a city's stored observations break off for longer
    than the service's step."""
    return series.observation_gaps(tables.readings(spark, root))


#: Check SQL of ``observation_gaps`` (DuckDB dialect).
OBSERVATION_GAPS_SQL = """
SELECT city, last_seen, next_seen, ceil((epoch_us(next_seen) - epoch_us(last_seen)) / 900e6)::BIGINT - 1 AS missing
FROM (SELECT city, observed_at AS last_seen, lead(observed_at) OVER (PARTITION BY city ORDER BY observed_at) AS next_seen
      FROM (SELECT DISTINCT city, observed_at FROM readings))
WHERE next_seen - last_seen > INTERVAL 15 MINUTE
"""


def stand_in_counts(updates: DataFrame) -> DataFrame:
    """Production counts for want of real ones: stored window updates per city
    and date, modulo 13."""
    day = series.utc_date(F.col("window_start")).alias("date")
    return updates.groupBy("city", day).agg((F.count("*") % 13).alias("produced"))


def production_weather_correlation(spark: SparkSession, root: str, counts: DataFrame | None = None) -> DataFrame:
    """How temperature, humidity and pressure go with each city's production.
    The table of daily counts and weather is stored on the way. ``counts`` (city,
    date, produced) are the real numbers where there are any."""
    folder = session.job_folder(spark, "production_weather_correlation")
    counts = stand_in_counts(tables.window_rows(spark, root)) if counts is None else counts
    production.daily_table(counts, production.daily_weather(tables.readings(spark, root))).write.parquet(f"{folder}/daily")
    return production.correlations(spark.read.parquet(f"{folder}/daily"))


#: Check SQL of ``production_weather_correlation`` (DuckDB dialect).
PRODUCTION_WEATHER_CORRELATION_SQL = """
WITH produced AS (SELECT city, window_start::DATE AS day, count(*) % 13 AS n FROM window_rows GROUP BY ALL),
weather AS (
  SELECT city, observed_at::DATE AS day, variable, avg(x) AS mean
  FROM (UNPIVOT (SELECT city, observed_at, temperature_c, humidity_pct, pressure_hpa FROM readings)
        ON temperature_c, humidity_pct, pressure_hpa INTO NAME variable VALUE x)
  WHERE NOT isnan(x) GROUP BY ALL)
SELECT city, variable, count(*) AS days,
       CASE WHEN max(n) > min(n) AND max(mean) - min(mean) > 1e-9
            THEN CASE WHEN abs(corr(n, mean)) < 1e-9 THEN 0 ELSE corr(n, mean) END END AS correlation
FROM produced JOIN weather USING (city, day) GROUP BY city, variable HAVING count(*) >= 3
"""


def comfort_spells(spark: SparkSession, root: str) -> DataFrame:
    """How long each city stayed in each comfort band, spell after spell."""
    return spells.comfort_spells(tables.readings(spark, root))


#: Check SQL of ``comfort_spells`` (DuckDB dialect).
COMFORT_SPELLS_SQL = f"""
WITH seen AS (
  SELECT r.city, observed_at, r.temperature_c, s.status, s.severity
  FROM readings r JOIN ({TEMPERATURE_STATUS_SQL}) s USING (id)
  WHERE NOT isnan(r.temperature_c)
  QUALIFY row_number() OVER (PARTITION BY r.city, observed_at ORDER BY id DESC) = 1),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY observed_at)
            - row_number() OVER (PARTITION BY city, status ORDER BY observed_at) AS run
  FROM seen)
SELECT city, min(observed_at) AS started_at, max(observed_at) AS ended_at, status, severity, count(*) AS observations,
       min(temperature_c) AS min_temp, max(temperature_c) AS max_temp
FROM marked GROUP BY city, status, severity, run
"""


def regular_series(spark: SparkSession, root: str) -> DataFrame:
    """Each city's stored readings as an even 15-minute series without holes."""
    return series.regular_series(tables.readings(spark, root))


def _filled_sql(measure: str) -> str:
    return f"""
CASE WHEN {measure} IS NOT NULL THEN {measure} WHEN abs({measure}_a + ({measure}_b - {measure}_a) * (n - {measure}_m) / ({measure}_o - {measure}_m)) < 1e-9
     THEN 0 ELSE {measure}_a + ({measure}_b - {measure}_a) * (n - {measure}_m) / ({measure}_o - {measure}_m) END AS {measure}"""


def _neighbours_sql(measure: str) -> str:
    before = "OVER (PARTITION BY city ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    after = "OVER (PARTITION BY city ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    place = f"CASE WHEN {measure} IS NOT NULL THEN n END"
    return (
        f"last_value({measure} IGNORE NULLS) {before} AS {measure}_a, last_value({place} IGNORE NULLS) {before} AS {measure}_m, "
        f"first_value({measure} IGNORE NULLS) {after} AS {measure}_b, first_value({place} IGNORE NULLS) {after} AS {measure}_o"
    )


def _latest_sql(measure: str) -> str:
    return f"arg_max({measure}, (observed_at, id)) FILTER (WHERE NOT isnan({measure})) AS {measure}"


#: Check SQL of ``regular_series`` (DuckDB dialect).
REGULAR_SERIES_SQL = f"""
WITH points AS (
  SELECT city, epoch_us(observed_at) // 900000000 AS n, {", ".join(map(_latest_sql, series.CHARTED))}
  FROM readings GROUP BY ALL),
steps AS (SELECT city, unnest(range(min(n), max(n) + 1)) AS n FROM points GROUP BY city),
near AS (
  SELECT s.city, s.n, p.city IS NOT NULL AS measured, {", ".join(series.CHARTED)}, {", ".join(map(_neighbours_sql, series.CHARTED))}
  FROM steps s LEFT JOIN points p USING (city, n))
SELECT city, make_timestamp(n * 900000000) AS step_at, measured, {", ".join(map(_filled_sql, series.CHARTED))}
FROM near
"""


def last_day(readings: DataFrame) -> dt.datetime | None:
    """The whole hour with which the last 24 hours of observations begin."""
    hour = readings.agg(F.unix_seconds(clocks.floor_hour(F.max("observed_at"))).alias("hour")).first()["hour"]
    return None if hour is None else dt.datetime.fromtimestamp(hour, dt.timezone.utc) - dt.timedelta(hours=23)


def forecast_comfort(spark: SparkSession, root: str, first_hour: dt.datetime | None = None) -> DataFrame:
    """Each city's temperature and comfort for the 24 hours from ``first_hour``
    on, forecast from earlier readings. By default that is the last day stored,
    so that the forecast can be held against what came."""
    readings = tables.readings(spark, root)
    start = first_hour or last_day(readings) or dt.datetime.fromtimestamp(0, dt.timezone.utc)
    return forecast.forecast_comfort(readings, start)
