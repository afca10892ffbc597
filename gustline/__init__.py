"""Weather telemetry analytics on Spark.

Readings polled from a weather service for many sites travel as keyed JSON
messages on two topics: raw readings and 5-minute window updates.  This
package validates and types those messages, keeps tumbling-window averages as
a changelog, stores and archives both streams, and answers the time-series
questions asked of them (latest readings, hourly statistics, comfort alerts,
live buffers), in batch and on Structured Streaming.

Layout:

* ``functions``  column expressions (JSON typing, clocks, keys, alerts)
* ``sources``    stored tables, topic envelopes, the hourly JSON lake, HTTP
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole queries over a folder of tables, ``(spark, root)``
* ``streaming``  continuous jobs with checkpoints and exactly-once sinks
"""

__version__ = "0.1.0"
