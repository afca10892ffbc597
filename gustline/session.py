"""Session settings and the shared work folder.

Jobs that persist state (stream checkpoints, stored tables, lake archives,
exported results) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage so that a
lost executor or a restarted driver finds the same files again.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Settings that suit these jobs at scale, set by ``apply_recommended``.
#: Timestamps are shown in UTC so that stored instants read back as written;
#: RocksDB keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.stateSchemaCheck": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended(spark: SparkSession) -> None:
    """Set the recommended SQL settings on a running session.  The state
    store provider only takes effect for queries started afterwards with a
    new checkpoint."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


#: Partitions of a new job's streaming state: so many for each core, and at least
#: ``LEAST_PARTITIONS``, since a job keeps the number for good and its cluster may grow.
PARTITIONS_PER_CORE = 2
LEAST_PARTITIONS = 12

_starting = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The session setting wins; otherwise the SparkContext's checkpoint folder
    is used.  A local-mode session with neither gets a fresh folder of its
    own; on a cluster this raises instead, since a job must not fall back to
    a machine-local folder there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; it gets a
        # fresh folder of its own, kept for the rest of the session.
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def start(spark: SparkSession, writer: DataStreamWriter, every: str | None) -> StreamingQuery:
    """Start a job that runs for ever, with a trigger ``every`` so often
    (``"1 minute"``), or without it processes what has landed and stops.

    Every trigger loads and saves each partition of the job's state, however few
    records it has, so a new job gets partitions by the cluster's cores, never more
    than the session's ``spark.sql.shuffle.partitions``. Its state is kept in RocksDB,
    off the JVM heap, unless the session names another store: Spark's usual one holds
    all state in memory and copies it in every trigger. A resumed job keeps its own.
    """
    paced = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    setting, store = "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass"
    fitting = max(LEAST_PARTITIONS, PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
    with _starting:  # a query takes over the session's settings as it starts
        usual = spark.conf.get(setting)
        named = spark.conf.get(store, None)
        spark.conf.set(setting, str(min(int(usual), fitting)))
        if named is None:
            spark.conf.set(store, RECOMMENDED_CONF[store])
        try:
            return paced.start()
        finally:
            spark.conf.set(setting, usual)
            if named is None:
                spark.conf.unset(store)


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared root.

    A fresh run id is drawn when ``run`` is not given, so independent runs
    never share files; pass the same ``run`` to resume a job.
    """
    return f"{checkpoint_root(spark)}/gustline/{job}/{run or uuid.uuid4().hex}"
