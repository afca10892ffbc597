"""Tables that are replaced whole, at once.

Every version is a folder of its own, numbered upwards. Spark marks a folder
whose write has succeeded, and readers take the newest one so marked, so they
never see half a table, and a write that failed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The file with which Spark marks a finished write.
DONE = "_SUCCESS"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The store that holds a path, which need not be a local one."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def finished(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has succeeded."""
    store, mark = _file_system(spark, f"{folder}/{DONE}")
    return store.exists(mark)


class VersionedTable:
    """The table under ``folder``.

    Older versions than the last ``keep`` are removed as new ones are written,
    if this object wrote them; those of earlier runs stay for their owner to remove.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 2):
        self.spark, self.folder, self.keep = spark, folder, keep
        self._written: list[int] = []

    def path(self, number: int) -> str:
        return f"{self.folder}/version={number}"

    def numbers(self) -> list[int]:
        """The finished versions, oldest first."""
        store, marks = _file_system(self.spark, f"{self.folder}/version=*/{DONE}")
        return sorted(int(s.getPath().getParent().getName().partition("=")[2]) for s in store.globStatus(marks) or [])

    def read(self, number: int | None = None) -> DataFrame:
        """The newest version, or the one asked for."""
        if number is None:
            number = self.numbers()[-1]
        return self.spark.read.parquet(self.path(number))

    def write(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Replace the table; a version written again replaces its earlier attempt."""
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        rows.write.mode("overwrite").parquet(self.path(number))
        if number not in self._written:
            self._written.append(number)
        while len(self._written) > self.keep:
            store, old = _file_system(self.spark, self.path(self._written.pop(0)))
            store.delete(old, True)
        return self.read(number)
