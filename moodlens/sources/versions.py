"""Partitioned tables whose changes appear all at once.

A change writes the new content of the partitions it touches into a folder of
its own, and then a new list that names every partition's current folder.  The
list counts once Spark has marked it complete.  Until then readers see the
former content, so a job that stops at any point leaves the table as it was, and
may simply run again.  One job at a time may change a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "part"


class VersionedTable:
    """A table under ``path``, partitioned by the text of an expression."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        """Numbers of all complete lists."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/lists/*/_SUCCESS")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(int(status.getPath().getParent().getName()) for status in found or [])

    def _current(self) -> dict:
        versions = self._versions()
        if not versions:
            return {"version": 0, "parts": {}, "schema": None, "mark": None}
        return json.loads(self.spark.read.text(f"{self.path}/lists/{versions[-1]}").first()["value"])

    def exists(self) -> bool:
        """Whether any change is complete."""
        return bool(self._versions())

    def mark(self) -> int | None:
        """What the last change was marked with."""
        return self._current()["mark"]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The present rows of all partitions, or of ``parts`` only."""
        current = self._current()
        if current["schema"] is None:
            raise FileNotFoundError(f"no complete table in {self.path}")
        wanted = current["parts"] if parts is None else set(parts).intersection(current["parts"])
        schema = StructType.fromJson(current["schema"])
        folders = [f"{self.path}/{current['parts'][part]}" for part in sorted(wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, by: Column, parts: Iterable[str] | None = None, mark: int | None = None) -> None:
        """Make ``rows`` the content of ``parts`` (all partitions by default), which ``by`` deals them to.

        ``rows`` may read this table: nothing it reads is touched.
        """
        current = self._current()
        folder = f"data/{uuid.uuid4().hex}"
        dealt = rows.withColumn(PART, by.cast("string"))
        dealt.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.path}/{folder}")
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}/{PART}=*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        written = {name.split("=", 1)[1]: f"{folder}/{name}" for name in (status.getPath().getName() for status in found or [])}
        gone = set(current["parts"]) if parts is None else set(parts)
        if not written.keys() <= gone and parts is not None:
            raise ValueError(f"rows of partitions that are not replaced: {sorted(written.keys() - gone)[:5]}")
        kept = {part: at for part, at in current["parts"].items() if part not in gone}
        content = {"version": current["version"] + 1, "parts": kept | written, "schema": rows.schema.jsonValue(), "mark": mark}
        # A list that an earlier job left incomplete is written anew.
        lists = self.spark.createDataFrame([(json.dumps(content),)], "value string")
        lists.write.mode("overwrite").text(f"{self.path}/lists/{content['version']}")
