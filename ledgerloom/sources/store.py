"""The stored tables: Parquet files under a root folder, changed by commits.

Parquet has no MERGE or DELETE.  Every write goes to a new folder, and a commit, one
small file under ``_commits``, says which folders make up each table.  So a table can
be replaced, extended, or changed in a few partitions only, while the files of the
others stay; a job reads one state while writing the next; and what a failed job left
behind is never read.  Several changes can share one commit, so that later sessions
see all of them or none.

Writing and reading back also cuts the lineage of long jobs, which keeps plans small
and lets a lost executor recompute from the written files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions import month_start


class Store:
    """A folder of stored tables, as of its last commit when first used.

    Each write has a folder ``<table>/version=<n>``, with a folder for each month in
    partitioned tables.  ``tables`` holds the schema and the folders of each table.
    One session writes at a time: a commit that another has overtaken fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit, self.tables = self._last_commit()
        self._open_changes = 0

    # -- files ------------------------------------------------------------------

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")

    def _files(self):
        """Spark's file system for the store's folder."""
        return self._path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, pattern: str) -> list[str]:
        return [f.getPath().getName() for f in self._files().globStatus(self._path(pattern)) or []]

    def _last_commit(self) -> tuple[int, dict[str, dict]]:
        number = max((int(name[:-5]) for name in self._names("_commits/*.json")), default=0)
        if not number:
            return 0, {}
        file = self._files().open(self._path(f"_commits/{number:09}.json"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        finally:
            file.close()
        return number, json.loads(text)

    def _commit(self) -> None:
        if self._open_changes:
            return
        draft, mark = self._path(f"_commits/.{uuid.uuid4().hex}"), self._path(f"_commits/{self.commit + 1:09}.json")
        out = self._files().create(draft, False)
        try:
            out.write(json.dumps(self.tables).encode())
        finally:
            out.close()
        # Renamed when complete, so that no reader finds half a commit.
        if self._files().exists(mark) or not self._files().rename(draft, mark):
            raise RuntimeError(f"another session has changed the store {self.root}")
        self.commit += 1

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """Make all changes of a block visible at once, or none if it fails."""
        before = json.loads(json.dumps(self.tables))
        self._open_changes += 1
        try:
            yield
        except BaseException:
            self.tables = before
            self._open_changes -= 1
            raise
        self._open_changes -= 1
        self._commit()

    # -- reading ----------------------------------------------------------------

    def has(self, name: str) -> bool:
        return name in self.tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str) -> DataFrame:
        """The table as this object last saw or changed it."""
        return self._read(name, self.tables[name]["folders"])

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = self.schema(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*[f"{self.root}/{name}/{folder}" for folder in folders]).select(*schema.names)

    # -- writing ----------------------------------------------------------------

    def _write_folder(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        """Write ``df`` to a new folder.  Numbers taken by failed writes are passed over."""
        number = max((int(n.split("=")[1]) for n in self._names(f"{name}/version=*")), default=0) + 1
        writer = df.write
        if partition_by:
            # AQE sizes the output tasks, splitting a large month over several and
            # merging small ones, so each partition gets a few well-sized files.
            writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/version={number}")
        return f"version={number}"

    def _partitions(self, name: str, folder: str) -> list[str]:
        """``folder`` itself if it is one partition, else the partitions in it."""
        return [folder] if "/" in folder else [f"{folder}/{p}" for p in self._names(f"{name}/{folder}/*=*")]

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace table ``name`` by ``df`` and return it read back."""
        folder = self._write_folder(name, df, partition_by)
        self.tables[name] = {"schema": df.schema.jsonValue(), "folders": [folder]}
        self._commit()
        return self.read(name).select(*df.columns)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Add ``df`` to table ``name``, or create it, and return the added rows read
        back.  Files already there stay as they are."""
        if not self.has(name):
            return self.write(name, df, partition_by)
        folder = self._write_folder(name, df.select(*self.schema(name).names), partition_by)
        self.tables[name]["folders"].append(folder)
        self._commit()
        return self._read(name, [folder]).select(*df.columns)

    def replace_partitions(self, name: str, df: DataFrame, column: str, values: Sequence) -> DataFrame:
        """Put ``df`` in place of the partitions of ``name`` where ``column`` has one of
        ``values``; all other partitions keep their files."""
        if not self.has(name):
            return self.write(name, df, [column])
        gone = {f"{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values}
        kept = []
        for folder in self.tables[name]["folders"]:
            parts = self._partitions(name, folder)
            left = [p for p in parts if p.split("/")[1] not in gone]
            kept += [folder] if left == parts else left
        folder = self._write_folder(name, df.select(*self.schema(name).names), [column])
        self.tables[name]["folders"] = [*kept, folder]
        self._commit()
        return self.read(name).select(*df.columns)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write rows needed more than once during a job, and read them back."""
        path = f"{self.root}/_staged/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # -- fact tables, partitioned by month ---------------------------------------

    def write_facts(self, name: str, df: DataFrame, day: str = "day") -> DataFrame:
        """Write a fact table partitioned by the month of ``day``."""
        return self.write(name, df.withColumn("month", month_start(day)), ["month"]).drop("month")

    def append_facts(self, name: str, df: DataFrame, day: str = "day") -> DataFrame:
        """Add rows to a fact table, each in the partition of its month."""
        return self.append(name, df.withColumn("month", month_start(day)), ["month"]).drop("month")


def months_of(df: DataFrame, day: str = "day") -> list:
    """The distinct months of ``day``, None included: as many as there are partitions."""
    return [r[0] for r in df.select(month_start(day)).distinct().collect()]


def in_months(months: Sequence) -> Column:
    """Whether a stored row is in one of ``months``; prunes whole partitions."""
    known = [m for m in months if m is not None]
    found = F.col("month").isin(known) if known else F.lit(False)
    return found | F.col("month").isNull() if None in months else found
