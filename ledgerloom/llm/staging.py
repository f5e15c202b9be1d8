"""Intermediate tables and files in the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import run_dir

# While a stage is written: hand texts to Python in batches of a few megabytes,
# as some are very long, and delete shuffle files as soon as they are read.
WRITE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``WRITE_SETTINGS`` and put the session's own values back after."""
    before = {key: spark.conf.get(key, None) for key in WRITE_SETTINGS}
    for key, value in WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Where ``staged`` notes the folders it writes, while a ``recorded`` block runs.
_records: list[list[str]] = []


@contextmanager
def recorded(folders: list[str]) -> Iterator[None]:
    """Add the folders that ``staged`` writes in a block to ``folders``."""
    _records.append(folders)
    try:
        yield
    finally:
        _records.pop()


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: later stages, and recomputation after a lost executor,
    start from the written files.
    """
    path = run_dir(df.sparkSession, label)
    if _records:
        _records[-1].append(path)
    with write_settings(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(folders: list[str], in_use: DataFrame) -> None:
    """Delete recorded folders, but for those that ``in_use`` reads."""
    spark = in_use.sparkSession
    read = {part for file in in_use.inputFiles() for part in file.split("/")}
    for folder in [f for f in folders if f.rsplit("/", 1)[1] not in read]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        folders.remove(folder)


def write_shared_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file through Spark's file system for ``path``, so that
    it works on any store the cluster can reach."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(data)
    finally:
        out.close()
