"""Shared scratch storage and materialisation of intermediate tables.

Intermediate tables that several later stages read (for example the ranked score table)
are written once as Parquet under the folder named by ``spark.checkpoint.dir``. That
folder must be reachable by every executor (HDFS, S3, a shared mount); the library never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``materialize`` wrote in this process, by name.
_stored: dict[str, str] = {}
#: Names of the tables stored in the current block of ``keep_last_table``, oldest first.
_in_block: ContextVar[list[str] | None] = ContextVar("in_block", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the scratch root for one intermediate table."""
    return f"{scratch_root(spark)}/mutscape/{name}-{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the scratch root and return a DataFrame reading it back.

    This cuts the lineage: later consumers read stored rows instead of recomputing (and,
    for non-deterministic columns such as partition ids, re-deriving) them.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    _stored[path.rsplit("/", 1)[1]] = path
    if (names := _in_block.get()) is not None:
        names.append(path.rsplit("/", 1)[1])
    return df.sparkSession.read.parquet(path)


def release(table: DataFrame) -> None:
    """Delete a table that ``materialize`` stored in this run, once nothing reads it any more."""
    spark = table.sparkSession
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        _delete(spark, folder.rsplit("/", 1)[1])


@contextmanager
def keep_last_table(spark: SparkSession) -> Iterator[None]:
    """Delete what ``materialize`` stores in this block at its end, but for the last table.

    For steps whose result is stored last and that need nothing else any more.
    """
    names: list[str] = []
    token = _in_block.set(names)
    try:
        yield
    finally:
        _in_block.reset(token)
    for name in names[:-1]:
        _delete(spark, name)


def _delete(spark: SparkSession, name: str) -> None:
    if name in _stored:
        path = spark._jvm.org.apache.hadoop.fs.Path(_stored.pop(name))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle partition count, used to size range partitioning."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into the configured shuffle partition count.

    Used before one-to-many expansions (a protein row becomes 19 rows per residue):
    input splits are sized by input bytes, so without this a single split of the protein
    table would expand into one enormous task.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
