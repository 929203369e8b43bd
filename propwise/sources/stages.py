"""Stage tables and other stored results: version folders with one pointer.

Every write goes to a new folder. Once it is complete, the stage's pointer file is
replaced in one step, so a reader finds either the old or the new version, whole.
Readers of an old version aren't disturbed, as its folder stays. ``old_versions``
lists the folders that are no longer current, for whoever clears storage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.sources.workspace import checkpoint_root

POINTER = "_CURRENT"
#: Part of every build's key. Raise it when what builds write changes.
BUILD_FORMAT = 3


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def publish(spark: SparkSession, path: str, version: str) -> None:
    """Make the complete folder ``version`` below ``path`` the current one."""
    fs, target, jvm = _fs(spark, os.path.join(path, POINTER))
    written = jvm.org.apache.hadoop.fs.Path(f"{os.path.join(path, POINTER)}-{uuid.uuid4().hex}")
    stream = fs.create(written)
    stream.write(bytearray(version.encode()))
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(written, target, options)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version of ``path``; None if there is none."""
    fs, pointer, jvm = _fs(spark, os.path.join(path, POINTER))
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        return os.path.join(path, jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def old_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` that aren't its current version, a version still being written included."""
    fs, folder, _ = _fs(spark, path)
    current = current_version(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    return sorted(os.path.join(path, n) for n in names if os.path.join(path, n) != current)


def write_stage(df: DataFrame, path: str, partition_by=None) -> None:
    """Write ``df`` as the current version of the stage at ``path``.

    Folders are named by copies ``by_<column>`` of the ``partition_by`` columns.
    The columns stay in the files, as a folder name can't tell empty text from null.
    """
    version = uuid.uuid4().hex
    folders = {f"by_{c}": F.col(c) for c in partition_by or ()}
    df.withColumns(folders).write.partitionBy(*folders).parquet(os.path.join(path, version))
    publish(df.sparkSession, path, version)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no stage at {path}")
    return spark.read.parquet(version)


def _state(spark: SparkSession, path: str) -> tuple:
    """What changes when a table is written anew: its files' number and length, and its time."""
    fs, p, _ = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return fs.makeQualified(p).toString(), summary.getFileCount(), summary.getLength(), fs.getFileStatus(p).getModificationTime()


def built_once(spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[str], object]) -> str:
    """Folder that ``build`` filled from the present state of the ``inputs``.

    It lies below the shared checkpoint folder. Later applications find it there
    and build only when an input has changed.
    """
    key = sha256(repr((BUILD_FORMAT, name, [_state(spark, p) for p in inputs])).encode()).hexdigest()[:32]
    root = os.path.join(checkpoint_root(spark), "propwise-builds", name, key)
    found = current_version(spark, root)
    if found is None:
        version = uuid.uuid4().hex
        build(os.path.join(root, version))
        publish(spark, root, version)
        found = os.path.join(root, version)
    return found


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Results of independent steps. Their Spark jobs share the cores instead of waiting for each other's last tasks."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, free of its lineage.

    Needed where later steps depend on how rows were dealt out, which another
    computation, as after a lost executor, could do differently.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
