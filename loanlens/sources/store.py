"""Stored tables that readers can trust: every write goes to a fresh version
folder, and a version counts only once it is committed.

A table (or a set of tables written together) lives below a root folder as
``<root>/v=<UTC time>-<random>/``. Spark's file commit writes ``_SUCCESS``
only after all task output is in place; a multi-table run additionally writes
its ``_manifest`` last. Readers take the newest committed version, so a
stopped run is never read, a rerun never appends to an older one, and
concurrent readers keep a consistent view. Nothing is deleted.

File-system calls go through Hadoop's FileSystem API, so the same code works
on local disk, HDFS or object stores.
"""

from __future__ import annotations

import datetime
import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_manifest"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a dataset's location, file sizes and modification times."""
    fs, p = _fs(spark, path)
    h = hashlib.sha1(path.encode())
    if fs.exists(p):
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def location_key(path: str) -> str:
    """A short digest of a dataset's location, whatever its files hold."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]


def new_version(root: str) -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return posixpath.join(root, f"v={stamp}-{uuid.uuid4().hex[:8]}")


def latest_committed(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """Newest version folder under ``root`` holding ``marker``."""
    for name in sorted((c for c in children(spark, root) if c.startswith("v=")), reverse=True):
        candidate = posixpath.join(root, name)
        if exists(spark, posixpath.join(candidate, marker)):
            return candidate
    return None


def write_parquet(df: DataFrame, path: str) -> str:
    """Write a new dataset (never over an existing one)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_manifest(spark: SparkSession, version: str, rows: list[tuple[str, int]]) -> None:
    """Commit a multi-table version by writing its table list last."""
    manifest = spark.createDataFrame(rows, "table_name string, rows bigint").coalesce(1)
    manifest.write.mode("errorifexists").json(posixpath.join(version, MANIFEST))


def latest_manifest_version(spark: SparkSession, root: str) -> str | None:
    return latest_committed(spark, root, marker=posixpath.join(MANIFEST, "_SUCCESS"))
