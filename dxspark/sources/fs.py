"""Small filesystem checks through Spark's Hadoop client (works for any store)."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def new_version(path: str) -> str:
    """A new folder below ``path``; names ascend with time."""
    return f"{path.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """All versions below ``path`` that were written to the end, oldest first."""
    p, fs = _fs(spark, path)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
    return [f"{path.rstrip('/')}/{n}" for n in names if n.startswith("version=") and exists(spark, f"{path.rstrip('/')}/{n}/_SUCCESS")]


def newest(spark: SparkSession, path: str, last: str = "") -> str | None:
    """The newest complete version below ``path``: one whose table ``last``, written last, is complete."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("version=")), reverse=True)
    return next((f"{path.rstrip('/')}/{n}" for n in names if exists(spark, f"{path.rstrip('/')}/{n}/{last}/_SUCCESS".replace("//_S", "/_S"))), None)
