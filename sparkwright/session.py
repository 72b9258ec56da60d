"""Session helpers: table loading and the shared folder for written tables."""

from __future__ import annotations

import importlib
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder, which is then installed
    as the checkpoint folder so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster session"
        )
    path = tempfile.mkdtemp(prefix="sparkwright-")
    sc.setCheckpointDir(path)
    return path


def local_path(path: str) -> str | None:
    """The POSIX path of a ``file:`` URI or plain path; None for other file systems."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder (reliable checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, jobs: Iterable[Callable[[], T]], at_once: int = 4) -> list[T]:
    """Run jobs that don't need each other at the same time; returns their results in order.

    A small fit leaves most of a cluster idle between its stages.  Submitting several from
    threads of the driver fills these gaps.  A job that fails ends the whole call.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


_shipped: set[tuple[str, str]] = set()
_shipping = threading.Lock()


def ship_package(spark: SparkSession, package: str = "sparkwright") -> None:
    """Make a Python package importable by the executors' Python workers.

    Jobs that run Python on the executors (Arrow-batched UDFs) refer to
    helpers of this package.  On a cluster the package normally ships with
    ``--py-files``; when the workers cannot see it, this zips the package
    once per session into the shared folder and adds it with ``addPyFile``.
    """
    with _shipping:
        sc = spark.sparkContext
        tag = (sc.applicationId, package)
        if tag in _shipped:
            return
        mod = importlib.import_module(package)
        root = os.path.dirname(os.path.abspath(mod.__file__))
        base = os.path.dirname(root)
        # The archive only has to exist on this (driver) machine: addPyFile
        # serves it to the executors.
        target = local_path(fresh_dir(spark, "pyfiles")) or tempfile.mkdtemp(prefix="sparkwright-pyfiles-")
        os.makedirs(target, exist_ok=True)
        archive = os.path.join(target, f"{package.replace('.', '_')}.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for folder, _, files in os.walk(root):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, base))
            parts = package.split(".")
            for i in range(1, len(parts)):
                init = os.path.join(base, *parts[:i], "__init__.py")
                if os.path.exists(init):
                    zf.write(init, os.path.relpath(init, base))
        sc.addPyFile(archive)
        _shipped.add(tag)
