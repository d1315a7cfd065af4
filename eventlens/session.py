"""Session settings and shared folders.

Jobs here rely on a UTC session clock (all event times are epoch based) and, for streams and
lineage cuts, on a shared checkpoint folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs assume.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a directory set through
    ``SparkContext.setCheckpointDir``). Jobs that keep stream state or cut lineage write
    below it; it must be on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running "
            "streaming or checkpointed jobs")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/eventlens/{job}/{uuid.uuid4().hex}"


# Session setting that names the folder in which stream jobs keep their progress between calls.
RUN_FOLDER_CONF = "eventlens.runFolder"


def job_folder(spark: SparkSession, job: str, *inputs: object) -> str:
    """The folder where a stream job keeps its progress and output.

    With the session setting ``eventlens.runFolder`` it lies below that folder and follows from the
    job and its ``inputs`` (data folder and parameters): a stopped job continues where it was, and
    later calls read only files that landed since. Without it every call is a run of its own over
    the whole input, so a table that was replaced in place is never answered from older output.
    """
    root = spark.conf.get(RUN_FOLDER_CONF, None)
    if not root:
        return run_folder(spark, job)
    digest = hashlib.sha256("\0".join(map(str, inputs)).encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/{job}/{digest}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a session setting inside a ``with`` block; the earlier value returns afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Operators that run Python on executors (pandas UDFs, grouped maps, stream state) pickle
    functions of this package by reference, so executors must be able to import it. The
    package is zipped on the driver and handed to ``SparkContext.addPyFile``, which serves it
    to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="eventlens-code-")
    archive = os.path.join(folder, "eventlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
