"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "shiftcast.output.dir"


def build_session(master: str | None = None, app_name: str = "shiftcast",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    UTC session time zone (days are UTC days), AQE with skew-join handling and
    partition coalescing, Arrow for the model's Python hop, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``. A cluster session without one fails,
    since lineage cuts must land on storage every executor can reach.
    """
    return ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Use the configured checkpoint folder; only a local-mode session without one gets ``fallback``
    (a fresh temporary folder when not given). A cluster session must name a shared folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        root = fallback or tempfile.mkdtemp(prefix="shiftcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df, label: str):
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back.

    A lineage cut that survives lost executors, and a fan-out point: every
    consumer of the result scans the written table instead of re-running the
    plan that made it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, steps: Iterable[Callable], at_once: int = 4) -> Iterator:
    """Run steps that don't need each other at the same time, and yield their results in the given order.

    One step's short jobs leave most cores idle, which the jobs of the others can use.
    """
    with ThreadPoolExecutor(at_once) as pool:
        for started in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            yield started.result()


def output_dir(spark: SparkSession) -> str | None:
    """Folder for job side outputs (reports, exports), if the session names one."""
    return spark.conf.get(OUTPUT_DIR_CONF, None) or None


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Zips the installed package and adds it with ``addPyFile``; a no-op when the
    package was already shipped to this application.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="shiftcast-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "shiftcast"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
