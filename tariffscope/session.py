"""Session helpers: a local session for development and a shared work folder.

Jobs that persist intermediate tables (the stored fact, stream checkpoints,
report files) write below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be on shared
storage; it is only created here when the session runs in local mode and no
folder is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "tariffscope") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the session is local, a folder is created once per session and
    registered as the checkpoint folder; on a cluster an unset folder is an
    error, because a machine-local folder would not survive executor loss.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    key = id(sc)
    if key not in _LOCAL_DIRS:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="tariffscope-")
        _LOCAL_DIRS[key] = path
        sc.setCheckpointDir(os.path.join(path, "rdd"))
        spark.conf.set("spark.checkpoint.dir", path)
    return _LOCAL_DIRS[key]


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the checkpoint root; ``unique`` adds a fresh run folder."""
    root = checkpoint_root(spark)
    segs = [root, "tariffscope", *parts]
    if unique:
        segs.append(uuid.uuid4().hex[:12])
    return "/".join(segs)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that hold for the ``with`` block only."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
