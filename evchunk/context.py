"""Session-level helpers: where jobs write intermediate tables, and size checks.

Intermediate tables go under the folder Spark is configured to checkpoint to
(``spark.checkpoint.dir``), which on a cluster is shared storage that survives
the loss of an executor.  Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS_KEY = "evchunk.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster session must name shared storage for it"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="evchunk-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one job's tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/evchunk/{name}-{uuid.uuid4().hex[:12]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers as an archive, once per application.

    Functions of the package that run on workers are looked up there by name, so a
    cluster whose workers do not have the package installed needs it sent along.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="evchunk-package-")), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def checked_broadcast(spark: SparkSession, small: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Mark ``small`` for broadcast only when its row count is within the limit.

    Beyond the limit the frame is returned unmarked, so Spark plans a shuffle
    join (and adaptive execution may still pick a broadcast at run time).
    """
    if n_rows is None:
        n_rows = small.count()
    if n_rows <= broadcast_row_limit(spark):
        return F.broadcast(small)
    return small


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the session's checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
